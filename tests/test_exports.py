"""CSV exports: fitting records load unchanged, all others are set aside with their text."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from mercato.plans import warehouse
from mercato.sources.raw import RAW_TABLES
from mercato.sources.schemas import RAW_SCHEMAS

# Invented exports; the misfits are made for the test.
PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
"o1",1,"credit_card",7,19.99
"o1",2,"credit_card",7.5,19.99
o2,1,"",,19.990
"o2",2," padded ",1,19.995
"o3",1,"say ""hi"",
then go",1,-3
"o3",99999999999,"boleto",1,1.00
"o4",1,"boleto",1
"o1",1,"credit_card",7,19.99
"""
ITEMS = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
"o1",1,"p","s",2018-02-28 10:00:00,1.5,0
"o1",2,"p","s",2018-02-30 10:00:00,1.5,0
"o1",3,"p","s",28/02/2018,"x",0
"""


def _exports(folder: str) -> str:
    texts = {"order_payments": PAYMENTS, "order_items": ITEMS}
    for table in RAW_TABLES:
        path = Path(folder, f"{table}.csv")
        path.mkdir(parents=True)
        header = ",".join(RAW_SCHEMAS[table].names) + "\n"
        (path / "part-0.csv").write_text(texts.get(table, header))
        (path / "part-1.csv").write_text(header)
    return folder


def test_misfits_are_set_aside(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    exports = _exports(f"{scratch_dir}/in")
    out = {r[0]: tuple(r)[1:] for r in warehouse.csv_bronze_ingest(spark, exports, root).collect()}
    assert out["order_payments"] == (8, 4, 4) and out["order_items"] == (3, 1, 2) and out["products"] == (0, 0, 0)
    payments = warehouse.published_table(spark, root, "bronze", "order_payments")
    assert payments.schema == RAW_SCHEMAS["order_payments"]
    card = ("o1", 1, "credit_card", 7, Decimal("19.99"))
    text = 'say "hi",\nthen go'
    assert sorted(map(tuple, payments.collect()), key=str) == sorted(
        [card, card, ("o2", 1, "", None, Decimal("19.99")), ("o3", 1, text, 1, Decimal("-3.00"))], key=str
    )
    items = warehouse.published_table(spark, root, "bronze", "order_items").collect()
    assert items[0]["shipping_limit_date"] == dt.datetime(2018, 2, 28, 10)
    misfits = warehouse.published_table(spark, root, "rejected", "order_payments").collect()
    assert {(r["payment_installments"], r["payment_value"]): r["_misfits"] for r in misfits if not r["_record"]} == {
        ("7.5", "19.99"): ["payment_installments"],
        ("1", "19.995"): ["payment_value"],
        ("1", "1.00"): ["payment_sequential"],
    }
    assert [r["_record"].strip() for r in misfits if r["_record"]] == ['"o4",1,"boleto",1']
    bad = {r["order_item_id"]: r["_misfits"] for r in warehouse.published_table(spark, root, "rejected", "order_items").collect()}
    assert bad == {"2": ["shipping_limit_date"], "3": ["shipping_limit_date", "price"]}


def test_second_load_replaces_the_first(spark, scratch_dir):
    exports = _exports(f"{scratch_dir}/in")
    first = warehouse.csv_bronze_ingest(spark, exports, f"{scratch_dir}/wh").collect()
    assert warehouse.csv_bronze_ingest(spark, exports, f"{scratch_dir}/wh").collect() == first
    assert warehouse.published_table(spark, f"{scratch_dir}/wh", "bronze", "order_payments").count() == 4
