"""Stored layers: reruns are identical, a failed load is recorded and raised, bad values fail."""

import contextlib
import io
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from builders import customer, item, order, payment, review, write_raw
from mercato.plans import star, warehouse
from mercato.sources.raw import load_raw, read_raw_csv


def _small(spark, folder):
    return write_raw(
        spark,
        folder,
        order_headers=[order("o1", "c1"), order("o2", "c2", status="canceled")],
        customers=[customer("c1", "u1"), customer("c2", "u2", 2000)],
        order_items=[item("o1", 1), item("o1", 1), item("o2", 3)],
        order_payments=[payment("o1", 1, value="20.00")],
        order_reviews=[review("r1", "o1")],
        geolocation=[(1000, "-23.5", "-46.6", "campinas", "SP")],
        sellers=[("s1", 1000, "campinas", "SP")],
        products=[("p1", "casa", 10, 100, 1, 100, 10, 10, 10)],
        category_translation=[("product_category_name", "product_category_name_english"), ("casa", "home")],
    )


def _tables(spark, run):
    out = {}
    for layer, names in (("bronze", warehouse.RAW_TABLES), ("silver", warehouse.SILVER_ORDER), ("gold", warehouse.STAR_ORDER)):
        for name in names:
            out[(layer, name)] = warehouse.read_layer(spark, run, layer, name)
    for name in warehouse.STORED_FACTS:
        out[("stored", name)] = warehouse.read_layer(spark, run, "stored", name)
    return out


def test_refresh_twice_publishes_identical_tables(spark, scratch_dir):
    raw = load_raw(spark, _small(spark, f"{scratch_dir}/raw"))
    root = f"{scratch_dir}/wh"
    first = warehouse.warehouse_refresh(raw, root)
    run1 = warehouse.current_run(spark, root)
    second = warehouse.warehouse_refresh(raw, root)
    run2 = warehouse.current_run(spark, root)
    assert run1.run_id != run2.run_id
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.count() == 9 + 10 + 9 + 2
    a, b = _tables(spark, run1), _tables(spark, run2)
    for key in a:
        cols = a[key].columns
        assert a[key].select(*cols).exceptAll(b[key].select(*cols)).count() == 0, key
        assert b[key].select(*cols).exceptAll(a[key].select(*cols)).count() == 0, key
    assert spark.sql("SELECT count(*) FROM fact_order_items").first()[0] == 3


def test_failed_load_is_recorded_raised_and_not_published(spark, scratch_dir, monkeypatch):
    raw = load_raw(spark, _small(spark, f"{scratch_dir}/raw"))
    root = f"{scratch_dir}/wh"
    warehouse.warehouse_refresh(raw, root)
    published = warehouse.current_run(spark, root)

    def broken(customers):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(warehouse.sv, "silver_customers", broken)
    run = warehouse.new_run(root)
    warehouse.bronze_ingest(raw, run)
    with pytest.raises(warehouse.LoadFailed):
        warehouse.silver_load(warehouse.read_bronze(spark, run), run)
    audit = spark.read.parquet(run.path("audit", "silver_load")).collect()
    assert [r.table_name for r in audit] == list(warehouse.SILVER_ORDER[:5])
    assert audit[-1].status == "failed" and audit[-1].row_count == 0
    assert all(r.status == "ok" for r in audit[:-1])
    with pytest.raises(warehouse.LoadFailed):
        warehouse.warehouse_refresh(raw, root)
    assert warehouse.current_run(spark, root) == published


def test_snapshot_layout_prunes_status_and_pushes_key_filters(spark, scratch_dir):
    raw = load_raw(spark, _small(spark, f"{scratch_dir}/raw"))
    root = f"{scratch_dir}/wh"
    warehouse.warehouse_refresh(raw, root)
    run = warehouse.current_run(spark, root)
    folders = set(os.listdir(run.path("stored", "fact_orders").replace("file:", "")))
    assert {"order_status=canceled", "order_status=delivered"} <= folders
    df = warehouse.published_table(spark, root, "stored", "fact_orders").where("order_status = 'delivered' AND customer_key = 1")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(order_status" in plan
    assert "EqualTo(customer_key,1)" in plan


def test_csv_values_that_do_not_fit_fail_the_read(spark, scratch_dir):
    path = f"{scratch_dir}/payments.csv"
    with open(path, "w") as f:
        # Made-up rows for the test: the second has a non-numeric sequence number.
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
        f.write("o1,1,credit_card,1,10.00\n")
        f.write("o2,x,credit_card,1,10.00\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, path, "order_payments").collect()
    good = f"{scratch_dir}/good.csv"
    with open(good, "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
        f.write('o1,1,"credit_card",1,10.00\n')
    assert read_raw_csv(spark, good, "order_payments").first().payment_value == pytest.approx(10.0)


def test_csv_exports_round_trip_to_the_same_silver_tables(spark, data_dir, scratch_dir):
    from mercato.plans.silver import silver_customers, silver_order_reviews
    from mercato.sources.raw import RAW_TABLES, load_raw_csv

    raw = load_raw(spark, os.path.join(data_dir, "sf0.001"))
    for name, df in raw.items():
        header = name != "category_translation"
        (df.coalesce(1).write.option("header", str(header).lower()).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{scratch_dir}/csv/{name}"))
        part = [f for f in os.listdir(f"{scratch_dir}/csv/{name}") if f.endswith(".csv")][0]
        os.link(f"{scratch_dir}/csv/{name}/{part}", f"{scratch_dir}/{name}.csv")
    back = load_raw_csv(spark, scratch_dir)
    for name in RAW_TABLES:
        a, b = getattr(raw, name), getattr(back, name)
        assert a.count() == b.count(), name
    for fn, table in ((silver_customers, "customers"), (silver_order_reviews, "order_reviews")):
        x, y = fn(getattr(raw, table)), fn(getattr(back, table))
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, table


def test_reports_reuse_the_stored_star_until_files_change(spark, scratch_dir):
    from mercato import jobs
    from mercato.sources.schemas import RAW_SCHEMAS

    folder, root = _small(spark, f"{scratch_dir}/raw"), f"{scratch_dir}/wh"

    def refresh():
        rows = {r["report_name"]: (r["row_count"], r["total_revenue"]) for r in warehouse.report_refresh(spark, folder, root).collect()}
        for name in warehouse.REPORTS:
            stored = warehouse.published_table(spark, root, "reports", name)
            assert sorted(map(str, stored.collect())) == sorted(map(str, getattr(jobs, name)(spark, folder).collect())), name
        return rows, warehouse.current_run(spark, root, "gold").run_id

    first, star = refresh()
    assert len(first) == 9 and first["monthly_sales"][0] == 1 and first["monthly_delivery"][1] is None
    assert refresh() == (first, star)
    spark.createDataFrame([item("o1", 3, price="90.00")], RAW_SCHEMAS["order_items"]).write.mode("append").parquet(f"{folder}/order_items.parquet")
    changed, new_star = refresh()
    assert new_star != star
    assert changed["monthly_sales"][1] == first["monthly_sales"][1] + 90


def test_runs_that_end_together_are_all_published(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    runs = [warehouse.new_run(root) for _ in range(24)]
    tables = spark.createDataFrame([("gold", "t", 1)], warehouse.LAYER_SCHEMA)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda run: warehouse.publish(spark, run, tables), runs))
    assert warehouse.current_run(spark, root, "gold").run_id in {run.run_id for run in runs}
    stored = spark.read.option("recursiveFileLookup", "true").parquet(runs[0].manifest)
    assert sorted(row["run_id"] for row in stored.collect()) == sorted(run.run_id for run in runs)


def test_a_refresh_of_other_files_does_not_hide_this_one(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    ours, other = warehouse.new_run(root), warehouse.new_run(root)
    for run, inputs in ((ours, "these files"), (other, "other files")):
        warehouse.publish(spark, run, spark.createDataFrame([(warehouse.INPUTS, inputs, 0)], warehouse.LAYER_SCHEMA))
    assert warehouse._run_of(spark, root, "these files") == ours
    assert warehouse._run_of(spark, root, "new files") is None


def test_payments_and_reviews_take_their_customers_from_the_order_fact(spark):
    orders = spark.createDataFrame([("o1", 7, 20180102)], "order_id string, customer_key long, purchase_date_key int")
    payments = spark.createDataFrame([("o1", 1, "boleto", 1, 5), ("o9", 1, "boleto", 1, 5)], "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value int")
    found = star.fact_payments(payments, orders).select("order_id", "customer_key", "payment_date_key")
    assert sorted(map(tuple, found.collect())) == [("o1", 7, 20180102), ("o9", None, None)]
