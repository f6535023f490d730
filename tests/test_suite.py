"""The quality suite: every single report's findings appear in it, and cleaning removes what it should."""

import datetime as dt

from builders import customer, item, order, payment, review, write_raw
from mercato import jobs
from mercato.plans import quality
from mercato.plans.catalog import raw_for, silver_for

AS_OF = dt.datetime(2020, 1, 1)


def _dirty(spark, folder):
    # Made-up rows with one defect or more each.
    return write_raw(
        spark,
        folder,
        order_headers=[order("o1", "c1", approved=dt.datetime(2016, 12, 1)), order("o2", "cX", status="lost")],
        customers=[customer("c1", "u1", state=" SP"), customer("c2", "u1", 1000, "campinas", "XX")],
        order_items=[item("o1", 2, price="5.00"), item("o1", 2, price="7.00"), item("oX", 1, price="0.00")],
        order_payments=[payment("o1", 1, installments=0), payment("o2", 1, value="0.00")],
        order_reviews=[review("r1", "o1", title=" "), review("r1", "o2")],
        geolocation=[(1000, "-23.5", "-46.6", "campinas", "SP"), (1000, "n/a", "-46.6", "campinas", "RJ"), (1000, "95.0", "-46.6", "campinas", "SP")],
        sellers=[("s1", 1000, "campinas", "SP")],
        products=[("p1", "casa", 10, 100, 1, 0, 10, 10, 10)],
    )


def test_suite_finds_planted_defects(spark, scratch_dir):
    folder = _dirty(spark, scratch_dir)
    raw = raw_for(spark, folder)
    found = {tuple(r)[:4]: r["violations"] for r in quality.quality_suite(raw, silver_for(spark, folder), AS_OF).collect()}
    layers = {key[0] for key in found}
    assert layers == {"bronze", "silver"} and len(found) % 2 == 0
    assert {k[1:] for k in found if k[0] == "bronze"} == {k[1:] for k in found if k[0] == "silver"}
    expected = {
        ("order_headers", "order_approved_at", "order_approved_at<order_purchase_timestamp"): (1, 0),
        ("order_headers", "order_status", "domain"): (1, 1),
        ("order_headers", "customer_id", "orphan"): (1, 1),
        ("customers", "customer_state", "padding"): (1, 0),
        ("customers", "customer_state", "domain"): (1, 0),
        ("order_items", "order_item_id", "sequence_position"): (1, 0),
        ("order_items", "order_id,order_item_id", "repeated_key"): (1, 0),
        ("order_items", "product_id", "several_prices"): (1, 1),
        ("order_items", "price", "nonpositive"): (1, 1),
        ("order_items", "order_id", "orphan"): (1, 1),
        ("order_payments", "payment_installments", "credit_installments"): (1, 0),
        ("order_payments", "payment_value", "nonpositive_total"): (1, 1),
        ("order_reviews", "review_comment_title", "blank"): (1, 0),
        ("order_reviews", "review_id", "repeated_key"): (1, 0),
        ("geolocation", "geolocation_lat", "lat_unreadable"): (1, 0),
        ("geolocation", "geolocation_lat", "lat_out_of_range"): (1, 0),
        ("geolocation", "geolocation_zip_code_prefix", "several_geolocation_state"): (1, 0),
        ("products", "product_weight_g", "zero"): (1, 0),
    }
    got = {key: (found["bronze", *key], found["silver", *key]) for key in expected}
    assert got == expected
    # Whatever the single reports find in the raw tables is in the suite too.
    for name in ("value_bound_violations", "text_pattern_violations"):
        for row in getattr(jobs, name)(spark, folder).collect():
            assert found["bronze", row["table_name"], row["column_name"], row["rule"]] == row["violations"], row


def test_misfit_values_are_listed(spark):
    from mercato.plans.profiles import type_misfit_values

    # Made-up values; repeated rows count, spaces aren't trimmed, and NULL is a misfit except in coordinates and numbers of a sequence.
    text = lambda columns, rows: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
    tables = {
        "geolocation": text("geolocation_lat geolocation_lng", [("-23.5", "n/a"), (None, "n/a"), ("1,5", "NaN"), ("12", "4\n")]),
        "customers": text("customer_zip_code_prefix", [("1000",), ("1000-000",), (None,), (" 5",)]),
        "sellers": text("seller_zip_code_prefix", [("99",)]),
        "order_payments": text("payment_value payment_sequential payment_installments", [("1.99", "1", "7.5"), ("1,99", "3.5", None), (None, "2.0", "0")]),
        "order_reviews": text("review_creation_date", [("2018-02-29 00:00:00",), ("2018-01-31 00:00:00",)]),
    }
    found = {tuple(r)[1:] for r in type_misfit_values(tables).select("table_name", "column_name", "raw_value", "problem", "row_count").collect()}
    assert found == {
        ("geolocation_lng", "n/a", "unreadable", 2),
        ("geolocation_lng", "NaN", "unreadable", 1),
        ("geolocation_lng", "4\n", "unreadable", 1),
        ("geolocation_lat", "1,5", "unreadable", 1),
        ("customer_zip_code_prefix", "1000-000", "unreadable", 1),
        ("customer_zip_code_prefix", None, "unreadable", 1),
        ("customer_zip_code_prefix", " 5", "unreadable", 1),
        ("payment_value", "1,99", "unreadable", 1),
        ("payment_value", None, "unreadable", 1),
        ("payment_sequential", "3.5", "fractional", 1),
        ("payment_installments", "7.5", "fractional", 1),
        ("review_creation_date", "2018-02-29 00:00:00", "unreadable", 1),
    }
