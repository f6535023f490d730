"""Persons' addresses, scores and first orders, and special days: cases worked by hand."""

import datetime as dt

from builders import customer, item, order, write_raw
from mercato import jobs

T = dt.datetime


def test_returning_to_an_address_starts_a_new_stay(spark, scratch_dir):
    zips = [1001, 1001, 2002, None, 1001]
    folder = write_raw(
        spark,
        scratch_dir,
        # Later orders come first; the order of the rows doesn't matter.
        order_headers=[order(f"o{i}", f"c{i}", "canceled", T(2017, 1, 1 + i)) for i in range(4, -1, -1)],
        customers=[customer(f"c{i}", "u1", z) for i, z in enumerate(zips)],
    )
    stays = sorted(map(tuple, jobs.customer_address_history(spark, folder).collect()))
    assert stays == [
        ("u1", 1, 1001, T(2017, 1, 1), T(2017, 1, 3), 2),
        ("u1", 2, 2002, T(2017, 1, 3), T(2017, 1, 5), 1),
        ("u1", 3, 1001, T(2017, 1, 5), None, 1),
    ]


def test_equal_revenue_scores_equally(spark, scratch_dir):
    prices = ["10.00", "10.00", "30.00", "40.00", "50.00"]
    folder = write_raw(
        spark,
        scratch_dir,
        order_headers=[order(f"o{i}", f"c{i}", purchase=T(2017, 1, 5 + 2 * i)) for i in range(5)],
        customers=[customer(f"c{i}", f"u{i}") for i in range(5)],
        order_items=[item(f"o{i}", 1, price=p) for i, p in enumerate(prices)],
    )
    rows = sorted(jobs.customer_value_scores(spark, folder).collect())
    assert [r["monetary_score"] for r in rows] == [1, 1, 3, 4, 5]
    assert [r["frequency_score"] for r in rows] == [1] * 5
    assert [(r["recency_days"], r["recency_score"]) for r in rows] == [(8, 1), (6, 2), (4, 3), (2, 4), (0, 5)]


def test_a_day_counts_in_each_of_its_groups(spark, scratch_dir):
    # October 12 is a holiday and a retail day; the 11th has no orders.
    folder = write_raw(
        spark,
        scratch_dir,
        order_headers=[order("o1", "c1", purchase=T(2017, 10, 10)), order("o2", "c2", "canceled", T(2017, 10, 12)), order("o3", "c3", purchase=T(2017, 10, 12))],
        order_items=[item("o2", 1, price="5.00", freight=None)],
    )
    found = {r[0]: tuple(r)[1:] for r in jobs.sales_on_special_days(spark, folder).collect()}
    assert found["ordinary"] == (2, 1, 0, 0.5, 0.0, 1.0)
    assert found["Children’s Day"] == found["is_childrens_day"] == (1, 2, 5, 2.0, 5.0, 4.0)


def test_mart_tells_missing_values_from_totals(spark, scratch_dir):
    folder = write_raw(
        spark,
        scratch_dir,
        order_headers=[order("o1", "c1"), order("o2", "cX")],
        customers=[customer("c1", "u1")],
        order_items=[item("o1", 1), item("o1", 2, "p2"), item("o2", 1)],
    )
    rows = {(r["grouping_level"], r["customer_state"]): r for r in jobs.sales_mart(spark, folder).collect() if "month" not in r["grouping_level"]}
    assert (rows["total", None]["total_items"], rows["total", None]["total_orders"], rows["total", None]["total_customers"]) == (3, 2, 1)
    unknown = rows["customer_state", None]
    assert (unknown["total_items"], unknown["total_orders"], unknown["total_customers"]) == (1, 1, 0)
