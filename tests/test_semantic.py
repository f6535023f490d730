"""Measures by name agree with the dashboard tables that fix their grouping."""

import os

from pyspark.sql import functions as F

from mercato.plans import catalog, measures as dashboards
from mercato.plans.semantic import available_measures, measures


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_measures_by_month(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    names = ["total_orders", "total_revenue", "aov", "payment_revenue", "item_revenue", "freight_total",
             "item_freight_revenue", "avg_revenue_per_order"]
    got = measures(star, names, by=["year", "month_number"]).where(F.col("year").isNotNull())
    expected = dashboards.sales_measures_by_month(star)
    assert _same(got, expected, ["year", "month_number", *names])


def test_delivery_measures_by_month(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    names = ["avg_delivery_days", "orders_placed", "delivered_orders", "canceled_orders", "late_orders", "on_time_orders",
             "on_time_rate", "fulfillment_rate", "items_sold", "shipping_total", "items_per_placed_order", "shipping_per_order"]
    got = measures(star, names, by=["year", "month_number"]).where(F.col("year").isNotNull())
    expected = dashboards.delivery_measures_by_month(star)
    assert _same(got, expected, ["year", "month_number", *names])


def test_unreachable_slicer_repeats_the_overall_value(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    got = measures(star, ["total_orders", "total_sellers"], by=["customer_state"])
    overall = star.dim_seller.agg(F.count_distinct("seller_id")).first()[0]
    assert {r.total_sellers for r in got.collect()} == {overall}
    assert "aov" in available_measures()


def test_filters_reach_only_linked_facts(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    got = measures(star, ["total_orders", "delivered_orders", "total_sellers"], by=["year"], where={"customer_state": "SP", "order_status": "canceled"})
    expected = (
        star.fact_orders.join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
        .where((F.col("customer_state") == "SP") & (F.col("order_status") == "canceled") & F.col("purchase_date_key").isNotNull())
        .groupBy((F.col("purchase_date_key") / 10000).cast("int").alias("year"))
        .agg(F.count_distinct("order_id").alias("n"))
    )
    rows = {r.year: r for r in got.collect()}
    for r in expected.collect():
        assert rows[r.year].total_orders == r.n
    # Delivered orders replace the status filter; sellers are not reached by either filter.
    sp_delivered = (
        star.fact_orders.join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
        .where((F.col("customer_state") == "SP") & (F.col("order_status") == "delivered") & F.col("purchase_date_key").isNotNull())
        .agg(F.count_distinct("order_id"))
        .first()[0]
    )
    assert sum(r.delivered_orders or 0 for r in rows.values() if r.year is not None) == sp_delivered
    assert {r.total_sellers for r in rows.values()} == {star.dim_seller.agg(F.count_distinct("seller_id")).first()[0]}


def test_shares_match_the_category_dashboard(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    got = measures(star, ["items_sold", "item_freight_revenue", "revenue_share"], by=["category"])
    expected = dashboards.category_measures(star)
    assert _same(got, expected, ["category", "items_sold", "item_freight_revenue", "revenue_share"])
    monthly = measures(star, ["total_revenue", "revenue_contribution"], by=["year", "month_number"]).where(F.col("year").isNotNull())
    # The dashboard also lists months that only have shipping-limit lines (NULL revenue).
    expected_m = dashboards.sales_measures_by_month(star).where(F.col("total_revenue").isNotNull())
    assert _same(monthly, expected_m, ["year", "month_number", "total_revenue", "revenue_contribution"])


def test_previous_calendar_month(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    got = measures(star, ["total_revenue", "revenue_prev_month", "revenue_mom"], by=["year", "month_number"])
    got = got.where(F.col("total_revenue").isNotNull())
    expected = dashboards.revenue_growth_by_month(star).where(F.col("total_revenue").isNotNull())
    assert _same(got, expected, ["year", "month_number", "total_revenue", "revenue_prev_month", "revenue_mom"])


def test_top_n_categories(spark, data_dir):
    star = catalog.star_for(spark, os.path.join(data_dir, "sf0.01"))
    got = measures(star, ["revenue_top_n"], by=["category"])
    expected = dashboards.category_measures(star)
    # The category dashboard ranks revenue of lines whose order is known; the same here.
    assert _same(got, expected, ["category", "revenue_top_n"])
