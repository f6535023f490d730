"""Approximate answers stay within their stated error; the risk model beats chance."""

import math
import os

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import catalog, risk_model
from mercato.plans.common import month_of, with_person


def test_approx_active_customers_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    star = catalog.star_for(spark, folder)
    exact = (
        with_person(star.fact_orders, star.dim_customer)
        .where(F.col("purchase_date_key").isNotNull())
        .groupBy(*month_of("purchase_date_key"))
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    got = jobs.approx_monthly_active_customers(spark, folder)
    joined = exact.join(got, ["year", "month_number"], "full").collect()
    assert joined and all(r.exact is not None and r.active_customers is not None for r in joined)
    assert all(abs(r.active_customers - r.exact) <= 0.05 * r.exact for r in joined)


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    star = catalog.star_for(spark, folder)
    values = (
        star.fact_orders.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
        .join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
        .groupBy("customer_state")
        .agg(F.sort_array(F.collect_list("delivery_days")).alias("v"))
        .collect()
    )
    by_state = {r.customer_state: r.v for r in values}
    for r in jobs.delivery_days_quantiles(spark, folder).collect():
        v = by_state[r.customer_state]
        n = len(v)
        assert r.orders == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_risk_model_beats_chance_on_held_out_orders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    model, _ = risk_model.train(catalog.star_for(spark, folder), catalog.silver_for(spark, folder))
    assert model.holdout_auc is not None and model.holdout_auc > 0.55
    scored = jobs.low_review_risk_model(spark, folder)
    statuses = {r[0] for r in scored.select("order_status").distinct().collect()}
    assert statuses and statuses <= set(risk_model.OPEN_STATUSES)
    assert scored.where("low_review_probability < 0 or low_review_probability > 1").count() == 0


def test_fitting_reads_stored_labels_without_joining_again(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _, features = risk_model.train(catalog.star_for(spark, folder), catalog.silver_for(spark, folder))
    plan = risk_model.labelled(features)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "Exchange" not in plan
