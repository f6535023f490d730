"""Analytics over the star: approximate distinct counts and quantiles, correlation, risk model.

The approximate aggregates use mergeable sketches (HyperLogLog++ and Greenwald-Khanna
quantile summaries), so they aggregate partially on every task and never need all
of a group's values in one place, however large or skewed the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.common import DELIVERED, line_value, month_of, with_person
from mercato.plans.star import Star

# Relative standard deviation of the distinct-count sketch: errors beyond 5% are
# five standard deviations away.
ACTIVE_CUSTOMERS_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(star: Star, rsd: float = ACTIVE_CUSTOMERS_RSD) -> DataFrame:
    """Approximate distinct buying persons per purchase month (any status)."""
    orders = with_person(star.fact_orders, star.dim_customer).where(F.col("purchase_date_key").isNotNull())
    return orders.groupBy(*month_of("purchase_date_key")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("active_customers")
    )


def delivery_days_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per customer state."""
    o = star.fact_orders.where((F.col("order_status") == DELIVERED) & F.col("delivery_days").isNotNull())
    o = o.join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    per_state = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per_state.select(
        "customer_state",
        "orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
        F.col("_q")[2].cast("int").alias("p99_days"),
    )


def delivery_review_correlation(star: Star) -> DataFrame:
    """Pearson correlation of delivery days with review score, and mean scores late vs on time."""
    o = star.fact_orders.where((F.col("order_status") == DELIVERED) & F.col("delivery_days").isNotNull())
    pairs = star.fact_reviews.select("order_id", "review_score").join(
        o.select("order_id", "delivery_days", "delivered_customer_date_key", "estimated_delivery_date_key"), "order_id"
    )
    d, s = F.col("delivery_days").cast("double"), F.col("review_score").cast("double")
    dk, ek = F.col("delivered_customer_date_key"), F.col("estimated_delivery_date_key")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(d, s).alias("_corr"),
        F.var_pop(d).alias("_vd"),
        F.var_pop(s).alias("_vs"),
        F.avg(F.when(dk > ek, s)).alias("avg_score_late"),
        F.avg(F.when(dk <= ek, s)).alias("avg_score_on_time"),
    )
    valid = (F.col("pairs") >= 2) & (F.col("_vd") > 0) & (F.col("_vs") > 0)
    return stats.select(
        "pairs",
        F.when(valid, F.col("_corr")).alias("correlation"),
        "avg_score_late",
        "avg_score_on_time",
    )
