"""Exploratory queries over the star: size-ups, customer behaviour, revenue, products,
payments, delivery and reviews.

Conventions: a line's value is price + freight (NULL if either is NULL; sums skip
NULLs); ``int_avg`` is the truncating integer mean; shares are percentages rounded
half away from zero to 2 places.  Totals over unbounded groups use scalar
subqueries; ``share_of_total`` windows are used only on results with a handful of
rows (statuses, scores, payment types, installment counts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.aggs import int_avg, ratio, share_of_total
from mercato.functions.dates import key_to_date
from mercato.plans.common import MONEY_SUM, is_late, line_value, month_of, order_values, with_person
from mercato.plans.star import Star

STAR_TABLES = [
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_date",
    "dim_geography",
]


def _one_row(star: Star, **values) -> DataFrame:
    """One row whose columns are scalar subqueries (each its own small aggregation)."""
    spark = star.fact_orders.sparkSession
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def warehouse_row_counts(star: Star) -> DataFrame:
    """Rows in each of the four facts and five dimensions."""
    parts = [
        getattr(star, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def business_summary(star: Star) -> DataFrame:
    """Time coverage and distinct entity counts, computed as independent scalar aggregates."""
    fo, fi = star.fact_orders, star.fact_order_items
    lines_in_orders = fi.join(fo.select("order_id"), "order_id", "left_semi")
    return _one_row(
        star,
        first_order_date=key_to_date(fo.agg(F.min("purchase_date_key")).scalar()),
        last_order_date=key_to_date(fo.agg(F.max("purchase_date_key")).scalar()),
        distinct_orders=fo.agg(F.count_distinct("order_id")).scalar(),
        distinct_customers=fo.agg(F.count_distinct("customer_key")).scalar(),
        distinct_products=fi.agg(F.count_distinct("product_key")).scalar(),
        distinct_sellers=fi.agg(F.count_distinct("seller_key")).scalar(),
        total_products_in_orders=lines_in_orders.agg(F.count_distinct("product_key")).scalar(),
        total_sellers_in_orders=lines_in_orders.agg(F.count_distinct("seller_key")).scalar(),
        unique_customers=star.dim_customer.agg(F.count_distinct("customer_unique_id")).scalar(),
        late_orders=fo.agg(F.count_if(is_late())).scalar(),
    )


def star_orphan_counts(star: Star) -> DataFrame:
    """Fact rows whose customer, product or seller key finds no dimension row."""
    fo, fi = star.fact_orders, star.fact_order_items
    return _one_row(
        star,
        orphan_orders=fo.join(star.dim_customer.select("customer_key"), "customer_key", "left_anti").agg(F.count(F.lit(1))).scalar(),
        orders_without_customer=fo.agg(F.count_if(F.col("customer_key").isNull())).scalar(),
        orphan_order_items=fi.join(star.dim_product.select("product_key"), "product_key", "left_anti").agg(F.count(F.lit(1))).scalar(),
        orphan_sellers=fi.join(star.dim_seller.select("seller_key"), "seller_key", "left_anti").agg(F.count(F.lit(1))).scalar(),
    )


def order_status_distribution(star: Star) -> DataFrame:
    counts = star.fact_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select("order_status", "order_count", share_of_total(F.col("order_count")).alias("percentage"))


def delivery_days_summary(star: Star) -> DataFrame:
    d = star.fact_orders.where(F.col("delivery_days").isNotNull())
    return d.agg(
        F.min("delivery_days").cast("int").alias("min_delivery_days"),
        F.max("delivery_days").cast("int").alias("max_delivery_days"),
        int_avg(F.col("delivery_days")).cast("int").alias("avg_delivery_days"),
    )


def money_summary(star: Star) -> DataFrame:
    fi, fp = star.fact_order_items, star.fact_payments
    return _one_row(
        star,
        min_price=fi.agg(F.min("price")).scalar(),
        max_price=fi.agg(F.max("price")).scalar(),
        avg_price=fi.agg(F.avg("price").cast("double")).scalar(),
        min_freight=fi.agg(F.min("freight_value")).scalar(),
        max_freight=fi.agg(F.max("freight_value")).scalar(),
        min_payment=fp.agg(F.min("payment_value")).scalar(),
        max_payment=fp.agg(F.max("payment_value")).scalar(),
        avg_payment=fp.agg(F.avg("payment_value").cast("double")).scalar(),
    )


def orders_per_customer(star: Star) -> DataFrame:
    """Distinct orders per person (orders without a customer row are left out)."""
    return (
        with_person(star.fact_orders, star.dim_customer)
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders_per_customer"))
    )


def customer_type_split(star: Star) -> DataFrame:
    typed = orders_per_customer(star).select(
        F.when(F.col("orders_per_customer") == 1, "One-time").otherwise("Repeat").alias("customer_type")
    )
    counts = typed.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customer_count"))
    return counts.select("customer_type", "customer_count", share_of_total(F.col("customer_count")).alias("percentage"))


def order_frequency_histogram(star: Star) -> DataFrame:
    return orders_per_customer(star).groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customer_count"))


def top_customers_by_orders(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` persons with the most orders, ties by person id."""
    return (
        orders_per_customer(star)
        .select("customer_unique_id", F.col("orders_per_customer").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("customer_unique_id"))
        .limit(n)
    )


def orders_per_customer_summary(star: Star) -> DataFrame:
    return orders_per_customer(star).agg(
        F.min("orders_per_customer").alias("min_orders"),
        F.max("orders_per_customer").alias("max_orders"),
        int_avg(F.col("orders_per_customer")).alias("avg_orders"),
    )


def orders_per_repeat_customer(star: Star) -> DataFrame:
    repeat = orders_per_customer(star).where(F.col("orders_per_customer") > 1)
    return repeat.agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        ratio(F.sum("orders_per_customer"), F.count(F.lit(1))).alias("avg_orders_per_repeat_customer"),
    )


def _lines_of_known_orders(star: Star) -> DataFrame:
    return star.fact_order_items.join(star.fact_orders.select("order_id"), "order_id", "left_semi")


def revenue_summary(star: Star) -> DataFrame:
    """Line-value totals and ranges (per line, despite the names) over lines of known orders."""
    lines = _lines_of_known_orders(star).withColumn("_v", line_value())
    return lines.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_v").cast(MONEY_SUM).alias("total_revenue"),
        F.min("_v").cast("decimal(11,2)").alias("min_order_value"),
        F.max("_v").cast("decimal(11,2)").alias("max_order_value"),
        F.avg("_v").cast("double").alias("avg_order_value"),
    )


def revenue_by_customer(star: Star) -> DataFrame:
    orders = with_person(star.fact_orders.select("order_id", "customer_key"), star.dim_customer)
    lines = star.fact_order_items.join(orders, "order_id")
    return lines.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(line_value()).cast(MONEY_SUM).alias("revenue"),
    )


def monthly_revenue_trend(star: Star) -> DataFrame:
    orders = star.fact_orders.where(F.col("purchase_date_key").isNotNull()).select("order_id", *month_of("purchase_date_key"))
    lines = star.fact_order_items.join(orders, "order_id")
    return lines.groupBy("year", "month_number").agg(
        F.sum(line_value()).cast(MONEY_SUM).alias("monthly_revenue"),
        F.count_distinct("order_id").alias("monthly_orders"),
    )


def _sold_products(star: Star) -> DataFrame:
    """Lines of known orders whose product is in the product dimension, with product attributes."""
    return _lines_of_known_orders(star).join(star.dim_product, "product_key")


def product_revenue(star: Star) -> DataFrame:
    return (
        _sold_products(star)
        .groupBy("product_id", F.col("product_category_name_en").alias("category"))
        .agg(
            F.sum("price").cast(MONEY_SUM).alias("total_product_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count(F.lit(1)).alias("total_items_sold"),
        )
    )


def category_revenue(star: Star) -> DataFrame:
    return (
        _sold_products(star)
        .groupBy(F.col("product_category_name_en").alias("category"))
        .agg(
            F.sum("price").cast(MONEY_SUM).alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count(F.lit(1)).alias("total_items_sold"),
        )
    )


def category_attributes(star: Star) -> DataFrame:
    """Sales-weighted truncated means of product attributes per category."""
    return (
        _sold_products(star)
        .groupBy(F.col("product_category_name_en").alias("category"))
        .agg(
            int_avg(F.col("product_weight_g")).cast("int").alias("avg_weight_g"),
            int_avg(F.col("product_length_cm")).cast("int").alias("avg_length_cm"),
            int_avg(F.col("product_height_cm")).cast("int").alias("avg_height_cm"),
            int_avg(F.col("product_width_cm")).cast("int").alias("avg_width_cm"),
            int_avg(F.col("product_photos_qty")).cast("int").alias("avg_photos"),
            F.sum("price").cast(MONEY_SUM).alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def category_price_range(star: Star) -> DataFrame:
    lines = star.fact_order_items.join(star.dim_product.select("product_key", "product_category_name_en"), "product_key")
    return lines.groupBy(F.col("product_category_name_en").alias("category")).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def payment_method_mix(star: Star) -> DataFrame:
    per_type = star.fact_payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").cast(MONEY_SUM).alias("total_payment_value"),
    )
    return per_type.select("payment_type", "total_orders", "total_payment_value", share_of_total(F.col("total_orders")).alias("order_percentage"))


def installment_profile(star: Star) -> DataFrame:
    return star.fact_payments.groupBy("payment_installments").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").cast(MONEY_SUM).alias("total_payment_value"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_payment_value"),
    )


def order_value_by_payment_type(star: Star) -> DataFrame:
    p = star.fact_payments.join(order_values(star.fact_order_items).where(F.col("order_value").isNotNull()), "order_id")
    return p.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
    )


def payment_reconciliation(star: Star, tolerance: str = "0.01") -> DataFrame:
    """Orders whose payments differ from their line value by more than ``tolerance``."""
    paid = star.fact_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    both = paid.join(order_values(star.fact_order_items), "order_id")
    diff = F.col("paid") - F.col("order_value")
    return both.where(F.abs(diff) > F.lit(tolerance).cast("decimal(4,2)")).select(
        "order_id",
        F.col("paid").cast(MONEY_SUM).alias("total_payment_value"),
        F.col("order_value").cast(MONEY_SUM).alias("order_value"),
        diff.cast("decimal(21,2)").alias("payment_difference"),
    )


def monthly_payment_trend(star: Star) -> DataFrame:
    p = star.fact_payments.where(F.col("payment_date_key").isNotNull())
    return p.groupBy(*month_of("payment_date_key"), "payment_type").agg(
        F.sum("payment_value").cast(MONEY_SUM).alias("monthly_payment_value"),
        F.count_distinct("order_id").alias("monthly_orders"),
    )


def _delivery_status() -> F.Column:
    return F.when(is_late(), "Late").otherwise("On Time")


def delivery_status_split(star: Star) -> DataFrame:
    o = star.fact_orders.where(F.col("delivered_customer_date_key").isNotNull())
    counts = o.groupBy(_delivery_status().alias("delivery_status")).agg(F.count(F.lit(1)).alias("total_orders"))
    return counts.select("delivery_status", "total_orders", share_of_total(F.col("total_orders")).alias("percentage"))


def _orders_with_days(star: Star) -> DataFrame:
    return star.fact_orders.where(F.col("delivery_days").isNotNull())


def order_value_by_delivery_days(star: Star) -> DataFrame:
    o = _orders_with_days(star).select("order_id", "delivery_days").join(order_values(star.fact_order_items), "order_id")
    return o.groupBy("delivery_days").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
    )


def seller_delivery_speed(star: Star) -> DataFrame:
    lines = (
        _orders_with_days(star)
        .select("order_id", "delivery_days")
        .join(star.fact_order_items.select("order_id", "seller_key"), "order_id")
        .join(star.dim_seller.select("seller_key", "seller_id"), "seller_key")
    )
    return lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        int_avg(F.col("delivery_days")).cast("int").alias("avg_delivery_days"),
    )


def seller_late_rate(star: Star) -> DataFrame:
    o = star.fact_orders.where(F.col("delivered_customer_date_key").isNotNull()).select(
        "order_id", F.when(is_late(), 1).otherwise(0).alias("is_late")
    )
    pairs = o.join(star.fact_order_items.select("order_id", "seller_key"), "order_id").distinct()
    pairs = pairs.join(star.dim_seller.select("seller_key", "seller_id"), "seller_key")
    per = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("total_orders"), F.sum("is_late").alias("late_orders"))
    return per.select(
        "seller_id",
        "total_orders",
        F.col("late_orders").cast("long"),
        F.round(ratio(F.col("late_orders") * 100, F.col("total_orders")), 2).alias("late_delivery_percentage"),
    )


def freight_by_delivery_days(star: Star) -> DataFrame:
    lines = star.fact_order_items.select("order_id", "freight_value").join(
        _orders_with_days(star).select("order_id", "delivery_days"), "order_id"
    )
    return lines.groupBy("delivery_days").agg(
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight_cost"),
        F.count(F.lit(1)).alias("total_items"),
    )


def review_score_distribution(star: Star) -> DataFrame:
    counts = star.fact_reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("total_reviews"))
    return counts.select("review_score", "total_reviews", share_of_total(F.col("total_reviews")).alias("percentage"))


def monthly_review_score(star: Star) -> DataFrame:
    r = star.fact_reviews.where(F.col("review_creation_date_key").isNotNull())
    return r.groupBy(*month_of("review_creation_date_key")).agg(
        int_avg(F.col("review_score")).cast("int").alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def review_by_delivery_days(star: Star) -> DataFrame:
    r = star.fact_reviews.select("order_id", "review_score").join(
        _orders_with_days(star).select("order_id", "delivery_days"), "order_id"
    )
    return r.groupBy("delivery_days").agg(
        int_avg(F.col("review_score")).cast("int").alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def review_by_delivery_status(star: Star) -> DataFrame:
    o = star.fact_orders.where(F.col("delivered_customer_date_key").isNotNull()).select(
        "order_id", _delivery_status().alias("delivery_status")
    )
    r = star.fact_reviews.select("order_id", "review_score").join(o, "order_id")
    return r.groupBy("delivery_status").agg(
        int_avg(F.col("review_score")).cast("int").alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def review_by_customer_type(star: Star) -> DataFrame:
    """One-Time against Repeat persons, counting reviewed orders only."""
    reviewed = star.fact_orders.join(star.fact_reviews.select("order_id"), "order_id", "left_semi")
    reviewed = with_person(reviewed.select("order_id", "customer_key"), star.dim_customer)
    per_person = reviewed.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_n"))
    typed = reviewed.join(per_person, "customer_unique_id").select(
        "order_id", F.when(F.col("_n") == 1, "One-Time").otherwise("Repeat").alias("customer_type")
    )
    r = star.fact_reviews.select("order_id", "review_score").join(typed, "order_id")
    return r.groupBy("customer_type").agg(
        int_avg(F.col("review_score")).cast("int").alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def review_coverage(star: Star) -> DataFrame:
    reviewed = star.fact_reviews.select("order_id").distinct().withColumn("_r", F.lit(True))
    o = star.fact_orders.select("order_id").join(reviewed, "order_id", "left")
    counts = o.groupBy(F.when(F.col("_r"), "Reviewed").otherwise("No Review").alias("review_status")).agg(
        F.count_distinct("order_id").alias("total_orders")
    )
    return counts.select("review_status", "total_orders", share_of_total(F.col("total_orders")).alias("percentage"))


def revenue_by_state(star: Star) -> DataFrame:
    o = star.fact_orders.select("order_id", "customer_key").join(
        star.dim_customer.select("customer_key", "customer_unique_id", "customer_state"), "customer_key"
    )
    o = o.join(order_values(star.fact_order_items), "order_id", "left")
    per = o.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("total_customers"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_value").alias("_rev"),
    )
    return per.select(
        "customer_state", "total_customers", "total_orders", F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue")
    )


def payment_mix_by_state(star: Star) -> DataFrame:
    p = star.fact_payments.join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
    per = p.groupBy("customer_state", "payment_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").cast(MONEY_SUM).alias("total_payment_value"),
    )
    paying = p.groupBy(F.col("customer_state").alias("_k")).agg(F.count_distinct("order_id").alias("_state_orders"))
    joined = per.join(paying, F.col("customer_state").eqNullSafe(F.col("_k"))).drop("_k")
    return joined.select(
        "customer_state",
        "payment_type",
        "total_orders",
        "total_payment_value",
        ratio(F.col("total_orders") * 100, F.col("_state_orders")).alias("order_share_pct"),
    )


def overall_review_score(star: Star) -> DataFrame:
    return star.fact_reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )


def review_score_by_category(star: Star) -> DataFrame:
    """Reviews paired with each distinct category of their order's lines."""
    cats = (
        star.fact_order_items.select("order_id", "product_key")
        .join(star.dim_product.select("product_key", "product_category_name_en"), "product_key", "left")
        .select("order_id", F.col("product_category_name_en").alias("category"))
        .distinct()
    )
    pairs = star.fact_reviews.select("order_id", "review_score").join(cats, "order_id")
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )
