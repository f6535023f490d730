"""The nine ready-made business reports over the star.

Each function takes a :class:`~mercato.plans.star.Star` and returns one DataFrame.
Money is summed as decimal; rates run 0..100 and are not rounded.  Lines are
reduced to one row per order before they meet orders or payments, and shares of
an unbounded number of groups divide by a scalar subquery rather than a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.aggs import pct
from mercato.functions.dates import month_name
from mercato.plans.common import (
    CANCELED,
    DELIVERED,
    MONEY_SUM,
    line_value,
    month_of,
    order_values,
    with_person,
)
from mercato.plans.star import Star

# Minimum previous-month bases below which month-over-month growth is not reported.
MIN_ORDERS_FOR_GROWTH = 100
MIN_REVENUE_FOR_GROWTH = 10000


def executive_overview(star: Star) -> DataFrame:
    """One-row overview over orders that have a customer.

    Revenue and average order value use delivered orders that have lines and both
    delivery and estimate keys; on-time counts those delivered by the estimate,
    divided by all orders.
    """
    orders = with_person(star.fact_orders, star.dim_customer)
    values = order_values(star.fact_order_items)
    o = orders.join(values, "order_id", "left")
    qualifies = (
        (F.col("order_status") == DELIVERED)
        & F.col("lines").isNotNull()
        & F.col("delivered_customer_date_key").isNotNull()
        & F.col("estimated_delivery_date_key").isNotNull()
    )
    on_time = qualifies & (F.col("delivered_customer_date_key") <= F.col("estimated_delivery_date_key"))
    per_person = o.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct(F.when(F.col("order_status") == CANCELED, F.col("order_id"))).alias("n_canceled"),
        F.count_distinct(F.when(qualifies, F.col("order_id"))).alias("n_qualifying"),
        F.sum(F.when(qualifies, F.col("order_value"))).alias("revenue"),
        F.count_distinct(F.when(on_time, F.col("order_id"))).alias("n_on_time"),
    )
    totals = per_person.agg(
        F.sum("n_orders").alias("total_orders"),
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("n_orders") > 1).alias("repeat_customers"),
        F.sum("n_canceled").alias("canceled"),
        F.sum("n_qualifying").alias("qualifying"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("n_on_time").alias("on_time"),
    )
    return totals.select(
        F.col("total_orders").cast("long"),
        F.col("active_customers").cast("long"),
        pct(F.col("repeat_customers"), F.col("active_customers")).alias("repeat_customer_rate_pct"),
        pct(F.col("canceled"), F.col("total_orders")).alias("cancellation_rate_pct"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.try_divide(F.col("total_revenue").cast("double"), F.nullif(F.col("qualifying"), F.lit(0)).cast("double")).alias(
            "avg_order_value"
        ),
        pct(F.col("on_time"), F.col("total_orders")).alias("on_time_delivery_rate_pct"),
    )


def _growth(cur: str, min_base: int) -> F.Column:
    prev = F.lag(cur).over(Window.orderBy("year", "month_number"))
    return F.when(prev >= min_base, F.lit(100.0) * (F.col(cur) - prev).cast("double") / prev.cast("double"))


def monthly_sales_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly delivered sales with growth against the previous month present."""
    delivered = orders.where((F.col("order_status") == DELIVERED) & F.col("purchase_date_key").isNotNull())
    sold = delivered.select("order_id", *month_of("purchase_date_key")).join(order_values(items), "order_id")
    monthly = sold.groupBy("year", "month_number").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_value").cast(MONEY_SUM).alias("total_revenue"),
    )
    # One row per month: a global window over this small result is cheap.
    return monthly.select(
        "year",
        "month_number",
        month_name(F.col("month_number")).alias("month_name_full"),
        "total_orders",
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")).alias("avg_order_value"),
        _growth("total_orders", MIN_ORDERS_FOR_GROWTH).alias("orders_mom_pct"),
        _growth("total_revenue", MIN_REVENUE_FOR_GROWTH).alias("revenue_mom_pct"),
    )


def monthly_sales(star: Star) -> DataFrame:
    """Delivered orders with lines, by purchase month, with guarded growth rates."""
    return monthly_sales_from(star.fact_orders, star.fact_order_items)


def _delivered_person_months(star: Star) -> DataFrame:
    base = with_person(star.fact_orders, star.dim_customer).where(
        (F.col("order_status") == DELIVERED) & F.col("purchase_date_key").isNotNull()
    )
    return base.select("order_id", "customer_unique_id", *month_of("purchase_date_key")).withColumn(
        "ym", F.col("year") * 12 + F.col("month_number") - 1
    )


def _first_months(pm: DataFrame) -> DataFrame:
    """Each person's first month; an aggregation, so a hot person is combined map-side."""
    return pm.groupBy("customer_unique_id").agg(F.min("ym").alias("first_ym"))


def monthly_retention(star: Star) -> DataFrame:
    """New against returning delivered-order customers per purchase month."""
    pm = _delivered_person_months(star)
    active = pm.select("customer_unique_id", "year", "month_number", "ym").distinct()
    active = active.join(_first_months(pm), "customer_unique_id")
    customers = active.groupBy("year", "month_number").agg(
        F.count_if(F.col("ym") == F.col("first_ym")).alias("new_customers"),
        F.count_if(F.col("ym") > F.col("first_ym")).alias("repeat_customers"),
    )
    sold = pm.join(order_values(star.fact_order_items), "order_id")
    sales = sold.groupBy("year", "month_number").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_value").alias("revenue"),
    )
    total = F.col("new_customers") + F.col("repeat_customers")
    return customers.join(sales, ["year", "month_number"]).select(
        "year",
        "month_number",
        month_name(F.col("month_number")).alias("month_name_full"),
        F.col("new_customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        total.cast("long").alias("total_customers"),
        pct(F.col("repeat_customers"), total).alias("repeat_customer_rate_pct"),
        F.try_divide(F.col("orders").cast("double"), total.cast("double")).alias("avg_orders_per_customer"),
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("revenue_per_customer"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Persons per first-purchase month still buying at each later month offset."""
    pm = _delivered_person_months(star)
    active = pm.select("customer_unique_id", "ym").distinct().join(_first_months(pm), "customer_unique_id")
    cells = active.groupBy("first_ym", (F.col("ym") - F.col("first_ym")).alias("offset")).agg(
        F.count(F.lit(1)).alias("retained")
    )
    sizes = cells.where(F.col("offset") == 0).select("first_ym", F.col("retained").alias("cohort_size"))
    cohort_month = F.make_date((F.col("first_ym") / 12).cast("int"), (F.col("first_ym") % 12 + 1).cast("int"), F.lit(1))
    return cells.join(sizes, "first_ym").select(
        cohort_month.alias("cohort_month"),
        F.col("offset").cast("int").alias("months_since_acquisition"),
        F.col("retained").cast("long").alias("retained_customers"),
        F.col("cohort_size").cast("long"),
        pct(F.col("retained"), F.col("cohort_size")).alias("retention_rate_pct"),
    )


def _delivered_lines(star: Star) -> DataFrame:
    delivered = star.fact_orders.where(F.col("order_status") == DELIVERED).select("order_id")
    return star.fact_order_items.join(delivered, "order_id", "left_semi")


def _sales_metrics():
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum(line_value()).alias("revenue"),
        F.avg(F.col("price").cast("double")).alias("avg_item_price"),
    ]


def _sales_select(*keys, share_total):
    return [
        *keys,
        F.col("total_orders").cast("long"),
        F.col("total_items_sold").cast("long"),
        F.col("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("total_orders").cast("double")).alias("avg_order_value"),
        "avg_item_price",
        pct(F.col("revenue"), share_total).alias("revenue_share_pct"),
    ]


def category_performance(star: Star) -> DataFrame:
    """Delivered sales per English category (NULL is one group), with revenue share."""
    lines = _delivered_lines(star).join(
        star.dim_product.select("product_key", "product_category_name_en"), "product_key", "left"
    )
    per_cat = lines.groupBy(F.col("product_category_name_en").alias("product_category")).agg(*_sales_metrics())
    total = per_cat.agg(F.sum("revenue")).scalar()
    return per_cat.select(*_sales_select("product_category", share_total=total))


def seller_performance(star: Star) -> DataFrame:
    """Delivered sales per seller with location and share of marketplace revenue."""
    sellers = star.dim_seller.select("seller_key", "seller_id", "seller_city", "seller_state")
    lines = _delivered_lines(star).join(sellers, "seller_key")
    per_seller = lines.groupBy("seller_id", "seller_city", "seller_state").agg(*_sales_metrics())
    total = lines.agg(F.sum(line_value())).scalar()
    return per_seller.select(*_sales_select("seller_id", "seller_city", "seller_state", share_total=total))


def monthly_delivery(star: Star) -> DataFrame:
    """Delivered orders per delivery month: mean days, on-time and late counts, rate."""
    o = star.fact_orders.where(
        (F.col("order_status") == DELIVERED)
        & F.col("delivered_customer_date_key").isNotNull()
        & F.col("estimated_delivery_date_key").isNotNull()
    )
    on_time = F.col("delivered_customer_date_key") <= F.col("estimated_delivery_date_key")
    monthly = o.groupBy(*month_of("delivered_customer_date_key")).agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.count_distinct(F.when(on_time, F.col("order_id"))).alias("on_time_orders"),
        F.count_distinct(F.when(~on_time, F.col("order_id"))).alias("late_orders"),
    )
    return monthly.select(
        "year",
        "month_number",
        month_name(F.col("month_number")).alias("month_name_full"),
        "delivered_orders",
        "avg_delivery_days",
        "on_time_orders",
        "late_orders",
        pct(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_delivery_rate_pct"),
    )


def payment_behavior(star: Star) -> DataFrame:
    """Per payment type: orders, order value per payment row, installment usage."""
    p = star.fact_payments.join(order_values(star.fact_order_items), "order_id")
    per_type = p.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_value").cast(MONEY_SUM).alias("total_revenue"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
        F.count_if(F.col("payment_installments") > 1).alias("installment_orders"),
    )
    return per_type.select(
        "payment_type",
        "total_orders",
        "total_revenue",
        "avg_installments",
        "installment_orders",
        pct(F.col("installment_orders"), F.col("total_orders")).alias("installment_usage_rate_pct"),
    )


def _place(city: str, state: str) -> list[F.Column]:
    """Place key: city and state compared ignoring case and trailing spaces."""
    return [F.lower(F.rtrim(F.col(city))).alias("_pc"), F.lower(F.rtrim(F.col(state))).alias("_ps")]


def regional_distribution(star: Star) -> DataFrame:
    """Buyers, orders and revenue per customer place, with sellers active in the same place."""
    buyers = star.fact_orders.join(
        star.dim_customer.select("customer_key", "customer_unique_id", "customer_city", "customer_state"), "customer_key"
    )
    buyers = buyers.join(order_values(star.fact_order_items), "order_id", "left")
    buyer_side = buyers.groupBy(*_place("customer_city", "customer_state")).agg(
        F.min("customer_city").alias("customer_city"),
        F.min("customer_state").alias("customer_state"),
        F.count_distinct("customer_unique_id").alias("total_buyers"),
        F.count_distinct("order_id").alias("orders_by_customers"),
        F.sum("order_value").alias("revenue"),
    )
    seller_lines = star.fact_order_items.join(
        star.dim_seller.select("seller_key", "seller_id", "seller_city", "seller_state"), "seller_key"
    )
    seller_side = (
        seller_lines.groupBy(*_place("seller_city", "seller_state"))
        .agg(
            F.count_distinct("seller_id").alias("total_sellers"),
            F.count_distinct("order_id").alias("orders_by_sellers"),
        )
        .where(F.col("_pc").isNotNull() & F.col("_ps").isNotNull())
    )
    joined = buyer_side.join(seller_side, ["_pc", "_ps"], "left")
    return joined.select(
        "customer_city",
        "customer_state",
        F.col("total_buyers").cast("long"),
        F.col("total_sellers").cast("long"),
        F.col("orders_by_customers").cast("long"),
        F.col("orders_by_sellers").cast("long"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    )
