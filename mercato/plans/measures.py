"""Dashboard measures, re-expressed as grouped aggregations.

A dashboard measure is a named aggregate that a BI tool evaluates for every cell
of a visual.  Here each dashboard is one DataFrame plan that computes every cell
at once.  Filters flow one way, from a dimension to the facts it is linked to: a
calendar month reaches orders through the purchase date, payments through the
payment date and lines through the shipping-limit date; a product category reaches
lines; a customer state reaches orders and payments through the customer key.
Measures defined on "orders in scope" (order revenue, payments) carry the selected
order ids to lines or payments.

Each fact is aggregated at its own grain first and the per-group results are
joined afterwards, so lines, payments and reviews never multiply each other.

Blank conventions of the dashboards: an empty sum or count is NULL; adding two
blanks stays NULL but a blank side of a sum counts 0; ratios divide with NULL on a
NULL or zero base unless a measure defines 0 instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.aggs import blank_add, ratio
from mercato.functions.dates import CALENDAR_END, CALENDAR_START
from mercato.plans.common import CANCELED, DELIVERED, MONEY_SUM, MONEY_SUM_WIDE, month_of
from mercato.plans.star import Star

# Categories shown individually by the top-N revenue measure.
TOP_N_CATEGORIES = 5

FREQUENCY_GROUPS = ("1 Order", "2–3 Orders", "4–5 Orders", "6+ Orders")


def _count(c: Column) -> Column:
    """A count that is NULL (blank) when nothing was counted."""
    return F.nullif(c, F.lit(0))


def _guarded(num: Column, den: Column) -> Column:
    """``num / den`` when the base is positive, else 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _order_money(star: Star) -> DataFrame:
    """Per order: summed price, summed freight and summed payments (each at its own grain)."""
    items = star.fact_order_items.groupBy("order_id").agg(
        F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight")
    )
    pays = star.fact_payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    return items.join(pays, "order_id", "full")


def _calendar_months(star: Star) -> DataFrame:
    return star.dim_date.select("year", "month_number").distinct()


def sales_measures_by_month(star: Star) -> DataFrame:
    """Order revenue, payments, item and freight totals and revenue share per calendar month."""
    orders = star.fact_orders.where(F.col("purchase_date_key").isNotNull()).select(
        "order_id", *month_of("purchase_date_key")
    )
    by_order = orders.join(_order_money(star), "order_id", "left")
    o = by_order.groupBy("year", "month_number").agg(
        _count(F.count_distinct("order_id")).alias("total_orders"),
        F.sum("_price").alias("_p"),
        F.sum("_freight").alias("_f"),
        F.sum("_paid").cast(MONEY_SUM).alias("payment_revenue"),
    )
    lines = star.fact_order_items.where(F.col("shipping_limit_date_key").isNotNull())
    i = lines.groupBy(*month_of("shipping_limit_date_key")).agg(
        F.sum("price").cast(MONEY_SUM).alias("item_revenue"),
        F.sum("freight_value").cast(MONEY_SUM).alias("freight_total"),
        _count(F.count_distinct("order_id")).alias("_line_orders"),
    )
    cells = o.join(i, ["year", "month_number"], "full").join(_calendar_months(star), ["year", "month_number"], "left_semi")
    total_revenue = blank_add(F.col("_p"), F.col("_f")).cast(MONEY_SUM_WIDE)
    item_freight = blank_add(F.col("item_revenue"), F.col("freight_total")).cast(MONEY_SUM_WIDE)
    cells = cells.select(
        "year",
        "month_number",
        F.col("total_orders").cast("long"),
        total_revenue.alias("total_revenue"),
        "payment_revenue",
        "item_revenue",
        "freight_total",
        item_freight.alias("item_freight_revenue"),
        "_line_orders",
    )
    # One row per month: the grand total is a scalar over this small result.
    grand = cells.agg(F.sum("total_revenue")).scalar()
    return cells.select(
        "year",
        "month_number",
        "total_orders",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
        "payment_revenue",
        "item_revenue",
        "freight_total",
        "item_freight_revenue",
        ratio(F.col("item_freight_revenue"), F.col("_line_orders")).alias("avg_revenue_per_order"),
        ratio(F.col("total_revenue"), grand).alias("revenue_contribution"),
    ).where(
        F.coalesce(
            F.col("total_orders").cast("double"),
            F.col("total_revenue").cast("double"),
            F.col("payment_revenue").cast("double"),
            F.col("item_revenue").cast("double"),
            F.col("freight_total").cast("double"),
        ).isNotNull()
    )


def revenue_growth_by_month(star: Star) -> DataFrame:
    """Order revenue against the previous calendar month (not the previous month present)."""
    orders = star.fact_orders.where(F.col("purchase_date_key").isNotNull()).select("order_id", *month_of("purchase_date_key"))
    money = star.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"))
    monthly = (
        orders.join(money, "order_id")
        .groupBy("year", "month_number")
        .agg(blank_add(F.sum("_p"), F.sum("_f")).cast(MONEY_SUM_WIDE).alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
        .withColumn("_ym", F.col("year") * 12 + F.col("month_number") - 1)
    )
    shifted = monthly.select((F.col("_ym") + 1).alias("_ym"), F.col("total_revenue").alias("revenue_prev_month"))
    cur = monthly.select("_ym", "total_revenue")
    lo = CALENDAR_START.year * 12 + CALENDAR_START.month - 1
    hi = CALENDAR_END.year * 12 + CALENDAR_END.month - 1
    cells = cur.join(shifted, "_ym", "full").where(F.col("_ym").between(lo, hi))
    prev = F.col("revenue_prev_month")
    return cells.select(
        (F.floor(F.col("_ym") / 12)).cast("int").alias("year"),
        (F.col("_ym") % 12 + 1).cast("int").alias("month_number"),
        "total_revenue",
        "revenue_prev_month",
        ratio(F.coalesce(F.col("total_revenue"), F.lit(0)) - prev, prev).alias("revenue_mom"),
    )


def category_measures(star: Star, top_n: int = TOP_N_CATEGORIES) -> DataFrame:
    """Product measures per English category (NULL is one category)."""
    products = star.dim_product.select("product_key", F.col("product_category_name_en").alias("category"), "product_weight_g",
                                       "product_length_cm", "product_width_cm", "product_height_cm")
    catalog = products.groupBy("category").agg(
        F.avg((F.col("product_length_cm").cast("long") * F.col("product_width_cm") * F.col("product_height_cm")).cast("double")).alias(
            "avg_product_volume"
        ),
        F.avg(F.col("product_weight_g").cast("double")).alias("avg_product_weight"),
    )
    known = star.fact_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    lines = (
        star.fact_order_items.select("order_id", "product_key", "price", "freight_value")
        .join(products.select("product_key", "category"), "product_key")
        .join(known, "order_id", "left")
    )
    sales = lines.groupBy("category").agg(
        F.sum(F.when(F.col("_known"), F.col("price"))).alias("_kp"),
        F.sum(F.when(F.col("_known"), F.col("freight_value"))).alias("_kf"),
        _count(F.count(F.lit(1))).alias("items_sold"),
        F.sum("price").alias("_p"),
        F.sum("freight_value").alias("_f"),
        F.count_distinct("order_id").alias("_orders"),
    )
    sales = sales.withColumnRenamed("category", "_k")
    cells = catalog.join(sales, F.col("category").eqNullSafe(F.col("_k")), "left").drop("_k")
    revenue = blank_add(F.col("_kp"), F.col("_kf")).cast(MONEY_SUM_WIDE)
    item_freight = blank_add(F.col("_p"), F.col("_f")).cast(MONEY_SUM_WIDE)
    cells = cells.select("*", revenue.alias("_revenue"), item_freight.alias("item_freight_revenue"))
    all_lines = star.fact_order_items.agg(F.count(F.lit(1))).scalar()
    # Categories are a small, fixed set: windows over this result are cheap.
    everything = Window.partitionBy()
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("_revenue")))
    return cells.select(
        "category",
        F.when(F.col("_revenue").isNotNull() & (rank <= top_n), F.col("_revenue")).alias("revenue_top_n"),
        F.col("items_sold").cast("long"),
        ratio(F.col("_f"), F.col("items_sold")).alias("avg_freight_cost"),
        ratio(F.col("_p"), F.col("items_sold")).alias("avg_item_price"),
        ratio(F.col("items_sold"), F.col("_orders")).alias("avg_items_per_order"),
        "avg_product_volume",
        "avg_product_weight",
        F.when(F.col("items_sold") > 0, 1).otherwise(0).alias("has_items"),
        F.when(F.col("_revenue") > 0, 1).otherwise(0).alias("has_revenue"),
        ratio(F.col("items_sold"), all_lines).alias("items_share"),
        "item_freight_revenue",
        ratio(F.col("item_freight_revenue"), F.sum("item_freight_revenue").over(everything)).alias("revenue_share"),
        ratio(F.col("item_freight_revenue"), F.col("avg_product_weight") / 1000.0).alias("revenue_per_kg"),
    )


def customer_measures_by_state(star: Star) -> DataFrame:
    """Customer and seller measures per customer state (NULL is one state)."""
    cust = star.dim_customer.select("customer_key", "customer_unique_id", "customer_state")
    persons = cust.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("total_customers"))
    orders = star.fact_orders.select("order_id", "customer_key").join(cust, "customer_key")
    per_person = orders.groupBy("customer_state", "customer_unique_id").agg(F.count_distinct("order_id").alias("_n"))
    behaviour = per_person.groupBy("customer_state").agg(
        F.avg(F.col("_n").cast("double")).alias("avg_orders_per_customer"),
        _count(F.count_if(F.col("_n") == 1)).alias("one_time_customers"),
        _count(F.count_if(F.col("_n") > 1)).alias("repeat_customers"),
    )
    money = star.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"))
    revenue = (
        orders.join(money, "order_id")
        .groupBy("customer_state")
        .agg(blank_add(F.sum("_p"), F.sum("_f")).cast(MONEY_SUM_WIDE).alias("revenue_by_geography"))
    )
    payments = (
        star.fact_payments.select("customer_key", "payment_value")
        .join(cust, "customer_key")
        .groupBy("customer_state")
        .agg(F.sum("payment_value").cast(MONEY_SUM).alias("payments_total"))
    )
    total_sellers = star.dim_seller.agg(_count(F.count_distinct("seller_id"))).scalar()
    active_sellers = star.fact_order_items.agg(_count(F.count_distinct(F.struct("seller_key")))).scalar()
    on = "customer_state"

    def nj(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed(on, "_k")
        return left.join(right, F.col(on).eqNullSafe(F.col("_k")), "left").drop("_k")

    cells = nj(nj(nj(persons, behaviour), revenue), payments)
    return cells.select(
        "customer_state",
        F.col("total_customers").cast("long"),
        total_sellers.cast("long").alias("total_sellers"),
        "avg_orders_per_customer",
        F.col("one_time_customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        ratio(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_customer_rate"),
        "revenue_by_geography",
        "payments_total",
        ratio(F.col("payments_total"), F.col("total_customers")).alias("revenue_per_customer"),
        active_sellers.cast("long").alias("active_sellers"),
    )


def frequency_group(order_count: Column) -> Column:
    """Order-frequency label; a missing count compares below 3 and lands in '2–3 Orders'."""
    g1, g23, g45, g6 = FREQUENCY_GROUPS
    return (
        F.when(order_count == 1, g1)
        .when(F.coalesce(order_count, F.lit(0)) <= 3, g23)
        .when(order_count <= 5, g45)
        .otherwise(g6)
    )


def order_frequency_groups(star: Star) -> DataFrame:
    """Every person of the customer dimension labelled by their number of orders."""
    cust = star.dim_customer.select("customer_key", "customer_unique_id")
    counts = (
        star.fact_orders.select("order_id", "customer_key")
        .join(cust, "customer_key")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    people = cust.select("customer_unique_id").distinct().join(counts, "customer_unique_id", "left")
    return people.select("customer_unique_id", "order_count", frequency_group(F.col("order_count")).alias("order_frequency_group"))


def delivery_measures_by_month(star: Star) -> DataFrame:
    """Delivery measures per calendar month: orders by purchase month, lines by shipping month."""
    o = star.fact_orders.where(F.col("purchase_date_key").isNotNull())
    delivered = F.col("order_status") == DELIVERED
    d_key = F.coalesce(F.col("delivered_customer_date_key"), F.lit(0))
    e_key = F.coalesce(F.col("estimated_delivery_date_key"), F.lit(0))
    om = o.groupBy(*month_of("purchase_date_key")).agg(
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        _count(F.count_distinct("order_id")).alias("orders_placed"),
        _count(F.count_distinct(F.when(delivered, F.col("order_id")))).alias("delivered_orders"),
        _count(F.count_distinct(F.when(F.col("order_status") == CANCELED, F.col("order_id")))).alias("canceled_orders"),
        _count(F.count_if(delivered & (d_key > e_key))).alias("late_orders"),
        _count(F.count_if(delivered & (d_key <= e_key))).alias("on_time_orders"),
    )
    lines = star.fact_order_items.where(F.col("shipping_limit_date_key").isNotNull())
    im = lines.groupBy(*month_of("shipping_limit_date_key")).agg(
        _count(F.count(F.lit(1))).alias("items_sold"),
        F.sum("freight_value").cast(MONEY_SUM).alias("shipping_total"),
    )
    cells = om.join(im, ["year", "month_number"], "full").join(_calendar_months(star), ["year", "month_number"], "left_semi")
    return cells.select(
        "year",
        "month_number",
        "avg_delivery_days",
        F.col("orders_placed").cast("long"),
        F.col("delivered_orders").cast("long"),
        F.col("canceled_orders").cast("long"),
        F.col("late_orders").cast("long"),
        F.col("on_time_orders").cast("long"),
        _guarded(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_rate"),
        _guarded(F.col("delivered_orders"), F.col("orders_placed")).alias("fulfillment_rate"),
        F.col("items_sold").cast("long"),
        "shipping_total",
        _guarded(F.col("items_sold"), F.col("orders_placed")).alias("items_per_placed_order"),
        _guarded(F.col("shipping_total"), F.col("orders_placed")).alias("shipping_per_order"),
    )
