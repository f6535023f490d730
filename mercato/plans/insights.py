"""Questions across the facts: where goods travel, what sells together, where revenue grows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import epoch_micros, key_to_date
from mercato.functions.distance import great_circle_km
from mercato.plans.common import DELIVERED, MONEY_SUM, MONEY_SUM_WIDE, is_late
from mercato.plans.silver import Silver
from mercato.plans.star import Star

PERIOD_DAYS = 365


def _categories(star: Star) -> DataFrame:
    return star.dim_product.select("product_key", F.col("product_category_name_en").alias("category"))


def category_review_by_delivery_status(star: Star) -> DataFrame:
    """Mean review score per category, late and on-time orders apart; a review counts once per category of its order."""
    in_order = star.fact_order_items.select("order_id", "product_key").join(_categories(star), "product_key", "left")
    orders = star.fact_orders.where(F.col("delivered_customer_date_key").isNotNull()).select(
        "order_id", F.when(is_late(), "Late").otherwise("On Time").alias("delivery_status")
    )
    pairs = star.fact_reviews.select("order_id", "review_score").join(orders, "order_id")
    return (
        pairs.join(in_order.select("order_id", "category").distinct(), "order_id")
        .groupBy("category", "delivery_status")
        .agg(F.count(F.lit(1)).alias("total_reviews"), F.avg("review_score").alias("avg_review_score"))
    )


def shipping_lanes(star: Star) -> DataFrame:
    """Distance, delivery time, lateness and freight from seller state to customer state, one shipment per order and seller."""
    place = lambda dim, kind: dim.select(
        f"{kind}_key", f"{kind}_state", F.col("geolocation_lat").alias(f"{kind}_lat"), F.col("geolocation_lng").alias(f"{kind}_lng")
    )
    shipments = star.fact_order_items.groupBy("order_id", "seller_key").agg(F.sum("freight_value").alias("freight"))
    orders = star.fact_orders.where((F.col("order_status") == DELIVERED) & F.col("delivered_customer_date_key").isNotNull())
    sent = (
        shipments.join(orders.select("order_id", "customer_key", "delivery_days", is_late().alias("late")), "order_id")
        .join(place(star.dim_seller, "seller"), "seller_key")
        .join(place(star.dim_customer, "customer"), "customer_key")
    )
    n = F.count(F.lit(1))
    return sent.groupBy("seller_state", "customer_state").agg(
        n.alias("shipments"),
        F.avg(great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))).alias("avg_distance_km"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        (100.0 * F.count_if("late") / n).cast("double").alias("late_pct"),
        F.sum("freight").cast(MONEY_SUM).alias("freight_total"),
        (F.sum("freight").cast("double") / n).alias("avg_freight"),
    )


def categories_bought_together(star: Star) -> DataFrame:
    """Pairs of categories in the same order, against what chance would give.

    An order holds each category once, so its pairs are bounded by the catalog's categories.
    """
    lines = star.fact_order_items.select("order_id", "product_key").join(_categories(star), "product_key")
    baskets = lines.where(F.col("category").isNotNull()).select("order_id", "category").distinct()
    alone = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda df, s: df.withColumnRenamed("category", f"category_{s}").withColumnRenamed("orders", f"orders_{s}")
    pairs = side(baskets, "a").join(side(baskets, "b"), "order_id").where("category_a < category_b")
    counted = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return counted.join(side(alone, "a"), "category_a").join(side(alone, "b"), "category_b").select(
        "category_a", "category_b", "orders_together", "orders_a", "orders_b",
        (together / a).alias("share_of_a"), (together / b).alias("share_of_b"), (together * total / (a * b)).alias("lift"),
    )


def _revenue(when: Column) -> Column:
    """All known prices and freights of the rows that ``when`` holds for; 0 if there are none."""
    total = lambda c: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    return (total("price") + total("freight_value")).cast(MONEY_SUM_WIDE)


def growth_by_state_and_category(star: Star) -> DataFrame:
    """Revenue of the last 365 days against the 365 before, per customer state and category."""
    last = key_to_date(star.fact_orders.agg(F.max("purchase_date_key")).scalar())
    age = F.datediff(last, key_to_date(F.col("purchase_date_key")))
    orders = star.fact_orders.select("order_id", "customer_key", age.alias("age")).where(F.col("age") < 2 * PERIOD_DAYS)
    lines = (
        star.fact_order_items.select("order_id", "product_key", "price", "freight_value")
        .join(orders, "order_id")
        .join(star.dim_customer.select("customer_key", "customer_state"), "customer_key", "left")
        .join(_categories(star), "product_key", "left")
    )
    recent = F.col("age") < PERIOD_DAYS
    change = F.col("recent_revenue") - F.col("previous_revenue")
    return (
        lines.groupBy("customer_state", "category")
        .agg(_revenue(recent).alias("recent_revenue"), _revenue(~recent).alias("previous_revenue"))
        .withColumn("revenue_change", change.cast("decimal(22,2)"))
        .withColumn("growth_pct", F.try_divide(100 * change.cast("double"), F.col("previous_revenue").cast("double")))
    )


LEVELS = ("sales_month", "customer_state", "category")


def sales_mart(star: Star) -> DataFrame:
    """Lines, orders, buyers and money for each of the eight subsets of month, customer state and category.

    Lines are first added up per order and category.  An order has one month and one buyer, so orders are then counted
    as rows, and only buyers need a distinct count.
    """
    first_day = F.trunc(key_to_date(F.col("purchase_date_key")), "month").alias("sales_month")
    orders = star.fact_orders.select("order_id", "customer_key", first_day).join(
        star.dim_customer.select("customer_key", "customer_unique_id", "customer_state"), "customer_key", "left"
    )
    sums = [F.sum("n").alias("n"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")]
    lines = star.fact_order_items.select("order_id", "product_key", "price", "freight_value", F.lit(1).alias("n"))
    per_category = lines.join(_categories(star), "product_key", "left").groupBy("order_id", "category").agg(*sums)
    per_order = per_category.groupBy("order_id").agg(*sums).withColumn("category", F.lit(None).cast("string"))

    def levels(sold: DataFrame, with_category: bool) -> DataFrame:
        always = ["category"] if with_category else []
        sets = [[*part, *always] for part in (["sales_month", "customer_state"], ["sales_month"], ["customer_state"], [])]
        by = ["sales_month", "customer_state", *always]
        named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
        out = sold.join(orders, "order_id").groupingSets(sets, *by).agg(
            named.alias("grouping_level"),
            F.sum("n").cast("long").alias("total_items"),
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_unique_id").alias("total_customers"),
            F.sum("price").cast(MONEY_SUM).alias("item_revenue"),
            F.sum("freight_value").cast(MONEY_SUM).alias("freight_total"),
        )
        return out if with_category else out.withColumn("category", F.lit(None).cast("string"))

    every = levels(per_category, True).unionByName(levels(per_order.drop("category"), False)).where("total_items > 0")
    level = F.when(F.col("grouping_level") == "", "total").otherwise(F.col("grouping_level")).alias("grouping_level")
    return every.select(level, *LEVELS, "total_items", "total_orders", "total_customers", "item_revenue", "freight_total")


SPECIAL_DAYS = ("is_black_friday", "is_mothers_day", "is_valentines_day", "is_childrens_day", "is_consumers_day")


def sales_on_special_days(star: Star) -> DataFrame:
    """Orders and revenue per day on each holiday and retail day, against ordinary days; a day may belong to several."""
    value = star.fact_order_items.groupBy("order_id").agg(_revenue(F.lit(True)).alias("value"))
    orders = star.fact_orders.where(F.col("purchase_date_key").isNotNull()).select("order_id", F.col("purchase_date_key").alias("date_key"))
    sold = orders.join(value, "order_id", "left").groupBy("date_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    first, last = (orders.agg(f("date_key")).scalar() for f in (F.min, F.max))
    names = F.array_compact(F.array("holiday_name", *[F.when(F.col(c), F.lit(c)) for c in SPECIAL_DAYS]))
    days = star.dim_date.where(F.col("date_key").between(first, last)).select(
        "date_key", F.explode(F.when(F.size(names) > 0, names).otherwise(F.array(F.lit("ordinary")))).alias("special_day")
    )
    found = days.join(sold, "date_key", "left").groupBy("special_day").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM_WIDE).alias("total_revenue"),
    )
    per_day = lambda c: F.col(c).cast("double") / F.col("days")
    found = found.withColumn("orders_per_day", per_day("total_orders")).withColumn("revenue_per_day", per_day("total_revenue"))
    # A handful of rows: the holidays and retail days of a year.
    ordinary = F.max(F.when(F.col("special_day") == "ordinary", F.col("orders_per_day"))).over(Window.partitionBy())
    return found.withColumn("order_lift", F.try_divide("orders_per_day", ordinary))


def _mean_days(start: str, end: str) -> Column:
    """Mean time between two moments in days with fractions, where both are known."""
    return F.avg((epoch_micros(F.col(end)) - epoch_micros(F.col(start))) / F.lit(86_400_000_000.0))


def late_delivery_causes(silver: Silver, star: Star) -> DataFrame:
    """Per seller, late shipments sent after the shipping limit against those that were late on the way.

    A shipment is all lines of an order from one seller, with the latest of their limits.
    """
    shipments = silver.order_items.where(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    delivered = star.fact_orders.where((F.col("order_status") == DELIVERED) & F.col("delivered_customer_date_key").isNotNull())
    sent, arrived = "order_delivered_carrier_date", "order_delivered_customer_date"
    counted = (
        shipments.join(delivered.select("order_id", F.coalesce(is_late(), F.lit(False)).alias("late")), "order_id")
        .join(silver.orders.select("order_id", "order_approved_at", sent, arrived), "order_id")
        .join(star.dim_seller.select("seller_id", "seller_state"), "seller_id")
    )
    overdue = F.col(sent) > F.col("limit")
    return counted.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if("late").alias("late_shipments"),
        F.count_if(F.col("late") & overdue).alias("late_by_seller"),
        F.count_if(F.col("late") & ~overdue).alias("late_by_carrier"),
        F.count_if(F.col("late") & overdue.isNull()).alias("late_unexplained"),
        _mean_days("order_approved_at", sent).alias("avg_handling_days"),
        _mean_days(sent, arrived).alias("avg_transit_days"),
    )


def complaint_terms(silver: Silver) -> DataFrame:
    """Every word of the review texts with its share of bad reviews (score 1 or 2), and that share against the overall one.

    Words are runs of letters and accents in any script, in lower case, and count once for each review.
    Reviews without a score or without words are left out.
    """
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    terms = F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)")))
    told = silver.order_reviews.where(F.col("review_score").isNotNull())
    told = told.select((F.col("review_score") <= 2).cast("int").alias("bad"), terms.alias("terms")).where(F.size("terms") > 0)
    overall = told.agg(F.avg("bad")).scalar()
    counted = told.select("bad", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("bad").alias("bad_reviews")
    )
    share = F.col("bad_reviews") / F.col("reviews")
    return counted.select("term", "reviews", "bad_reviews", share.alias("bad_share"), F.when(overall > 0, share / overall).alias("lift"))
