"""Questions about persons: where they lived, what they are worth, and what brings them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import key_to_date
from mercato.operators.numbering import number_rows
from mercato.plans.common import DELIVERED, MONEY_SUM_WIDE, is_late
from mercato.plans.silver import Silver
from mercato.plans.star import Star
from mercato.sources.raw import Raw


def customer_address_history(raw: Raw) -> DataFrame:
    """One row per stay of a person at a zip code, from orders in time order; going back starts a new stay.

    Orders are numbered per person and compared with the one before by a join on that number, so a person with very many
    orders is spread over tasks like any other rows.
    """
    at = raw.customers.where(F.col("customer_zip_code_prefix").isNotNull()).select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    orders = raw.order_headers.select("order_id", "customer_id", "order_purchase_timestamp").join(at, "customer_id").drop("customer_id")
    person, zip_code = "customer_unique_id", F.col("customer_zip_code_prefix")
    orders = number_rows(orders, ["order_purchase_timestamp", "order_id"], "n", [person])
    before = orders.select(person, (F.col("n") + 1).alias("n"), zip_code.alias("before"))
    moves = orders.join(before, [person, "n"], "left").where(~zip_code.eqNullSafe(F.col("before")))
    stays = number_rows(moves.select(person, "n", zip_code, F.col("order_purchase_timestamp").alias("valid_from")), ["n"], "stay_number", [person])
    following = stays.select(person, (F.col("stay_number") - 1).alias("stay_number"), F.col("n").alias("until"), F.col("valid_from").alias("valid_to"))
    total = orders.groupBy(person).agg(F.max("n").alias("total"))
    return stays.join(following, [person, "stay_number"], "left").join(total, person).select(
        person,
        F.col("stay_number").cast("int").alias("stay_number"),
        zip_code,
        "valid_from",
        "valid_to",
        (F.coalesce("until", F.col("total") + 1) - F.col("n")).alias("order_count"),
    )


SCORES = 5


def customer_value_scores(star: Star) -> DataFrame:
    """Recency, frequency and revenue of every buyer, each scored 1 to 5 by the share of buyers who are strictly worse.

    A score depends on four values per measure only, those at a fifth, two fifths and so on of all buyers in order.  They are read
    off a distributed numbering, so no task sees all persons.
    """
    orders = star.fact_orders.where((F.col("order_status") == DELIVERED) & F.col("purchase_date_key").isNotNull())
    orders = orders.join(star.dim_customer.select("customer_key", "customer_unique_id"), "customer_key")
    lines = star.fact_order_items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0))).alias("value")
    )
    people = orders.join(lines, "order_id", "left").groupBy("customer_unique_id").agg(
        key_to_date(F.max("purchase_date_key")).alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM_WIDE).alias("total_revenue"),
    )
    better = {"recency_score": "last_order_date", "frequency_score": "total_orders", "monetary_score": "total_revenue"}
    for name, column in better.items():
        people = number_rows(people, [column], f"__{name}")
    count = people.agg(F.count(F.lit(1))).scalar()
    latest = people.agg(F.max("last_order_date")).scalar()

    def score(name: str, column: str) -> Column:
        places = [F.ceil(F.lit(k) * count / SCORES) for k in range(1, SCORES)]
        limits = people.agg(F.array(*[F.max(F.when(F.col(f"__{name}") == p, F.col(column))) for p in places])).scalar()
        passed = [F.when(F.get(limits, F.lit(k)) < F.col(column), 1).otherwise(0) for k in range(SCORES - 1)]
        return reduce(Column.__add__, passed, F.lit(1)).cast("int").alias(name)

    recency = F.datediff(latest, F.col("last_order_date")).alias("recency_days")
    return people.select(
        "customer_unique_id", "last_order_date", recency, "total_orders", "total_revenue", *[score(n, c) for n, c in better.items()]
    )


def repeat_purchase_drivers(silver: Silver, star: Star) -> DataFrame:
    """Share of repeat buyers by what a person's first order was like, one factor at a time.

    ``silver`` may keep the lines' and payments' own numbers: the first one of an order is found by sorting as for renumbering.
    """
    first_of = lambda df, *order: df.groupBy("order_id").agg(F.min(F.struct(*order)).alias("first"))
    buyers = silver.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        star.dim_customer.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )
    people = buyers.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id", "customer_state")).alias("first"), (F.count(F.lit(1)) > 1).alias("repeats")
    ).select("repeats", F.col("first.order_id").alias("order_id"), F.col("first.customer_state").alias("customer_state"))
    delivery = F.when(F.col("delivered_customer_date_key").isNull(), None).when(is_late(), "Late").otherwise("On Time")
    categories = star.dim_product.select("product_id", F.col("product_category_name_en").alias("category"))
    line = first_of(silver.order_items, "order_item_id", "product_id").select("order_id", F.col("first.product_id").alias("product_id"))
    paid = first_of(silver.order_payments, "payment_sequential", "payment_type").select("order_id", F.col("first.payment_type").alias("payment_type"))
    scores = star.fact_reviews.groupBy("order_id").agg(F.min("review_score").cast("string").alias("review_score"))
    known = (
        people.join(star.fact_orders.select("order_id", delivery.alias("delivery")), "order_id")
        .join(scores, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(line.join(categories, "product_id", "left").select("order_id", "category"), "order_id", "left")
    )
    factors = ("delivery", "review_score", "payment_type", "category", "customer_state")
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("factor_value")) for f in factors]))
    counted = known.select("repeats", pairs).groupBy("factor", "factor_value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("repeats").alias("repeat_customers")
    )
    overall = people.agg(100.0 * F.count_if("repeats") / F.count(F.lit(1))).scalar()
    rate = (100.0 * F.col("repeat_customers") / F.col("customers")).cast("double")
    return counted.withColumn("repeat_rate_pct", rate).withColumn("lift", F.try_divide(F.col("repeat_rate_pct"), overall.cast("double")))
