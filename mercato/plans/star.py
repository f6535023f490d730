"""Gold layer: a star schema of five dimensions and four facts.

Dimensions get dense surrogate keys (``number_rows``: range-partitioned, never a
single-task window).  Facts look their keys up with left joins, so an unmatched
row survives with a NULL key and every fact keeps its silver row count.  Date keys
are computed in place from the timestamps with a range test on the calendar span
instead of four role-playing joins to the calendar.

Join strategy: the per-zip location table is bounded by the zip-code domain
(1000..99999 after validation, so under 100,000 rows) and is broadcast
explicitly.  Customer, product and seller dimensions grow with the data; they are
left to the planner, and adaptive execution turns a join into a broadcast only
after measuring the side at run time, and splits partitions skewed by hot
products or sellers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import date_key
from mercato.operators.numbering import number_rows
from mercato.plans.silver import Silver, build_silver
from mercato.sources.raw import Raw, load_raw


def _zip_points(geolocation: DataFrame, zip_col: str) -> DataFrame:
    """Per-zip coordinates, renamed to join on ``zip_col``; bounded by the zip domain."""
    return F.broadcast(
        geolocation.select(
            F.col("geolocation_zip_code_prefix").alias(zip_col),
            "geolocation_lat",
            "geolocation_lng",
        )
    )


# What identifies a row of each dimension.
_OWN_IDS = {
    "customer_key": "customer_id",
    "seller_key": "seller_id",
    "product_key": "product_id",
    "geography_key": "geolocation_zip_code_prefix",
}


def own_ids(df: DataFrame, order_by: Sequence[str], key: str) -> DataFrame:
    """Use the rows' own ids as keys: enough to join and count by, and no row has to be numbered."""
    return df.withColumn(key, F.col(_OWN_IDS[key]))


def known_ids(df: DataFrame, key: str) -> DataFrame:
    """The ids present in a dimension, as a lookup for the facts.

    The optimizer sees that no id occurs twice, and leaves the lookup out of every
    query that doesn't use the key.
    """
    return df.select(_OWN_IDS[key]).distinct().withColumn(key, F.col(_OWN_IDS[key]))


def dim_customer(customers: DataFrame, geolocation: DataFrame, assign: Callable = number_rows) -> DataFrame:
    """One row per cleaned customer row, keyed in (person, customer id, address) order."""
    order = ["customer_unique_id", "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    keyed = assign(customers, order, "customer_key")
    return keyed.join(_zip_points(geolocation, "customer_zip_code_prefix"), "customer_zip_code_prefix", "left").select(
        "customer_key", *order[:2], *order[2:], "geolocation_lat", "geolocation_lng"
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame, assign: Callable = number_rows) -> DataFrame:
    """One row per cleaned seller, keyed in seller id order."""
    order = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    keyed = assign(sellers, order, "seller_key")
    return keyed.join(_zip_points(geolocation, "seller_zip_code_prefix"), "seller_zip_code_prefix", "left").select(
        "seller_key", *order, "geolocation_lat", "geolocation_lng"
    )


def dim_product(products: DataFrame, translation: DataFrame, assign: Callable = number_rows) -> DataFrame:
    """One row per cleaned product with its English category name.

    Categories match the translation ignoring trailing spaces.  The translation is
    reduced to one English name per Portuguese name first, so a repeated
    translation row can never duplicate a product.
    """
    names = (
        translation.where(F.col("product_category_name").isNotNull())
        .groupBy(F.rtrim("product_category_name").alias("_cat"))
        .agg(F.min("product_category_name_english").alias("product_category_name_en"))
    )
    keyed = assign(products, list(products.columns), "product_key")
    joined = keyed.join(names, F.rtrim(keyed["product_category_name"]) == names["_cat"], "left")
    return joined.select(
        "product_key",
        "product_id",
        "product_category_name",
        "product_category_name_en",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_geography(geolocation: DataFrame, assign: Callable = number_rows) -> DataFrame:
    """One row per cleaned zip code, keyed in zip order."""
    keyed = assign(geolocation, ["geolocation_zip_code_prefix"], "geography_key")
    return keyed.select(
        "geography_key",
        "geolocation_zip_code_prefix",
        "geolocation_city",
        "geolocation_state",
        "geolocation_lat",
        "geolocation_lng",
    )


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per repaired order: customer key, four date keys, status, delivery days."""
    cust = customers.select("customer_id", "customer_key")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return orders.join(cust, "customer_id", "left").select(
        "order_id",
        "customer_key",
        date_key(purchase).alias("purchase_date_key"),
        date_key(F.col("order_approved_at")).alias("approved_date_key"),
        date_key(delivered).alias("delivered_customer_date_key"),
        date_key(F.col("order_estimated_delivery_date")).alias("estimated_delivery_date_key"),
        "order_status",
        F.datediff(F.to_date(delivered), F.to_date(purchase)).alias("delivery_days"),
        F.lit(1).alias("order_count"),
    )


def fact_order_items(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per renumbered line with product, seller and shipping-limit date keys."""
    return (
        items.join(products.select("product_id", "product_key"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_key"), "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_key",
            "seller_key",
            date_key(F.col("shipping_limit_date")).alias("shipping_limit_date_key"),
            "price",
            "freight_value",
            F.lit(1).alias("item_count"),
        )
    )


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per renumbered payment, with customer and purchase date from the order fact."""
    return payments.join(orders.select("order_id", "customer_key", "purchase_date_key"), "order_id", "left").select(
        "order_id",
        "payment_sequential",
        "customer_key",
        F.col("purchase_date_key").alias("payment_date_key"),
        "payment_type",
        "payment_installments",
        "payment_value",
        F.lit(1).alias("payment_count"),
    )


def fact_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per deduplicated review, with the customer from the order fact; text is not carried."""
    return reviews.join(orders.select("order_id", "customer_key"), "order_id", "left").select(
        "review_id",
        "order_id",
        "customer_key",
        date_key(F.col("review_creation_date")).alias("review_creation_date_key"),
        "review_score",
        F.lit(1).alias("review_count"),
    )


@dataclass(frozen=True)
class Star:
    """The gold tables of one silver run."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    fact_payments: DataFrame
    fact_reviews: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def build_dimensions(silver: Silver, run=None) -> dict[str, DataFrame]:
    """The four keyed dimensions.  ``run(fn, *args)`` may schedule the key
    assignments concurrently (they are independent Spark jobs); by default they
    run one after another."""
    tasks = {
        "dim_customer": (dim_customer, silver.customers, silver.geolocation),
        "dim_seller": (dim_seller, silver.sellers, silver.geolocation),
        "dim_product": (dim_product, silver.products, silver.category_translation),
        "dim_geography": (dim_geography, silver.geolocation),
    }
    if run is None:
        return {name: fn(*args) for name, (fn, *args) in tasks.items()}
    pending = {name: run(fn, *args) for name, (fn, *args) in tasks.items()}
    return {name: future.result() for name, future in pending.items()}


def build_star(silver: Silver, dims: dict[str, DataFrame] | None = None) -> Star:
    """The nine gold tables from one silver run (lazy except the key assignment)."""
    dims = dims or build_dimensions(silver)
    cust = dims["dim_customer"]
    sellers = dims["dim_seller"]
    products = dims["dim_product"]
    return Star(
        dim_date=silver.dim_date,
        dim_customer=cust,
        dim_seller=sellers,
        dim_product=products,
        dim_geography=dims["dim_geography"],
        fact_orders=fact_orders(silver.orders, cust),
        fact_order_items=fact_order_items(silver.order_items, products, sellers),
        fact_payments=fact_payments(silver.order_payments, fact_orders(silver.orders, cust)),
        fact_reviews=fact_reviews(silver.order_reviews, fact_orders(silver.orders, cust)),
    )
