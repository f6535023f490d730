"""Silver layer: cleaned, conformed copies of the raw tables.

Each function takes raw DataFrames and returns the cleaned table; nothing is
written here (see ``mercato.plans.warehouse`` for stored loads).  All cleaning is
column expressions plus aggregations that combine map-side, so hot zips, persons,
orders and review ids never concentrate in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import (
    blank_to_null,
    clean_state,
    normalize_customer_city,
    normalize_seller_city,
    repair_geolocation_city,
)
from mercato.operators.clamp import cascade_not_before
from mercato.operators.dedup import By, keep_first
from mercato.operators.numbering import number_rows
from mercato.operators.vote import modal_values
from mercato.sources.raw import Raw

# Coordinates must be plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Days added to approval when a delivery estimate precedes it.
DEFAULT_ESTIMATE_DAYS = 10


def readable_number(text: F.Column) -> F.Column:
    """The text as a double when it is plain decimal text, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def geolocation_points(geo: DataFrame) -> DataFrame:
    """Valid zip-code points: zip 1000..99999, readable coordinates within range."""
    lat = readable_number(F.col("geolocation_lat"))
    lng = readable_number(F.col("geolocation_lng"))
    return geo.select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        lat.alias("lat"),
        lng.alias("lng"),
        F.trim("geolocation_city").alias("city"),
        clean_state(F.col("geolocation_state")).alias("state"),
    ).where(
        F.col("zip").between(1000, 99999) & F.col("lat").between(-90.0, 90.0) & F.col("lng").between(-180.0, 180.0)
    )


def silver_geolocation(geo: DataFrame) -> DataFrame:
    """One row per zip: mean coordinates (6 places), voted city and state, repaired city.

    City and state are voted separately (most frequent, ties to the lowest value,
    NULL lowest), and the city repair rules run on the voted city only, so they
    touch one row per zip rather than every point.
    """
    points = geolocation_points(geo)
    centroids = points.groupBy("zip").agg(
        F.round(F.avg("lat"), 6).alias("geolocation_lat"),
        F.round(F.avg("lng"), 6).alias("geolocation_lng"),
    )
    city = modal_values(points, ["zip"], ["city"])
    state = modal_values(points, ["zip"], ["state"])
    return (
        centroids.join(city, "zip", "left")
        .join(state, "zip", "left")
        .select(
            F.col("zip").alias("geolocation_zip_code_prefix"),
            "geolocation_lat",
            "geolocation_lng",
            repair_geolocation_city(F.col("city")).alias("geolocation_city"),
            F.col("state").alias("geolocation_state"),
        )
    )


def silver_category_translation(raw: DataFrame) -> DataFrame:
    """Translation pairs without the header row that was read as data; both sides trimmed.

    A row is kept only when the header test is definitely false, so rows whose
    test is unknown because of NULLs are dropped too.
    """
    is_header = (F.col("column1") == "product_category_name") & (F.col("column2") == "product_category_name_english")
    return raw.where(~is_header).select(
        F.trim("column1").alias("product_category_name"),
        F.trim("column2").alias("product_category_name_english"),
    )


def silver_products(products: DataFrame) -> DataFrame:
    """Missing description length and photo count become 0; zero weight and sizes unknown."""
    zero_to_null = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    null_to_zero = ["product_description_lenght", "product_photos_qty"]
    cols = []
    for c in products.columns:
        if c in null_to_zero:
            cols.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        elif c in zero_to_null:
            cols.append(F.nullif(F.col(c), F.lit(0)).alias(c))
        else:
            cols.append(F.col(c))
    return products.select(*cols)


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """Normalized seller locations: every seller takes its zip's most common (city, state).

    One row per seller, from its row with the lowest zip (NULL lowest); a NULL zip
    gives NULL city and state.
    """
    cleaned = sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        normalize_seller_city(F.col("seller_city")).alias("city"),
        clean_state(F.col("seller_state")).alias("state"),
    )
    voted = modal_values(cleaned.where(F.col("seller_zip_code_prefix").isNotNull()), ["seller_zip_code_prefix"], ["city", "state"])
    one_per_seller = keep_first(sellers.select("seller_id", "seller_zip_code_prefix"), ["seller_id"], [By("seller_zip_code_prefix")])
    return one_per_seller.join(voted, "seller_zip_code_prefix", "left").select(
        "seller_id",
        "seller_zip_code_prefix",
        F.col("city").alias("seller_city"),
        F.col("state").alias("seller_state"),
    )


def silver_customers(customers: DataFrame) -> DataFrame:
    """Normalized customer addresses with per-person survivorship.

    Each row's city and state are cleaned, then the person's most frequent
    (zip, city, state) replaces the address on all of that person's rows.  Rows are
    not deduplicated.  The vote table has one row per person; joining it back can
    meet a person with a huge share of rows, which adaptive skew-join handling splits.
    """
    cleaned = customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip"),
        normalize_customer_city(F.col("customer_city")).alias("city"),
        clean_state(F.col("customer_state")).alias("state"),
    )
    voted = modal_values(cleaned.where(F.col("customer_unique_id").isNotNull()), ["customer_unique_id"], ["zip", "city", "state"])
    return customers.select("customer_id", "customer_unique_id").join(voted, "customer_unique_id", "left").select(
        "customer_id",
        "customer_unique_id",
        F.col("zip").alias("customer_zip_code_prefix"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )


def silver_orders(orders: DataFrame, estimate_days: int = DEFAULT_ESTIMATE_DAYS) -> DataFrame:
    """Repaired order timelines.

    approved >= purchase, carrier >= repaired approved, delivered >= repaired
    carrier (a NULL breaks the chain); an estimate earlier than the repaired
    approval becomes approval + ``estimate_days`` days, time of day kept.
    """
    repaired = cascade_not_before(
        orders,
        [
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ],
    )
    est, appr = F.col("order_estimated_delivery_date"), F.col("order_approved_at")
    fixed = F.when(est < appr, F.timestamp_add("DAY", F.lit(estimate_days), appr)).otherwise(est)
    return repaired.withColumn("order_estimated_delivery_date", fixed).select(*orders.columns)


def repair_installments(payments: DataFrame) -> DataFrame:
    """Card payments with 0 installments get 1."""
    inst = F.col("payment_installments")
    return payments.withColumn(
        "payment_installments", F.when((F.col("payment_type") == "credit_card") & (inst == 0), F.lit(1)).otherwise(inst)
    )


def silver_order_payments(payments: DataFrame) -> DataFrame:
    """Payments renumbered 1..n per order; card payments with 0 installments get 1."""
    numbered = number_rows(
        payments,
        order_by=["payment_sequential", "payment_type", "payment_installments", "payment_value"],
        out="_seq",
        group_by=["order_id"],
    )
    return repair_installments(numbered.withColumn("payment_sequential", F.col("_seq").cast("int"))).select(*payments.columns)


def review_winner_order() -> list[By]:
    """Which row of a review id survives: latest creation date first, then a fixed tie-break."""
    return [
        By("review_creation_date", ascending=False, nulls_first=False),
        By("order_id"),
        By("review_answer_timestamp"),
        By("review_score"),
        By("review_comment_title"),
        By("review_comment_message"),
    ]


def clean_review_text(df: DataFrame) -> DataFrame:
    return df.withColumn("review_comment_title", blank_to_null(F.col("review_comment_title"))).withColumn(
        "review_comment_message", blank_to_null(F.col("review_comment_message"))
    )


def silver_order_reviews(reviews: DataFrame) -> DataFrame:
    """The latest row per review id, with blank titles and messages turned into NULL."""
    return clean_review_text(keep_first(reviews, ["review_id"], review_winner_order()))


def silver_order_items(items: DataFrame) -> DataFrame:
    """Lines renumbered 1..n per order; no line is dropped."""
    numbered = number_rows(
        items,
        order_by=["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
        out="_line",
        group_by=["order_id"],
    )
    return numbered.withColumn("order_item_id", F.col("_line").cast("int")).select(*items.columns)


@dataclass(frozen=True)
class Silver:
    """The ten silver tables (the calendar is built in ``mercato.plans.calendar``)."""

    geolocation: DataFrame
    category_translation: DataFrame
    products: DataFrame
    sellers: DataFrame
    customers: DataFrame
    orders: DataFrame
    dim_date: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    order_items: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def build_silver(
    raw: Raw,
    calendar_start: dt.date | None = None,
    calendar_end: dt.date | None = None,
) -> Silver:
    """All silver tables as lazy DataFrames; renumbering payments and lines runs eagerly."""
    from mercato.plans.calendar import dim_date
    from mercato.functions.dates import CALENDAR_END, CALENDAR_START

    spark = raw.order_headers.sparkSession
    return Silver(
        geolocation=silver_geolocation(raw.geolocation),
        category_translation=silver_category_translation(raw.category_translation),
        products=silver_products(raw.products),
        sellers=silver_sellers(raw.sellers),
        customers=silver_customers(raw.customers),
        orders=silver_orders(raw.order_headers),
        dim_date=dim_date(spark, calendar_start or CALENDAR_START, calendar_end or CALENDAR_END),
        order_payments=silver_order_payments(raw.order_payments),
        order_reviews=silver_order_reviews(raw.order_reviews),
        order_items=silver_order_items(raw.order_items),
    )
