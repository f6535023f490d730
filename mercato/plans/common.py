"""Building blocks shared by reports, exploratory queries and measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import key_month, key_year

DELIVERED = "delivered"
CANCELED = "canceled"

MONEY_SUM = "decimal(20,2)"
MONEY_SUM_WIDE = "decimal(21,2)"


def line_value() -> Column:
    """Price plus freight of a line; NULL when either is NULL."""
    return F.col("price") + F.col("freight_value")


def order_values(items: DataFrame) -> DataFrame:
    """Per order with lines: ``order_value`` (sum of line values) and ``lines``.

    Aggregating lines before any join keeps the join at order grain, so payments,
    reviews or orders never multiply against lines.
    """
    return items.groupBy("order_id").agg(
        F.sum(line_value()).alias("order_value"),
        F.count(F.lit(1)).alias("lines"),
    )


def with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer key is in the customer dimension, with the person id."""
    return orders.join(customers.select("customer_key", "customer_unique_id"), "customer_key")


def month_of(key: str) -> list[Column]:
    """``year`` and ``month_number`` of a ``yyyyMMdd`` key column."""
    return [key_year(F.col(key)).alias("year"), key_month(F.col(key)).alias("month_number")]


def is_late() -> Column:
    """Delivered after the estimated day (by calendar day, via the date keys)."""
    return F.col("delivered_customer_date_key") > F.col("estimated_delivery_date_key")
