"""Write small raw extracts built by a test, so jobs run through their normal entry points."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.raw import RAW_TABLES
from mercato.sources.schemas import RAW_SCHEMAS

D = Decimal
T = dt.datetime

HEADER = ("product_category_name", "product_category_name_english")


def write_raw(spark, folder: str, **tables) -> str:
    """Write every raw table (empty unless given) as ``folder/<table>.parquet``."""
    for name in RAW_TABLES:
        rows = tables.get(name, [])
        if name == "category_translation" and not rows:
            rows = [HEADER]
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def order(order_id, customer_id, status="delivered", purchase=T(2017, 1, 5, 10), approved=None, carrier=None,
          delivered=None, estimate=None):
    return (order_id, customer_id, status, purchase, approved, carrier, delivered, estimate)


def customer(customer_id, person, zip_code=1000, city="campinas", state="SP"):
    return (customer_id, person, zip_code, city, state)


def item(order_id, line, product="p1", seller="s1", limit=T(2017, 1, 8), price="10.00", freight="0.00"):
    return (order_id, line, product, seller, limit, D(price) if price is not None else None, D(freight) if freight is not None else None)


def payment(order_id, seq, kind="credit_card", installments=1, value="10.00"):
    return (order_id, seq, kind, installments, D(value))


def review(review_id, order_id, score=5, title=None, message=None, created=T(2017, 1, 20), answered=T(2017, 1, 21)):
    return (review_id, order_id, score, title, message, created, answered)
