"""The raw, silver and star tables of a folder, each planned when a query first asks for it.

Nothing is kept between queries: every call reads the folder as it is then, opens only
the tables that its query uses, and leaves column pruning and filters to the Parquet scans.

Reports, exploratory queries and measures join facts to dimensions but never show a surrogate
key, so their star uses the rows' own ids as keys and numbers nothing.  For reads of a stored,
published star see :mod:`mercato.plans.warehouse`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mercato.functions.dates import CALENDAR_END, CALENDAR_START
from mercato.plans import silver as sv
from mercato.plans import star as st
from mercato.plans.calendar import dim_date
from mercato.sources.raw import RAW_TABLES, read_raw


class Tables:
    """Tables as attributes, each made on first use."""

    def __init__(self, **makers: Callable[[], DataFrame]):
        self._makers = makers

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._makers:
            raise AttributeError(name)
        table = self._makers[name]()
        setattr(self, name, table)
        return table

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in self._makers]


def raw_for(spark: SparkSession, folder: str) -> Tables:
    return Tables(**{table: partial(read_raw, spark, folder, table) for table in RAW_TABLES})


def silver_for(spark: SparkSession, folder: str, renumber: bool = True) -> Tables:
    """The cleaned tables.  Without ``renumber``, lines and payments keep the numbers they came with."""
    raw = raw_for(spark, folder)
    return Tables(
        geolocation=lambda: sv.silver_geolocation(raw.geolocation),
        category_translation=lambda: sv.silver_category_translation(raw.category_translation),
        products=lambda: sv.silver_products(raw.products),
        sellers=lambda: sv.silver_sellers(raw.sellers),
        customers=lambda: sv.silver_customers(raw.customers),
        orders=lambda: sv.silver_orders(raw.order_headers),
        dim_date=lambda: dim_date(spark, CALENDAR_START, CALENDAR_END),
        order_payments=lambda: (sv.silver_order_payments if renumber else sv.repair_installments)(raw.order_payments),
        order_reviews=lambda: sv.silver_order_reviews(raw.order_reviews),
        order_items=lambda: sv.silver_order_items(raw.order_items) if renumber else raw.order_items,
    )


def _star(silver: Tables, assign: Callable, lookup: Callable[[str], DataFrame]) -> Tables:
    return Tables(
        dim_date=lambda: silver.dim_date,
        dim_customer=lambda: st.dim_customer(silver.customers, silver.geolocation, assign),
        dim_seller=lambda: st.dim_seller(silver.sellers, silver.geolocation, assign),
        dim_product=lambda: st.dim_product(silver.products, silver.category_translation, assign),
        dim_geography=lambda: st.dim_geography(silver.geolocation, assign),
        fact_orders=lambda: st.fact_orders(silver.orders, lookup("customer")),
        fact_order_items=lambda: st.fact_order_items(silver.order_items, lookup("product"), lookup("seller")),
        fact_payments=lambda: st.fact_payments(silver.order_payments, st.fact_orders(silver.orders, lookup("customer"))),
        fact_reviews=lambda: st.fact_reviews(silver.order_reviews, st.fact_orders(silver.orders, lookup("customer"))),
    )


def star_for(spark: SparkSession, folder: str) -> Tables:
    """The star for reports: its keys are the rows' own ids."""
    silver = silver_for(spark, folder, renumber=False)
    return _star(silver, st.own_ids, lambda kind: st.known_ids(getattr(silver, f"{kind}s"), f"{kind}_key"))


def numbered_star_for(spark: SparkSession, folder: str) -> Tables:
    """The star with dense surrogate keys, as it is stored."""
    star = _star(silver_for(spark, folder), st.number_rows, lambda kind: getattr(star, f"dim_{kind}"))
    return star
