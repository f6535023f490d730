"""Profiles of the raw tables: text patterns, value frequencies, time coverage and more.

Each profile scans a table once (row-level rules are folded into one aggregation)
or aggregates map-side before shuffling; none of them needs a group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StringType, TimestampNTZType

from mercato.functions.aggs import int_avg
from mercato.operators.quality import RowCheck, as_text, count_row_checks
from mercato.sources.exports import exact_value
from mercato.sources.raw import Raw

IDS = (
    ("order_headers", "order_id"),
    ("order_headers", "customer_id"),
    ("customers", "customer_id"),
    ("customers", "customer_unique_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("order_payments", "order_id"),
    ("order_reviews", "review_id"),
    ("order_reviews", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)

# Text rules: (table, column, rule, kind, argument).  Kinds: "length" (lo, hi) on the
# text without trailing spaces; "charset" a character class that must not occur
# (empty text also fails); "format" a pattern the whole text must match; "lacks"
# a class of which the text must hold at least one character; "padding" leading or
# trailing spaces; "not_upper" / "not_lower" text that changes when case-folded.
TEXT_RULES = (
    [(t, c, "id_length", "length", (32, 32)) for t, c in IDS]
    + [(t, c, "id_format", "format", "[0-9a-f]{32}") for t, c in IDS]
    + [
        ("geolocation", "geolocation_zip_code_prefix", "zip_length", "length", (1, 5)),
        ("customers", "customer_zip_code_prefix", "zip_length", "length", (5, 5)),
        ("sellers", "seller_zip_code_prefix", "zip_length", "length", (5, 5)),
        ("geolocation", "geolocation_zip_code_prefix", "zip_digits", "charset", "[^0-9]"),
        ("customers", "customer_zip_code_prefix", "zip_digits", "charset", "[^0-9]"),
        ("sellers", "seller_zip_code_prefix", "zip_digits", "charset", "[^0-9]"),
        ("geolocation", "geolocation_city", "city_length", "length", (2, 40)),
        ("customers", "customer_city", "city_length", "length", (3, 2**31 - 1)),
        ("sellers", "seller_city", "city_length", "length", (0, 100)),
        ("geolocation", "geolocation_city", "city_letters", "charset", "[^a-zA-ZÀ-ÿ ]"),
        ("customers", "customer_city", "city_letters", "charset", "[^a-zA-ZÀ-ÿ ]"),
        ("sellers", "seller_city", "city_letters", "charset", "[^a-zA-ZÀ-ÿ ]"),
        ("geolocation", "geolocation_city", "city_has_letter", "lacks", "[A-Za-z]"),
        ("customers", "customer_city", "city_has_letter", "lacks", "[A-Za-z]"),
        ("sellers", "seller_city", "city_has_letter", "lacks", "[A-Za-z]"),
        ("geolocation", "geolocation_city", "padding", "padding", None),
        ("customers", "customer_city", "padding", "padding", None),
        ("sellers", "seller_city", "padding", "padding", None),
        ("geolocation", "geolocation_city", "case", "not_lower", None),
        ("customers", "customer_city", "case", "not_lower", None),
        ("sellers", "seller_city", "case", "not_lower", None),
        ("geolocation", "geolocation_state", "state_format", "format", "[A-Za-z]{2}"),
        ("customers", "customer_state", "state_format", "format", "[A-Za-z]{2}"),
        ("sellers", "seller_state", "state_format", "format", "[A-Za-z]{2}"),
        ("geolocation", "geolocation_state", "case", "not_upper", None),
        ("customers", "customer_state", "case", "not_upper", None),
        ("sellers", "seller_state", "case", "not_upper", None),
        ("geolocation", "geolocation_state", "padding", "padding", None),
        ("customers", "customer_state", "padding", "padding", None),
        ("sellers", "seller_state", "padding", "padding", None),
        ("products", "product_category_name", "category_charset", "charset", "[^a-z_]"),
        ("products", "product_category_name", "padding", "padding", None),
        ("category_translation", "column1", "category_charset", "charset", "[^a-z_]"),
        ("category_translation", "column2", "category_charset", "charset", "[^a-z0-9_]"),
        ("category_translation", "column1", "padding", "padding", None),
        ("category_translation", "column2", "padding", "padding", None),
        ("order_reviews", "review_comment_message", "has_ascii", "lacks", "[ -~]"),
        ("order_reviews", "review_comment_title", "has_ascii", "lacks", "[ -~]"),
        ("order_reviews", "review_comment_message", "padding", "padding", None),
        ("order_reviews", "review_comment_title", "padding", "padding", None),
    ]
)


def _rule(text: Column, kind: str, arg) -> Column:
    if kind == "length":
        lo, hi = arg
        return ~F.length(F.rtrim(text)).between(lo, hi)
    if kind == "charset":
        return text.rlike(arg) | (text == "")
    if kind == "format":
        return ~text.rlike(f"^(?:{arg})\\z")
    if kind == "lacks":
        return ~text.rlike(arg)
    if kind == "padding":
        return text != F.trim(text)
    if kind == "not_upper":
        return text != F.upper(text)
    if kind == "not_lower":
        return text != F.lower(text)
    raise ValueError(kind)


def _translation(raw: Raw) -> DataFrame:
    return raw.category_translation.where(~F.col("column1").eqNullSafe(F.lit("product_category_name")))


def text_pattern_checks() -> dict[str, list[RowCheck]]:
    """The text rules as checks per raw table."""
    by_table: dict[str, list[RowCheck]] = {}
    for t, c, rule, kind, arg in TEXT_RULES:
        by_table.setdefault(t, []).append(RowCheck(c, rule, _rule(F.col(c).cast("string"), kind, arg)))
    return by_table


def text_pattern_violations(raw: Raw) -> DataFrame:
    """Lengths, character sets, formats, padding and case of identifier and label text."""
    tables = dict(raw.items()) | {"category_translation": _translation(raw)}
    parts = [count_row_checks(tables[t], checks, t) for t, checks in text_pattern_checks().items()]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", F.col("check").alias("rule"), "violations")


FREQUENCY_COLUMNS = (
    ("order_headers", "order_status"),
    ("order_payments", "payment_type"),
    ("order_payments", "payment_installments"),
    ("order_reviews", "review_score"),
    ("customers", "customer_state"),
    ("sellers", "seller_state"),
    ("geolocation", "geolocation_state"),
    ("products", "product_category_name"),
    ("products", "product_photos_qty"),
)


def value_frequencies(raw: Raw) -> DataFrame:
    """Rows per value of the categorical columns (exact text; NULL written 'NULL')."""
    parts = [
        getattr(raw, t)
        .groupBy(F.col(c).alias("_v"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), as_text(F.col("_v")).alias("value"), "rows")
        for t, c in FREQUENCY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


TIMESTAMPS = (
    ("order_headers", "order_purchase_timestamp"),
    ("order_headers", "order_approved_at"),
    ("order_headers", "order_delivered_carrier_date"),
    ("order_headers", "order_delivered_customer_date"),
    ("order_headers", "order_estimated_delivery_date"),
    ("order_items", "shipping_limit_date"),
    ("order_reviews", "review_creation_date"),
    ("order_reviews", "review_answer_timestamp"),
)


def timestamp_coverage(raw: Raw) -> DataFrame:
    """Earliest and latest value and NULL count of every timestamp column."""
    parts = [
        getattr(raw, t).agg(
            F.min(c).alias("earliest"), F.max(c).alias("latest"), F.count_if(F.col(c).isNull()).alias("nulls")
        ).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "earliest", "latest", "nulls")
        for t, c in TIMESTAMPS
    ]
    return reduce(DataFrame.unionByName, parts)


def monthly_event_volume(raw: Raw) -> DataFrame:
    """Rows per year and month of each order timestamp (NULL timestamps form one group)."""
    parts = [
        raw.order_headers.groupBy(F.year(c).alias("year"), F.month(c).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(c).alias("column_name"), "year", "month_number", "rows")
        for t, c in TIMESTAMPS
        if t == "order_headers"
    ]
    return reduce(DataFrame.unionByName, parts)


def price_spread_by_product(raw: Raw) -> DataFrame:
    """Products sold at more than one price: lines, distinct prices, lowest and highest."""
    per = raw.order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per.where(F.col("distinct_prices") > 1)


LENGTH_COLUMNS = (
    ("customers", "customer_city"),
    ("sellers", "seller_city"),
    ("geolocation", "geolocation_city"),
    ("order_reviews", "review_comment_title"),
    ("order_reviews", "review_comment_message"),
    ("products", "product_category_name"),
)


def text_length_profile(raw: Raw) -> DataFrame:
    """Shortest, longest and truncated mean length (trailing spaces ignored) of free text."""
    parts = []
    for t, c in LENGTH_COLUMNS:
        n = F.length(F.rtrim(F.col(c)))
        parts.append(
            getattr(raw, t)
            .agg(F.min(n).alias("min_length"), F.max(n).alias("max_length"), int_avg(n).alias("avg_length"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "min_length", "max_length", "avg_length")
        )
    return reduce(DataFrame.unionByName, parts)


def zip_diversity_by_state(raw: Raw) -> DataFrame:
    """Distinct zip codes per (trimmed, upper-cased) state among customers, sellers and points."""
    sources = [
        ("customers", raw.customers, "customer_state", "customer_zip_code_prefix"),
        ("sellers", raw.sellers, "seller_state", "seller_zip_code_prefix"),
        ("geolocation", raw.geolocation, "geolocation_state", "geolocation_zip_code_prefix"),
    ]
    parts = [
        df.groupBy(F.upper(F.trim(F.col(s))).alias("state"))
        .agg(F.count_distinct(z).alias("distinct_zips"))
        .select(F.lit(t).alias("table_name"), "state", "distinct_zips")
        for t, df, s, z in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def order_freight_totals(raw: Raw) -> DataFrame:
    """Lines, total freight and largest line freight per order."""
    return raw.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
        F.max("freight_value").alias("max_item_freight"),
    )


def column_value_profile(raw: Raw) -> DataFrame:
    """Rows against distinct values of every column, with range and mean of the numeric ones."""
    parts = []
    for table, df in raw.items():
        df = _translation(raw) if table == "category_translation" else df
        totals, columns = [F.count(F.lit(1)).alias("row_count")], []
        for f in df.schema.fields:
            c = F.col(f.name)
            numbers = [F.min(c), F.max(c), F.try_divide(F.sum(c).cast("double"), F.count(c))] if isinstance(f.dataType, NumericType) else [F.lit(None)] * 3
            low, high, mean = (x.cast("double").alias(n) for x, n in zip(numbers, ("min_value", "max_value", "mean_value")))
            totals.append(F.struct(F.count_distinct(c).alias("distinct_count"), low, high, mean).alias(f.name))
            columns.append(F.struct(F.lit(f.name).alias("column_name"), c.alias("found")))
        one = df.agg(*totals).select("row_count", F.inline(F.array(*columns)))
        surplus = F.col("row_count") - F.col("found.distinct_count")
        parts.append(
            one.select(
                F.lit(table).alias("table_name"), "column_name", "row_count", "found.distinct_count", surplus.alias("surplus_count"),
                "found.min_value", "found.max_value", "found.mean_value",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def value_shape_histogram(raw: Raw) -> DataFrame:
    """Values of every id, city and state column by length (without trailing spaces) and letter case."""
    parts = []
    for table, df in raw.items():
        named = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name.endswith(("_id", "_city", "_state"))]
        if named:
            pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in named])
            parts.append(df.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    value = F.col("value")
    case = F.when(value == F.upper(value), "UPPERCASE").when(value == F.lower(value), "lowercase").otherwise("Mixed Case")
    values = reduce(DataFrame.unionByName, parts).where(value.isNotNull()).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("table_name", "column_name", F.length(F.rtrim(value)).alias("value_length"), case.alias("casing_type")).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_values")
    )


_NUMBER, _WHOLE = r"^[+-]?[0-9]+(\.[0-9]+)?\z", r"^[+-]?[0-9]+(\.0+)?\z"
#: What text columns must hold: (table, column, test of a good value, whether NULL is good too, problem).
CONVERSIONS = (
    ("geolocation", "geolocation_lat", lambda c: c.rlike(_NUMBER), True, "unreadable"),
    ("geolocation", "geolocation_lng", lambda c: c.rlike(_NUMBER), True, "unreadable"),
    ("customers", "customer_zip_code_prefix", lambda c: exact_value(c, IntegerType()).isNotNull(), False, "unreadable"),
    ("sellers", "seller_zip_code_prefix", lambda c: exact_value(c, IntegerType()).isNotNull(), False, "unreadable"),
    ("order_payments", "payment_value", lambda c: c.rlike(_NUMBER), False, "unreadable"),
    ("order_reviews", "review_creation_date", lambda c: exact_value(c, TimestampNTZType()).isNotNull(), False, "unreadable"),
    ("order_payments", "payment_sequential", lambda c: c.rlike(_WHOLE), True, "fractional"),
    ("order_payments", "payment_installments", lambda c: c.rlike(_WHOLE), True, "fractional"),
)


def type_misfit_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values of text columns that don't convert to the type the column needs, with their rows.

    ``tables`` holds the columns of CONVERSIONS as text.  Each table is scanned once, and no value stops the job.
    """
    parts = []
    for table in dict.fromkeys(t for t, *_ in CONVERSIONS):
        found = []
        for t, column, good, null_is_good, problem in CONVERSIONS:
            if t == table:
                value = F.col(column)
                fits = F.coalesce(good(value), F.lit(null_is_good))
                found.append(F.when(~fits, F.struct(F.lit(column).alias("column_name"), value.alias("raw_value"), F.lit(problem).alias("problem"))))
        misfits = tables[table].select(F.explode(F.array_compact(F.array(*found))).alias("m")).select("m.*")
        counted = misfits.groupBy("column_name", "raw_value", "problem").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
