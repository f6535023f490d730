"""Data-quality checks for the raw marketplace tables, the silver layer and the star."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.functions.text import is_blank
from mercato.operators.numbering import number_rows
from mercato.operators.quality import (
    RowCheck,
    count_row_checks,
    dependency_conflicts as _dependency_conflicts,
    null_blank_profile,
    orphan_count,
    outside,
    repeated_keys,
)
from mercato.plans.profiles import price_spread_by_product, text_pattern_checks
from mercato.plans.silver import Silver, readable_number, silver_category_translation, silver_geolocation
from mercato.plans.star import Star
from mercato.sources.raw import Raw

# Valid Brazilian state codes.
STATES = ("AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
          "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO")
# Valid order statuses.
ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable")
# Valid payment types.
PAYMENT_TYPES = ("credit_card", "debit_card", "boleto", "voucher", "not_defined", "paypal")

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# Plausible upper bounds: (table, column, bound).
UPPER_BOUNDS = (
    ("products", "product_name_lenght", 200),
    ("products", "product_description_lenght", 2000),
    ("products", "product_photos_qty", 20),
    ("products", "product_weight_g", 50000),
    ("products", "product_length_cm", 500),
    ("products", "product_height_cm", 500),
    ("products", "product_width_cm", 500),
    ("order_items", "price", 5000),
    ("order_items", "freight_value", 500),
    ("order_payments", "payment_installments", 24),
    ("order_payments", "payment_value", 10000),
)

# Earliest plausible review date and the plausible years of shipping limits.
REVIEW_WINDOW_START = dt.datetime(2016, 1, 1)
SHIPPING_YEARS = (2016, 2020)

HEADER_CATEGORY = "product_category_name"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _one_row(spark: SparkSession, **values: Column) -> DataFrame:
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def _translation_without_header(raw: DataFrame) -> DataFrame:
    return raw.where(~F.col("column1").eqNullSafe(F.lit(HEADER_CATEGORY)))


def column_null_profile(raw: Raw) -> DataFrame:
    """NULLs, blank text and missing values for every column of the raw tables."""
    parts = []
    for name, df in raw.items():
        if name == "category_translation":
            df = _translation_without_header(df)
        parts.append(null_blank_profile(df, name))
    return _union(parts)


DUPLICATE_KEYS = (
    ("order_headers", ("order_id",)),
    ("customers", ("customer_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("order_reviews", ("review_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("geolocation", ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")),
)


def duplicate_key_report(raw: Raw) -> DataFrame:
    """Raw key values that occur more than once."""
    return _union([repeated_keys(getattr(raw, t), list(keys), t) for t, keys in DUPLICATE_KEYS])


ORDER_TIME_PAIRS = (
    ("order_purchase_timestamp", "order_approved_at"),
    ("order_approved_at", "order_delivered_carrier_date"),
    ("order_purchase_timestamp", "order_delivered_carrier_date"),
    ("order_delivered_carrier_date", "order_delivered_customer_date"),
    ("order_purchase_timestamp", "order_delivered_customer_date"),
    ("order_purchase_timestamp", "order_estimated_delivery_date"),
    ("order_approved_at", "order_estimated_delivery_date"),
)
ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _as_of(as_of: dt.datetime | None) -> Column:
    """The reference time for 'future' checks: given, or the session's current time."""
    if as_of is None:
        return F.localtimestamp().cast("timestamp_ntz")
    return F.lit(as_of).cast("timestamp_ntz")


def event_time_checks(now: Column) -> dict[str, list[RowCheck]]:
    """Events recorded out of order, dates outside the plausible window or in the future, per raw table."""
    orders = [RowCheck(later, f"{later}<{earlier}", F.col(later) < F.col(earlier)) for earlier, later in ORDER_TIME_PAIRS]
    orders += [RowCheck(c, f"{c}>as_of", F.col(c) > now) for c in ORDER_TIMES]
    created = F.col("review_creation_date")
    reviews = [
        RowCheck("review_answer_timestamp", "review_answer_timestamp<review_creation_date", F.col("review_answer_timestamp") < created),
        RowCheck("review_creation_date", "review_creation_date_window", (created < F.lit(REVIEW_WINDOW_START)) | (created > now)),
    ]
    items = [RowCheck("shipping_limit_date", "shipping_limit_date_window", ~F.year("shipping_limit_date").between(*SHIPPING_YEARS))]
    return {"order_headers": orders, "order_reviews": reviews, "order_items": items}


def _early_shipping_limits(raw: Raw) -> DataFrame:
    """Lines whose shipping limit precedes the order's purchase."""
    paired = raw.order_items.select("order_id", "shipping_limit_date").join(
        raw.order_headers.select("order_id", "order_purchase_timestamp"), "order_id"
    )
    early = F.col("shipping_limit_date") < F.col("order_purchase_timestamp")
    return count_row_checks(paired, [RowCheck("shipping_limit_date", "shipping_limit_date<order_purchase_timestamp", early)], "order_items")


def event_time_violations(raw: Raw, as_of: dt.datetime | None = None) -> DataFrame:
    """Events recorded out of order, dates outside the plausible window or in the future."""
    parts = [count_row_checks(getattr(raw, t), checks, t) for t, checks in event_time_checks(_as_of(as_of)).items()]
    return _union([*parts, _early_shipping_limits(raw)]).select("table_name", F.col("check").alias("rule"), "violations")


def _sequence_checks(df: DataFrame, number: str, table: str, with_position: bool) -> list[DataFrame]:
    numbered = df.select("order_id", F.col(number).alias("_n")).where(F.col("_n").isNotNull())
    spark = df.sparkSession
    out = []
    if with_position:
        pos = number_rows(numbered, ["_n"], "_pos", group_by=["order_id"])
        out.append(("position", pos.agg(F.count_if(F.col("_pos") != F.col("_n"))).scalar()))
    starts = numbered.groupBy("order_id").agg(F.min("_n").alias("_first"))
    out.append(("start", starts.agg(F.count_if(F.col("_first") != 1)).scalar()))
    # Neighbours in number order differ by exactly 1 only between a value and the next
    # value up, once per such pair of distinct values; every other neighbour pair
    # (repeats included) is a gap.  No window is needed, so a huge order is no problem.
    per_order = numbered.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    values = numbered.select("order_id", "_n").distinct()
    steps = values.join(values.select("order_id", (F.col("_n") - 1).alias("_n")), ["order_id", "_n"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_steps")
    )
    gaps = per_order.join(steps, "order_id", "left").agg(
        F.sum(F.col("_rows") - 1 - F.coalesce(F.col("_steps"), F.lit(0)))
    ).scalar()
    out.append(("gap", gaps))
    return [
        spark.range(1).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.coalesce(v, F.lit(0)).cast("long").alias("violations"))
        for rule, v in out
    ]


def sequence_violations(raw: Raw) -> DataFrame:
    """Line and payment numbers that do not run 1..n within each order."""
    parts = _sequence_checks(raw.order_items, "order_item_id", "order_items", True)
    parts += _sequence_checks(raw.order_payments, "payment_sequential", "order_payments", False)
    return _union(parts)


def payment_checks() -> list[RowCheck]:
    """Installment rules, zero and negative payment values."""
    t, n, v = F.col("payment_type"), F.col("payment_installments"), F.col("payment_value")
    return [
        RowCheck("payment_installments", "debit_installments", (t == "debit_card") & (n != 1)),
        RowCheck("payment_installments", "credit_installments", (t == "credit_card") & (n < 1)),
        RowCheck("payment_installments", "single_installment", t.isin("boleto", "voucher") & (n > 1)),
        RowCheck("payment_value", "zero_value", v == 0),
        RowCheck("payment_value", "negative_value", v < 0),
    ]


def _nonpositive_totals(payments: DataFrame) -> DataFrame:
    """The number of orders whose payments add up to zero or less."""
    totals = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_t"))
    return totals.agg(F.count_if(F.col("_t") <= 0).cast("long").alias("violations"))


def payment_rule_violations(raw: Raw) -> DataFrame:
    """Installment rules, non-positive order totals, zero and negative payment values."""
    rows = count_row_checks(raw.order_payments, payment_checks(), "order_payments").select(F.col("check").alias("rule"), "violations")
    return rows.unionByName(_nonpositive_totals(raw.order_payments).select(F.lit("nonpositive_total").alias("rule"), "violations"))


def coordinate_checks(points: DataFrame, z: float = 3.0) -> list[RowCheck]:
    """Unreadable, out-of-range and outlying coordinates, for rows of ``points``."""
    lat_text, lng_text = F.col("geolocation_lat"), F.col("geolocation_lng")
    lat, lng = readable_number(lat_text), readable_number(lng_text)
    stats = points.agg(F.avg(lat).alias("m"), F.stddev_samp(lat).alias("s"))
    mean, sd = stats.select("m").scalar(), stats.select("s").scalar()
    return [
        RowCheck("geolocation_lat", "lat_unreadable", lat_text.isNotNull() & lat.isNull()),
        RowCheck("geolocation_lng", "lng_unreadable", lng_text.isNotNull() & lng.isNull()),
        RowCheck("geolocation_lat", "lat_out_of_range", F.abs(lat) > 90),
        RowCheck("geolocation_lng", "lng_out_of_range", F.abs(lng) > 180),
        RowCheck("geolocation_lat", "lat_outlier", F.abs(lat - mean) > F.lit(z) * sd),
    ]


def geolocation_coordinate_checks(raw: Raw, z: float = 3.0) -> DataFrame:
    """Unreadable, out-of-range and outlying coordinates among zip-code points."""
    return count_row_checks(raw.geolocation, coordinate_checks(raw.geolocation, z), "geolocation").select(F.col("check").alias("rule"), "violations")


#: Columns that should decide another one: (table, key, value).
DEPENDENCIES = (
    ("geolocation", "geolocation_zip_code_prefix", "geolocation_state"),
    ("geolocation", "geolocation_zip_code_prefix", "geolocation_city"),
    ("customers", "customer_zip_code_prefix", "customer_state"),
    ("customers", "customer_zip_code_prefix", "customer_city"),
    ("customers", "customer_city", "customer_state"),
    ("customers", "customer_unique_id", "customer_id"),
    ("sellers", "seller_zip_code_prefix", "seller_city"),
    ("category_translation", "column1", "column2"),
    ("category_translation", "column2", "column1"),
)


def _dependencies(raw: Raw) -> list[tuple[str, str, str, DataFrame]]:
    is_header = (F.col("column1") == HEADER_CATEGORY) & (F.col("column2") == "product_category_name_english")
    translation = raw.category_translation.where(~is_header.eqNullSafe(F.lit(True)))
    tables = {t: translation if t == "category_translation" else getattr(raw, t) for t, _, _ in DEPENDENCIES}
    return [(t, k, v, _dependency_conflicts(tables[t], k, v, t)) for t, k, v in DEPENDENCIES]


def dependency_conflicts(raw: Raw) -> DataFrame:
    """Keys mapped to more than one value (values compared trimmed and lower-cased)."""
    return _union([conflicts for _, _, _, conflicts in _dependencies(raw)])


def orphan_key_report(raw: Raw) -> DataFrame:
    """Child rows whose reference finds no parent, on seven relationships."""
    spark = raw.order_headers.sparkSession
    geo = silver_geolocation(raw.geolocation)
    names = silver_category_translation(raw.category_translation)
    rels = [
        ("order_headers", "customer_id", orphan_count(raw.order_headers, F.col("customer_id"), raw.customers, F.col("customer_id"))),
        ("order_items", "order_id", orphan_count(raw.order_items, F.col("order_id"), raw.order_headers, F.col("order_id"))),
        ("order_items", "product_id", orphan_count(raw.order_items, F.col("product_id"), raw.products, F.col("product_id"))),
        ("order_items", "seller_id", orphan_count(raw.order_items, F.col("seller_id"), raw.sellers, F.col("seller_id"))),
        ("order_payments", "order_id", orphan_count(raw.order_payments, F.col("order_id"), raw.order_headers, F.col("order_id"))),
        (
            "sellers",
            "seller_zip_code_prefix",
            orphan_count(raw.sellers, F.col("seller_zip_code_prefix"), geo, F.col("geolocation_zip_code_prefix")),
        ),
        (
            "products",
            "product_category_name",
            orphan_count(raw.products, F.trim("product_category_name"), names, F.trim("product_category_name")),
        ),
    ]
    return _union(
        [
            spark.range(1).select(F.lit(t).alias("child_table"), F.lit(c).alias("child_column"), n.cast("long").alias("orphan_rows"))
            for t, c, n in rels
        ]
    )


def value_bound_checks(raw: Raw) -> dict[str, list[RowCheck]]:
    """Domain, sign and upper-bound checks per raw table."""
    checks: dict[str, list[RowCheck]] = {t: [] for t in ("customers", "sellers", "geolocation", "order_headers", "order_payments", "products", "order_items")}

    def state(c):
        return outside(STATES, F.upper(F.trim(F.col(c))))

    checks["customers"].append(RowCheck("customer_state", "domain", state("customer_state")))
    checks["sellers"].append(RowCheck("seller_state", "domain", state("seller_state")))
    checks["geolocation"].append(RowCheck("geolocation_state", "domain", state("geolocation_state")))
    checks["order_headers"].append(RowCheck("order_status", "domain", outside(ORDER_STATUSES, F.col("order_status"))))
    checks["order_payments"].append(RowCheck("payment_type", "domain", outside(PAYMENT_TYPES, F.col("payment_type"))))
    for c in PRODUCT_MEASURES:
        checks["products"].append(RowCheck(c, "negative", F.col(c) < 0))
    checks["order_items"].append(RowCheck("freight_value", "negative", F.col("freight_value") < 0))
    checks["order_payments"].append(RowCheck("payment_installments", "negative", F.col("payment_installments") < 0))
    checks["order_payments"].append(RowCheck("payment_value", "negative", F.col("payment_value") < 0))
    checks["order_items"].append(RowCheck("order_item_id", "below_one", F.col("order_item_id") < 1))
    checks["order_items"].append(RowCheck("price", "nonpositive", F.col("price") <= 0))
    for c in PRODUCT_MEASURES:
        checks["products"].append(RowCheck(c, "zero", F.col(c) == 0))
    checks["order_payments"].append(RowCheck("payment_value", "zero", F.col("payment_value") == 0))
    for t, c, bound in UPPER_BOUNDS:
        checks[t].append(RowCheck(c, "above", F.col(c) > bound))
    return checks


def value_bound_violations(raw: Raw) -> DataFrame:
    """Values outside their domain, sign or upper bound; one scan per table."""
    parts = [count_row_checks(getattr(raw, t), cs, t) for t, cs in value_bound_checks(raw).items()]
    return _union(parts).select("table_name", "column_name", F.col("check").alias("rule"), "violations")


def gold_integrity_checks(star: Star) -> DataFrame:
    """Repeated surrogate keys in four dimensions; fact rows missing either dimension link."""
    spark = star.fact_orders.sparkSession
    parts = []
    for dim, key in (("dim_customer", "customer_key"), ("dim_seller", "seller_key"), ("dim_product", "product_key"), ("dim_date", "date_key")):
        repeats = getattr(star, dim).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1)).scalar()
        parts.append(spark.range(1).select(F.lit("key_repeat").alias("check"), F.lit(dim).alias("table_name"), repeats.cast("long").alias("violations")))
    links = (
        ("fact_orders", ("customer_key", star.dim_customer, "customer_key"), ("purchase_date_key", star.dim_date, "date_key")),
        ("fact_order_items", ("product_key", star.dim_product, "product_key"), ("seller_key", star.dim_seller, "seller_key")),
        ("fact_payments", ("customer_key", star.dim_customer, "customer_key"), ("payment_date_key", star.dim_date, "date_key")),
        ("fact_reviews", ("customer_key", star.dim_customer, "customer_key"), ("review_creation_date_key", star.dim_date, "date_key")),
    )
    for fact, (k1, d1, dk1), (k2, d2, dk2) in links:
        f = getattr(star, fact).select(F.col(k1).alias("_a"), F.col(k2).alias("_b"))
        a = d1.select(F.col(dk1).alias("_a")).distinct().withColumn("_ha", F.lit(True))
        b = d2.select(F.col(dk2).alias("_b")).distinct().withColumn("_hb", F.lit(True))
        missing = f.join(a, "_a", "left").join(b, "_b", "left").agg(
            F.count_if(F.col("_ha").isNull() | F.col("_hb").isNull())
        ).scalar()
        parts.append(spark.range(1).select(F.lit("fact_link").alias("check"), F.lit(fact).alias("table_name"), missing.cast("long").alias("violations")))
    return _union(parts)


def _basic_checks(df: DataFrame) -> list[RowCheck]:
    """Missing, blank and padded values of every column."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        checks.append(RowCheck(f.name, "null", c.isNull()))
        if isinstance(f.dataType, StringType):
            checks += [RowCheck(f.name, "blank", is_blank(c)), RowCheck(f.name, "padding", c != F.trim(c))]
    return checks


def row_checks(tables: Raw, as_of: dt.datetime | None = None) -> dict[str, list[RowCheck]]:
    """Every check that looks at one row at a time, per table.  A check that several reports share appears once."""
    sources = [
        {name: _basic_checks(df) for name, df in tables.items()},
        value_bound_checks(tables),
        event_time_checks(_as_of(as_of)),
        {"order_payments": payment_checks(), "geolocation": coordinate_checks(tables.geolocation)},
        text_pattern_checks(),
    ]
    return {
        name: list({(c.column, c.check): c for source in sources for c in source.get(name, [])}.values()) for name, _ in tables.items()
    }


def group_checks(tables: Raw) -> list[tuple[str, str, str, DataFrame]]:
    """Every check that compares rows: table, column, check, and a one-row DataFrame with the number of violations."""

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations"))

    out = [(t, ",".join(keys), "repeated_key", rows(repeated_keys(getattr(tables, t), list(keys), t))) for t, keys in DUPLICATE_KEYS]
    out += [(t, key, f"several_{value}", rows(conflicts)) for t, key, value, conflicts in _dependencies(tables)]
    out.append(("order_items", "shipping_limit_date", "before_purchase", _early_shipping_limits(tables).select("violations")))
    out.append(("order_items", "product_id", "several_prices", rows(price_spread_by_product(tables))))
    out.append(("order_payments", "payment_value", "nonpositive_total", _nonpositive_totals(tables.order_payments)))
    return out


def check_layer(layer: str, tables: Raw, as_of: dt.datetime | None = None) -> DataFrame:
    """All checks on one layer's tables: layer, table_name, column_name, check, violations.

    Row checks are folded into one scan per table; each check that compares rows adds an aggregation.
    """
    columns = ["table_name", "column_name", "check", "violations"]
    checks = row_checks(tables, as_of)
    parts = [count_row_checks(df, checks[name], name) for name, df in tables.items()]
    parts += [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check"), "violations") for t, c, k, df in group_checks(tables)]
    orphans = orphan_key_report(tables)
    parts.append(orphans.select(F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"), F.lit("orphan").alias("check"), F.col("orphan_rows").alias("violations")))
    numbers = F.when(F.col("table_name") == "order_items", "order_item_id").otherwise("payment_sequential")
    sequences = sequence_violations(tables)
    parts.append(sequences.select("table_name", numbers.alias("column_name"), F.concat(F.lit("sequence_"), "rule").alias("check"), "violations"))
    return _union([p.select(*columns) for p in parts]).select(F.lit(layer).alias("layer"), *columns)


def silver_like_raw(silver: Silver) -> Raw:
    """The cleaned tables under the names and with the columns of the raw ones, so that the same checks apply."""
    points, names = silver.geolocation, silver.category_translation
    as_text = {c: F.col(c).cast("decimal(12,6)").cast("string") for c in ("geolocation_lat", "geolocation_lng")}
    return Raw(
        order_headers=silver.orders,
        customers=silver.customers,
        geolocation=points.withColumns(as_text),
        order_items=silver.order_items,
        order_payments=silver.order_payments,
        order_reviews=silver.order_reviews,
        products=silver.products,
        sellers=silver.sellers,
        category_translation=names.toDF("column1", "column2"),
    )


def quality_suite(raw: Raw, silver: Silver, as_of: dt.datetime | None = None) -> DataFrame:
    """Every check on bronze and on silver; comparing the two layers shows what the cleaning fixed."""
    bronze = Raw(**{name: _translation_without_header(df) if name == "category_translation" else df for name, df in raw.items()})
    return check_layer("bronze", bronze, as_of).unionByName(check_layer("silver", silver_like_raw(silver), as_of))
