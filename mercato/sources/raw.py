"""Reading the nine raw extracts with their declared schemas.

Parquet extracts are conformed to the declared schema with strict casts: a value that its
declared type cannot hold unchanged fails the read, whether or not the session uses ANSI mode.  CSV extracts are parsed with the declared schema and ``FAILFAST``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from mercato.sources.schemas import RAW_SCHEMAS

# Load order of the raw tables (the order the silver load consumes them).
RAW_TABLES = (
    "order_headers",
    "customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)


_EXACT = "decimal(38,10)"


def _strict_cast(column: Column, name: str, target: DataType) -> Column:
    """The value in its declared type; an error where it has none or would be rounded or cut."""
    value = column.try_cast(target)
    same = value.isNotNull()
    if isinstance(target, (IntegralType, DecimalType)):
        same = value.cast(_EXACT) == column.try_cast(_EXACT)
    message = F.concat(F.lit(f"{name}: not a {target.simpleString()}: "), column.cast("string"))
    return F.when(column.isNull() | F.coalesce(same, F.lit(False)), value).otherwise(F.raise_error(message).cast(target))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in declared order, cast strictly to declared types."""
    schema = RAW_SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        src = df.schema[field.name].dataType
        c = F.col(field.name)
        cols.append((c if src == field.dataType else _strict_cast(c, f"{table}.{field.name}", field.dataType)).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet`` and conform it to the declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return conform(df, table)


def read_raw_csv(spark: SparkSession, path: str, table: str, header: bool = True) -> DataFrame:
    """Read a raw CSV extract with the declared schema; malformed values fail the read.

    Quoted fields may span lines (review messages do) and quotes are escaped by
    doubling, as spreadsheet exports write them.  Surrounding spaces are kept, since
    the cleaning rules (and the quality checks) depend on them.  The translation file is read
    without a header so that its header line stays a data row, as it does in bronze.
    """
    schema = RAW_SCHEMAS[table]
    if table == "category_translation":
        header = False
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


@dataclass(frozen=True)
class Raw:
    """The nine raw (bronze) tables."""

    order_headers: DataFrame
    customers: DataFrame
    geolocation: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_translation: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def load_raw(spark: SparkSession, folder: str) -> Raw:
    """All nine raw tables from a folder of ``<table>.parquet`` extracts."""
    return Raw(**{t: read_raw(spark, folder, t) for t in RAW_TABLES})


def load_raw_csv(spark: SparkSession, folder: str, header: bool = True) -> Raw:
    """All nine raw tables from ``{folder}/<table>.csv`` exports, parsed with declared schemas."""
    return Raw(**{t: read_raw_csv(spark, f"{folder.rstrip('/')}/{t}.csv", t, header) for t in RAW_TABLES})
