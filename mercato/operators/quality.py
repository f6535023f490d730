"""Generic data-quality checks.

Row-level checks (NULLs, blanks, bounds, domains, patterns, time order) are
folded into one aggregation per table: a single scan computes every count with
``count_if`` and the result is unpivoted into one row per check.  Only checks that
compare rows with other rows (duplicates, dependencies, orphans, sequences) need
their own shuffle, and each of those aggregates map-side before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.functions.text import is_blank


@dataclass(frozen=True)
class RowCheck:
    """A named row predicate: rows for which ``violates`` is true are counted."""

    column: str
    check: str
    violates: Column


def count_row_checks(df: DataFrame, checks: Sequence[RowCheck], table: str) -> DataFrame:
    """One scan of ``df``; one output row (table_name, column_name, check, violations) per check.

    A predicate that is NULL (unknown) does not count as a violation.
    """
    if not checks:
        raise ValueError("no checks")
    aggs = [F.count_if(F.coalesce(c.violates, F.lit(False))).alias(f"_c{i}") for i, c in enumerate(checks)]
    counted = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.check).alias("check"),
                    F.col(f"_c{i}").cast("long").alias("violations"),
                )
                for i, c in enumerate(checks)
            ]
        )
    ).alias("_r")
    return counted.select(stack).select(F.lit(table).alias("table_name"), "_r.*")


def null_blank_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blank text (empty or only spaces) and their sum."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        blank = F.count_if(is_blank(F.col(c))) if c in text_cols else F.lit(0).cast("long")
        aggs.append(blank.alias(f"_b{i}"))
    counted = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_n{i}").cast("long").alias("null_count"),
                    F.col(f"_b{i}").cast("long").alias("blank_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("_r")
    return counted.select(F.col("_rows").alias("row_count"), rows).select(
        F.lit(table).alias("table_name"),
        "_r.column_name",
        F.col("row_count").cast("long").alias("row_count"),
        "_r.null_count",
        "_r.blank_count",
        (F.col("_r.null_count") + F.col("_r.blank_count")).alias("missing_count"),
    )


def as_text(c: Column) -> Column:
    """A value as text for reports, NULL written as 'NULL'."""
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def repeated_keys(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Key values occurring more than once, with their counts (NULLs group together)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *[as_text(F.col(k)) for k in keys]).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


def dependency_conflicts(df: DataFrame, key: str, value: str, table: str, fold: bool = True) -> DataFrame:
    """Key values mapped to more than one distinct non-NULL value.

    With ``fold`` the values are compared after trimming spaces and lower-casing.
    The distinct count is a two-level aggregation, so a hot key is combined map-side.
    """
    v = F.lower(F.trim(F.col(value).cast("string"))) if fold else F.col(value)
    counted = (
        df.select(F.col(key).alias("_k"), v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_k")
        .agg(F.count_distinct("_v").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
    )
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.lit(value).alias("value_column"),
        as_text(F.col("_k")).alias("key_value"),
        F.col("distinct_values").cast("long"),
    )


def orphan_count(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> Column:
    """Scalar count of child rows whose key finds no parent (a NULL key never matches)."""
    c = child.select(child_key.alias("_ck"))
    p = parent.select(parent_key.alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    return c.join(p, "_ck", "left_anti").agg(F.count(F.lit(1))).scalar()


def time_order(earlier: str, later: str) -> Column:
    """The later event is recorded before the earlier one (NULLs never violate)."""
    return F.col(later) < F.col(earlier)


def outside(values: Iterable[str], c: Column) -> Column:
    """Value not in an allowed set (NULL passes)."""
    return ~c.isin(list(values))
