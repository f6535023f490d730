"""Keep one row per key: the first under a given ordering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from mercato.functions.dates import epoch_micros


@dataclass(frozen=True)
class By:
    """One ordering term: column, direction and NULL placement."""

    column: str
    ascending: bool = True
    nulls_first: bool = True


def _sortable(df: DataFrame, term: By):
    c = F.col(term.column)
    if term.ascending:
        return c
    dtype = df.schema[term.column].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return -epoch_micros(c)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    return -c


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """One row per key: the row that sorts first under ``order``.

    Written as ``min`` over a struct of sort terms followed by the columns that they
    don't hold as they are, so no value is carried twice and Spark aggregates partially on each map task: a key with millions of repeats
    shuffles one row per task instead of all of them.  Rows that tie on every
    term are identical in all columns, so the choice among them is immaterial.
    Descending terms must be numeric or time columns.
    """
    payload = [c for c in df.columns if c not in keys]
    fields, held = [], {}
    for i, term in enumerate(order):
        null_flag = F.col(term.column).isNotNull() if term.nulls_first else F.col(term.column).isNull()
        fields.append(null_flag.alias(f"_f{i}"))
        fields.append(_sortable(df, term).alias(f"_s{i}"))
        if term.ascending:
            held[term.column] = f"_s{i}"
    fields += [F.col(c).alias(f"_row_{c}") for c in payload if c not in held]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[held.get(c, f"_row_{c}")].alias(c) for c in payload]).select(*df.columns)
