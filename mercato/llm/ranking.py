"""Running totals over a shuffled order, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffled(seed: int, *columns: str) -> Column:
    """A repeatable random number in [0, 1) for each distinct combination of values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def running_totals(
    rows: DataFrame, key: str, ties: Sequence[str], value: Column, group: Sequence[str] = (), prefix: str = "run"
) -> DataFrame:
    """Add ``<prefix>_before`` and ``<prefix>_total``: the sum of ``value`` over the rows
    of the same group that come earlier in the order of ``key`` and ``ties``, and over the whole group.

    ``key`` is a number in [0, 1] spread evenly over the rows.  It cuts each group into
    slices; one small table of slice sums gives each slice its start, and only rows of one
    slice are sorted together.  So a group that holds most rows is as quick as many small ones.
    """
    slices = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = [*(f"__g{i}" for i in range(len(group))), "__slice"]
    rows = rows.withColumns(
        {f"__g{i}": F.col(c) for i, c in enumerate(group)}
        | {"__slice": F.least(F.floor(F.col(key) * slices), F.lit(slices - 1)).cast("int"), "__value": value.cast("long")}
    )
    sums = rows.groupBy(*cut).agg(F.sum("__value").alias("__sum"))
    whole = Window.partitionBy(*cut[:-1])
    earlier = whole.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(c).alias(f"{c}_s") for c in cut],
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"),
        F.sum("__sum").over(whole).alias(f"{prefix}_total"),
    )
    same = F.lit(True)
    for c in cut:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_s"))
    inside = Window.partitionBy(*cut).orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, same)
        .withColumn(f"{prefix}_before", F.col("__start") + F.coalesce(F.sum("__value").over(inside), F.lit(0)))
        .drop(*cut, *[f"{c}_s" for c in cut], "__value", "__start")
    )
