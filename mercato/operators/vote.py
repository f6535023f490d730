"""Most-frequent-value votes per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def modal_values(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the most frequent combination of ``values``.

    Ties go to the lowest combination, compared column by column with NULL lowest.
    The values are voted together as one tuple; vote columns separately by calling
    this once per column.  Both steps are aggregations with map-side partial
    aggregation, so a key holding a large share of all rows never lands whole in
    one task; only one small row per (key, value) crosses the shuffle.
    """
    counts = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    fields = [(-F.col("_n")).alias("_neg_n")]
    for i, v in enumerate(values):
        fields.append(F.col(v).isNotNull().alias(f"_p{i}"))
        fields.append(F.col(v).alias(f"_v{i}"))
    best = counts.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[f"_v{i}"].alias(v) for i, v in enumerate(values)])
