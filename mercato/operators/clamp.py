"""Cascading clamp of event times that must not precede the event before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cascade_not_before(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column after the first becomes the (already repaired) previous one if earlier.

    A comparison with a NULL on either side is unknown and changes nothing, so a
    NULL stays NULL and breaks the chain: ``greatest`` would skip NULLs and invent
    values, which is why the comparison is spelled out.
    """
    out = df
    for prev, cur in zip(columns, columns[1:]):
        out = out.withColumn(cur, F.when(F.col(cur) < F.col(prev), F.col(prev)).otherwise(F.col(cur)))
    return out
