"""Shards that all have the same size and the same mixture of sources.

Rows are shuffled by a seed within each source and get a fractional rank there, from 0
to 1.  Sorted by that rank, sources interleave in proportion at every point of the
order, so cutting it into equal runs gives every shard the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.ranking import running_totals, shuffled
from mercato.llm.tables import stored


def stratified_shards(rows: DataFrame, shards: int, source_col: str, id_col: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one row at most, and each source's rows per shard by about one.
    Rows with a NULL source are a source of their own.  Rows that are equal in all columns
    may swap places; everything else is repeatable.  Existing columns named shard or slot are replaced.
    """
    ties = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*ties).withColumn("__key", shuffled(seed, id_col))
    rows = running_totals(rows, "__key", ties, F.lit(1), [source_col], "__in")
    # Half a step in, and a shift per source, so that small sources don't all start in one shard.
    rows = rows.withColumn("__key", (F.col("__in_before") + shuffled(seed + 1, source_col)) / F.col("__in_total"))
    rows = running_totals(stored(rows.drop("__in_before", "__in_total"), "source-ranks"), "__key", ties, F.lit(1), (), "__all")
    place, total = F.col("__all_before"), F.col("__all_total")
    shard = F.expr(f"(__all_before * {shards}L) div __all_total")
    return (
        rows.withColumn("shard", shard.cast("int"))
        .withColumn("slot", place - F.expr(f"(shard * __all_total + {shards - 1}L) div {shards}L"))
        .drop("__key", "__all_before", "__all_total")
    )
