"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import stored


def _least(links: DataFrame) -> DataFrame:
    """Each row (u, v) with m, the least of u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("__u"), F.least("u", "m").alias("m"))
    return links.join(least, F.col("u") == F.col("__u"))


def components(links: DataFrame) -> DataFrame:
    """From links (u, v), ``node`` and ``root``: the least node that each node reaches.  Roots have no row.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its least one, then its smaller neighbours and itself.  Paths shrink to stars in
    about log(n) rounds, and a node with many neighbours is handled by joins, not by one task.
    """
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least(large)
        small = small.select("u", F.col("m").alias("v")).unionByName(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = stored(small.where("u <> v").distinct(), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
