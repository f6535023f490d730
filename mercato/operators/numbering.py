"""Dense 1..n numbering in a total order, globally or within groups, at any scale.

A global ``row_number()`` window sends every row to one task, and a window
partitioned by a group sends a hot group (one order with a third of all lines) to
one task.  Instead the rows are range-partitioned on the full sort key, which splits
even a single hot group across tasks, and each partition is sorted.  Each row's
partition and position are taken from ``monotonically_increasing_id`` (partition
id in the upper bits, position in the lower 33) and the result is written once as
a table in the shared checkpoint folder.  That freezes the sampled range
boundaries and the order (a recomputation could sample different boundaries) and
cuts the lineage, so a lost executor cannot change any number.

Only one small table then leaves the executors: one row per partition with its
first and last group and the size of its last group.  From those the
number of rows of the same group in earlier partitions is derived, and added back
through a broadcast join whose size is bounded by the partition count.  Numbering
costs one range shuffle, one table write, one small aggregation job and, for
grouped numbering, one window over (partition, group), which is never larger than
a partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir

_POS_BITS = 33


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    out: str,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..n in ``order_by`` order (ascending, NULLs first), per group.

    ``order_by`` should make the order total (rows tying on every column must be
    interchangeable), so that the numbers do not depend on partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_by = list(group_by)
    sort_cols = group_by + [c for c in order_by if c not in group_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n, *_order(sort_cols))
        .sortWithinPartitions(*_order(sort_cols))
        .withColumn("__nr_mid", F.monotonically_increasing_id())
    )
    # Freeze the positions: a table written once to the shared checkpoint folder.
    # Every later step reads partition and position from the stored column, so the
    # physical layout of the re-read table does not matter.
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/numbering-{uuid.uuid4().hex}"
    positioned.write.parquet(path)
    frozen = spark.read.parquet(path)
    frozen = frozen.withColumn("__nr_pid", F.shiftrightunsigned("__nr_mid", _POS_BITS).cast("int")).withColumn(
        "__nr_pos", F.col("__nr_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    gkey = F.struct(*[F.col(c) for c in group_by]) if group_by else F.lit(0)
    frozen = frozen.withColumn("__nr_g", gkey)

    # One row per non-empty partition: its first and last group with their sizes.
    # Rows are first reduced to one per (partition, group), so the collected
    # result is bounded by the number of partitions, not by the data.
    per_group = frozen.groupBy("__nr_pid", "__nr_g").agg(
        F.count(F.lit(1)).alias("__nr_n"), F.min("__nr_pos").alias("__nr_p0")
    )
    edge = F.struct(F.col("__nr_g").alias("g"), F.col("__nr_n").alias("n"))
    meta = sorted(
        per_group.groupBy("__nr_pid")
        .agg(F.min_by(edge, "__nr_p0").alias("first"), F.max_by(edge, "__nr_p0").alias("last"))
        .collect(),
        key=lambda r: r["__nr_pid"],
    )
    carries = []
    run_group, run_rows = None, 0
    for row in meta:
        first, last = row["first"]["g"], row["last"]["g"]
        carry = run_rows if (run_group is not None and first == run_group) else 0
        carries.append((row["__nr_pid"], carry, first))
        if first == last and carry:
            run_rows = carry + row["last"]["n"]
        else:
            run_rows = row["last"]["n"]
        run_group = last
    gtype = frozen.schema["__nr_g"].dataType.simpleString()
    carry_df = spark.createDataFrame(carries or [], f"__nr_pid int, __nr_carry long, __nr_first {gtype}")

    if group_by:
        local = F.row_number().over(Window.partitionBy("__nr_pid", *group_by).orderBy("__nr_pos"))
    else:
        local = F.col("__nr_pos") + F.lit(1)
    numbered = (
        frozen.join(F.broadcast(carry_df), "__nr_pid", "left")
        .withColumn(
            out,
            (local + F.when(F.col("__nr_g").eqNullSafe(F.col("__nr_first")), F.col("__nr_carry")).otherwise(F.lit(0))).cast("long"),
        )
    )
    return numbered.drop("__nr_mid", "__nr_pid", "__nr_pos", "__nr_g", "__nr_first", "__nr_carry")
