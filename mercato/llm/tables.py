"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from mercato.session import ensure_checkpoint_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    This cuts the lineage, so later steps neither repeat the work nor depend on the
    executor that did it.  The folder is new for every call; it belongs to the session's
    checkpoint data and is cleared with it.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
