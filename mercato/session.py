"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins at run time (turning a
# small side into a broadcast only after measuring it) and splits skewed join
# partitions, which matters because a single seller, product or zip code can hold
# a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(
    app_name: str = "mercato", cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  Only
    when nothing is configured and the master is local (tests, laptops) is a fresh
    local folder set, since a machine-local folder is useless to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that checkpoints survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="mercato-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Default root for stored warehouse layers: the session's SQL warehouse folder.

    Its default is a folder of the machine that Spark's driver runs on, which a cluster cannot share.
    """
    if not spark.sparkContext.master.startswith("local") and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("spark.sql.warehouse.dir is not set; point it at a folder that all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(root, "mercato") if "://" not in root else root.rstrip("/") + "/mercato"
