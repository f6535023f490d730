"""The cleaned review table, maintained by upserting reviews as they stream in.

The stream is aggregated by ``review_id`` with the same keep-first rule as the
silver load (latest creation date, then a fixed tie-break).  Spark's state store
holds the current winner of every id, on the executors' disks (RocksDB) since it grows with the
number of ids.  So a late or repeated row that loses changes
nothing, and one that wins replaces the stored row.  Each micro-batch appends the
ids whose winner changed to the stored change log; reading the table keeps the
winner per id over that log.  Because keeping the winner is idempotent, a batch
replayed after a restart may append a row twice without changing the table, and
no row is lost because a batch only commits after its changes are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.dedup import keep_first
from mercato.plans.silver import clean_review_text, review_winner_order
from mercato.sources.schemas import ORDER_REVIEWS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class ReviewStreamPaths:
    source: str
    store: str
    checkpoint: str
    glob: str | None = None


def upsert_review_stream(spark: SparkSession, paths: ReviewStreamPaths, files_per_batch: int = 1) -> None:
    """Process every review file that has arrived, upserting winners into the store."""
    reader = spark.readStream.schema(ORDER_REVIEWS).option("maxFilesPerTrigger", files_per_batch)
    if paths.glob:
        reader = reader.option("pathGlobFilter", paths.glob)
    stream = reader.parquet(paths.source)
    winners = keep_first(stream, ["review_id"], review_winner_order())

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{paths.store}/changes")

    # A stream takes the session's settings when it starts.
    earlier = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = (
            winners.writeStream.outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(append_changes)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if earlier is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, earlier)
    query.awaitTermination()


def stored_reviews(spark: SparkSession, store: str) -> DataFrame:
    """The stored review table: the winning row per review id, text cleaned."""
    changes = spark.read.parquet(f"{store}/changes").drop("batch_id")
    return clean_review_text(keep_first(changes, ["review_id"], review_winner_order())).select(*ORDER_REVIEWS.fieldNames())


def review_stream_latest(spark: SparkSession, paths: ReviewStreamPaths, files_per_batch: int = 1) -> DataFrame:
    upsert_review_stream(spark, paths, files_per_batch)
    return stored_reviews(spark, paths.store)
