"""Monthly delivered sales while orders and lines arrive as streams.

Orders and lines land through Structured Streaming file sinks, which are
exactly-once: each micro-batch's files are recorded in the sink's own commit log,
so a restart from the checkpoint never lands a row twice and readers never see
uncommitted files.  There is no watermark and no cut-off: a line that arrives long
before or after its order, or an order that arrives out of purchase order, is
kept.  The report is then the batch report over everything landed, so once all
rows have arrived it equals the report over the whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import date_key
from mercato.plans.reports import monthly_sales_from
from mercato.sources.schemas import ORDER_HEADERS, ORDER_ITEMS


@dataclass(frozen=True)
class OrderStreamPaths:
    """Where order and line files arrive, where they land, and where progress is kept.

    Sources are folders; the optional globs select the files of each table when
    both arrive in the same folder.
    """

    orders_source: str
    items_source: str
    landing: str
    checkpoints: str
    orders_glob: str | None = None
    items_glob: str | None = None


def _land(spark: SparkSession, source: str, glob: str | None, schema, target: str, checkpoint: str, files_per_batch: int):
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def land_order_streams(spark: SparkSession, paths: OrderStreamPaths, files_per_batch: int = 1) -> None:
    """Land every order and line file that has arrived (resuming from saved progress)."""
    queries = [
        _land(spark, paths.orders_source, paths.orders_glob, ORDER_HEADERS, f"{paths.landing}/orders", f"{paths.checkpoints}/orders", files_per_batch),
        _land(spark, paths.items_source, paths.items_glob, ORDER_ITEMS, f"{paths.landing}/items", f"{paths.checkpoints}/items", files_per_batch),
    ]
    for q in queries:
        q.awaitTermination()


def landed_monthly_sales(spark: SparkSession, landing: str) -> DataFrame:
    """The monthly sales report over all landed orders and lines."""
    orders = spark.read.schema(ORDER_HEADERS).parquet(f"{landing}/orders").select(
        "order_id", "order_status", date_key(F.col("order_purchase_timestamp")).alias("purchase_date_key")
    )
    items = spark.read.schema(ORDER_ITEMS).parquet(f"{landing}/items").select("order_id", "price", "freight_value")
    return monthly_sales_from(orders, items)


def order_stream_monthly_sales(spark: SparkSession, paths: OrderStreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Land what has arrived, then report monthly delivered sales over it."""
    land_order_streams(spark, paths, files_per_batch)
    return landed_monthly_sales(spark, paths.landing)
