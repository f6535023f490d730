"""Stored layers: bronze ingest, silver load, star build, fact snapshots, full refresh.

Storage layout under a warehouse ``root`` (any Hadoop-compatible path):

* ``runs/<run_id>/<layer>/<table>`` holds the Parquet files of one run.  A run
  never writes outside its own folder, so a crashed or killed run leaves nothing
  half-written under any published name.
* ``_published/<run_id>`` lists the tables of a completed run, one row each.  A run writes
  it only after every table is written, as a single file that is committed atomically and in a
  folder of its own, so runs that end at the same time don't disturb each other; readers take the newest run
  listed there.  Publishing is therefore all-or-nothing, and readers never mix
  two runs.

A rerun after a stop simply runs again under a new run id; because every step is
deterministic (dense keys included), the published tables are identical.
Nothing is ever deleted: folders of abandoned runs are left for a retention job.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import CALENDAR_END, CALENDAR_START
from mercato.plans import calendar as cal
from mercato.plans import reports
from mercato.plans import silver as sv
from mercato.plans import star as st
from mercato.sources.exports import read_export
from mercato.sources.raw import RAW_TABLES, Raw, load_raw

AUDIT_SCHEMA = "table_name string, row_count bigint, status string, seconds double"
COUNT_SCHEMA = "table_name string, row_count bigint"
INGEST_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
LAYER_SCHEMA = "layer string, table_name string, row_count bigint"
PUBLISHED_SCHEMA = f"run_id string, {LAYER_SCHEMA}, root string, published_at timestamp"

SILVER_ORDER = (
    "silver_geolocation",
    "silver_category_translation",
    "silver_products",
    "silver_sellers",
    "silver_customers",
    "silver_orders",
    "dim_date",
    "silver_order_payments",
    "silver_order_reviews",
    "silver_order_items",
)
STAR_ORDER = (
    "dim_date",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_geography",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
)
STORED_FACTS = ("fact_orders", "fact_order_items")
REPORTS = (
    "executive_overview",
    "monthly_sales",
    "monthly_retention",
    "cohort_retention",
    "category_performance",
    "seller_performance",
    "monthly_delivery",
    "payment_behavior",
    "regional_distribution",
)
# The published entry that tells which raw files a run was made from.
INPUTS = "inputs"

# Independent table writes submitted at once (each is its own Spark job).
WRITE_CONCURRENCY = 4

# Target rows per output file of the fact snapshots.
SNAPSHOT_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Run:
    """One warehouse run: where its tables go."""

    root: str
    run_id: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{self.run_id}/{layer}/{table}"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/_published"


def new_run(root: str) -> Run:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return Run(root, f"{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str, configure: Callable | None = None) -> None:
    """Write ``df`` as Parquet, replacing ``path`` (a folder of this run)."""
    writer = df.write.mode("overwrite")
    if configure is not None:
        writer = configure(df, writer)
    writer.parquet(path)


def count_written(spark: SparkSession, paths: list[str]) -> list[int]:
    """Rows in each written table, counted in one job from the Parquet footers."""
    if not paths:
        return []
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, p in enumerate(paths)
    ]
    counted = dict(tuple(r) for r in reduce(DataFrame.unionByName, parts).collect())
    return [int(counted[i]) for i in range(len(paths))]


def _write_all(spark: SparkSession, tables: list[tuple[str, DataFrame, str, Callable | None]]) -> list[tuple[str, int]]:
    """Write independent tables as concurrent Spark jobs, then count them in one job."""
    with ThreadPoolExecutor(max_workers=max(1, min(WRITE_CONCURRENCY, len(tables)))) as pool:
        for future in [pool.submit(write_table, df, path, configure) for _, df, path, configure in tables]:
            future.result()
    counts = count_written(spark, [path for _, _, path, _ in tables])
    return [(name, n) for (name, _, _, _), n in zip(tables, counts)]


def _rows_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def bronze_ingest(raw: Raw, run: Run) -> DataFrame:
    """Store the nine raw tables unchanged as bronze; one (table_name, row_count) row each.

    Values were cast strictly to the declared types when read, so a value that
    does not fit fails the write rather than turning into NULL.
    """
    spark = raw.order_headers.sparkSession
    rows = _write_all(spark, [(name, df, run.path("bronze", name), None) for name, df in raw.items()])
    return _rows_df(spark, rows, COUNT_SCHEMA)


def csv_bronze_ingest(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load ``{folder}/<table>.csv`` for the nine raw tables into a new, published bronze layer.

    Records that don't fit their declared types go to the ``rejected`` layer with their original text; nothing is
    rounded, cut or dropped.  Returns the records read, loaded and rejected per table.  The files are parsed once for each of
    the two layers.
    """
    run = new_run(root)
    writes = []
    for table in RAW_TABLES:
        fitting, others = read_export(spark, f"{folder.rstrip('/')}/{table}.csv", table)
        writes += [(table, fitting, run.path("bronze", table), None), (table, others, run.path("rejected", table), None)]
    counts = _write_all(spark, writes)
    layers = [(layer, name, n) for (name, n), layer in zip(counts, ("bronze", "rejected") * len(RAW_TABLES))]
    publish(spark, run, _rows_df(spark, layers, LAYER_SCHEMA))
    pairs = zip(counts[::2], counts[1::2])
    return _rows_df(spark, [(name, loaded + rejected, loaded, rejected) for (name, loaded), (_, rejected) in pairs], INGEST_SCHEMA)


def read_layer(spark: SparkSession, run: Run, layer: str, table: str) -> DataFrame:
    return spark.read.parquet(run.path(layer, table))


def read_bronze(spark: SparkSession, run: Run) -> Raw:
    return Raw(**{t: read_layer(spark, run, "bronze", t) for t in RAW_TABLES})


def _silver_builders(bronze: Raw) -> dict[str, Callable[[], DataFrame]]:
    spark = bronze.order_headers.sparkSession
    return {
        "silver_geolocation": lambda: sv.silver_geolocation(bronze.geolocation),
        "silver_category_translation": lambda: sv.silver_category_translation(bronze.category_translation),
        "silver_products": lambda: sv.silver_products(bronze.products),
        "silver_sellers": lambda: sv.silver_sellers(bronze.sellers),
        "silver_customers": lambda: sv.silver_customers(bronze.customers),
        "silver_orders": lambda: sv.silver_orders(bronze.order_headers),
        "dim_date": lambda: cal.dim_date(spark, CALENDAR_START, CALENDAR_END),
        "silver_order_payments": lambda: sv.silver_order_payments(bronze.order_payments),
        "silver_order_reviews": lambda: sv.silver_order_reviews(bronze.order_reviews),
        "silver_order_items": lambda: sv.silver_order_items(bronze.order_items),
    }


class LoadFailed(RuntimeError):
    """A silver load failed; the audit rows were stored before this was raised."""


def silver_load(bronze: Raw, run: Run) -> DataFrame:
    """Rebuild the ten silver tables in order and return (and store) one audit row per load.

    If a load fails, its row says 'failed' with 0 rows, later loads are skipped,
    the audit is stored, and :class:`LoadFailed` is raised.
    """
    spark = bronze.order_headers.sparkSession
    builders = _silver_builders(bronze)
    audit: list[tuple] = []
    failure: BaseException | None = None
    for name in SILVER_ORDER:
        start = time.monotonic()
        try:
            write_table(builders[name](), run.path("silver", name))
            audit.append([name, 0, "ok", time.monotonic() - start])
        except Exception as exc:
            audit.append([name, 0, "failed", time.monotonic() - start])
            failure = exc
            break
    loaded = [row for row in audit if row[2] == "ok"]
    for row, n in zip(loaded, count_written(spark, [run.path("silver", row[0]) for row in loaded])):
        row[1] = n
    result = _rows_df(spark, [tuple(row) for row in audit], AUDIT_SCHEMA)
    result.coalesce(1).write.mode("overwrite").parquet(run.path("audit", "silver_load"))
    if failure is not None:
        raise LoadFailed(f"silver load failed at {audit[-1][0]}") from failure
    return result


def read_silver(spark: SparkSession, run: Run) -> sv.Silver:
    def r(name):
        return read_layer(spark, run, "silver", name)

    return sv.Silver(
        geolocation=r("silver_geolocation"),
        category_translation=r("silver_category_translation"),
        products=r("silver_products"),
        sellers=r("silver_sellers"),
        customers=r("silver_customers"),
        orders=r("silver_orders"),
        dim_date=r("dim_date"),
        order_payments=r("silver_order_payments"),
        order_reviews=r("silver_order_reviews"),
        order_items=r("silver_order_items"),
    )


def gold_star_build(silver: sv.Silver, run: Run, publish: bool = True) -> DataFrame:
    """Build, store and (optionally) publish as views the nine star tables of one silver run."""
    spark = silver.orders.sparkSession
    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        dims = st.build_dimensions(silver, run=pool.submit)
    star = st.build_star(silver, dims)
    # Payments and reviews find their customers in the stored orders, so orders and customers are joined only once.
    by_order = {"fact_payments": (st.fact_payments, silver.order_payments), "fact_reviews": (st.fact_reviews, silver.order_reviews)}
    counts = dict(_write_all(spark, [(name, getattr(star, name), run.path("gold", name), None) for name in STAR_ORDER if name not in by_order]))
    orders = read_layer(spark, run, "gold", "fact_orders")
    counts |= _write_all(spark, [(name, build(rows, orders), run.path("gold", name), None) for name, (build, rows) in by_order.items()])
    rows = [(name, counts[name]) for name in STAR_ORDER]
    if publish:
        publish_views(spark, run)
    return _rows_df(spark, rows, COUNT_SCHEMA)


def publish_views(spark: SparkSession, run: Run, names=STAR_ORDER) -> None:
    """Expose the stored star tables of ``run`` to SQL users under their own names."""
    for name in names:
        read_layer(spark, run, "gold", name).createOrReplaceTempView(name)


def _files(rows: int) -> int:
    return max(1, -(-rows // SNAPSHOT_ROWS_PER_FILE))


def materialize_gold_facts(spark: SparkSession, run: Run) -> DataFrame:
    """Snapshots of the order and line facts laid out for selective reads.

    Orders: one folder per ``order_status`` (partition pruning), files
    range-partitioned and sorted by ``order_id`` (row-group min/max skipping), with
    Parquet bloom filters on ``order_id`` and ``customer_key`` (point lookups).
    Lines: range-partitioned and sorted by ``order_id``, with a bloom filter on it.
    Both are written from the same run as the dimensions they reference.
    """
    orders = read_layer(spark, run, "gold", "fact_orders")
    items = read_layer(spark, run, "gold", "fact_order_items")
    n_orders, n_items = count_written(spark, [run.path("gold", "fact_orders"), run.path("gold", "fact_order_items")])

    def orders_layout(df, writer):
        return (
            writer.partitionBy("order_status")
            .option("parquet.bloom.filter.enabled#order_id", "true")
            .option("parquet.bloom.filter.enabled#customer_key", "true")
        )

    def items_layout(df, writer):
        return writer.option("parquet.bloom.filter.enabled#order_id", "true")

    laid_orders = orders.repartitionByRange(_files(n_orders), "order_status", "order_id").sortWithinPartitions("order_status", "order_id")
    laid_items = items.repartitionByRange(_files(n_items), "order_id").sortWithinPartitions("order_id", "order_item_id")
    rows = _write_all(
        spark,
        [
            ("fact_orders", laid_orders, run.path("stored", "fact_orders"), orders_layout),
            ("fact_order_items", laid_items, run.path("stored", "fact_order_items"), items_layout),
        ],
    )
    return _rows_df(spark, rows, COUNT_SCHEMA)


def publish(spark: SparkSession, run: Run, tables: DataFrame) -> None:
    """Atomically mark a run's tables (layer, table_name, row_count) as the current ones."""
    entries = tables.select(
        F.lit(run.run_id).alias("run_id"),
        "layer",
        "table_name",
        "row_count",
        F.lit(run.root).alias("root"),
        F.current_timestamp().alias("published_at"),
    )
    entries.coalesce(1).write.mode("append").parquet(f"{run.manifest}/{run.run_id}")


def _published(spark: SparkSession, root: str) -> DataFrame:
    """The tables of all published runs under ``root``."""
    return spark.read.schema(PUBLISHED_SCHEMA).option("recursiveFileLookup", "true").parquet(Run(root, "").manifest)


def current_run(spark: SparkSession, root: str, layer: str | None = None) -> Run | None:
    """The newest published run under ``root`` that holds ``layer`` (any, if not given), or None before the first."""
    try:
        published = _published(spark, root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if layer:
        published = published.where(F.col("layer") == layer)
    latest = published.agg(F.max_by("run_id", "published_at").alias("r")).first()
    return Run(root, latest["r"]) if latest["r"] else None


def current_runs(spark: SparkSession, root: str) -> dict[str, Run]:
    """The newest published run of every layer under ``root``."""
    if current_run(spark, root) is None:
        return {}
    latest = _published(spark, root).groupBy("layer").agg(F.max_by("run_id", "published_at").alias("run_id"))
    return {row["layer"]: Run(root, row["run_id"]) for row in latest.collect()}


def published_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read a table of the newest published run that holds its layer."""
    run = current_run(spark, root, layer)
    if run is None:
        raise FileNotFoundError(f"no {layer} layer published under {root}")
    stored = read_layer(spark, run, layer, table)
    if layer == "stored":
        # Folders of a partitioned snapshot put their column last.
        stored = stored.select(*read_layer(spark, run, "gold", table).columns)
    return stored


def store_table(df: DataFrame, root: str, layer: str, table: str) -> DataFrame:
    """Store and publish one table as a layer of its own, and read it back."""
    spark, run = df.sparkSession, new_run(root)
    rows = _write_all(spark, [(table, df, run.path(layer, table), None)])
    publish(spark, run, _rows_df(spark, [(layer, *row) for row in rows], LAYER_SCHEMA))
    return read_layer(spark, run, layer, table)


def warehouse_refresh(raw: Raw, root: str, inputs: str | None = None) -> DataFrame:
    """Raw extracts -> bronze -> silver -> star -> fact snapshots, then publish the run.

    ``inputs`` names the state of the raw files and is published with the run (see :func:`input_state`).

    Returns (layer, table_name, row_count) for every stored table.  A stop part
    way leaves the previous publication in place; running again produces the
    same tables.
    """
    spark = raw.order_headers.sparkSession
    run = new_run(root)
    bronze_rows = bronze_ingest(raw, run).withColumn("layer", F.lit("bronze"))
    silver_rows = silver_load(read_bronze(spark, run), run).select("table_name", "row_count").withColumn("layer", F.lit("silver"))
    gold_rows = gold_star_build(read_silver(spark, run), run, publish=False).withColumn("layer", F.lit("gold"))
    stored_rows = materialize_gold_facts(spark, run).withColumn("layer", F.lit("stored"))
    summary = spark.createDataFrame(
        [tuple(r) for part in (bronze_rows, silver_rows, gold_rows, stored_rows) for r in part.select("layer", "table_name", "row_count").collect()],
        LAYER_SCHEMA,
    )
    state = _rows_df(spark, [(INPUTS, inputs, 0)] if inputs else [], LAYER_SCHEMA)
    publish(spark, run, summary.unionByName(state))
    publish_views(spark, run)
    return summary


def input_state(spark: SparkSession, folder: str) -> str:
    """A short text that changes when any raw file is added, replaced or removed.  Only the files' listing is read."""
    states = []
    for table in RAW_TABLES:
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{table}.parquet")
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        states.append(files.agg(F.count(F.lit(1)).alias("files"), F.sum(mark).alias("marks")).select(F.lit(table).alias("table_name"), "*"))
    found = sorted(reduce(DataFrame.unionByName, states).collect())
    return hashlib.sha256(repr([tuple(map(str, row)) for row in found]).encode()).hexdigest()


def stored_star(spark: SparkSession, run: Run) -> st.Star:
    """The star of a run; orders and lines come from their snapshots."""
    return st.Star(**{name: read_layer(spark, run, "stored" if name in STORED_FACTS else "gold", name) for name in STAR_ORDER})


def _run_of(spark: SparkSession, root: str, inputs: str) -> Run | None:
    """The newest full refresh made from the raw files as they are now, whatever other refreshes published since."""
    if current_run(spark, root, INPUTS) is None:
        return None
    made_from_these = _published(spark, root).where((F.col("layer") == INPUTS) & (F.col("table_name") == inputs))
    run_id = made_from_these.agg(F.max_by("run_id", "published_at")).first()[0]
    return Run(root, run_id) if run_id else None


def report_refresh(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Store the nine reports, all computed from one stored star: rows and total revenue per report.

    The star is built anew only if raw files have changed since it was stored.
    """
    state = input_state(spark, folder)
    run = _run_of(spark, root, state)
    if run is None:
        warehouse_refresh(load_raw(spark, folder), root, state)
        run = _run_of(spark, root, state)
    star, new = stored_star(spark, run), new_run(root)
    stored = _write_all(spark, [(name, getattr(reports, name)(star), new.path("reports", name), None) for name in REPORTS])
    publish(spark, new, _rows_df(spark, [("reports", *row) for row in stored], LAYER_SCHEMA))

    def line(name: str, count: int) -> DataFrame:
        report = read_layer(spark, new, "reports", name)
        revenue = F.sum("total_revenue") if "total_revenue" in report.columns else F.max(F.lit(None))
        return report.agg(revenue.cast("decimal(22,2)").alias("total_revenue")).select(
            F.lit(name).alias("report_name"), F.lit(count).cast("long").alias("row_count"), "total_revenue"
        )

    return reduce(DataFrame.unionByName, [line(*row) for row in stored])
