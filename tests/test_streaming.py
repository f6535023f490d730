"""Streams give the batch answer whatever the arrival order, and survive restarts."""

import os

from pyspark.sql import functions as F

from compare import compare, duck_connection
from mercato.plans.reports import monthly_sales_from
from mercato.plans.silver import silver_order_reviews
from mercato.functions.dates import date_key
from mercato.sources.raw import read_raw
from mercato.streaming.orders import OrderStreamPaths, land_order_streams, landed_monthly_sales
from mercato.streaming.reviews import STATE_STORE, ReviewStreamPaths, stored_reviews, upsert_review_stream


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, each a hash slice, so files hold rows of all periods."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:02d}")


def _arrive(src, dst, i):
    """Move one prepared file into the watched folder (files land whole, as uploads do)."""
    name = [f for f in os.listdir(f"{src}/part{i:02d}") if f.endswith(".parquet")][0]
    os.makedirs(dst, exist_ok=True)
    os.link(f"{src}/part{i:02d}/{name}", f"{dst}/batch{i:02d}.parquet")


def test_order_stream_equals_batch_report_with_late_rows_and_restart(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    orders = read_raw(spark, folder, "order_headers")
    items = read_raw(spark, folder, "order_items")
    _split(orders, f"{scratch_dir}/prep_orders", 4, "order_id")
    _split(items, f"{scratch_dir}/prep_items", 4, "order_id")
    paths = OrderStreamPaths(
        orders_source=f"{scratch_dir}/in_orders",
        items_source=f"{scratch_dir}/in_items",
        landing=f"{scratch_dir}/landing",
        checkpoints=f"{scratch_dir}/progress",
    )
    # Lines arrive before their orders for half the data, and orders out of order.
    for i in (3, 1):
        _arrive(f"{scratch_dir}/prep_items", paths.items_source, i)
    _arrive(f"{scratch_dir}/prep_orders", paths.orders_source, 2)
    land_order_streams(spark, paths)
    for i in (0, 2):
        _arrive(f"{scratch_dir}/prep_items", paths.items_source, i)
    for i in (0, 3, 1):
        _arrive(f"{scratch_dir}/prep_orders", paths.orders_source, i)
    land_order_streams(spark, paths)
    # A restart with nothing new must not count anything twice.
    land_order_streams(spark, paths)

    got = landed_monthly_sales(spark, paths.landing)
    expected = monthly_sales_from(
        orders.select("order_id", "order_status", date_key(F.col("order_purchase_timestamp")).alias("purchase_date_key")), items
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{paths.landing}/orders").count() == orders.count()


def test_review_upserts_equal_silver_reviews(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    reviews = read_raw(spark, folder, "order_reviews")
    _split(reviews, f"{scratch_dir}/prep", 5, "order_id")
    paths = ReviewStreamPaths(source=f"{scratch_dir}/in", store=f"{scratch_dir}/store", checkpoint=f"{scratch_dir}/progress")
    for wave in ((4, 0), (2,), (1, 3)):
        for i in wave:
            _arrive(f"{scratch_dir}/prep", paths.source, i)
        upsert_review_stream(spark, paths)
    upsert_review_stream(spark, paths)
    got = stored_reviews(spark, paths.store)
    expected = silver_order_reviews(reviews)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_review_winners_are_kept_on_disk(spark, data_dir, scratch_dir):
    reviews = read_raw(spark, os.path.join(data_dir, "sf0.001"), "order_reviews")
    reviews.coalesce(1).write.parquet(f"{scratch_dir}/in")
    paths = ReviewStreamPaths(source=f"{scratch_dir}/in", store=f"{scratch_dir}/store", checkpoint=f"{scratch_dir}/progress")
    earlier = spark.conf.get(STATE_STORE, None)
    upsert_review_stream(spark, paths)
    with open(f"{paths.checkpoint}/offsets/0") as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(STATE_STORE, None) == earlier
