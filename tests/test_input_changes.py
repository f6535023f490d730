"""Jobs over a folder whose tables are folders of part files, and that changes during the session."""

import os

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.warehouse import current_run, published_table
from mercato.sources.raw import RAW_TABLES, conform, read_raw


@pytest.fixture()
def parts(spark, data_dir, scratch_dir):
    """The smallest extract as folders of part files, without its last orders."""
    folder = f"{scratch_dir}/raw"
    for table in RAW_TABLES:
        rows = read_raw(spark, os.path.join(data_dir, "sf0.001"), table)
        if table == "order_headers":
            rows = rows.where("order_purchase_timestamp < '2019-01-01'")
        rows.repartition(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_equal_batch_jobs_as_files_arrive(spark, data_dir, parts):
    assert _rows(jobs.order_stream_monthly_sales(spark, parts)) == _rows(jobs.monthly_sales(spark, parts)) != []
    assert _rows(jobs.review_stream_latest(spark, parts)) == _rows(jobs.silver_order_reviews(spark, parts)) != []
    before = jobs.fact_orders(spark, parts).count()
    rest = read_raw(spark, os.path.join(data_dir, "sf0.001"), "order_headers").where("order_purchase_timestamp >= '2019-01-01'")
    rest.write.mode("append").parquet(f"{parts}/order_headers.parquet")
    assert jobs.fact_orders(spark, parts).count() == before + rest.count() > before
    assert _rows(jobs.order_stream_monthly_sales(spark, parts)) == _rows(jobs.monthly_sales(spark, parts))


def test_streams_read_single_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert _rows(jobs.order_stream_monthly_sales(spark, folder)) == _rows(jobs.monthly_sales(spark, folder)) != []


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column, value", [("order_item_id", "1.7D"), ("order_item_id", "'x'"), ("price", "10.129"), ("price", "'10.129'")])
def test_values_that_do_not_fit_fail(spark, data_dir, column, value, ansi):
    items = read_raw(spark, os.path.join(data_dir, "sf0.001"), "order_items").limit(2)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match=f"order_items.{column}: not a"):
            conform(items.withColumn(column, F.expr(value)), "order_items").collect()
        fine = conform(items.withColumn("order_item_id", F.expr("'2'")).withColumn("price", F.expr("10.1D")), "order_items")
        assert [str(r["price"]) for r in fine.collect()] == ["10.10", "10.10"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_stored_steps_publish_their_tables(spark, parts):
    root = jobs.warehouse_folder(spark, parts)
    jobs.materialize_gold_facts(spark, parts)
    stored = published_table(spark, root, "stored", "fact_orders")
    assert stored.columns == published_table(spark, root, "gold", "fact_orders").columns
    jobs.bronze_ingest(spark, parts)
    assert current_run(spark, root, "bronze") != current_run(spark, root, "silver")
    assert published_table(spark, root, "bronze", "products").count() == read_raw(spark, parts, "products").count()
    assert published_table(spark, root, "silver", "silver_products").count() > 0


def test_a_query_opens_only_its_own_tables(spark, data_dir, scratch_dir):
    read_raw(spark, os.path.join(data_dir, "sf0.001"), "products").write.parquet(f"{scratch_dir}/products.parquet")
    assert jobs.silver_products(spark, scratch_dir).count() > 0


def test_new_orders_find_their_new_customers(spark, parts):
    before = jobs.star_orphan_counts(spark, parts).first()
    lines = jobs.business_summary(spark, parts).first()["distinct_orders"]
    for table in ("order_headers", "customers", "order_items"):
        some = read_raw(spark, parts, table)
        for column in ("order_id", "customer_id"):
            if column in some.columns:
                some = some.withColumn(column, F.concat(F.lit("later-"), column))
        spark.createDataFrame(some.toArrow(), some.schema).write.mode("append").parquet(f"{parts}/{table}.parquet")
    after = jobs.star_orphan_counts(spark, parts).first()
    assert after["orders_without_customer"] == 2 * before["orders_without_customer"]
    assert jobs.business_summary(spark, parts).first()["distinct_orders"] == 2 * lines
