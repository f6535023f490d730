"""Plan shape: no Python in the hot path, filters and columns reach the Parquet scan."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.silver import silver_orders
from mercato.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_and_measures_run_without_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("monthly_sales", "executive_overview", "cohort_retention", "seller_performance", "regional_distribution",
                 "sales_measures_by_month", "category_measures", "customer_measures_by_state", "quality_suite",
                 "value_bound_violations", "silver_customers", "silver_geolocation"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = silver_orders(read_raw(spark, os.path.join(data_dir, "sf0.001"), "order_headers")).where(F.col("order_status") == "delivered").select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema: ")][0]
    assert "order_estimated_delivery_date" not in read_schema and "customer_id" not in read_schema


def test_reports_read_only_what_they_use(spark, data_dir):
    plan = _plan(jobs.monthly_sales(spark, os.path.join(data_dir, "sf0.001")))
    read = {line.split(": ", 1)[1] for line in plan.splitlines() if line.startswith("ReadSchema: ")}
    assert read and not any(c in schema for schema in read for c in ("product_id", "seller_id", "geolocation_lat", "customer_city"))


def test_shares_over_unbounded_groups_avoid_single_partition_steps(spark, data_dir):
    # Sellers, states and persons grow with the data: their totals come from a
    # scalar subquery (listed separately) or a join, never from a global window
    # that would gather every group in one task.
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("seller_performance", "payment_mix_by_state", "revenue_by_customer"):
        main = _plan(getattr(jobs, name)(spark, folder)).split("===== Subqueries =====")[0]
        assert "SinglePartition" not in main, name
