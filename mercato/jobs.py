"""Every query as a function of ``(spark, folder)``, where ``folder`` holds the raw extracts.

These are the entry points a scheduler (or a notebook) calls.  Each reads the raw
tables it needs from ``folder`` (``<table>.parquet``, see :mod:`mercato.plans.catalog`)
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import analytics, catalog, customers, explore, insights, measures, profiles, quality, reports, risk_model, warehouse
from mercato.session import warehouse_root
from mercato.streaming import orders as order_streams, reviews as review_streams
from mercato.sources.raw import load_raw


def _star(spark: SparkSession, folder: str):
    return catalog.star_for(spark, folder)


def _silver(spark: SparkSession, folder: str):
    return catalog.silver_for(spark, folder)


# Silver tables -----------------------------------------------------------------

def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per zip code."""
    return _silver(spark, folder).geolocation


def silver_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Portuguese-to-English category names without the header row."""
    return _silver(spark, folder).category_translation


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product catalog."""
    return _silver(spark, folder).products


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller with its zip's most common location."""
    return _silver(spark, folder).sellers


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with each person's most frequent address."""
    return _silver(spark, folder).customers


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with repaired timelines."""
    return _silver(spark, folder).orders


def silver_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments renumbered per order."""
    return _silver(spark, folder).order_payments


def silver_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Latest row per review id, blank text as NULL."""
    return _silver(spark, folder).order_reviews


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Lines renumbered per order."""
    return _silver(spark, folder).order_items


# Star tables -------------------------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).dim_customer


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).dim_seller


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).dim_product


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).dim_geography


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).fact_order_items


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).fact_payments


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_star_for(spark, folder).fact_reviews


# Reports -----------------------------------------------------------------------

def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.executive_overview(_star(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(_star(spark, folder))


def monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_retention(_star(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention(_star(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance(_star(spark, folder))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_performance(_star(spark, folder))


def monthly_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_delivery(_star(spark, folder))


def payment_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_behavior(_star(spark, folder))


def regional_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_distribution(_star(spark, folder))


# Exploratory queries ------------------------------------------------------------

def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.warehouse_row_counts(_star(spark, folder))

def business_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.business_summary(_star(spark, folder))

def star_orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.star_orphan_counts(_star(spark, folder))

def order_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_status_distribution(_star(spark, folder))

def delivery_days_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.delivery_days_summary(_star(spark, folder))

def money_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.money_summary(_star(spark, folder))

def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return explore.orders_per_customer(_star(spark, folder))

def customer_type_split(spark: SparkSession, folder: str) -> DataFrame:
    return explore.customer_type_split(_star(spark, folder))

def order_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_frequency_histogram(_star(spark, folder))

def top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_customers_by_orders(_star(spark, folder))

def orders_per_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.orders_per_customer_summary(_star(spark, folder))

def orders_per_repeat_customer(spark: SparkSession, folder: str) -> DataFrame:
    return explore.orders_per_repeat_customer(_star(spark, folder))

def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.revenue_summary(_star(spark, folder))

def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return explore.revenue_by_customer(_star(spark, folder))

def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_revenue_trend(_star(spark, folder))

def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return explore.product_revenue(_star(spark, folder))

def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return explore.category_revenue(_star(spark, folder))

def category_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return explore.category_attributes(_star(spark, folder))

def category_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return explore.category_price_range(_star(spark, folder))

def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payment_method_mix(_star(spark, folder))

def installment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return explore.installment_profile(_star(spark, folder))

def order_value_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_value_by_payment_type(_star(spark, folder))

def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payment_reconciliation(_star(spark, folder))

def monthly_payment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_payment_trend(_star(spark, folder))

def delivery_status_split(spark: SparkSession, folder: str) -> DataFrame:
    return explore.delivery_status_split(_star(spark, folder))

def order_value_by_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return explore.order_value_by_delivery_days(_star(spark, folder))

def seller_delivery_speed(spark: SparkSession, folder: str) -> DataFrame:
    return explore.seller_delivery_speed(_star(spark, folder))

def seller_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return explore.seller_late_rate(_star(spark, folder))

def freight_by_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return explore.freight_by_delivery_days(_star(spark, folder))

def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return explore.review_score_distribution(_star(spark, folder))

def monthly_review_score(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_review_score(_star(spark, folder))

def review_by_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return explore.review_by_delivery_days(_star(spark, folder))

def review_by_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return explore.review_by_delivery_status(_star(spark, folder))

def review_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    return explore.review_by_customer_type(_star(spark, folder))

def review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return explore.review_coverage(_star(spark, folder))

def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return explore.revenue_by_state(_star(spark, folder))

def payment_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payment_mix_by_state(_star(spark, folder))

def overall_review_score(spark: SparkSession, folder: str) -> DataFrame:
    return explore.overall_review_score(_star(spark, folder))

def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.review_score_by_category(_star(spark, folder))


# Dashboard measures --------------------------------------------------------------

def sales_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sales_measures_by_month(_star(spark, folder))

def revenue_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_growth_by_month(_star(spark, folder))

def category_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.category_measures(_star(spark, folder))

def customer_measures_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customer_measures_by_state(_star(spark, folder))

def order_frequency_groups(spark: SparkSession, folder: str) -> DataFrame:
    return measures.order_frequency_groups(_star(spark, folder))

def delivery_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.delivery_measures_by_month(_star(spark, folder))


# Data quality --------------------------------------------------------------------

def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_null_profile(catalog.raw_for(spark, folder))

def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(catalog.raw_for(spark, folder))

def event_time_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_time_violations(catalog.raw_for(spark, folder))

def sequence_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sequence_violations(catalog.raw_for(spark, folder))

def payment_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_rule_violations(catalog.raw_for(spark, folder))

def geolocation_coordinate_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.geolocation_coordinate_checks(catalog.raw_for(spark, folder))

def dependency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dependency_conflicts(catalog.raw_for(spark, folder))

def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_key_report(catalog.raw_for(spark, folder))

def value_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.value_bound_violations(catalog.raw_for(spark, folder))


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze and silver check, per layer, table, column and check."""
    return quality.quality_suite(catalog.raw_for(spark, folder), _silver(spark, folder))


def gold_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated surrogate keys and broken fact-to-dimension links in the star."""
    return quality.gold_integrity_checks(catalog.numbered_star_for(spark, folder))


# Stored warehouse ----------------------------------------------------------------

def warehouse_folder(spark: SparkSession, folder: str) -> str:
    """Where the stored layers built from ``folder`` live: under the session's warehouse folder."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", folder.rstrip("/").split("/")[-1]) or "raw"
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:8]
    return f"{warehouse_root(spark)}/{name}-{digest}"


def _staged(spark: SparkSession, folder: str, upto: str) -> DataFrame:
    """Build the layers up to ``upto`` in a new run, publish them together, and return the last one's report."""
    run = warehouse.new_run(warehouse_folder(spark, folder))
    steps = {
        "bronze": lambda: warehouse.bronze_ingest(load_raw(spark, folder), run),
        "silver": lambda: warehouse.silver_load(warehouse.read_bronze(spark, run), run),
        "gold": lambda: warehouse.gold_star_build(warehouse.read_silver(spark, run), run),
        "stored": lambda: warehouse.materialize_gold_facts(spark, run),
    }
    tables = None
    for layer, build in steps.items():
        report = build()
        rows = report.select(F.lit(layer).alias("layer"), "table_name", "row_count")
        tables = rows if tables is None else tables.unionByName(rows)
        if layer == upto:
            break
    warehouse.publish(spark, run, tables)
    return report


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw extracts as bronze tables; rows per table."""
    return _staged(spark, folder, "bronze")


def csv_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's ``<table>.csv`` exports into bronze, setting misfit records aside; records per table."""
    return warehouse.csv_bronze_ingest(spark, folder, warehouse_folder(spark, folder))


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then rebuild the ten silver tables; one audit row per load."""
    return _staged(spark, folder, "silver")


def gold_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, load silver, then store and publish the star; rows per table."""
    return _staged(spark, folder, "gold")


def materialize_gold_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Full build up to the laid-out fact snapshots; rows per snapshot."""
    return _staged(spark, folder, "stored")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch, published atomically; rows per stored table and layer."""
    return warehouse.warehouse_refresh(load_raw(spark, folder), warehouse_folder(spark, folder))


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store all nine reports from one stored star, rebuilt only after raw files have changed."""
    return warehouse.report_refresh(spark, folder, warehouse_folder(spark, folder))


# Analytics -----------------------------------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_monthly_active_customers(_star(spark, folder))


def delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_days_quantiles(_star(spark, folder))


def delivery_review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_review_correlation(_star(spark, folder))


def low_review_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders with their probability of a 1- or 2-star review."""
    return risk_model.low_review_risk(_star(spark, folder), _silver(spark, folder))


# Streams -------------------------------------------------------------------------

def _stream_source(folder: str, table: str) -> str:
    """A table's path as a pattern: unlike a plain path, it lets a stream read both a single file and a folder of files."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def order_stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivered sales kept current from order and line streams."""
    root = f"{warehouse_folder(spark, folder)}/streams/orders"
    paths = order_streams.OrderStreamPaths(
        orders_source=_stream_source(folder, "order_headers"),
        items_source=_stream_source(folder, "order_items"),
        landing=f"{root}/landing",
        checkpoints=f"{root}/progress",
    )
    return order_streams.order_stream_monthly_sales(spark, paths)


def review_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned review table maintained from a review stream."""
    root = f"{warehouse_folder(spark, folder)}/streams/reviews"
    # Not "progress": state kept there by earlier versions has another layout, and upserting its rows again changes nothing.
    paths = review_streams.ReviewStreamPaths(
        source=_stream_source(folder, "order_reviews"), store=f"{root}/store", checkpoint=f"{root}/winners"
    )
    return review_streams.review_stream_latest(spark, paths)


# Raw-table profiles --------------------------------------------------------------

def text_pattern_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.text_pattern_violations(catalog.raw_for(spark, folder))

def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.value_frequencies(catalog.raw_for(spark, folder))

def timestamp_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.timestamp_coverage(catalog.raw_for(spark, folder))

def monthly_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_event_volume(catalog.raw_for(spark, folder))

def price_spread_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.price_spread_by_product(catalog.raw_for(spark, folder))

def text_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.text_length_profile(catalog.raw_for(spark, folder))

def zip_diversity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.zip_diversity_by_state(catalog.raw_for(spark, folder))

def order_freight_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.order_freight_totals(catalog.raw_for(spark, folder))

def column_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.column_value_profile(catalog.raw_for(spark, folder))

def value_shape_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.value_shape_histogram(catalog.raw_for(spark, folder))


# Across the facts -----------------------------------------------------------------

def category_review_by_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_review_by_delivery_status(_star(spark, folder))

def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    return insights.shipping_lanes(_star(spark, folder))

def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return insights.categories_bought_together(_star(spark, folder))

def growth_by_state_and_category(spark: SparkSession, folder: str) -> DataFrame:
    return insights.growth_by_state_and_category(_star(spark, folder))


def sales_on_special_days(spark: SparkSession, folder: str) -> DataFrame:
    return insights.sales_on_special_days(_star(spark, folder))

def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    return insights.late_delivery_causes(catalog.silver_for(spark, folder, renumber=False), _star(spark, folder))

def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    return insights.complaint_terms(catalog.silver_for(spark, folder, renumber=False))

def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Store and publish the sales mart, replacing the last one, and return it."""
    return warehouse.store_table(insights.sales_mart(_star(spark, folder)), warehouse_folder(spark, folder), "mart", "sales_mart")


# Persons ----------------------------------------------------------------------------

def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_address_history(catalog.raw_for(spark, folder))

def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_scores(_star(spark, folder))

def repeat_purchase_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_drivers(catalog.silver_for(spark, folder, renumber=False), _star(spark, folder))
