"""Predefined cross-source queries."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.layout import repartition_small_scan
from statloom.plans.markets import reports
from statloom.plans.service_gdp.decode import extract_indicator_values
from statloom.plans.service_gdp.history import get_latest_values
from statloom.plans.trading import revenue
from statloom.plans.web_gdp.transform import build_country_rows, transform_pages
from statloom.sources.tables import read_table, read_tables

MARKET_YEAR = 2025


def gdp_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scraped GDP value with the latest API value as of the page's fetch time."""
    pages, regions = read_tables(spark, data_dir, "gdp_pages", "country_regions")
    page_rows = build_country_rows(
        transform_pages(repartition_small_scan(pages, "page_id"), regions), "fetched_at"
    )
    return reports.reconcile_sources(
        page_rows, _read_indicator_values(spark, data_dir), regions
    )


def high_gdp_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales to date per country with GDP above 100 billion, for expansion planning."""
    customers, regions = read_tables(spark, data_dir, "customers", "country_regions")
    latest = get_latest_values(_read_indicator_values(spark, data_dir))
    return reports.summarize_large_markets(
        latest,
        regions,
        customers,
        _compute_customer_sales(spark, data_dir),
        MARKET_YEAR,
    )


def region_top_five_customer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean revenue of each region's top five customers."""
    customers, regions = read_tables(spark, data_dir, "customers", "country_regions")
    return reports.compute_top_customer_mean_by_region(
        customers, _compute_customer_sales(spark, data_dir), regions
    )


def customer_region_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue within each region."""
    customers, regions = read_tables(spark, data_dir, "customers", "country_regions")
    return reports.rank_customers_by_region(
        customers, _compute_customer_sales(spark, data_dir), regions
    )


def _read_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both reports keep one value per key, so redelivered payloads need no deduplication.
    return extract_indicator_values(
        repartition_small_scan(
            read_table(spark, data_dir, "api_payloads"), "payload_id"
        )
    )


def _compute_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "order_details", "products", "customer_orders"
    )
    return revenue.aggregate_by_customer(*tables)
