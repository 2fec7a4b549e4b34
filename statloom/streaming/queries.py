"""Built-in backfills that replay a full table through a streaming job in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.tables import read_table, read_tables
from statloom.sources.warehouse import Warehouse
from statloom.streaming import jobs
from statloom.streaming.inbox import Inbox, replay


def stream_gdp_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all pages and return the latest top-five regional GDP report for each URL."""
    warehouse, inbox = _prepare_backfill(spark, data_dir, "gdp_pages")
    jobs.update_region_report(
        warehouse, inbox, read_table(spark, data_dir, "country_regions")
    )
    return warehouse.read(jobs.REGION_REPORT)


def stream_api_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payloads and return whether and when each run received all three responses."""
    warehouse, inbox = _prepare_backfill(spark, data_dir, "api_payloads")
    jobs.update_run_progress(warehouse, inbox)
    return warehouse.read(jobs.RUN_PROGRESS)


def stream_stage_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all log lines and return daily event counts and failure alerts per stage."""
    warehouse, inbox = _prepare_backfill(spark, data_dir, "etl_log_lines")
    jobs.update_stage_alerts(warehouse, inbox)
    return warehouse.read(jobs.STAGE_ALERTS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines and return revenue per order date and product category."""
    warehouse, inbox = _prepare_backfill(spark, data_dir, "order_details")
    products, orders = read_tables(spark, data_dir, "products", "customer_orders")
    jobs.update_daily_revenue(warehouse, inbox, products, orders)
    return warehouse.read(jobs.DAILY_REVENUE).drop("batch_no")


def stream_car_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all car specs and return summary statistics for each measure."""
    warehouse, inbox = _prepare_backfill(spark, data_dir, "car_specs")
    jobs.update_car_statistics(warehouse, inbox)
    return warehouse.read(jobs.CAR_STATISTICS)


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[Warehouse, Inbox]:
    warehouse = Warehouse.scratch(spark, "backfill")
    return warehouse, replay(warehouse, data_dir, table_name)
