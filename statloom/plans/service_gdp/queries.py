"""Predefined queries on ``api_payloads``. Queries that write tables use a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.layout import split_by_time, repartition_small_scan
from statloom.plans.service_gdp import decode, history, jobs, runs
from statloom.sources.snapshots import save_snapshot
from statloom.sources.tables import read_table, read_tables
from statloom.sources.warehouse import Warehouse


def api_gdp_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the flattened GDP table with regions and ranks, excluding country groups."""
    return _create_loaded_warehouse(spark, data_dir).read(jobs.GDP_TABLE)


def api_gdp_over_100_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads, then list countries with GDP above 100 billion, with formatted amounts."""
    return jobs.report_large_economies(_create_loaded_warehouse(spark, data_dir))


def api_region_top_five_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads, then compute the mean GDP of each region's five largest economies."""
    return jobs.report_region_means(_create_loaded_warehouse(spark, data_dir))


def region_top_five_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads, then list each region's five largest economies with their rank."""
    return jobs.report_region_leaders(_create_loaded_warehouse(spark, data_dir))


def api_snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the payloads, then decode the stored double-encoded JSON and validate its schema."""
    snapshot = save_snapshot(
        _create_scratch_warehouse(spark),
        jobs.SNAPSHOT_TABLE,
        _read_deduplicated_payloads(spark, data_dir),
    )
    return decode.decode_payloads(snapshot).select(
        "payload_id", "endpoint", "status", "body"
    )


def api_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported values in long format: indicator, code, year and value."""
    return decode.extract_indicator_values(_read_deduplicated_payloads(spark, data_dir))


def api_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group and region codes with their current labels."""
    return history.get_current_labels(
        decode.extract_code_labels(_read_deduplicated_payloads(spark, data_dir))
    )


def api_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract run's validation outcome and its code counts by category."""
    payloads, regions = read_tables(spark, data_dir, "api_payloads", "country_regions")
    return runs.audit_runs(runs.validate_runs(payloads), regions)


def indicator_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the payloads in batches and return the latest value per indicator, code and year."""
    warehouse = _create_scratch_warehouse(spark)
    for batch in split_by_time(
        read_table(spark, data_dir, "api_payloads"), "fetched_at", 2
    ):
        jobs.update_latest_values(
            warehouse, repartition_small_scan(batch, "payload_id")
        )
    return warehouse.read(jobs.LATEST_TABLE)


def indicator_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each indicator value with its validity period."""
    return jobs.rebuild_history(
        _create_scratch_warehouse(spark), read_table(spark, data_dir, "api_payloads")
    )


def _read_deduplicated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.deduplicate_payloads(read_table(spark, data_dir, "api_payloads"))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "service-gdp")


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    payloads, regions = read_tables(spark, data_dir, "api_payloads", "country_regions")
    jobs.run_etl(warehouse, repartition_small_scan(payloads, "payload_id"), regions)
    return warehouse
