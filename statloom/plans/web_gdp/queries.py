"""Predefined queries on ``gdp_pages``. Queries that write tables use a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.layout import split_by_time, repartition_small_scan
from statloom.plans.web_gdp import audits, jobs
from statloom.sources.snapshots import save_snapshot
from statloom.sources.tables import read_table
from statloom.sources.warehouse import Warehouse


def html_gdp_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages and return each country with its region, GDP in billions and rank."""
    return _create_loaded_warehouse(spark, data_dir).read(jobs.GDP_TABLE)


def html_gdp_over_100_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages and return the countries with a GDP above 100 billion USD."""
    return jobs.report_large_economies(_create_loaded_warehouse(spark, data_dir))


def html_region_top_five_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages and return the mean GDP of each region's five largest economies."""
    return jobs.report_region_means(_create_loaded_warehouse(spark, data_dir))


def html_gdp_direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both GDP reports directly from the pages, without loading the GDP table."""
    return jobs.run_direct_reports(
        _create_scratch_warehouse(spark), *_read_inputs(spark, data_dir)
    )


def html_gdp_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages incrementally and return the rows of the latest valid page per URL."""
    warehouse = _create_scratch_warehouse(spark)
    regions = read_table(spark, data_dir, "country_regions")
    for batch in split_by_time(
        read_table(spark, data_dir, "gdp_pages"), "fetched_at", 2
    ):
        jobs.update_current_table(
            warehouse, repartition_small_scan(batch, "page_id"), regions
        )
    return warehouse.read(jobs.CURRENT_TABLE)


def html_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected pages with the failed stage, the reason and the invalid row."""
    rejected_pages = jobs.quarantine_pages(
        _create_scratch_warehouse(spark), *_read_inputs(spark, data_dir)
    )
    return rejected_pages.drop("fetched_at", "html")


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cells of every page's GDP table, before any validation."""
    return audits.extract_table_cells(_read_pages(spark, data_dir))


def html_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each column's name and source organisation from the two header rows."""
    return audits.extract_table_headers(_read_pages(spark, data_dir))


def html_table_text_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each table's plain text as a JSON snapshot and read it back."""
    texts = audits.table_texts(_read_pages(spark, data_dir))
    return save_snapshot(_create_scratch_warehouse(spark), "table_texts", texts)


def html_gdp_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP values from all three source organisations in long format."""
    return audits.unpivot_source_values(*_read_inputs(spark, data_dir))


def html_world_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each page's country GDP values with the world total row that the load skips."""
    return audits.reconcile_world_totals(*_read_inputs(spark, data_dir))


def html_gdp_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP table changes between consecutive valid pages of each URL."""
    return audits.detect_page_changes(*_read_inputs(spark, data_dir))


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country names missing from the region lookup, each with its closest fuzzy match."""
    return audits.find_unmatched_names(*_read_inputs(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "gdp_pages"), "page_id")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_pages(spark, data_dir), read_table(spark, data_dir, "country_regions")


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "web-gdp")


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    jobs.run_etl(warehouse, *_read_inputs(spark, data_dir))
    return warehouse
