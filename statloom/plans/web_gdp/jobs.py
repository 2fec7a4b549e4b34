"""ETL and reporting jobs for the fetched GDP pages."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.changes import replace_older
from statloom.operators.layout import union_all_tagged
from statloom.plans.gdp_reports import large_economies, compute_region_top_n_mean
from statloom.plans.web_gdp import transform
from statloom.sources.incremental import append_new, merge_batch
from statloom.sources.quarantine import quarantine
from statloom.sources.scratch import checkpointed, materialize_parquet
from statloom.sources.snapshots import save_snapshot
from statloom.sources.stage_log import EXTRACT, LOAD, TRANSFORM, StageLog
from statloom.sources.warehouse import Warehouse

LOG = "web_gdp"
SNAPSHOT_TABLE = "raw_pages"
QUARANTINE_TABLE = "rejected_pages"
GDP_TABLE = "countries_by_gdp"
CURRENT_TABLE = "current_countries_by_gdp"


def run_etl(
    warehouse: Warehouse, pages: DataFrame, regions: DataFrame, strict: bool = False
) -> DataFrame:
    """Snapshot and validate the pages, then overwrite and return the GDP table.

    Invalid pages are quarantined and fail the load only if ``strict`` is set. Errors are logged
    and re-raised, leaving the existing table unchanged.
    """
    transformed = _extract_and_transform(warehouse, pages, regions, strict)
    with StageLog(warehouse, LOG).stage(LOAD):
        return warehouse.replace(GDP_TABLE, transform.build_country_rows(transformed))


def report_large_economies(warehouse: Warehouse) -> DataFrame:
    """Store and return the loaded countries with a GDP above 100 billion USD."""
    with StageLog(warehouse, LOG).failures(LOAD):
        return warehouse.replace(
            "large_economies", large_economies(warehouse.read(GDP_TABLE))
        )


def report_region_means(warehouse: Warehouse) -> DataFrame:
    """Store and return the mean GDP of the five largest loaded economies per page and region."""
    with StageLog(warehouse, LOG).failures(LOAD):
        region_means = compute_region_top_n_mean(
            warehouse.read(GDP_TABLE), ["page_id"], rank_by="gdp"
        )
        return warehouse.replace("region_top_five_means", region_means)


def run_direct_reports(
    warehouse: Warehouse, pages: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build and union both reports directly from the pages, without loading the GDP table.

    Unlike ``report_region_means``, the regional means exclude countries with a null region.
    """
    country_rows = transform.build_country_rows(
        _extract_and_transform(warehouse, pages, regions)
    )
    large_economy_rows = large_economies(country_rows).selectExpr(
        "page_id", "index AS position", "country AS name", "gdp_usd_billion AS value"
    )
    page_window = Window.partitionBy("page_id").orderBy("region")
    # Repartition by page so that ranking, aggregation and row numbering share one shuffle.
    repartitioned = country_rows.repartition("page_id")
    region_means = compute_region_top_n_mean(
        repartitioned, ["page_id"], keep_null_region=False
    ).select(
        "page_id",
        (F.row_number().over(page_window) - 1).alias("position"),
        F.col("region").alias("name"),
        F.col("avg_gdp_usd_billion").alias("value"),
    )
    reports = union_all_tagged(
        {"over_100": large_economy_rows, "region_top_five": region_means}, "report"
    )
    with StageLog(warehouse, LOG).stage(LOAD):
        return checkpointed(
            reports.select("page_id", "report", "position", "name", "value")
        )


def quarantine_pages(
    warehouse: Warehouse, pages: DataFrame, regions: DataFrame
) -> DataFrame:
    """Validate the pages without loading any, and quarantine the rejected ones with their HTML."""
    rejected_pages = transform.rejected(transform.transform_pages(pages, regions))
    return quarantine(warehouse, QUARANTINE_TABLE, rejected_pages)


def validate_batch(
    warehouse: Warehouse, batch: DataFrame, regions: DataFrame
) -> DataFrame:
    """Quarantine a batch's invalid pages and return the rows of the latest valid page per URL."""
    transformed = checkpointed(transform.transform_pages(batch, regions))
    append_new(
        warehouse, QUARANTINE_TABLE, transform.rejected(transformed), ["page_id"]
    )
    return transform.build_country_rows(
        transform.get_latest_accepted_pages(transformed), "url", "fetched_at"
    )


def update_current_table(
    warehouse: Warehouse, batch: DataFrame, regions: DataFrame
) -> DataFrame:
    """Merge a batch of pages into the table that holds the latest valid page per URL.

    Rejected, stale and duplicate pages leave the table unchanged, so batch order doesn't matter.
    """
    merge_fn = partial(
        replace_older, keys=["url"], version=transform.PAGE_VERSION_COLUMNS
    )
    return merge_batch(
        warehouse, CURRENT_TABLE, validate_batch(warehouse, batch, regions), merge_fn
    )


def _extract_and_transform(
    warehouse: Warehouse, pages: DataFrame, regions: DataFrame, strict: bool = False
) -> DataFrame:
    log = StageLog(warehouse, LOG)
    with log.stage(EXTRACT):
        snapshot = save_snapshot(warehouse, SNAPSHOT_TABLE, pages)
    with log.stage(TRANSFORM):
        transformed = materialize_parquet(transform.transform_pages(snapshot, regions))
        quarantine(warehouse, QUARANTINE_TABLE, transform.rejected(transformed), strict)
    return transformed
