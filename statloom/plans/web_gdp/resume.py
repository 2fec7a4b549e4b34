"""A page load that can be interrupted at any point and resumed from its saved snapshots.

Each attempt saves new pages to its own snapshot, then processes all pending pages. A page is
marked as finished only after its rows are written, and rows are appended only for pages not yet
in the table, so an interruption cannot lose or duplicate a page.

Use a dedicated warehouse: ``jobs.run_etl`` overwrites the table that this load appends to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import exclude_keys
from statloom.operators.layout import union_all
from statloom.plans.web_gdp import transform
from statloom.plans.web_gdp.jobs import GDP_TABLE, LOG, QUARANTINE_TABLE, SNAPSHOT_TABLE
from statloom.sources import files
from statloom.sources.incremental import append_new
from statloom.sources.scratch import checkpointed
from statloom.sources.snapshots import save_snapshot
from statloom.sources.stage_log import EXTRACT, LOAD, TRANSFORM, StageLog
from statloom.sources.warehouse import Warehouse

FINISHED_PAGES_TABLE = "finished_pages"
LAST_COMPLETE_ATTEMPT_PROPERTY = "statloom.last_complete_attempt"


def run_attempt(
    warehouse: Warehouse, regions: DataFrame, pages: DataFrame | None = None
) -> int:
    """Load ``pages`` and any pages pending from earlier attempts, and return the attempt number.

    Without ``pages``, only the saved snapshots are read.
    """
    log = StageLog(warehouse, LOG)
    attempt = files.add_numbered_file(
        warehouse.spark, f"{warehouse.root}/attempts", ".started", ""
    )
    with log.stage(EXTRACT):
        if not warehouse.exists(FINISHED_PAGES_TABLE):
            warehouse.create(
                FINISHED_PAGES_TABLE, "page_id BIGINT, status STRING, attempt BIGINT"
            )
        finished_pages = warehouse.read(FINISHED_PAGES_TABLE)
        last_complete_attempt = int(
            warehouse.get_property(FINISHED_PAGES_TABLE, LAST_COMPLETE_ATTEMPT_PROPERTY)
            or 0
        )
        snapshots = _read_attempt_snapshots(
            warehouse, range(last_complete_attempt + 1, attempt)
        )
        if pages is not None:
            new_pages = exclude_keys(pages, ["page_id"], finished_pages, *snapshots)
            snapshots.append(
                save_snapshot(warehouse, f"{SNAPSHOT_TABLE}_{attempt}", new_pages)
            )
    if not snapshots:
        return attempt

    with log.stage(TRANSFORM):
        pending_pages = union_all(snapshots)
        # These snapshots contain finished pages only if an attempt was interrupted after marking
        # its pages as finished but before recording its own completion.
        recently_finished = finished_pages.filter(
            F.col("attempt") > last_complete_attempt
        )
        if not recently_finished.isEmpty():
            pending_pages = exclude_keys(pending_pages, ["page_id"], recently_finished)
        transformed = checkpointed(transform.transform_pages(pending_pages, regions))
    with log.stage(LOAD):
        append_new(
            warehouse, GDP_TABLE, transform.build_country_rows(transformed), ["page_id"]
        )
        append_new(
            warehouse, QUARANTINE_TABLE, transform.rejected(transformed), ["page_id"]
        )
        status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
        page_statuses = transformed.select("page_id", status.alias("status"))
        warehouse.insert(
            FINISHED_PAGES_TABLE, page_statuses.withColumn("attempt", F.lit(attempt))
        )
        warehouse.set_property(
            FINISHED_PAGES_TABLE, LAST_COMPLETE_ATTEMPT_PROPERTY, str(attempt)
        )
    return attempt


def get_load_status(warehouse: Warehouse) -> DataFrame:
    """Return each finished page's status, attempt number, loaded row count and total GDP."""
    page_totals = (
        warehouse.read(GDP_TABLE)
        .groupBy("page_id")
        .agg(F.count("*").alias("n_rows"), F.sum("gdp").alias("gdp_total"))
    )
    return (
        warehouse.read(FINISHED_PAGES_TABLE)
        .join(page_totals, "page_id", "left")
        .fillna({"n_rows": 0})
    )


def _read_attempt_snapshots(warehouse: Warehouse, attempts: range) -> list[DataFrame]:
    table_names = (f"{SNAPSHOT_TABLE}_{attempt}" for attempt in attempts)
    return [warehouse.read(name) for name in table_names if warehouse.exists(name)]
