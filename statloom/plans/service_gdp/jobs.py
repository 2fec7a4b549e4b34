"""Jobs that load stored API payloads into warehouse tables and report on the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.ranking import top_n_per_group
from statloom.plans.gdp_reports import (
    TOP_ECONOMIES,
    large_economies,
    compute_region_top_n_mean,
)
from statloom.plans.service_gdp import decode, history, runs
from statloom.sources.incremental import merge_batch
from statloom.sources.quarantine import quarantine
from statloom.sources.scratch import checkpointed
from statloom.sources.snapshots import save_snapshot
from statloom.sources.stage_log import EXTRACT, LOAD, TRANSFORM, StageLog
from statloom.sources.warehouse import Warehouse

LOG_NAME = "service_gdp"
SNAPSHOT_TABLE = "raw_payloads"
QUARANTINE_TABLE = "rejected_runs"
GDP_TABLE = "api_countries_by_gdp"
LATEST_TABLE = "indicator_latest"
HISTORY_TABLE = "indicator_history"

EDITION_KEY = ("run_id", "year")


def run_etl(
    warehouse: Warehouse, payloads: DataFrame, regions: DataFrame, strict: bool = False
) -> DataFrame:
    """Snapshot and validate the payloads, then overwrite the GDP table and return it.

    Invalid runs are quarantined, and abort the load only in ``strict`` mode. Errors are logged
    and re-raised, leaving the existing table unchanged.
    """
    log = StageLog(warehouse, LOG_NAME)
    with log.stage(EXTRACT):
        snapshot = save_snapshot(warehouse, SNAPSHOT_TABLE, payloads)
    with log.stage(TRANSFORM):
        validated_runs = checkpointed(runs.validate_runs(snapshot))
        rejected_runs = validated_runs.filter(F.col("outcome") != runs.ACCEPTED)
        quarantine(
            warehouse,
            QUARANTINE_TABLE,
            rejected_runs.selectExpr("run_id", "outcome AS reason"),
            strict,
        )
    with log.stage(LOAD):
        return warehouse.replace(
            GDP_TABLE, runs.build_country_rows(validated_runs, regions)
        )


def report_large_economies(warehouse: Warehouse) -> DataFrame:
    """Return the loaded countries with GDP above 100 billion, formatted with thousands separators."""
    return large_economies(warehouse.read(GDP_TABLE), thousands=True)


def report_region_means(warehouse: Warehouse) -> DataFrame:
    """Return the mean GDP of each region's five largest loaded economies, per run and year."""
    return compute_region_top_n_mean(warehouse.read(GDP_TABLE), EDITION_KEY)


def report_region_leaders(warehouse: Warehouse) -> DataFrame:
    """Return each region's five largest loaded economies with their rank, per run and year."""
    group_keys = [*EDITION_KEY, "region"]
    order_by = [F.desc_nulls_last("gdp_usd_billion"), "index"]
    top_economies = top_n_per_group(
        warehouse.read(GDP_TABLE), group_keys, order_by, TOP_ECONOMIES
    )
    return top_economies.select(*group_keys, "rank", "country", "gdp_usd_billion")


def update_latest_values(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert a batch of payloads into the latest-values table and return the table.

    The upsert is idempotent, and a late-arriving payload never overwrites a newer one.
    """
    latest = history.get_latest_values(decode.extract_indicator_values(batch))
    return merge_batch(warehouse, LATEST_TABLE, latest, history.merge_latest)


def rebuild_history(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Overwrite the history table with every revision of each value and its validity period."""
    values = decode.extract_indicator_values(decode.deduplicate_payloads(payloads))
    return warehouse.replace(HISTORY_TABLE, history.build_revision_history(values))
