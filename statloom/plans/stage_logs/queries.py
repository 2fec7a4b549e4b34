"""Predefined queries on ``etl_log_lines``."""

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.stage_logs import events
from statloom.sources.tables import read_table
from statloom.sources.warehouse import Warehouse


def stage_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the stage event table, with run numbers and failure messages."""
    return events.load_events(
        Warehouse.scratch(spark, "stage-logs"), _read_log_lines(spark, data_dir)
    )


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum duration per log and stage."""
    return events.compute_stage_durations(
        events.extract_events(_read_log_lines(spark, data_dir))
    )


def etl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's outcome and the stage a retry must resume from."""
    return events.compute_run_outcomes(
        events.stage_events(events.classify_lines(_read_log_lines(spark, data_dir)))
    )


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_log_lines")
