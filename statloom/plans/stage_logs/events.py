"""Parse log lines into stage events and derive stage durations and run outcomes.

Lines are ordered by line number, never by timestamp: clocks can move backwards, and several events
can occur in the same second. Log sizes can be heavily skewed, so each log is split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.layout import with_column_computed_once
from statloom.operators.quantiles import exact_quantiles
from statloom.operators.sequences import scan_groups
from statloom.sources.scratch import materialize_parquet
from statloom.sources.stage_log import (
    ENDED,
    EXTRACT,
    FAILED,
    LOAD,
    MONTHS,
    STAGES,
    STARTED,
    STATUSES,
)
from statloom.sources.warehouse import Warehouse

EVENT_TABLE = "stage_events"
QUARANTINE_TABLE = "rejected_log_lines"

_EVENT_PATTERN = (
    rf"\A(?!0000)\d{{4}}-(?:{'|'.join(MONTHS)})-\d\d-(?:[01]\d|2[0-3])-[0-5]\d-[0-5]\d, "
    rf"\[(?:{'|'.join(STAGES)})\] (?:{'|'.join(STATUSES)})\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``ts``, ``stage`` and ``status`` from lines that fully match the event pattern.

    The date must also be valid. Only unparsed lines keep their raw text. Supports streaming input.
    """
    line = F.col("line")
    is_event = F.col("ts").isNotNull()
    month = F.find_in_set(line.substr(6, 3), F.lit(",".join(MONTHS))).cast("string")
    time_of_day = F.replace(line.substr(13, 8), F.lit("-"), F.lit(":"))
    iso_timestamp = F.concat(
        line.substr(1, 5), month, line.substr(9, 3), F.lit(" "), time_of_day
    )
    ts = F.when(line.rlike(_EVENT_PATTERN), iso_timestamp.try_cast("timestamp_ntz"))
    return with_column_computed_once(lines, "ts", ts).withColumns(
        {
            "stage": F.when(
                is_event, F.substring_index(F.substring_index(line, "]", 1), "[", -1)
            ),
            "status": F.when(is_event, F.substring_index(line, " ", -1)),
            "line": F.when(~is_event, line),
        }
    )


def extract_events(lines: DataFrame) -> DataFrame:
    """Return the parsed event lines without deduplicating them."""
    return parse_lines(lines).dropna(subset=["ts"]).drop("line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and classify log lines, assigning each a ``run_no``.

    Events have ``ts``, ``stage`` and ``status``, and failures also have a ``message``. Other lines
    keep their raw text in ``line`` and are flagged as ``stray`` unless they are failure messages.
    """
    parsed = parse_lines(lines)
    line_no = F.col("line_no")
    is_failure = F.col("status") == FAILED
    is_indented = F.col("line").startswith("\t")
    scanned = scan_groups(
        parsed,
        ["log_name"],
        ["line_no"],
        distinct=True,
        totals={"run_no": _is_event(EXTRACT, STARTED).cast("int")},
        preceding={"last_failure": F.when(is_failure, line_no)},
        following={"next_indented": F.when(is_indented, F.struct("line_no", "line"))},
    )
    has_message = is_failure & (F.col("next_indented.line_no") - 1 == line_no)
    is_message = is_indented & (F.col("last_failure") + 1).eqNullSafe(line_no)
    return scanned.select(
        *parsed.columns,
        "run_no",
        F.when(has_message, F.substr("next_indented.line", F.lit(2))).alias("message"),
        (F.col("line").isNotNull() & ~is_message).alias("stray"),
    )


def stage_events(classified_lines: DataFrame) -> DataFrame:
    """Select the event table rows from classified log lines."""
    events = classified_lines.dropna(subset=["ts"])
    return events.select(
        "log_name", "line_no", "run_no", "ts", "stage", "status", "message"
    )


def load_events(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the event table and return it, quarantining unparseable lines."""
    classified_lines = materialize_parquet(classify_lines(lines))
    warehouse.replace(
        QUARANTINE_TABLE,
        classified_lines.filter("stray").select("log_name", "line_no", "line"),
    )
    return warehouse.replace(EVENT_TABLE, stage_events(classified_lines))


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Summarize the seconds between consecutive start and end events, per log and stage."""
    with_previous = scan_groups(
        events.select("log_name", "line_no", "ts", "stage", "status"),
        ["log_name"],
        ["line_no"],
        distinct=True,
        preceding={"previous": F.struct("ts", "stage", "status")},
    )
    previous = F.col("previous")
    durations = with_previous.filter(
        (previous["status"] == STARTED)
        & (F.col("status") == ENDED)
        & (previous["stage"] == F.col("stage"))
    ).withColumn("seconds", (F.col("ts") - previous["ts"]).cast("bigint"))
    quantiles = {"shortest": 0, "median": 0.5, "longest": 1}
    return exact_quantiles(
        durations, ["log_name", "stage"], "seconds", quantiles
    ).selectExpr(
        "log_name",
        "stage",
        "n AS n_timings",
        "bigint(shortest) AS min_seconds",
        "median AS median_seconds",
        "bigint(longest) AS max_seconds",
    )


def compute_run_outcomes(events: DataFrame) -> DataFrame:
    """Return each run's outcome and the stage a retry must resume from."""

    def has_ended(stage: str) -> Column:
        return F.bool_or(_is_event(stage, ENDED))

    is_failure = F.col("status") == FAILED
    first_failure = F.min_by(
        F.struct("stage", "message"), F.when(is_failure, F.col("line_no"))
    )
    outcome = (
        F.when(F.bool_or(is_failure), "failed")
        .when(has_ended(LOAD), "completed")
        .otherwise("unfinished")
    )
    incomplete_stages = (F.when(~has_ended(stage), stage) for stage in STAGES)
    return (
        events.filter("run_no > 0")
        .groupBy("log_name", "run_no")
        .agg(
            F.min_by("ts", "line_no").alias("started_at"),
            F.max_by("ts", "line_no").alias("last_event_at"),
            F.count("*").alias("n_events"),
            outcome.alias("outcome"),
            first_failure["stage"].alias("failed_stage"),
            first_failure["message"].alias("message"),
            F.coalesce(*incomplete_stages).alias("resume_stage"),
        )
    )


def _is_event(stage: str, status: str) -> Column:
    return (F.col("stage") == stage) & (F.col("status") == status)
