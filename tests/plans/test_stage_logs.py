from datetime import datetime

import pytest

from statloom.plans.stage_logs import events
from statloom.session import session_settings
from tests.support import rows, table


def make_event_line(second: int, stage: str, status: str) -> str:
    return f"2025-Mar-09-02-30-{second:02d}, [{stage}] {status}"


# Synthetic log with deliberately malformed and inconsistent entries.
LOG_LINES = {
    1: make_event_line(0, "LOAD", "Ended"),
    2: make_event_line(10, "EXTRACT", "Started"),
    3: "noise",
    4: make_event_line(7, "EXTRACT", "Ended"),
    5: make_event_line(8, "TRANSFORM", "Failed"),
    6: "\t no such table ",
    7: "\tsecond line",
    20: make_event_line(20, "EXTRACT", "Started"),
    21: make_event_line(24, "EXTRACT", "Ended"),
    22: make_event_line(25, "LOAD", "Ended"),
    30: make_event_line(30, "EXTRACT", "Started"),
    31: make_event_line(31, "EXTRACT", "Failed"),
    33: "\tnot the next line",
    40: make_event_line(40, "EXTRACT", "Started"),
}


def test_extract_events_requires_exact_format_and_valid_timestamp(spark):
    valid_line = "2024-Feb-29-23-59-59, [LOAD] Ended"
    replacements = [
        ("2024", "2025"),
        ("Feb", "feb"),
        ("23-", "24-"),
        ("59,", "60,"),
        ("LOAD", "SAVE"),
    ]
    invalid_lines = [valid_line.replace(*pair) for pair in replacements] + [
        f"{valid_line}\n",
        f" {valid_line}",
        "",
    ]
    records = [
        ("a", line_no, line)
        for line_no, line in enumerate([valid_line, *invalid_lines])
    ]
    events_df = events.extract_events(table(spark, "etl_log_lines", records))
    assert rows(events_df) == [
        ("a", 0, datetime(2024, 2, 29, 23, 59, 59), "LOAD", "Ended")
    ]


@pytest.fixture(params=["1", "8"])
def n_blocks(spark, request):
    with session_settings(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield


def test_skewed_log_with_sparse_line_numbers_is_split_across_partitions(spark):
    start_line = make_event_line(0, "EXTRACT", "Started")
    lines_df = spark.range(8000).selectExpr(
        "'a' log_name", "id << 40 line_no", f"'{start_line}' line"
    )
    runs = (
        events.classify_lines(lines_df)
        .selectExpr("spark_partition_id()", "run_no")
        .collect()
    )
    assert sorted(run_no for _, run_no in runs) == list(range(1, 8001))
    assert len({partition_id for partition_id, _ in runs}) >= 4


def test_events_runs_and_durations(spark, warehouse, n_blocks):
    duplicated_lines = [("a", line_no, line) for line_no, line in LOG_LINES.items()] * 2
    events_df = events.load_events(
        warehouse, table(spark, "etl_log_lines", duplicated_lines)
    )

    assert [run_no for _, run_no in rows(events_df, "line_no", "run_no")] == [
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
    ]
    assert rows(warehouse.read(events.QUARANTINE_TABLE), "line_no") == [
        (3,),
        (7,),
        (33,),
    ]
    assert rows(
        events.compute_run_outcomes(events_df).drop(
            "log_name", "started_at", "last_event_at"
        )
    ) == [
        (1, 3, "failed", "TRANSFORM", " no such table ", "TRANSFORM"),
        (2, 3, "completed", None, None, "TRANSFORM"),
        (3, 2, "failed", "EXTRACT", None, "EXTRACT"),
        (4, 1, "unfinished", None, None, "EXTRACT"),
    ]
    assert rows(events.compute_stage_durations(events_df)) == [
        ("a", "EXTRACT", 2, -3, 0.5, 4)
    ]
