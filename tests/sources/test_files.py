"""Tests for CSV I/O, landed pages and API responses, text logs and the shared scratch directory."""

import os
from datetime import timezone
from pathlib import Path
from unittest.mock import Mock

import pytest

from statloom.session import session_settings
from statloom.sources import landed_files, scratch
from statloom.sources.csv_files import read_csv, write_csv
from statloom.sources.stage_log import EXTRACT, LOAD, StageLog, read_log_lines
from tests.samples import make_timestamp
from tests.support import create_df, read_stage_log, rows, table

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "0",
}


def test_csv_round_trip(spark, tmp_path):
    names = [
        "NA",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "#1",
        "é😀",
        '""',
    ]
    names += ["a\r\nb", "\ttab", "null", " ", '"', "x" * 2_000_000]
    records = [(name, 0.1 * index, 2**60 + index) for index, name in enumerate(names)]
    schema = "name STRING, share DOUBLE, id BIGINT"
    write_csv(
        create_df(spark, schema, [*records, ("", None, 1)]), str(tmp_path / "csv")
    )
    assert rows(read_csv(spark, str(tmp_path / "csv"))) == [
        (None, None, 1),
        *sorted(records),
    ]


def test_csv_row_labels_are_read_as_strings(spark, tmp_path):
    (tmp_path / "cars.csv").write_text('"","mpg","cyl"\n"007",21.5,6\n')
    cars_df = read_csv(spark, str(tmp_path))
    assert cars_df.dtypes == [("name", "string"), ("mpg", "double"), ("cyl", "bigint")]
    assert rows(cars_df) == [("007", 21.5, 6)]


def test_malformed_csv_record_fails_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\nmany\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), "n INT").collect()


def test_csv_records_are_numbered_across_splits_and_files(spark, tmp_path):
    for name, numbers in {
        "b.csv": range(300, 0, -1),
        "a.csv": range(400, 300, -1),
    }.items():
        (tmp_path / name).write_text("\n".join(map(str, ["n", *numbers])))
    with session_settings(spark, SMALL_PARTITION_CONF):
        actual = rows(
            read_csv(spark, str(tmp_path), "n INT", "row_no", multi_line=False)
        )
    assert actual == [(n, 401 - n) for n in range(1, 401)]


def test_log_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [
        "" if number % 7 == 0 else f"line {number}" for number in range(200, 0, -1)
    ]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, SMALL_PARTITION_CONF):
        actual = rows(read_log_lines(spark, str(tmp_path)))
    assert [row[1:] for row in actual] == list(enumerate(lines, 1)) * 2


def test_stage_log_records_start_end_and_failure_events(warehouse):
    log = StageLog(warehouse, "job")
    with log.stage(EXTRACT):
        pass
    with pytest.raises(OSError), log.stage(LOAD):
        raise OSError("disk full\nmore detail")
    assert read_stage_log(warehouse, "job") == [
        "[EXTRACT] Started",
        "[EXTRACT] Ended",
        "[LOAD] Started",
        "[LOAD] Failed",
        "\tdisk full",
    ]


def test_landed_files_are_read_as_input_tables(spark, tmp_path):
    for name in ("monday/values.json", "monday/groups.json", "tuesday/values.json"):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"two lines\n{name}")
        os.utime(
            path, (0, make_timestamp(67.1).replace(tzinfo=timezone.utc).timestamp())
        )

    responses_df = landed_files.read_answer_files(spark, str(tmp_path))
    assert responses_df.dtypes == table(spark, "api_payloads", []).dtypes
    monday_groups, monday_values, tuesday_values = responses_df.sort(
        "payload"
    ).collect()
    assert (monday_groups.endpoint, monday_groups.payload) == (
        "groups",
        "two lines\nmonday/groups.json",
    )
    assert monday_groups.run_id == monday_values.run_id != tuesday_values.run_id
    assert (
        len(
            {
                monday_groups.payload_id,
                monday_values.payload_id,
                tuesday_values.payload_id,
            }
        )
        == 3
    )

    pages_df = landed_files.read_page_files(spark, str(tmp_path / "tuesday"))
    assert pages_df.dtypes == table(spark, "gdp_pages", []).dtypes
    assert rows(pages_df, "url", "fetched_at", "http_status") == [
        ("values.json", make_timestamp(67.1), 200)
    ]


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:/shared/")
    assert str(Path(scratch.new_scratch_path(session, "job")).parent) == "hdfs:/shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:/shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session(None))


def test_local_path_is_rejected_unless_readable_by_executors(
    spark, tmp_path, monkeypatch
):
    scratch.require_shared(spark, f"file:{tmp_path}/mounted")
    # Stub out the write to simulate a remote executor, which cannot see driver-local files.
    monkeypatch.setattr(scratch.files, "write_bytes", Mock())
    with pytest.raises(RuntimeError, match="one machine only"):
        scratch.require_shared(spark, str(tmp_path / "local"))
