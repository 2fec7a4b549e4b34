import json

import pytest

from statloom.plans.service_gdp import decode, history, jobs, runs
from statloom.session import session_settings
from tests.samples import (
    REGIONS,
    make_api_response,
    make_timestamp,
    make_extract_run,
    encode_payload,
)
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_read_failure,
    read_stage_log,
    rows,
    count_rows_per_partition,
    table,
)


def make_payloads_df(spark, *records):
    return table(spark, "api_payloads", records).coalesce(2)


def make_single_value_content(value, year: str = "2025") -> dict:
    return {"NGDPD": {"ALA": {year: value}}}


def test_decode_payloads_assigns_expected_status(spark):
    valid_payload = encode_payload("values", make_single_value_content(1))
    # Payloads with a status other than "ok" are deliberately malformed.
    cases = [
        ("values", None, "missing"),
        ("values", "", "not_string"),
        ("values", valid_payload[:-5], "not_string"),
        ("values", valid_payload + valid_payload, "not_string"),
        ("values", json.loads(valid_payload), "not_string"),
        ("values", json.dumps("<html>Busy</html>"), "not_json"),
        ("values", json.dumps(json.loads(valid_payload) + "}"), "not_json"),
        ("values", '""', "not_json"),
        ("values", '"null"', "wrong_shape"),
        ("groups", '"[]"', "wrong_shape"),
        ("groups", valid_payload, "wrong_shape"),
        ("values", encode_payload("Values", {}), "wrong_shape"),
        ("values", f" {valid_payload}\n", "ok"),
    ]
    content_cases = {
        ("values", "wrong_shape"): [
            *(make_single_value_content(value) for value in ("12", True, [], {})),
            *(
                make_single_value_content(1, year)
                for year in ("25", "20250", "2025\n", "")
            ),
            *({"NGDPD": codes} for codes in (None, [], {"ALA": None}, {"ALA": 3})),
            None,
        ],
        ("values", "ok"): [
            {},
            {"X": {}},
            {"X": {"": {}}},
            make_single_value_content(None),
            make_single_value_content(10**50),
        ],
        ("groups", "wrong_shape"): [
            *({"G": {"label": label}} for label in (1, False, [], {})),
            *({"G": entry} for entry in (None, "text", [])),
            None,
            [],
        ],
        ("groups", "ok"): [{}, {"G": {}}, {"G": {"label": None, "Label": 1}}],
        ("other.list", "ok"): [{"G": {"label": "1"}}],
    }
    for (endpoint, status), examples in content_cases.items():
        cases += [
            (endpoint, encode_payload(endpoint, content), status)
            for content in examples
        ]

    responses = (
        make_api_response(n, 1, case[0], None, payload=case[1])
        for n, case in enumerate(cases)
    )
    actual = rows(
        decode.decode_payloads(make_payloads_df(spark, *responses)),
        "payload_id",
        "status",
    )
    assert [(*cases[n][:2], status) for n, status in actual] == cases


def test_run_audit(spark):
    valid_run = make_extract_run(
        1, dict.fromkeys(["ALA", "BOR", "G", "R", "B", ""], 1), "GB", "RB"
    )
    malformed_retry = make_api_response(39, 3, "groups", None, payload="cut")
    no_gdp_response = make_api_response(45, 4, "values", {"OTHER": {}}, day=1)
    responses = [
        *valid_run,
        *valid_run,
        make_api_response(19, 1, "values", None, day=-1),
        *make_extract_run(2, {})[:2],
    ]
    responses += [
        *make_extract_run(3, {}),
        malformed_retry,
        *make_extract_run(4, {}),
        no_gdp_response,
        *make_extract_run(5, {}),
    ]
    validated_runs = runs.validate_runs(
        make_payloads_df(spark, *responses, make_api_response(60, 6, "other", {}))
    )
    null_counts = [None] * 5
    assert rows(
        runs.audit_runs(validated_runs, table(spark, "country_regions", REGIONS))
    ) == [
        (1, "accepted", 6, 2, 1, 2, 1),
        (2, "missing_endpoint", *null_counts),
        (3, "bad_payload", *null_counts),
        (4, "no_indicator", *null_counts),
        (5, "accepted", 0, 0, 0, 0, 0),
        (6, "missing_endpoint", *null_counts),
    ]


def test_etl_loads_gdp_and_preserves_it_when_reload_fails(spark, warehouse):
    regions_df = table(spark, "country_regions", REGIONS)
    gdp_by_code = {
        "ALA": 100.001,
        "COT": 100.004,
        "BOR": 1234.5,
        "DUN": None,
        "ZZZ": -1,
        "G": 9,
        "R": 9,
    }
    payloads_df = make_payloads_df(
        spark,
        *make_extract_run(1, gdp_by_code, "G", "R"),
        *make_extract_run(2, gdp_by_code)[:2],
    )
    expected = [
        (1, 2025, 0, "BOR", 1234.5, "North"),
        (1, 2025, 1, "BOR", 1234.5, "East"),
        (1, 2025, 2, "COT", 100.0, "South"),
        (1, 2025, 3, "ALA", 100.0, "North"),
        (1, 2025, 4, "ZZZ", -1.0, None),
        (1, 2025, 5, "DUN", None, None),
    ]
    assert rows(jobs.run_etl(warehouse, payloads_df, regions_df)) == expected
    assert rows(warehouse.read(jobs.SNAPSHOT_TABLE)) == rows(payloads_df)
    assert rows(warehouse.read(jobs.QUARANTINE_TABLE)) == [(2, "missing_endpoint")]
    assert (
        rows(jobs.report_large_economies(warehouse), "gdp_text") == [("1,234.50",)] * 2
    )

    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        jobs.run_etl(warehouse, payloads_df, inject_read_failure(regions_df, "region"))
    assert rows(warehouse.read(jobs.GDP_TABLE)) == expected
    assert read_stage_log(warehouse, jobs.LOG_NAME)[-3:-1] == [
        "[LOAD] Started",
        "[LOAD] Failed",
    ]


def test_late_and_duplicate_responses_do_not_overwrite_newer_values(spark, warehouse):
    latest_response = make_api_response(
        2, 2, "values", make_single_value_content(None), day=5
    )
    batches = [
        [
            make_api_response(
                1, 1, "values", {"NGDPD": {"ALA": {"2024": 7, "2025": 8}}}, day=5
            )
        ],
        [latest_response, latest_response],
        [make_api_response(9, 9, "values", make_single_value_content(3), day=1)],
    ]
    for batch in batches:
        latest_df = jobs.update_latest_values(
            warehouse, make_payloads_df(spark, *batch)
        )
    assert rows(latest_df) == [
        ("NGDPD", "ALA", 2024, 7.0, 1, make_timestamp(5), make_timestamp(5)),
        ("NGDPD", "ALA", 2025, None, 2, make_timestamp(5), make_timestamp(1)),
    ]


def test_reverting_to_previous_value_creates_new_version(spark, warehouse):
    values = [None, None, 1, 1.0, 1, 2, 1, 1, None]
    responses = [
        make_api_response(-n, n, "values", make_single_value_content(value), day=n)
        for n, value in enumerate(values)
    ]
    history_df = jobs.rebuild_history(
        warehouse, make_payloads_df(spark, *responses, responses[3])
    )
    assert rows(
        history_df, "version", "value", "valid_from", "valid_to", "n_payloads"
    ) == [
        (1, None, make_timestamp(0), make_timestamp(2), 2),
        (2, 1.0, make_timestamp(2), make_timestamp(5), 3),
        (3, 2.0, make_timestamp(5), make_timestamp(6), 1),
        (4, 1.0, make_timestamp(6), make_timestamp(8), 2),
        (5, None, make_timestamp(8), None, 1),
    ]


def test_large_history_is_split_despite_single_shuffle_partition(spark):
    values_df = spark.range(600_000).selectExpr(
        "id AS payload_id",
        "'NGDPD' AS indicator",
        "'ALA' AS code",
        "2025 AS year",
        "CAST(id DIV 3 AS DOUBLE) AS value",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS fetched_at",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        history_df = history.build_revision_history(values_df)
        partition_sizes = count_rows_per_partition(
            history_df.filter("version = value + 1 AND n_payloads = 3")
        )
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 150_000


def test_current_labels_use_latest_value_even_if_null(spark):
    entries = [{"label": "a"}, {"label": " a"}, {"label": "a"}, {}]
    responses = (
        make_api_response(n, n, "groups", {"G": entry})
        for n, entry in enumerate(entries)
    )
    labels_df = history.get_current_labels(
        decode.extract_code_labels(make_payloads_df(spark, *responses))
    )
    assert rows(labels_df) == [("groups", "G", None, make_timestamp(0), 4, 2)]
