"""Each job fails after writing a batch but before Spark commits it, and is then restarted."""

import os
from decimal import Decimal
from itertools import count

import pytest
from pyarrow import parquet

from statloom.plans.service_gdp.decode import ENDPOINTS
from statloom.plans.web_gdp.jobs import QUARANTINE_TABLE
from statloom.session import session_settings
from statloom.sources.incremental import filter_new_rows
from statloom.sources.tables import read_tables
from statloom.streaming import jobs, newest_rows
from statloom.streaming.inbox import Inbox, drain, replay
from tests.samples import REGIONS, make_api_response, make_timestamp, country, page
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    get_executed_plan,
    create_df,
    reopen_warehouse,
    rows,
    table,
    write_tables,
)


@pytest.fixture
def run_with_a_stop(spark, warehouse, tmp_path, monkeypatch):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    inbox = Inbox(str(inbox_dir), files_per_batch=1, state_partitions=2)
    file_numbers = count(1)

    def write_input_file(table_name: str, records: list) -> None:
        file_no = next(file_numbers)
        parquet.write_table(
            table(spark, table_name, records).toArrow(),
            inbox_dir / f"{file_no}.parquet",
        )
        os.utime(inbox_dir / f"{file_no}.parquet", (file_no, file_no))

    def drain_with_failure(
        warehouse, inbox, name, stream, store_batch, *args, **kwargs
    ):
        def store_batch_and_fail(batch_df, batch_id):
            store_batch(batch_df, batch_id)
            raise OSError(INJECTED_FAILURE_MESSAGE)

        drain(warehouse, inbox, name, stream, store_batch_and_fail, *args, **kwargs)

    def run(
        job, table_name: str, first_batch: list, second_batch: list, *static_inputs
    ) -> dict[str, list]:
        """Fail and restart the job, returning a snapshot of each table at the time of failure."""
        write_input_file(table_name, first_batch)
        with monkeypatch.context() as patched, pytest.raises(
            Exception, match=INJECTED_FAILURE_MESSAGE
        ):
            patched.setattr(jobs, "drain", drain_with_failure)
            job(warehouse, inbox, *static_inputs)
        tables_at_failure = {
            name: rows(warehouse.read(name))
            for name in reopen_warehouse(warehouse).table_names()
        }
        write_input_file(table_name, second_batch)
        job(reopen_warehouse(warehouse), inbox, *static_inputs)
        return tables_at_failure

    return run


def test_region_report_recovers_after_failure(spark, warehouse, run_with_a_stop):
    first_batch = [
        page(1, country("Aland", 2000), country("Esk", 500), day=5),
        page(2, day=6),
    ]
    first_batch += [page(3, country("Esk", 1000), url="other")]
    second_batch = [
        page(4, country("Aland", 1), day=1),
        page(5, country("Borvia", 3000), url="other"),
    ]
    regions_df = table(spark, "country_regions", REGIONS)
    tables_at_failure = run_with_a_stop(
        jobs.update_region_report, "gdp_pages", first_batch, second_batch, regions_df
    )
    assert [report[2] for report in tables_at_failure[jobs.REGION_REPORT]] == [1, 1, 3]
    assert rows(warehouse.read(jobs.REGION_REPORT)) == [
        ("gdp", None, 1, make_timestamp(5), 1, 0.5),
        ("gdp", "North", 1, make_timestamp(5), 1, 2.0),
        ("other", "North", 5, make_timestamp(0), 1, 3.0),
    ]
    assert rows(warehouse.read(QUARANTINE_TABLE), "page_id") == [(2,)]


def test_run_progress_recovers_after_failure(warehouse, run_with_a_stop):
    first_batch = [
        make_api_response(n, 1, endpoint, {}, day=n)
        for n, endpoint in enumerate(ENDPOINTS)
    ]
    first_batch += [
        make_api_response(4, 2, "values", {}),
        make_api_response(5, 2, "groups", {}, payload=None),
    ]
    second_batch = [
        first_batch[0],
        make_api_response(6, 1, "regions", {}, day=-1),
        make_api_response(7, 2, "regions", {}),
    ]
    tables_at_failure = run_with_a_stop(
        jobs.update_run_progress, "api_payloads", first_batch, second_batch
    )
    assert [progress[:2] for progress in tables_at_failure[jobs.RUN_PROGRESS]] == [
        (1, 3),
        (2, 2),
    ]
    assert rows(warehouse.read(jobs.RUN_PROGRESS)) == [
        (1, 4, make_timestamp(-1), True, make_timestamp(1)),
        (2, 3, make_timestamp(0), False, None),
    ]
    assert rows(warehouse.read(jobs.READY_RUNS), "run_id") == [(1,)]


def test_stage_alerts_recover_after_failure(warehouse, run_with_a_stop):
    # These log lines are synthetic test data.
    failed, started = (
        f"2025-Jan-01-00-00-00, [LOAD] {status}" for status in ("Failed", "Started")
    )
    first_batch = [
        ("a", 1, failed),
        ("a", 2, failed),
        ("a", 3, failed.replace("Jan-01", "Jan-31")),
    ]
    second_batch = [
        first_batch[0],
        first_batch[2],
        ("b", 1, failed),
        ("b", 2, started),
        ("b", 3, "noise"),
    ]
    run_with_a_stop(
        jobs.update_stage_alerts, "etl_log_lines", first_batch, second_batch
    )
    assert rows(warehouse.read(jobs.STAGE_ALERTS)) == [
        (make_timestamp(0).date(), "LOAD", 1, 0, 3, True),
        (make_timestamp(30).date(), "LOAD", 0, 0, 1, False),
    ]


def test_daily_revenue_recovers_after_failure(spark, warehouse, run_with_a_stop):
    products_df = table(spark, "products", [(1, "a", None, 7, None, Decimal("2.50"))])
    orders_df = table(spark, "customer_orders", [(1, None, None, make_timestamp(0.9))])
    first_batch = [(1, 1, 1, 2), (2, None, 9, 1)]
    second_batch = [(3, 1, 1, 2), (4, 1, 1, None), (5, 9, None, 1)]
    run_with_a_stop(
        jobs.update_daily_revenue,
        "order_details",
        first_batch,
        second_batch,
        products_df,
        orders_df,
    )
    assert rows(warehouse.read(jobs.DAILY_REVENUE).drop("batch_no")) == [
        (None, None, 2, None),
        (make_timestamp(0).date(), 7, 3, Decimal(10)),
    ]


def test_car_statistics_recover_after_failure(warehouse, run_with_a_stop):
    cars = [(n, "a", mpg) for n, mpg in enumerate([10.0, float("nan"), 20.0, 30.0])]
    run_with_a_stop(jobs.update_car_statistics, "car_specs", cars[:2], cars[2:])
    stats_df = warehouse.read(jobs.CAR_STATISTICS).filter("measure IN ('hp', 'mpg')")
    assert rows(stats_df) == [
        ("hp", 0, 4, *[None] * 4),
        ("mpg", 3, 1, 20.0, 10.0, 10.0, 30.0),
    ]


def test_latest_rows_sink_exposes_each_batch_immediately_without_rewrites(
    spark, warehouse
):
    first_batch = [("a", 1, 0), ("b", 5, 0)]
    newer_batch = [("a", 3, 1), ("a", 3, 2), ("c", 1, 0)]
    late_batch = [("a", 2, 9), ("b", 4, 9)]
    expected = sorted([*newer_batch, ("b", 5, 0)])
    sink = newest_rows.LatestRowsSink(warehouse, "items", ["key"], ["version"])
    for batch in (first_batch, newer_batch, newer_batch, late_batch):
        sink.add(create_df(spark, "key STRING, version INT, item INT", batch))
        assert rows(warehouse.read("items")) == (
            first_batch if batch is first_batch else expected
        )
    assert warehouse.unused_folders(sink.versions) == []

    sink.compact()
    assert (
        rows(warehouse.read("items"))
        == rows(reopen_warehouse(warehouse).read("items"))
        == expected
    )
    assert warehouse.read(sink.versions).count() == len(expected)


def test_batch_revenue_pushes_down_key_ranges_and_joins_late_order_lines(
    spark, tmp_path
):
    orders = [(n, None, None, make_timestamp(n // 1000)) for n in range(3000)]
    data_dir = write_tables(
        spark, tmp_path, customer_orders=orders, products=[(4,), (5,)]
    )
    order_lines_df = table(
        spark, "order_details", [(1, 2990, 5), (2, 2999, 5), (3, 7, 5), (4, None, 5)]
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        revenue_df = jobs.compute_batch_revenue(
            order_lines_df, *read_tables(spark, data_dir, "products", "customer_orders")
        )
        plan = get_executed_plan(revenue_df)
    for key, low, high in [
        ("order_id", 7, 7),
        ("order_id", 2990, 2999),
        ("product_id", 5, 5),
    ]:
        assert f"GreaterThanOrEqual({key},{low})" in plan
        assert f"LessThanOrEqual({key},{high})" in plan
    assert rows(revenue_df, "day", "n_lines") == [
        (None, 1),
        (make_timestamp(0).date(), 1),
        (make_timestamp(2).date(), 2),
    ]


def test_filter_new_rows_semi_joins_existing_keys_before_deduplicating(spark):
    existing_df = spark.range(3_000_000).selectExpr("id DIV 2 AS id")
    new_df = filter_new_rows(spark.range(-1, 2), existing_df, ["id"])
    plan_above_scan = (
        get_executed_plan(new_df)
        .split("== Initial Plan ==")[1]
        .split("Range (0, 3000000")[0]
    )
    assert plan_above_scan.rindex("LeftSemi") > plan_above_scan.rindex("HashAggregate")
    assert rows(new_df) == [(-1,)]


@pytest.mark.parametrize("n_files, is_copied", [(1, True), (6, False)])
def test_backfill_copies_table_only_when_it_has_too_few_files(
    spark, warehouse, tmp_path, n_files, is_copied
):
    order_lines_df = table(
        spark, "order_details", [(line_id,) for line_id in range(60)]
    )
    order_lines_df.repartition(n_files).write.parquet(
        str(tmp_path / "order_details.parquet")
    )
    inbox = replay(warehouse, str(tmp_path), "order_details")
    assert inbox.folder.startswith(warehouse.root) == is_copied

    batch_sizes = []
    stream_df = inbox.read(spark, "order_details")
    drain(
        warehouse,
        inbox,
        "sizes",
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 60)
