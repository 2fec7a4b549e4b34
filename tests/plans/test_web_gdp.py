from unittest.mock import Mock

import pytest

from statloom.operators import lookups
from statloom.plans.web_gdp import audits, jobs, resume, transform
from statloom.sources.quarantine import RejectedInputError
from statloom.sources.warehouse import Warehouse
from tests.samples import REGIONS, country, page, make_page_html, make_table_row
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_read_failure,
    read_stage_log,
    reopen_warehouse,
    rows,
    table,
)

VALID_PAGE = page(
    1,
    country("Dunia"),
    country("&nbsp;<a>Aland</a><sup>[a]</sup>", "100,004"),
    country("C&#244;te &amp; Cape", "575"),
    country("Borvia", "100,000"),
    country("Aland", "1,234,500.5"),
    country("Esk", "-545"),
)
VALID_PAGE_ROWS = [
    (1, 0, "Aland", "North", 1234500.5, 2025, 1234.5),
    (1, 1, "Aland", "North", 100004.0, 2025, 100.0),
    (1, 2, "Borvia", "North", 100000.0, 2025, 100.0),
    (1, 3, "Côte & Cape", "South", 575.0, 2025, 0.57),
    (1, 4, "Esk", None, -545.0, 2025, -0.55),
    (1, 5, "Dunia", None, None, None, None),
]
VALID_COUNTRY_ROW = country("Aland", 1)

# Deliberately malformed pages, each with its expected rejection stage, reason and row number.
INVALID_PAGES = [
    (page(10, VALID_COUNTRY_ROW, http_status=503), "EXTRACT", "http_error", None),
    (page(11, http_status=None, html=None), "EXTRACT", "http_error", None),
    (page(12, html=None), "EXTRACT", "no_table", None),
    (
        page(13, html=make_page_html(VALID_COUNTRY_ROW)[:-20]),
        "EXTRACT",
        "no_table",
        None,
    ),
    (page(14), "TRANSFORM", "no_rows", None),
    (
        page(15, VALID_COUNTRY_ROW, make_table_row("Nowhere", "x", "—", "—")),
        "TRANSFORM",
        "bad_width",
        1,
    ),
    (page(16, make_table_row(), country("Aland", "x")), "TRANSFORM", "bad_width", 0),
    (
        page(17, VALID_COUNTRY_ROW, country("Nowhere", "1 000")),
        "TRANSFORM",
        "bad_number",
        1,
    ),
    (
        page(18, make_table_row("Aland", "—", "—", 1, "2020.5")),
        "TRANSFORM",
        "bad_number",
        0,
    ),
    (
        page(19, make_table_row("Aland", "—", 1, "10,000", "—")),
        "TRANSFORM",
        "bad_number",
        0,
    ),
    (page(20, country("Aland", ",")), "TRANSFORM", "bad_number", 0),
    (
        page(21, VALID_COUNTRY_ROW, VALID_COUNTRY_ROW, country("aland", 1)),
        "TRANSFORM",
        "unknown_country",
        2,
    ),
    (page(22, make_table_row("—", 2025, "—", "—")), "TRANSFORM", "unknown_country", 0),
]


@pytest.fixture
def regions(spark):
    return table(spark, "country_regions", REGIONS)


def pages(spark, *records):
    return table(spark, "gdp_pages", records).coalesce(2)


@pytest.mark.parametrize("inline_entries", [2000, 1], ids=["short list", "long list"])
def test_transform_ranks_countries_and_rejects_invalid_pages(
    spark, regions, monkeypatch, inline_entries
):
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", inline_entries)
    pages_df = pages(
        spark, VALID_PAGE, *(invalid_page for invalid_page, *_ in INVALID_PAGES)
    )
    transformed_df = transform.transform_pages(pages_df, regions)
    assert rows(transform.build_country_rows(transformed_df)) == VALID_PAGE_ROWS
    rejected_rows = rows(
        transform.rejected(transformed_df),
        "page_id",
        "html",
        "stage",
        "reason",
        "row_no",
    )
    assert rejected_rows == [
        (record["page_id"], record["html"], *rejection)
        for record, *rejection in INVALID_PAGES
    ]


def test_etl_produces_snapshot_quarantine_reports_and_log(spark, warehouse, regions):
    pages_df = pages(spark, VALID_PAGE, page(2))
    assert rows(jobs.run_etl(warehouse, pages_df, regions)) == VALID_PAGE_ROWS

    warehouse = reopen_warehouse(warehouse)
    assert rows(warehouse.read(jobs.SNAPSHOT_TABLE)) == rows(pages_df)
    assert rows(warehouse.read(jobs.QUARANTINE_TABLE), "page_id", "reason") == [
        (2, "no_rows")
    ]
    assert rows(jobs.report_large_economies(warehouse)) == [
        (*VALID_PAGE_ROWS[0], "1234.50")
    ]
    assert rows(jobs.report_region_means(warehouse)) == [
        (1, None, 2, -0.55),
        (1, "North", 3, pytest.approx(1434.5 / 3)),
        (1, "South", 1, 0.57),
    ]
    stages = ("EXTRACT", "TRANSFORM", "LOAD")
    expected_events = [
        f"[{stage}] {status}" for stage in stages for status in ("Started", "Ended")
    ]
    assert read_stage_log(warehouse, jobs.LOG) == expected_events

    with pytest.raises(RejectedInputError, match="no_rows"):
        jobs.run_etl(
            warehouse,
            pages(spark, page(3, VALID_COUNTRY_ROW), page(4)),
            regions,
            strict=True,
        )
    assert rows(warehouse.read(jobs.GDP_TABLE)) == VALID_PAGE_ROWS
    assert read_stage_log(warehouse, jobs.LOG)[-2] == "[TRANSFORM] Failed"


def test_report_on_missing_table_logs_load_failure(warehouse):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        jobs.report_region_means(warehouse)
    assert read_stage_log(warehouse, jobs.LOG)[0] == "[LOAD] Failed"


def test_current_table_ignores_invalid_late_and_duplicate_pages(
    spark, warehouse, regions
):
    first_batch = [
        page(1, VALID_COUNTRY_ROW, country("Esk", 2), day=1),
        page(2, country("Dunia"), url="other"),
    ]
    newer_batch = [
        page(4, country("Borvia", 4), day=5),
        page(3, VALID_COUNTRY_ROW, day=5),
        page(5, day=9),
    ]
    for batch in (
        first_batch,
        newer_batch,
        [*first_batch, page(6, VALID_COUNTRY_ROW, day=2), page(5, day=9)],
    ):
        current_df = jobs.update_current_table(warehouse, pages(spark, *batch), regions)
    assert rows(current_df, "page_id", "country") == [(2, "Dunia"), (4, "Borvia")]
    assert rows(warehouse.read(jobs.QUARANTINE_TABLE), "page_id") == [(5,)]


def test_failed_load_resumes_from_snapshots(spark, warehouse, regions, monkeypatch):
    def get_loaded_page_ids() -> list[int]:
        return [
            page_id for (page_id,) in rows(warehouse.read(jobs.GDP_TABLE), "page_id")
        ]

    resume.run_attempt(warehouse, regions, pages(spark, page(1, VALID_COUNTRY_ROW)))
    next_batch_df = pages(
        spark, page(1, VALID_COUNTRY_ROW), page(2, VALID_COUNTRY_ROW), page(3)
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        resume.run_attempt(
            warehouse, inject_read_failure(regions, "name"), next_batch_df
        )
    assert get_loaded_page_ids() == [1]

    def fail_on_status_insert(self, name, df, insert=Warehouse.insert):
        insert(
            self,
            name,
            (
                inject_read_failure(df, "status")
                if name == resume.FINISHED_PAGES_TABLE
                else df
            ),
        )

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patched.setattr(Warehouse, "insert", fail_on_status_insert)
        resume.run_attempt(warehouse, regions)

    warehouse = reopen_warehouse(warehouse)
    assert [resume.run_attempt(warehouse, regions) for _ in range(2)] == [4, 5]
    assert get_loaded_page_ids() == [1, 2]
    assert rows(warehouse.read(jobs.QUARANTINE_TABLE), "page_id") == [(3,)]
    assert rows(resume.get_load_status(warehouse)) == [
        (1, "loaded", 1, 1, 1.0),
        (2, "loaded", 4, 1, 1.0),
        (3, "rejected", 4, 0, None),
    ]
    failures = [
        line
        for line in read_stage_log(warehouse, jobs.LOG)
        if line.endswith("] Failed")
    ]
    assert failures == ["[TRANSFORM] Failed", "[LOAD] Failed"]


def test_retry_after_final_step_failure_creates_no_duplicates(
    spark, warehouse, regions, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patched.setattr(
            Warehouse,
            "set_property",
            Mock(side_effect=OSError(INJECTED_FAILURE_MESSAGE)),
        )
        resume.run_attempt(warehouse, regions, pages(spark, page(1, VALID_COUNTRY_ROW)))
    resume.run_attempt(
        warehouse,
        regions,
        pages(spark, page(1, VALID_COUNTRY_ROW), page(2, VALID_COUNTRY_ROW)),
    )
    assert rows(resume.get_load_status(warehouse), "page_id", "attempt", "n_rows") == [
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_extract_table_headers(spark):
    irregular_header_html = (
        '<table class="wikitable sortable"><tr class="static-row-header"><th></th>'
        '<th colspan="x"><a>One</a></th><th colspan="99999999999"><a>Rest</a></th></tr>'
        '<tr class="static-row-header"><th>a</th><td>no</td><th>a</th><th>b</th></tr></table>'
    )
    no_header_html = f'<table class="wikitable sortable">{VALID_COUNTRY_ROW}</table>'
    pages_df = pages(
        spark,
        page(1),
        page(2, html=irregular_header_html),
        page(3, html=no_header_html),
    )
    assert [column[2:] for column in rows(audits.extract_table_headers(pages_df))] == [
        (None, "Country/Territory"),
        ("Fund", "Forecast"),
        ("Fund", "Year"),
        ("Bank & Co", "Estimate"),
        ("Bank & Co", "Year"),
        (None, "Estimate"),
        (None, "Year"),
        (None, ""),
        ("One", "a"),
        ("Rest", "a"),
        ("Rest", "b"),
    ]


def test_ratio_is_null_for_missing_invalid_or_zero_world_total(spark, regions):
    world_rows = [country("World", total) for total in ("4", "0", None, "n/a")]
    records = (
        page(n, html=make_page_html(VALID_COUNTRY_ROW, VALID_COUNTRY_ROW, world=row))
        for n, row in enumerate(world_rows)
    )
    reconciled_df = audits.reconcile_world_totals(
        pages(spark, *records), regions
    ).filter("source_no = 1")
    assert rows(reconciled_df, "page_id", "listed_total", "stated_total", "ratio") == [
        (0, 2.0, 4.0, 0.5),
        (1, 2.0, 0.0, None),
        (2, 2.0, None, None),
        (3, 2.0, None, None),
    ]


def test_change_detection_skips_rejected_pages(spark, regions):
    unchanged_row = country("Dunia")
    pages_df = pages(
        spark,
        page(
            9,
            unchanged_row,
            country("Aland", 1000),
            country("Aland", 5000),
            country("Esk", 3),
            day=1,
        ),
        page(5, day=2),
        page(2, unchanged_row, country("Aland", 1000), country("Borvia"), day=3),
    )
    assert rows(audits.detect_page_changes(pages_df, regions)) == [
        (2, "Aland", 9, "revised", 5000.0, 1000.0, 2025, 2025),
        (2, "Borvia", 9, "added", None, None, None, None),
        (2, "Esk", 9, "removed", 3.0, None, 2025, None),
    ]
