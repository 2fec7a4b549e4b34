from decimal import Decimal
from unittest.mock import patch

import pytest

from statloom.plans.markets import reports
from tests.samples import REGIONS, make_timestamp
from tests.support import create_df, rows, table

PAGE_ROW_SCHEMA = "page_id INT, index INT, country STRING, gdp DOUBLE, year INT, fetched_at TIMESTAMP_NTZ"
VALUE_SCHEMA = (
    "indicator STRING, code STRING, year INT, value DOUBLE, payload_id INT, "
    "fetched_at TIMESTAMP_NTZ"
)


@pytest.fixture
def regions(spark):
    return table(spark, "country_regions", REGIONS)


def test_scraped_gdp_joins_latest_api_value_as_of_fetch_time(spark, regions):
    scraped_rows = [
        (day, 0, "Aland", 6000.0, 2025, make_timestamp(day)) for day in (0, 1, 3, 4)
    ]
    scraped_rows += [
        (7, 0, "Esk", 1000.0, 2025, make_timestamp(9)),
        (8, 0, "Aland", None, None, make_timestamp(9)),
    ]
    revisions = [(2.0, 1, 1), (3.0, 2, 1), (None, 3, 2), (0.0, 4, 4)]
    api_rows = [
        ("NGDPD", "ALA", 2025, value, payload_id, make_timestamp(day))
        for value, payload_id, day in revisions
    ]
    api_rows += [
        ("OTHER", "ALA", 2025, 9.0, 5, make_timestamp(0)),
        ("NGDPD", "", 2025, 9.0, 6, make_timestamp(0)),
    ]
    result_df = reports.reconcile_sources(
        create_df(spark, PAGE_ROW_SCHEMA, scraped_rows),
        create_df(spark, VALUE_SCHEMA, api_rows),
        regions,
    )
    assert rows(result_df, "page_id", "code", "payload_id", "ratio") == [
        (0, "ALA", None, None),
        (1, "ALA", 2, 2.0),
        (3, "ALA", 2, 2.0),
        (4, "ALA", 4, None),
        (7, None, None, None),
    ]


def test_api_values_are_filtered_to_scraped_series_before_sort(spark, regions):
    scraped_rows = [
        (1, 0, "Aland", 6000.0, 2025, make_timestamp(2)),
        (1, 1, "Borvia", 6000.0, 1990, make_timestamp(2)),
    ]
    series_keys = [
        (code, year) for code in ("ALA", "BOR", "COT") for year in range(1980, 2030)
    ]
    api_rows = [
        ("NGDPD", code, year, float(year), 1, make_timestamp(1))
        for code, year in series_keys
    ]
    with patch.object(
        reports, "best_per_group", wraps=reports.best_per_group
    ) as best_per_group_spy:
        result_df = reports.reconcile_sources(
            create_df(spark, PAGE_ROW_SCHEMA, scraped_rows),
            create_df(spark, VALUE_SCHEMA, api_rows),
            regions,
        )
    assert rows(result_df, "code", "api_billion") == [("ALA", 2025.0), ("BOR", 1990.0)]
    assert rows(best_per_group_spy.call_args.args[0], "code", "year") == [
        ("ALA", 2025),
        ("BOR", 1990),
    ]


def test_large_markets_without_customers_report_zero_totals(spark, regions):
    gdp_rows = [
        ("NGDPD", code, 2025, value)
        for code, value in [("BOR", 100.001), ("ALA", 100.0)]
    ]
    customers = [
        {"customer_id": customer_id, "country": "Borvia"} for customer_id in (1, 2)
    ]
    sales_df = create_df(
        spark, "customer_id BIGINT, n_orders BIGINT, revenue DECIMAL(38,2)", [(1, 3, 5)]
    )
    result_df = reports.summarize_large_markets(
        create_df(spark, VALUE_SCHEMA, gdp_rows),
        regions,
        table(spark, "customers", customers),
        sales_df,
        2025,
    )
    assert rows(result_df, "country", "n_customers", "n_orders", "revenue") == [
        ("Borvia", 2, 3, Decimal(5)),
        ("Borvia Minor", 0, 0, Decimal(0)),
    ]
