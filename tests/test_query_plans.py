"""Tests for physical plan properties that keep queries fast on large tables."""

import re

import pytest

from statloom.plans.service_gdp.queries import api_indicator_values
from statloom.plans.service_gdp.runs import validate_runs
from statloom.plans.web_gdp import jobs as web_jobs
from statloom.plans.web_gdp.transform import build_country_rows, transform_pages
from statloom.ready_made import discover_queries
from statloom.session import session_settings
from statloom.sources.tables import read_table, read_tables
from tests.support import LARGE_DATA_CONF

JOIN_QUERIES = [
    "busy_employees",
    "customer_order_membership",
    "customer_order_outer_listing",
    "employee_order_listing",
    "etl_run_outcomes",
    "high_gdp_market_report",
    "order_customer_shipper",
    "order_line_labels",
    "orphan_row_report",
    "region_top_five_customer_mean",
    "suppliers_with_cheap_products",
    "total_revenue",
]


@pytest.fixture
def data_dir(spark, data_root):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield str(data_root / "sf0.001")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_joins_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, data_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_physical_plan(discover_queries()[name](spark, data_dir)),
    )


def test_page_transform_avoids_shuffle_and_parses_html_once(spark, data_dir):
    input_dfs = read_tables(spark, data_dir, "gdp_pages", "country_regions")
    plan = get_physical_plan(build_country_rows(transform_pages(*input_dfs)))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("wikitable") == 1


def test_run_validation_uses_single_shuffle(spark, data_dir):
    assert (
        get_physical_plan(
            validate_runs(read_table(spark, data_dir, "api_payloads"))
        ).count("Exchange")
        == 1
    )


def test_date_range_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(
        discover_queries()["orders_in_date_range"](spark, data_dir)
    )
    assert (
        "GreaterThanOrEqual(order_date" in plan and "LessThanOrEqual(order_date" in plan
    )


def test_total_revenue_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(discover_queries()["total_revenue"](spark, data_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "product_id:bigint,quantity:bigint",
        "product_id:bigint,price:decimal(18,2)",
    }


def test_payload_is_not_used_as_shuffle_key(spark, data_dir):
    keys = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(api_indicator_values(spark, data_dir)),
    )
    assert keys and not any("payload#" in key for key in keys)


def test_direct_reports_use_single_shuffle(spark, warehouse, data_dir, monkeypatch):
    monkeypatch.setattr(web_jobs, "checkpointed", lambda df: df)
    input_dfs = read_tables(spark, data_dir, "gdp_pages", "country_regions")
    plan = get_physical_plan(web_jobs.run_direct_reports(warehouse, *input_dfs))
    assert plan.count("Exchange") == 1 and "html" not in plan
