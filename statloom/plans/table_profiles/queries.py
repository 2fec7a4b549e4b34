"""Predefined profiling queries that cover several tables."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.layout import union_all_tagged
from statloom.operators.statistics import approx_distinct_counts, column_info
from statloom.plans.table_profiles.report import run_profile
from statloom.session import run_concurrently
from statloom.sources.tables import read_table, table_path
from statloom.sources.warehouse import Warehouse

PROFILE_OPTIONS = {
    "car_specs": {"order": "row_no"},
    "lineitem": {"pairs": [("l_quantity", "l_extendedprice"), ("l_discount", "l_tax")]},
}


def table_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the main tables and each column's position, type and non-null count."""
    table_names = (
        "car_specs",
        "customers",
        "products",
        "customer_orders",
        "order_details",
    )
    profiles = {
        name: column_info(read_table(spark, data_dir, name)) for name in table_names
    }
    return union_all_tagged(profiles, "table_name")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of every column in the large trading tables."""
    table_names = ("customers", "customer_orders", "order_details")
    profiles = {
        name: approx_distinct_counts(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_all_tagged(profiles, "table_name")


def profile_scatter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ``car_specs`` and ``lineitem`` profiles and return their binned scatter plot data."""

    def build_scatter_profile(table_name: str) -> DataFrame:
        warehouse = Warehouse.scratch(spark, "profile")
        table = spark.read.parquet(table_path(data_dir, table_name))
        return run_profile(warehouse, table, **PROFILE_OPTIONS[table_name])["scatter"]

    profiles = run_concurrently(spark, build_scatter_profile, PROFILE_OPTIONS)
    return union_all_tagged(dict(zip(PROFILE_OPTIONS, profiles)), "table_name")
