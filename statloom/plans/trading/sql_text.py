"""Run caller-supplied Spark SQL queries against named DataFrames."""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.sequences import with_contiguous_ids
from statloom.session import session_settings
from statloom.sources.stage_log import LOAD, StageLog
from statloom.sources.warehouse import Warehouse

LOG_NAME = "sql_text"

# Files don't preserve row order, so stored results record it in this increasing id column.
ROW_ORDER_COLUMN = "row_order"


def run_sql_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with ``tables`` registered as case-insensitive temp views.

    The views exist for this query only, and any session views they shadow are restored
    afterwards. Statements other than queries are rejected before they can execute.
    """
    temp_view_names = {
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    }
    shadowed_views = {
        name: spark.table(name) for name in tables if name.lower() in temp_view_names
    }
    with session_settings(spark, {"spark.sql.caseSensitive": "false"}):
        try:
            for name, table in tables.items():
                table.createOrReplaceTempView(name)
            _require_query(spark, query)
            return spark.sql(query)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, view in shadowed_views.items():
                view.createTempView(name)


def store_query_result(
    warehouse: Warehouse,
    query: str,
    tables: Mapping[str, DataFrame],
    result_table: str = "sql_report",
) -> DataFrame:
    """Store and return a query's result with a ``row_order`` column.

    Duplicate column names get a numeric suffix, as in ``city_2``. Errors are logged and re-raised.
    """
    with StageLog(warehouse, LOG_NAME).stage(LOAD):
        result = run_sql_query(warehouse.spark, query, tables)
        result = result.toDF(*_make_names_unique(result.columns))
        numbered = result.withColumn(ROW_ORDER_COLUMN, F.monotonically_increasing_id())
        return warehouse.replace(result_table, numbered)


def run_sql_report(
    warehouse: Warehouse,
    query: str,
    tables: Mapping[str, DataFrame],
    result_table: str = "sql_report",
) -> DataFrame:
    """Store a query's result and return it in the query's sort order.

    ``show`` and ``take`` return the correct leading rows without a full sort.
    """
    return (
        store_query_result(warehouse, query, tables, result_table)
        .sort(ROW_ORDER_COLUMN)
        .drop(ROW_ORDER_COLUMN)
    )


def with_positions(
    stored_result: DataFrame, output_column: str = "position"
) -> DataFrame:
    """Add contiguous, zero-based row positions to a stored result without re-sorting it."""
    return with_contiguous_ids(stored_result, ROW_ORDER_COLUMN, output_column)


def _require_query(spark: SparkSession, statement: str) -> None:
    # DESCRIBE QUERY accepts only queries, so it validates the statement without executing it.
    try:
        spark.sql(f"DESCRIBE QUERY {statement}")
    except ParseException as error:
        raise ValueError(f"the text is not a query: {error.getMessage()}") from None


def _make_names_unique(names: Sequence[str]) -> list[str]:
    input_names = {name.lower() for name in names}
    used_names = {ROW_ORDER_COLUMN}
    unique_names = []
    for name in names:
        suffixed = (
            f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in input_names
        )
        unique_names.append(
            next(
                candidate
                for candidate in chain([name], suffixed)
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names
