"""Helpers for building small tables and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyarrow import Table, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.sources.scratch import materialize_parquet
from statloom.sources.stage_log import read_log_lines
from statloom.sources.tables import SCHEMAS
from statloom.sources.warehouse import Warehouse

# Simulate a large table with a few thousand rows: disable auto-broadcast and lower the skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

INJECTED_FAILURE_MESSAGE = "failure made up for the test"

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def create_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in data
    ]
    return spark.createDataFrame(
        Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark: SparkSession, name: str, data) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, SCHEMAS[name], data)


def write_tables(spark: SparkSession, folder: Path, **tables: list) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    for name, records in tables.items():
        parquet.write_table(
            table(spark, name, records).toArrow(), folder / f"{name}.parquet"
        )
    return str(folder)


def evaluate_column_function(
    spark: SparkSession, column_func, values, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_df(spark, f"place INT, value {data_type}", enumerate(values))
    results = input_df.select("place", column_func(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.place)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    return [
        row_count for _, row_count in rows(df.groupBy(F.spark_partition_id()).count())
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(df: DataFrame, statement: str, data_dir) -> None:
    """Assert that column names, types and rows match DuckDB's result on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.sql(statement)
        expected_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_segments_converged(points: np.ndarray, found: list[tuple], k: int) -> None:
    """Assert that ``found`` is a converged k-means clustering of ``points``.

    ``found`` must hold ``(id, segment, distance)`` rows in the same order as ``points``.
    """
    _, segments, distances = map(np.array, zip(*found))
    member_indices = [
        np.flatnonzero(segments == segment_id)
        for segment_id in range(segments.max() + 1)
    ]
    assert (
        len(set(segments))
        == len(member_indices)
        == min(k, len(np.unique(points, axis=0)))
    )
    sort_keys = [(-len(indices), indices[0]) for indices in member_indices]
    assert sort_keys == sorted(sort_keys)
    centroids = np.array([points[indices].mean(axis=0) for indices in member_indices])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.99


def inject_read_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a copy of ``df`` that raises an error when ``column`` is evaluated.

    The rows are materialized to Parquet because the optimizer would evaluate literal rows before
    a job starts.
    """
    error = F.raise_error(INJECTED_FAILURE_MESSAGE).cast(df.schema[column].dataType)
    return materialize_parquet(df).withColumn(column, error)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop the warehouse's catalog entries and reopen it to simulate a new Spark application."""
    warehouse.spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    return Warehouse(warehouse.spark, warehouse.root)


def read_stage_log(warehouse: Warehouse, job: str) -> list[str]:
    """Return a job's stage log lines with the timestamps stripped."""
    lines_df = read_log_lines(
        warehouse.spark, f"{warehouse.root}/logs/{job}", by_folder=True
    )
    return [
        re.sub(r"^\S{20}, ", "", line) for _, line in rows(lines_df, "line_no", "line")
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (1, _sort_key(value) if isinstance(value, (list, tuple)) else value)

    return [value_sort_key(value) for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
