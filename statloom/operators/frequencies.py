"""Frequency counts and contingency tables, in long and wide format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import quoted
from statloom.operators.sequences import scan_groups, with_ordinal
from statloom.sources.scratch import checkpointed


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each observed combination of non-null keys."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n"))


def unique_values(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Return each column's distinct values, including null, indexed from 0 by ``first`` occurrence.

    ``n`` is the value's row count and ``n_distinct`` is the column's number of distinct non-null
    values. If the columns have different types, the values are cast to string.
    """
    if len({df.schema[name].dataType for name in columns}) > 1:
        df = df.withColumns({name: df[name].cast("string") for name in columns})
    value_counts = (
        df.unpivot(order, list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.min(order).alias("first"), F.count("*").alias("n"))
    )
    non_null_flag = F.col("value").isNotNull().cast("int")
    numbered_df = scan_groups(
        checkpointed(value_counts),
        ["column_name"],
        ["first"],
        totals={"number": F.lit(1), "filled_so_far": non_null_flag},
        remaining={"filled_later": non_null_flag},
    )
    return numbered_df.selectExpr(
        "column_name",
        "number - 1 AS position",
        "value",
        "first",
        "n",
        "filled_so_far + filled_later AS n_distinct",
    )


def crosstab(
    df: DataFrame, row: str, column: str, values: Sequence | None = None
) -> DataFrame:
    """Build a zero-filled contingency table with one column per value of ``column``.

    If ``values`` is given, only rows with those values are counted. Otherwise Spark infers the
    values and fails above ``spark.sql.pivotMaxValues``; :func:`dense_counts` has no such limit.
    """
    if values is not None:
        df = df.filter(F.col(column).isin(*values))
    wide_df = group_sizes(df, [row, column]).groupBy(row).pivot(column, values).sum("n")
    counts = (
        F.coalesce(quoted(name), F.lit(0)).alias(name) for name in wide_df.columns[1:]
    )
    return wide_df.select(row, *counts)


def unpivot_crosstab(wide_df: DataFrame, column: str) -> DataFrame:
    """Unpivot a :func:`crosstab`, keeping zeros. Its headers become string values of ``column``."""
    row_col, *count_cols = map(quoted, wide_df.columns)
    return wide_df.unpivot(row_col, count_cols, column, "n")


def dense_counts(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return the count ``n`` for every combination of the two columns' values, 0 if unobserved.

    ``position`` is the zero-based cell index in row-major order. Cells are generated from these
    indices, so a grid of any size is distributed evenly across tasks.
    """
    counts = checkpointed(group_sizes(df, [row, column]))
    n_rows, n_cols = counts.agg(F.count_distinct(row), F.count_distinct(column)).first()
    cells = df.sparkSession.range(n_rows * n_cols).selectExpr(
        "id AS position",
        f"id DIV {n_cols or 1} AS _row_no",
        f"id % {n_cols or 1} AS _column_no",
    )
    for axis, index in ((row, "_row_no"), (column, "_column_no")):
        cells = cells.join(
            with_ordinal(counts.select(axis).distinct(), [axis], index), index
        )
    dense_df = cells.join(counts, [row, column], "left").fillna({"n": 0})
    return dense_df.select(row, column, "n", "position")
