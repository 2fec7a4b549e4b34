"""Column summary statistics.

A *measure* is a numeric column in which null, NaN and infinite values all count as missing.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal, quoted
from statloom.functions.numbers import finite
from statloom.operators.quantiles import exact_quantiles
from statloom.sources.scratch import checkpointed

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.04 percent with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8000

# Per-task sketches are merged into this many groups before the final single-task merge.
SKETCH_MERGE_GROUPS = 512


def cast_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cast the measures to double, replacing NaN and infinite values with null."""
    return df.withColumns({name: finite(F.col(quoted(name))) for name in measures})


def melt(
    df: DataFrame,
    measures: Sequence[str],
    ids: Sequence[str] = (),
    variable: str = "measure",
) -> DataFrame:
    """Unpivot to one row per input row and measure, with a null ``value`` where it is missing."""
    long_df = df.unpivot(
        [*map(quoted, ids)], [*map(quoted, measures)], variable, "value"
    )
    return long_df.withColumn("value", finite(F.col("value")))


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)}L AS n_columns")


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type and count of non-null, non-NaN values in one scan."""
    return _listed(df, _column_info_aggregates(df))


def column_info_and_moments(df: DataFrame, measures: Sequence[str]) -> list[DataFrame]:
    """Eagerly compute :func:`column_info` and :func:`moments` in a single scan."""
    stats = _with_measures(df, measures).agg(
        _column_info_aggregates(df), _moment_aggregates(measures)
    )
    stats = checkpointed(stats.toDF("info", "moments"))
    return [stats.select(F.inline(name)) for name in stats.columns]


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one scan."""

    def build_sketch(value: Column) -> Column:
        # Hashing lets the sketch accept any type and count empty strings, which it otherwise skips.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        )

    sketches = _sketch_per_column(df, df.columns, build_sketch, F.hll_union_agg)
    return sketches.selectExpr(
        "name AS column_name",
        "n AS n_filled",
        "hll_sketch_estimate(sketch) AS approx_distinct",
    )


def moments(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's counts, mean, sample stddev and range in one scan or over a stream."""
    return _listed(_with_measures(df, measures), _moment_aggregates(measures))


def quartiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles of each measure that has at least one value."""
    return exact_quantiles(melt(df, measures), ["measure"], "value", QUARTILES).drop(
        "n"
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's count, mean, sample standard deviation, range and exact quartiles."""
    return build_summary(moments(df, measures), quartiles(df, measures))


def build_summary(moments_df: DataFrame, quartiles_df: DataFrame) -> DataFrame:
    """Build the :func:`describe` result from precomputed moments and quartiles."""
    return (
        moments_df.join(quartiles_df, "measure", "left")
        .withColumn("n_rows", F.col("n") + F.col("n_missing"))
        .select("measure", "n_rows", "n", "mean", "std", "min", *QUARTILES, "max")
    )


def approx_percentiles(
    df: DataFrame, measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute each measure's exact count ``n`` and approximate percentiles in one scan."""
    sketches = _sketch_per_column(
        cast_measures(df, measures),
        measures,
        lambda value: F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
        lambda sketch: F.kll_merge_agg_double(sketch, QUANTILE_SKETCH_SIZE),
    )
    probabilities = F.lit([percent / 100 for percent in percents])
    estimates = F.when(
        F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", probabilities)
    )
    exploded_percents = F.posexplode(
        collection_literal([*percents], "array<bigint>")
    ).alias("place", "percent")
    return sketches.select("*", exploded_percents).select(
        F.col("name").alias("measure"),
        "percent",
        "n",
        F.get(estimates, "place").alias("value"),
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of measures, over the ``n`` rows with both.

    ``r`` is null if either measure is constant among those rows. The table is scanned once, and
    each task shuffles one row of partial aggregates per pair of measures.
    """
    indices = range(len(measures))
    upper_triangle = [
        {"i": i, "j": j} for i, j in combinations_with_replacement(indices, 2)
    ]
    r = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    clamped_r = f"if(i = j, 1D, if(abs({r}) > 1, sign({r}), {r}))"
    correlations = (
        cast_measures(df, measures)
        .select(F.array(*map(quoted, measures)).alias("values"))
        .select(
            "values",
            F.inline(collection_literal(upper_triangle, "array<struct<i:int,j:int>>")),
        )
        .selectExpr("i", "j", "values[i] AS x", "values[j] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("i", "j")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"if(min(x) < max(x) AND min(y) < max(y), {clamped_r}, NULL) AS r"),
        )
    )
    cells = [
        {
            "x_measure": measures[i],
            "y_measure": measures[j],
            "i": min(i, j),
            "j": max(i, j),
        }
        for i, j in product(indices, indices)
    ]
    matrix = collection_literal(
        cells, "array<struct<x_measure:string,y_measure:string,i:int,j:int>>"
    )
    return (
        df.sparkSession.tvf.inline(matrix)
        .join(correlations, ["i", "j"], "left")
        .selectExpr("x_measure", "y_measure", "coalesce(n, 0) AS n", "r")
    )


def standardise(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop rows with any missing measure and convert the measures to z-scores.

    The mean and sample standard deviation use the remaining rows. A constant measure becomes 0.
    """
    complete_df = cast_measures(df, measures).dropna(subset=[*map(quoted, measures)])
    z_scores = {
        stats.measure: (F.col(quoted(stats.measure)) - stats.mean) / stats.std
        for stats in moments(complete_df, measures).collect()
        if stats.std
    }
    return complete_df.withColumns(
        {name: z_scores.get(name, F.lit(0.0)) for name in measures}
    )


def _sketch_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[Column], Column],
    merge_sketches: Callable[[Column], Column],
) -> DataFrame:
    """Return each column's ``name``, non-null count ``n`` and a ``sketch`` of its values."""

    def build_partial_aggregate(name: str) -> Column:
        value = F.col(quoted(name))
        return F.struct(
            F.count(value).alias("n"), build_sketch(value).alias("sketch")
        ).alias(name)

    def build_final_aggregates(name: str) -> list[Column]:
        partial = F.col(quoted(name))
        return [
            F.zeroifnull(F.sum(partial["n"])).alias("n"),
            merge_sketches(partial["sketch"]).alias("sketch"),
        ]

    grouped = df.withColumn("_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
    partials = grouped.groupBy("_group").agg(*map(build_partial_aggregate, columns))
    return _listed(
        partials, _build_column_structs(columns, "name", build_final_aggregates)
    )


def _column_info_aggregates(df: DataFrame) -> Column:
    types = dict(df.dtypes)

    def build_stats(name: str) -> list[Column]:
        is_float = types[name] in ("float", "double")
        value = f"nanvl({quoted(name)}, NULL)" if is_float else quoted(name)
        return [
            F.expr(f"{df.columns.index(name)}L AS position"),
            F.lit(types[name]).alias("data_type"),
            F.expr(f"count({value}) AS n_filled"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"{len(types)}L AS n_columns"),
        ]

    return _build_column_structs(df.columns, "column_name", build_stats)


def _moment_aggregates(measures: Sequence[str]) -> Column:
    def build_stats(name: str) -> list[Column]:
        value = f"_measures.{quoted(name)}"
        # Merging partial aggregates can give a constant column a standard deviation of 1e-17.
        is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
        return [
            F.expr(f"count({value}) AS n"),
            F.expr(f"count(*) - count({value}) AS n_missing"),
            F.expr(f"avg({value}) AS mean"),
            F.expr(f"if({is_constant}, 0D, stddev_samp({value})) AS std"),
            F.expr(f"min({value}) AS min"),
            F.expr(f"max({value}) AS max"),
        ]

    return _build_column_structs(measures, "measure", build_stats)


def _with_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the ``_measures`` struct for :func:`_moment_aggregates`, leaving input columns intact."""
    values = (finite(F.col(quoted(name))).alias(name) for name in measures)
    return df.withColumn("_measures", F.struct(*values))


def _build_column_structs(
    columns: Sequence[str], label: str, build_stats: Callable[[str], list[Column]]
) -> Column:
    return F.array(
        *(F.struct(F.lit(name).alias(label), *build_stats(name)) for name in columns)
    )


def _listed(df: DataFrame, aggregates: Column) -> DataFrame:
    """Aggregate all columns in one pass, then explode the result into one row per column."""
    return df.agg(aggregates.alias("columns")).select(F.inline("columns"))
