"""Equal-width binning in one and two dimensions, for histograms and scatter charts.

Bins follow NumPy's rules. A value on an inner edge belongs to the upper bin, the last bin
includes the maximum, and the range of a constant measure is widened by 0.5 on each side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal, quoted
from statloom.functions.numbers import finite


def histograms(
    df: DataFrame,
    measures: Sequence[str],
    bins: int = 10,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Return the edges and count ``n`` of all bins, even empty ones, for each measure with values.

    Pass ``ranges`` with each ``measure``'s precomputed ``min`` and ``max`` to avoid a scan.
    """
    if ranges is not None:
        chart_index = (
            F.array_position(
                collection_literal(list(measures), "array<string>"), F.col("measure")
            )
            - 1
        )
        ranges = ranges.select(chart_index, "min", "max").toDF(
            "chart", "x_min", "x_max"
        )
    bin_counts = (
        _count_non_empty_bins(df, [[name] for name in measures], ["x"], bins, ranges)
        .groupBy("x_measure", "x_start", "x_width", "x_end")
        .agg(F.map_from_entries(F.collect_list(F.struct("x_bin", "n"))).alias("counts"))
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0L, {bins - 1})) AS bin"
    ).selectExpr(
        "x_measure AS measure",
        "bin",
        f"{_bin_edge_sql('x', 'bin')} AS bin_low",
        f"if(bin = {bins - 1}, x_end, {_bin_edge_sql('x', 'bin + 1')}) AS bin_high",
        "coalesce(try_element_at(counts, bin), 0) AS n",
    )


def pair_density(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of measures, with a count ``n`` per non-empty cell."""
    lower_edges = (
        f"{_bin_edge_sql(axis, f'{axis}_bin')} AS {axis}_low" for axis in "xy"
    )
    cells = _count_non_empty_bins(df, pairs, ["x", "y"], bins)
    return cells.selectExpr(
        "x_measure", "y_measure", "x_bin", "y_bin", *lower_edges, "n"
    )


def _count_non_empty_bins(
    df: DataFrame,
    charts: Sequence[Sequence[str]],
    axes: Sequence[str],
    bins: int,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Return the count ``n`` per chart and non-empty cell. A chart lists one measure per axis.

    For each axis, the result includes ``<axis>_measure`` and ``<axis>_bin``, plus the chart's
    ``<axis>_start``, ``<axis>_end`` and bin ``<axis>_width``.
    """

    def build_scale_sql(axis: str) -> dict[str, str]:
        margin = f"if({axis}_min = {axis}_max, 0.5D, 0D)"
        start = f"({axis}_min - {margin})"
        end = f"({axis}_max + {margin})"
        width = f"({end} - {start}) / {bins}"
        return {f"{axis}_start": start, f"{axis}_end": end, f"{axis}_width": width}

    def assign_bin(axis: str) -> Column:
        # Dividing by the width would put some values on an edge into the wrong bin.
        cases = (
            f"WHEN {axis} < {_bin_edge_sql(axis, str(i + 1))} THEN {i}L"
            for i in range(bins)
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE {bins - 1}L END AS {axis}_bin")

    chart_structs = (
        F.struct(F.lit(chart_index), *(finite(F.col(quoted(name))) for name in chart))
        for chart_index, chart in enumerate(charts)
    )
    points = df.select(F.inline(F.array(*chart_structs))).toDF("chart", *axes).dropna()
    scale_sql = {
        name: sql for axis in axes for name, sql in build_scale_sql(axis).items()
    }
    range_aggs = (
        F.expr(f"{fn}({axis}) AS {axis}_{fn}") for axis in axes for fn in ("min", "max")
    )
    ranges = ranges or points.groupBy("chart").agg(*range_aggs)
    scales = ranges.select(
        "chart", *(F.expr(scale_sql[name]).alias(name) for name in scale_sql)
    )
    # Safe to broadcast: scales has only one row per requested chart.
    counts = (
        points.join(F.broadcast(scales), "chart")
        .groupBy("chart", *map(assign_bin, axes))
        .agg(
            F.count("*").alias("n"), *(F.first(name).alias(name) for name in scale_sql)
        )
    )
    measure_names = collection_literal(list(charts), "array<array<string>>")[
        F.col("chart")
    ]
    return counts.withColumns(
        {f"{axis}_measure": measure_names[i] for i, axis in enumerate(axes)}
    )


def _bin_edge_sql(axis: str, bin_index: str) -> str:
    return f"({bin_index}) * {axis}_width + {axis}_start"
