"""Profile any table and save its shape, preview, counts, distributions, correlations and scatter."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from statloom.functions.expressions import quoted
from statloom.operators import binning, frequencies, ranking, statistics
from statloom.operators.layout import repartition_small_scan, union_all_tagged
from statloom.session import run_concurrently
from statloom.sources.warehouse import Warehouse

PREVIEW_ROWS = 5
N_SCATTER_CHARTS = 2
SCATTER_SCHEMA = (
    "x_column STRING, y_column STRING, r DOUBLE, x_bin BIGINT, y_bin BIGINT, x_low DOUBLE, "
    "y_low DOUBLE, n BIGINT"
)

ColumnPair = tuple[str, str]

# Saves one profile section under its name and returns the saved table.
SaveFn = Callable[[str, DataFrame], DataFrame]


def preview(table: DataFrame, order: str) -> DataFrame:
    """Return the first and last rows by a unique, non-null column, tagged by ``side``.

    Only that column is scanned in full. Filtering on its bounds skips most of the remaining data.
    """
    sort_keys = table.select(order)
    head_max = (
        sort_keys.sort(F.asc(order)).limit(PREVIEW_ROWS).agg(F.max(order)).scalar()
    )
    tail_min = (
        sort_keys.sort(F.desc(order)).limit(PREVIEW_ROWS).agg(F.min(order)).scalar()
    )
    rows_by_side = {
        "head": ranking.head(
            table.filter(F.col(order) <= head_max), PREVIEW_ROWS, [order]
        ),
        "tail": ranking.tail(
            table.filter(F.col(order) >= tail_min), PREVIEW_ROWS, [order]
        ),
    }
    return union_all_tagged(rows_by_side, "side")


def find_most_correlated_pairs(
    correlations: DataFrame, measures: Sequence[str], n: int
) -> list[ColumnPair]:
    """Return the top ``n`` pairs of distinct measures by ``abs(r)``; column order breaks ties."""
    positions = [
        F.array_position(F.lit(list(measures)), F.col(f"{axis}_measure"))
        for axis in "xy"
    ]
    pairs = correlations.filter((positions[0] < positions[1]) & F.col("r").isNotNull())
    return [pair[:2] for pair in pairs.orderBy(F.abs("r").desc(), *positions).take(n)]


def compute_scatter_bins(
    table: DataFrame, pairs: Sequence[ColumnPair], correlations: DataFrame
) -> DataFrame:
    """Return a 10x10 histogram and the correlation ``r`` for each column pair."""
    if not pairs:
        return table.sparkSession.createDataFrame([], SCATTER_SCHEMA)
    bins = binning.pair_density(table, pairs)
    bins = bins.join(correlations.drop("n"), ["x_measure", "y_measure"])
    bins = bins.withColumnsRenamed({"x_measure": "x_column", "y_measure": "y_column"})
    return bins.select(*StructType.fromDDL(SCATTER_SCHEMA).names)


def run_profile(
    warehouse: Warehouse,
    table: DataFrame,
    order: str | None = None,
    categories: Sequence[str] = (),
    pairs: Sequence[ColumnPair] = (),
) -> dict[str, DataFrame]:
    """Save each profile section as the table ``profile_<section>`` and return the sections by name.

    ``order`` is a unique sort column; without it the preview and the distinct values are skipped.
    All other numeric columns are treated as measures. ``categories`` names two columns for value
    counts and a crosstab. ``pairs`` names the measures for the scatter charts, and defaults to the
    two most correlated pairs.
    """
    numeric_columns = (
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    )
    measures = [name for name in numeric_columns if name != order]
    pairs = list(dict.fromkeys(map(tuple, pairs)))
    if invalid_columns := {name for pair in pairs for name in pair} - set(measures):
        raise ValueError(
            f"scatter charts need numeric columns, not {sorted(invalid_columns)}"
        )
    saved_sections = {}

    def save(section: str, df: DataFrame) -> DataFrame:
        saved_sections[section] = warehouse.replace(f"profile_{section}", df)
        return saved_sections[section]

    jobs = [lambda: _save_columns(save, statistics.column_info(table))]
    if measures:
        jobs = [
            lambda: _save_distributions(save, table, measures),
            lambda: _save_correlations(save, table, measures, pairs),
        ]
    if order:
        jobs.append(lambda: save("preview", preview(table, order)))
    if order and categories:
        jobs.append(
            lambda: save("values", frequencies.unique_values(table, categories, order))
        )
    if categories:
        jobs.append(lambda: save("grid", frequencies.dense_counts(table, *categories)))
    _run_jobs_concurrently(table, *jobs)
    return dict(sorted(saved_sections.items()))


def _save_columns(save: SaveFn, column_info: DataFrame) -> None:
    save("shape", save("columns", column_info).select("n_rows", "n_columns").limit(1))


def _save_distributions(
    save: SaveFn, table: DataFrame, measures: Sequence[str]
) -> None:
    """Save distributions, using one scan for shape, non-null counts, moments and histogram ranges."""
    (column_info, moments), quartiles = _run_jobs_concurrently(
        table,
        lambda: statistics.column_info_and_moments(table, measures),
        lambda: statistics.quartiles(table, measures),
    )
    _run_jobs_concurrently(
        table,
        lambda: _save_columns(save, column_info),
        lambda: save("summary", statistics.build_summary(moments, quartiles)),
        lambda: save("histograms", binning.histograms(table, measures, ranges=moments)),
    )


def _save_correlations(
    save: SaveFn, table: DataFrame, measures: Sequence[str], pairs: Sequence[ColumnPair]
) -> None:
    matrix = statistics.correlation_matrix(
        repartition_small_scan(table, quoted(measures[0])), measures
    )
    correlations = save("correlations", matrix)
    scatter_pairs = pairs or find_most_correlated_pairs(
        correlations, measures, N_SCATTER_CHARTS
    )
    save("scatter", compute_scatter_bins(table, scatter_pairs, correlations))


def _run_jobs_concurrently(table: DataFrame, *jobs: Callable[[], object]) -> list:
    return run_concurrently(table.sparkSession, lambda job: job(), jobs)
