"""Predefined queries on ``car_specs``. Those that write tables use a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numbers import finite
from statloom.operators import binning, frequencies, statistics
from statloom.operators.layout import repartition_small_scan
from statloom.operators.ranking import sample_per_group, top_n_per_group
from statloom.plans.cars import models
from statloom.plans.cars.table import CARS, MEASURE_COLUMNS
from statloom.plans.table_profiles.report import preview, run_profile
from statloom.sources.tables import read_table
from statloom.sources.warehouse import Warehouse

GEARBOX = ("gear", "am")
TRANSMISSIONS = [0, 1]
SCATTER_PAIRS = (("cyl", "hp"), ("mpg", "hp"), ("vs", "qsec"), ("wt", "drat"))
SCATTER_POINTS_PER_CYL = 200


def car_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full profile of the car table and return each measure's summary statistics."""
    warehouse = Warehouse.scratch(spark, "cars")
    return run_profile(warehouse, _read_cars(spark, data_dir), "row_no", GEARBOX)[
        "summary"
    ]


def car_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five cars in file order."""
    return preview(_read_cars(spark, data_dir), "row_no")


def car_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct gear and transmission values in order of first appearance, with counts."""
    values = frequencies.unique_values(_read_cars(spark, data_dir), GEARBOX, "row_no")
    return values.withColumnsRenamed({"first": "first_row_no", "n": "n_cars"})


def gear_transmission_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by gears and transmission as a wide, zero-filled crosstab."""
    wide_df = frequencies.crosstab(_read_cars(spark, data_dir), *GEARBOX, TRANSMISSIONS)
    return wide_df.toDF("gear", "am_0", "am_1")


def gear_transmission_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by gears and transmission in long format, zero-filling missing combinations."""
    grid = frequencies.dense_counts(_read_cars(spark, data_dir), *GEARBOX)
    return grid.withColumnRenamed("n", "n_cars")


def gear_transmission_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the crosstab into labelled rows for a bar chart, including zero counts."""
    wide_df = frequencies.crosstab(_read_cars(spark, data_dir), *GEARBOX, TRANSMISSIONS)
    return frequencies.unpivot_crosstab(wide_df, "am").selectExpr(
        "gear", "bigint(am)", "concat('(', gear, ', ', am, ')') AS label", "n AS n_cars"
    )


def car_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per car and measure, including missing values."""
    long_df = statistics.melt(
        _read_cars(spark, data_dir), MEASURE_COLUMNS, ["row_no", "name"], "variable"
    )
    return long_df.select("row_no", "variable", "name", "value")


def car_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each measure."""
    return binning.histograms(_read_cars(spark, data_dir), MEASURE_COLUMNS)


def car_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-by-ten 2D histograms for four pairs of measures."""
    return binning.pair_density(_read_cars(spark, data_dir), SCATTER_PAIRS)


def car_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of measures."""
    return statistics.correlation_matrix(
        repartition_small_scan(_read_cars(spark, data_dir), "row_no"), MEASURE_COLUMNS
    )


def car_strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each measure, return the three others with the highest absolute correlation."""
    pairs = (
        car_correlation_matrix(spark, data_dir)
        .filter("x_measure <> y_measure AND r IS NOT NULL")
        .selectExpr("x_measure AS measure", "y_measure AS partner", "n", "r")
    )
    return top_n_per_group(pairs, ["measure"], [F.abs("r").desc(), "partner"], 3)


def approx_car_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every measure in a single scan."""
    return statistics.approx_percentiles(
        _read_cars(spark, data_dir), MEASURE_COLUMNS, [25, 50, 75]
    )


def car_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small deterministic sample for a scatter plot, stratified by cylinder count."""
    points = _read_cars(spark, data_dir).select(
        "row_no", "cyl", "hp", finite(F.col("mpg")).alias("mpg")
    )
    return sample_per_group(points.dropna(), ["cyl"], "row_no", SCATTER_POINTS_PER_CYL)


def similar_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar cars for every car."""
    return models.find_similar_cars(_read_cars(spark, data_dir))


def car_performance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel economy and quarter-mile time from design features, even for unlabelled cars."""
    return models.run_performance_models(
        Warehouse.scratch(spark, "cars"), _read_cars(spark, data_dir)
    )


def car_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cars by their measures into five segments, numbered from largest to smallest."""
    return models.run_market_segments(
        Warehouse.scratch(spark, "cars"), _read_cars(spark, data_dir)
    )


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARS)
