"""Performance prediction, market segmentation and similarity search for cars."""

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.clustering import fit_kmeans_segments
from statloom.operators.layout import union_all
from statloom.operators.neighbours import nearest_neighbours
from statloom.operators.statistics import cast_measures, standardise
from statloom.session import run_concurrently
from statloom.sources.warehouse import Warehouse

DESIGN_FEATURES = ("cyl", "disp", "hp", "drat", "wt", "vs", "am", "gear", "carb")
TARGETS = ("mpg", "qsec")
TEST_SPLIT_MODULUS = 5

SEGMENT_MEASURES = ("mpg", "disp", "hp", "drat", "wt", "qsec")
SIMILARITY_MEASURES = ("mpg", "hp", "wt", "qsec")


def run_performance_models(warehouse: Warehouse, cars: DataFrame) -> DataFrame:
    """Fit a linear regression per target and score every car that has all design features.

    Every fifth row number is held out as a test set. The test RMSE is written to ``model_errors``
    with the path of the saved model. Predictions use the models reloaded from those paths.
    """
    features_df = cast_measures(cars, DESIGN_FEATURES + TARGETS).dropna(
        subset=DESIGN_FEATURES
    )
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*DESIGN_FEATURES))
    )
    model_dir = f"{warehouse.root}/models/{uuid.uuid4().hex}"
    scored = union_all(
        run_concurrently(
            warehouse.spark,
            lambda target: _fit_and_score(features_df, target, model_dir),
            TARGETS,
        )
    )
    error = F.when(F.col("split") == "test", F.col("predicted") - F.col("actual"))
    metrics = scored.groupBy("target", "model_path").agg(
        F.count(error).alias("n_tested"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    warehouse.replace("model_errors", metrics)
    return scored.drop("model_path")


def run_market_segments(warehouse: Warehouse, cars: DataFrame, k: int = 5) -> DataFrame:
    """Store and return each car's k-means segment; write sizes and means to ``segment_centres``."""
    cars = cars.select(
        "row_no", *SEGMENT_MEASURES, F.struct(*SEGMENT_MEASURES).alias("unscaled")
    )
    scaled = standardise(cars, SEGMENT_MEASURES)
    assignments = fit_kmeans_segments(scaled, "row_no", SEGMENT_MEASURES, k)
    means = (F.avg(f"unscaled.{name}").alias(name) for name in SEGMENT_MEASURES)
    centroids = assignments.groupBy("segment").agg(F.count("*").alias("n_cars"), *means)
    warehouse.replace("segment_centres", centroids)
    return warehouse.replace(
        "car_segments", assignments.select("row_no", "segment", "distance")
    )


def find_similar_cars(cars: DataFrame, k: int = 3) -> DataFrame:
    """Find each car's ``k`` nearest neighbours by standardised measures."""
    scaled = standardise(cars, SIMILARITY_MEASURES)
    nearest = nearest_neighbours(scaled, "row_no", SIMILARITY_MEASURES, k)
    return nearest.withColumnRenamed("neighbour", "neighbour_row_no")


def _fit_and_score(features_df: DataFrame, target: str, model_dir: str) -> DataFrame:
    split = (
        F.when(F.col(target).isNull(), "unmeasured")
        .when(F.col("row_no") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    split_df = features_df.withColumns(
        {"target": F.lit(target), "split": split, "actual": F.col(target)}
    )
    train_df = split_df.filter(F.col("split") == "train")
    model_path = None if train_df.isEmpty() else f"{model_dir}/{target}"
    predicted = F.lit(None).cast("double")
    if model_path:
        LinearRegression(labelCol="actual").fit(train_df).save(model_path)
        predicted = _prediction_expr(LinearRegressionModel.load(model_path))
    score_cols = {
        "predicted": predicted,
        "model_path": F.lit(model_path).cast("string"),
    }
    return split_df.withColumns(score_cols).select(
        "row_no", "target", "split", "actual", *score_cols
    )


def _prediction_expr(model: LinearRegressionModel) -> Column:
    """Convert the model to a column expression to avoid building a feature vector per row."""
    weights = zip(DESIGN_FEATURES, model.coefficients.toArray().tolist())
    return sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
