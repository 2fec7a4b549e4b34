"""Validate queries that have no SQL reference result against exact values from NumPy."""

import numpy as np
import pandas as pd
import pytest

from statloom.plans.cars import models, queries
from statloom.plans.table_profiles.queries import approx_distinct_profile
from statloom.sources.tables import read_table
from tests.support import assert_segments_converged, rows, table


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def cars(data_dir) -> pd.DataFrame:
    specs_pdf = pd.read_parquet(f"{data_dir}/car_specs.parquet").drop(columns="name")
    return specs_pdf.set_index("row_no").sort_index().replace([np.inf, -np.inf], np.nan)


def standardise_measures(cars: pd.DataFrame, measures) -> pd.DataFrame:
    complete_pdf = cars[list(measures)].dropna()
    return (complete_pdf - complete_pdf.mean()) / complete_pdf.std()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_approx_quartiles_are_within_rank_error_tolerance(spark, data_dir, cars):
    actual = rows(queries.approx_car_quartiles(spark, data_dir))
    assert len(actual) == 3 * len(cars.columns)
    for measure, percent, n, value in actual:
        values = cars[measure].dropna()
        assert n == len(values)
        assert (values < value).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (percent / 100 - 0.001) * n - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    actual = rows(approx_distinct_profile(spark, data_dir))
    assert len(actual) == 16
    for table_name, column, n_non_null, estimate in actual:
        path = f"{data_dir}/{table_name}.parquet"
        values = pd.read_parquet(path, columns=[column], dtype_backend="pyarrow")[
            column
        ]
        assert n_non_null == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_scatter_sample_is_representative(spark, data_dir, cars):
    complete_pdf = cars[["cyl", "hp", "mpg"]].dropna()
    sample_pdf = (
        queries.car_scatter_sample(spark, data_dir).toPandas().set_index("row_no")
    )
    assert sample_pdf.index.is_unique and (
        sample_pdf == complete_pdf.loc[sample_pdf.index]
    ).all(axis=None)
    for cyl, group_pdf in complete_pdf.groupby("cyl"):
        group_sample_pdf = sample_pdf[sample_pdf.cyl == cyl]
        assert len(group_sample_pdf) == min(len(group_pdf), 200)
        assert (
            (group_sample_pdf.mean() - group_pdf.mean()).abs()
            <= 0.35 * group_pdf.std().fillna(0)
        ).all()


def test_similar_cars_are_exact_nearest_neighbours(spark, data_dir, cars):
    scaled_pdf = standardise_measures(cars, models.SIMILARITY_MEASURES)
    points = scaled_pdf.to_numpy()
    expected_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:4] for point in points
    ]
    result_pdf = (
        queries.similar_cars(spark, data_dir).toPandas().sort_values(["row_no", "rank"])
    )
    query_points, neighbours = (
        scaled_pdf.loc[result_pdf[column]].to_numpy()
        for column in ("row_no", "neighbour_row_no")
    )
    assert result_pdf.distance.to_numpy() == pytest.approx(
        np.ravel(expected_distances), abs=1e-9
    )
    assert result_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(query_points - neighbours, axis=1), abs=1e-9
    )
    assert (result_pdf.row_no != result_pdf.neighbour_row_no).all()
    assert not result_pdf.duplicated(["row_no", "neighbour_row_no"]).any()


def test_market_segments_converge_and_centroids_are_stored(
    spark, warehouse, data_dir, cars
):
    scaled_pdf = standardise_measures(cars, models.SEGMENT_MEASURES)
    assignments = rows(
        models.run_market_segments(warehouse, read_table(spark, data_dir, "car_specs"))
    )
    assert [row_no for row_no, *_ in assignments] == list(scaled_pdf.index)
    assert_segments_converged(scaled_pdf.to_numpy(), assignments, k=5)
    largest_segment_pdf = cars.loc[
        [row_no for row_no, segment, _ in assignments if segment == 0]
    ]
    centroid = rows(warehouse.read("segment_centres"), "segment", "n_cars", "hp")[0]
    assert centroid == pytest.approx(
        (0, len(largest_segment_pdf), largest_segment_pdf.hp.mean())
    )


def test_holdout_rmse_is_no_worse_than_least_squares(spark, warehouse, data_dir, cars):
    specs_df = read_table(spark, data_dir, "car_specs")
    scored_pdf = (
        models.run_performance_models(warehouse, specs_df)
        .toPandas()
        .set_index("row_no")
    )
    rmse_by_target = dict(rows(warehouse.read("model_errors"), "target", "rmse"))
    features_pdf = cars[list(models.DESIGN_FEATURES)].dropna().assign(intercept=1.0)
    for target in models.TARGETS:
        result_pdf = scored_pdf[scored_pdf.target == target].sort_index()
        assert (
            list(result_pdf.index) == list(features_pdf.index)
            and np.isfinite(result_pdf.predicted).all()
        )
        labels = cars.loc[features_pdf.index, target].dropna()
        y_test = labels[labels.index % 5 == 0]
        y_train = labels[labels.index % 5 != 0]
        assert list(result_pdf.index[result_pdf.split == "test"]) == list(y_test.index)
        assert list(result_pdf.index[result_pdf.split == "train"]) == list(
            y_train.index
        )
        weights, *_ = np.linalg.lstsq(features_pdf.loc[y_train.index], y_train)
        assert rmse_by_target[target] == pytest.approx(
            rmse(result_pdf.predicted[y_test.index] - y_test)
        )
        assert rmse_by_target[target] <= 1.001 * rmse(
            features_pdf.loc[y_test.index] @ weights - y_test
        )


def test_models_handle_one_or_zero_training_rows(spark, warehouse):
    features = dict.fromkeys(models.DESIGN_FEATURES, 1)
    labels = [(1, 20.0), (5, 99.0), (6, np.nan)]
    records = [features | {"row_no": row_no, "mpg": mpg} for row_no, mpg in labels] + [
        {"row_no": 7}
    ]
    scored_df = models.run_performance_models(
        warehouse, table(spark, "car_specs", records)
    )
    assert rows(scored_df, "target", "row_no", "split", "predicted") == [
        ("mpg", 1, "train", 20.0),
        ("mpg", 5, "test", 20.0),
        ("mpg", 6, "unmeasured", 20.0),
        *(("qsec", row_no, "unmeasured", None) for row_no, _ in labels),
    ]
