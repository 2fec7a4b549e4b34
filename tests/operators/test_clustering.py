import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from statloom.operators import clustering
from statloom.plans.cars.models import SEGMENT_MEASURES, run_market_segments
from tests.support import assert_segments_converged, create_df, rows

_rng = np.random.default_rng(11)
POINT_SETS = {
    "no clear clusters": _rng.uniform(size=(400, 2)),
    "rare points": np.vstack([np.zeros((600, 2)), np.eye(2), -np.eye(2)]),
    "fewer different points than segments": np.array(
        [[1.0, 1], [0, 0], [0, 0], [1, 1]]
    ),
}


def cluster_points(spark, points: np.ndarray) -> list[tuple]:
    records = [(row_id, *point) for row_id, point in enumerate(points)]
    points_df = create_df(spark, "id BIGINT, x DOUBLE, y DOUBLE", records)
    segments_df = clustering.fit_kmeans_segments(points_df, "id", ["x", "y"], k=3)
    return rows(segments_df, "id", "segment", "distance")


@pytest.mark.parametrize("kind", POINT_SETS)
def test_kmeans_converges_and_assigns_all_points(spark, kind):
    assert_segments_converged(
        POINT_SETS[kind], cluster_points(spark, POINT_SETS[kind]), k=3
    )


def test_empty_input_returns_no_segments(spark):
    assert cluster_points(spark, np.empty((0, 2))) == []


def test_finds_small_outlier_cluster_regardless_of_partitioning(
    spark, warehouse, tmp_path
):
    features = np.random.default_rng(5).normal(size=(120_000, len(SEGMENT_MEASURES)))
    features += np.arange(len(features))[:, None] % 4 * 6
    features[-12:] += 5000
    cars = pa.table(
        {"row_no": np.arange(len(features)), **dict(zip(SEGMENT_MEASURES, features.T))}
    )

    def run_segmentation(n_files: int) -> list[tuple]:
        paths = [
            str(tmp_path / f"{part}-of-{n_files}.parquet") for part in range(n_files)
        ]
        for part, path in enumerate(paths):
            parquet.write_table(cars[part::n_files], path)
        segments_df = run_market_segments(warehouse, spark.read.parquet(*paths))
        return list(zip(*segments_df.toArrow().sort_by("row_no").to_pydict().values()))

    actual = run_segmentation(2)
    assert_segments_converged(
        (features - features.mean(0)) / features.std(0, ddof=1), actual, k=5
    )
    assert [row_no for row_no, segment, _ in actual if segment == 4] == list(
        range(119_988, 120_000)
    )
    assert [car[:2] for car in run_segmentation(3)] == [car[:2] for car in actual]
