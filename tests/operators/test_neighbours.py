import numpy as np
import pytest

from statloom.operators import neighbours
from tests.support import assert_same_rows, create_df, rows

_rng = np.random.default_rng(7)
POINT_SETS = {
    "clusters, ties, copies and outliers": np.vstack(
        [
            _rng.normal(size=(300, 3)),
            _rng.normal(5, 0.001, size=(100, 3)),
            _rng.integers(0, 4, size=(100, 3)),
            np.full((250, 3), 0.5),
            [[1e6, 0, 0], [-40, -40, 3]],
        ]
    ),
    "all on one line": np.outer(_rng.exponential(size=1500) ** 4, [0, 1, 0]),
    "fewer points than neighbours": np.array([[0.0, 0, 0], [0, 3, 4]]),
    "no points": np.empty((0, 3)),
}


def brute_force_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    expected = []
    for row_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbour_ids = [
            idx for idx in np.argsort(distances, kind="stable") if idx != row_id
        ]
        expected += [
            (row_id, rank, idx, distances[idx])
            for rank, idx in enumerate(neighbour_ids[:k], 1)
        ]
    return expected


def assert_matches_brute_force(spark, points: np.ndarray) -> None:
    records = [(row_id, *point) for row_id, point in enumerate(points)]
    points_df = create_df(spark, "row_no BIGINT, a DOUBLE, b DOUBLE, c DOUBLE", records)
    result_df = neighbours.nearest_neighbours(
        points_df, "row_no", ["a", "b", "c"], k=3, cell_size=16
    )
    assert_same_rows(rows(result_df), brute_force_neighbours(points, 3))


@pytest.mark.parametrize("kind", POINT_SETS)
def test_nearest_neighbours_match_brute_force(spark, kind):
    assert_matches_brute_force(spark, POINT_SETS[kind])


def test_handles_cells_exceeding_window_and_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_POINTS_PER_WINDOW", 100)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_CELLS", 2)
    assert_matches_brute_force(spark, np.vstack(list(POINT_SETS.values())))
