import pytest
from pyspark.sql import functions as F

from statloom.operators import ranking
from statloom.session import session_settings
from tests.support import get_executed_plan, create_df, rows


@pytest.fixture
def scores(spark):
    records = [
        (1, "a", 5),
        (2, "a", None),
        (3, "a", 9),
        (4, "a", 5),
        (5, None, 2),
        (6, "b", None),
    ]
    return create_df(spark, "id INT, key STRING, score INT", records)


def test_head_and_tail(scores):
    assert rows(ranking.head(scores, 2, ["id"]), "position", "id") == [(1, 1), (2, 2)]
    assert rows(ranking.tail(scores, 2, ["id"]), "position", "id") == [(1, 5), (2, 6)]


@pytest.mark.parametrize("cut_up_to", ["1000", "1"])
def test_top_n_per_group(spark, scores, cut_up_to):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": cut_up_to}
    ):
        top_df = ranking.top_n_per_group(
            scores, ["key"], [F.desc_nulls_last("score"), "id"], 2
        )
        assert rows(top_df, "id", "rank") == [(1, 2), (3, 1), (5, 1), (6, 1)]


def test_top_n_mean(scores):
    expected = [(None, 1, 2.0), ("a", 2, 7.0), ("b", 1, None)]
    assert rows(ranking.top_n_mean(scores, ["key"], "score", 2)) == expected
    assert (
        rows(ranking.top_n_mean(scores, ["key"], "score", 2, keep_null_group=False))
        == expected[1:]
    )


def test_group_limit_is_applied_before_shuffle(scores):
    plan = get_executed_plan(ranking.top_n_mean(scores, ["key"], "score", 2))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sample_depends_on_seed_not_partitioning(spark):
    def draw_sample(n_partitions: int, seed: int) -> list[tuple]:
        population_df = spark.range(0, 1003, 1, n_partitions).selectExpr(
            "id", "id DIV 500 AS key"
        )
        return rows(ranking.sample_per_group(population_df, ["key"], "id", 10, seed))

    sample = draw_sample(1, seed=0)
    assert [key for _, key in sample] == [0] * 10 + [1] * 10 + [2] * 3
    assert sample == draw_sample(7, seed=0) != draw_sample(7, seed=1)
