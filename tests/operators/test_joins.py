import pytest

from statloom.operators import joins
from statloom.session import session_settings
from tests.support import LARGE_DATA_CONF, get_executed_plan, create_df, rows


def keys(spark, *values):
    return create_df(spark, "key BIGINT", [(value,) for value in values])


@pytest.fixture
def skewed(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield spark.range(6000).selectExpr(
            "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS pad"
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_lookup_uses_skew_join_with_aggregated_lookup(skewed, how):
    lookup_df = skewed.groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        joins.join_lookup(skewed, lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("keep_orphans", [False, True])
def test_outer_join_children_uses_skew_join_for_hot_key(spark, skewed, keep_orphans):
    parents_df = spark.range(5000).toDF("key")
    assert "skew=true" in get_executed_plan(
        joins.outer_join_children(parents_df, skewed, "key", keep_orphans)
    )


@pytest.mark.parametrize("keep_orphans, how", [(False, "left"), (True, "full")])
def test_outer_join_children_matches_native_outer_join(spark, keep_orphans, how):
    parents_df = create_df(
        spark, "key BIGINT, name STRING", [(1, "a"), (2, None), (3, "c")]
    )
    children_df = create_df(
        spark, "key BIGINT, child INT", [(1, 1), (1, 1), (2, 2), (9, 3), (None, 4)]
    )
    expected_df = parents_df.join(
        children_df, parents_df.key == children_df.key, how
    ).drop(children_df.key)
    actual_df = joins.outer_join_children(parents_df, children_df, "key", keep_orphans)
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)


@pytest.mark.parametrize(
    "listed, expected",
    [
        ([1, 1], [None, True, False]),
        ([1, None], [None, True, None]),
        ([], [False, False, False]),
    ],
)
def test_membership_uses_three_valued_logic(spark, listed, expected):
    actual_df = joins.with_membership(
        keys(spark, None, 1, 2), keys(spark, *listed), "key", "is_in"
    )
    assert [is_in for _, is_in in rows(actual_df)] == expected


def test_exclude_keys_ignores_nulls(spark):
    unmatched_df = joins.exclude_keys(
        keys(spark, None, 1, 2, 3, 3), ["key"], keys(spark, 1, None), keys(spark, 2, 2)
    )
    assert rows(unmatched_df) == [(None,), (3,), (3,)]


def test_semi_join_does_not_duplicate_rows(spark):
    matched_df = joins.semi_join(
        keys(spark, None, 1, 2), keys(spark, None, 1, 1), "key"
    )
    assert rows(matched_df) == [(1,)]
