import pytest
from pyspark.sql import functions as F

from statloom.operators import changes, keys
from statloom.operators.layout import split_by_time
from statloom.operators.rules import match_rules
from tests.samples import make_timestamp
from tests.support import create_df, rows


@pytest.fixture
def pairs(spark):
    return create_df(spark, "a INT, b INT", [(None, 1), (1, 2), (1, 2), (5, 3)])


def test_update_uses_original_values_and_skips_null_conditions(pairs):
    swapped_df = changes.update_where(
        pairs, F.col("a") < 2, {"a": F.col("b"), "b": F.col("a")}
    )
    assert rows(swapped_df) == [(None, 1), (2, 1), (2, 1), (5, 3)]


def test_delete_keeps_rows_with_null_condition(pairs):
    assert rows(changes.delete_where(pairs, F.col("a") < 2)) == [(None, 1), (5, 3)]


def test_upsert_replaces_rows_only_with_newer_version(spark):
    schema = "key STRING, version INT, item INT"
    existing_df = create_df(
        spark, schema, [("a", 1, 1), ("a", 1, 2), ("b", 5, 1), ("c", 2, 1)]
    )
    incoming_df = create_df(
        spark, schema, [("a", 2, 3), ("b", 4, 9), ("c", 2, 1), ("d", 1, 1)]
    )
    merged_df = changes.replace_older(existing_df, incoming_df, ["key"], ["version"])
    assert rows(merged_df) == [("a", 2, 3), ("b", 5, 1), ("c", 2, 1), ("d", 1, 1)]


def test_finds_key_violations_and_orphan_rows(spark, pairs):
    assert rows(keys.find_key_violations(pairs, ["a"])) == [
        (None, 1, "null_key"),
        (1, 2, "repeated"),
    ]
    assert rows(
        keys.find_orphan_rows(pairs, create_df(spark, "a INT", [(1,), (None,)]), "a")
    ) == [(5, 3)]


def test_null_matches_neither_rule_nor_negation(pairs):
    matched_df = match_rules(pairs, {"low": F.col("a") < 2, "high": ~(F.col("a") < 2)})
    assert rows(matched_df, "rule", "a") == [("high", 5), ("low", 1), ("low", 1)]


def test_split_by_time_assigns_each_row_to_one_batch(spark):
    times_df = create_df(
        spark,
        "time TIMESTAMP_NTZ",
        [(None,), *((make_timestamp(day),) for day in (0, 1, 3, 9))],
    )
    assert [batch.count() for batch in split_by_time(times_df, "time", 3)] == [2, 1, 2]
    assert [batch.count() for batch in split_by_time(times_df.limit(0), "time", 3)] == [
        0
    ]
