import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statloom.operators import lookups
from tests.support import create_df, rows


@pytest.fixture
def listed(spark):
    records = [
        (2, "a", "second"),
        (1, "a", "first"),
        (3, "b", None),
        (4, "b", "x"),
        (5, None, "y"),
    ]
    return create_df(spark, "line INT, key STRING, label STRING", records)


@pytest.fixture(params=["short list", "long list"])
def either_length(request, monkeypatch):
    if request.param == "long list":
        monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 1)


def keys(spark, *values):
    return create_df(spark, "key STRING", [(value,) for value in values])


def test_enrich_returns_one_row_per_match(spark, listed):
    result_df = lookups.enrich(
        keys(spark, "a", "z", None), listed.drop("line"), "key", "key"
    )
    assert rows(result_df) == [
        (None, None),
        ("a", "first"),
        ("a", "second"),
        ("z", None),
    ]


def test_lookup_strict_uses_first_match_even_if_null(spark, listed):
    result_df = lookups.lookup_strict(keys(spark, "a", "b"), listed, "key", "line")
    assert rows(result_df) == [("a", "first"), ("b", None)]


@pytest.mark.parametrize("key", ["A", None])
def test_lookup_strict_raises_on_unmatched_key(spark, listed, key):
    result_df = lookups.lookup_strict(keys(spark, "a", key), listed, "key", "line")
    with pytest.raises(PySparkException, match="unknown key"):
        rows(result_df, "key")


def test_lookup_map(spark, either_length):
    records = [(1, ["b", "z", "a", "b", None]), (2, ["z"]), (3, None)]
    input_df = create_df(spark, "id INT, names ARRAY<STRING>", records)
    lookup_df = create_df(
        spark, "name STRING, label STRING", [("a", "1"), ("b", '"2"'), ("c", "3")]
    )
    mapped_df = lookups.with_lookup_map(
        input_df, "id", F.col("names"), lookup_df, "labels"
    )
    result_df = mapped_df.select(
        "id", F.transform("names", lambda name: F.try_element_at("labels", name))
    )
    assert rows(result_df) == [
        (1, ['"2"', None, "1", '"2"', None]),
        (2, [None]),
        (3, None),
    ]


def test_fuzzy_match_breaks_ties_by_rank(spark, either_length):
    candidates_df = create_df(
        spark, "name STRING, rank INT", [("cat", 3), ("cot", 2), ("😀", 4), (None, 1)]
    )
    result_df = lookups.with_fuzzy_match(
        keys(spark, "cut", "Cat", ""), "key", candidates_df
    )
    assert rows(result_df) == [("", "😀", 1), ("Cat", "cat", 1), ("cut", "cot", 1)]


def test_fuzzy_match_returns_null_without_candidates(spark):
    candidates_df = create_df(spark, "name STRING, rank INT", [])
    assert rows(lookups.with_fuzzy_match(keys(spark, "a"), "key", candidates_df)) == [
        ("a", None, None)
    ]
