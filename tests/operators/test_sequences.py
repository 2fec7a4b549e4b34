import random

import pytest
from pyspark.sql import functions as F

from statloom.operators import sequences
from statloom.session import session_settings
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    rows,
    count_rows_per_partition,
)

SCHEMA = "key STRING, number BIGINT, value BIGINT"
RESULT_COLUMNS = ["key", "number", "total", "rest", "before", "after"]
SINGLE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "1"}


def make_skewed_records() -> list[tuple]:
    rng = random.Random(1)
    numbers = rng.sample(range(-200_000, 400_000), 400)
    keys = ["hot"] * 6 + [None, None, "", "a", "b"]
    records = [(rng.choice(keys), n, rng.choice([None, None, n % 9])) for n in numbers]
    return [*records, ("lone", 1, 5), ("blank", 1, None), ("blank", 2**62, None)]


def compute_reference_scans(records: list[tuple]) -> list[tuple]:
    expected = []
    for key, number, value in records:
        group = sorted((n, v) for k, n, v in records if k == key and v is not None)
        preceding = [v for n, v in group if n < number]
        following = [v for n, v in group if n > number]
        sums = sum(preceding) + (value or 0), sum(following)
        expected.append(
            (key, number, *sums, [None, *preceding][-1], [*following, None][0])
        )
    return expected


def make_scan_specs() -> dict:
    scan_types = ["totals", "remaining", "preceding", "following"]
    return {
        scan_type: {name: F.col("value")}
        for scan_type, name in zip(scan_types, RESULT_COLUMNS[2:])
    }


def test_scan_groups_matches_reference(spark):
    records = make_skewed_records()
    result_df = sequences.scan_groups(
        create_df(spark, SCHEMA, records), ["key"], ["number"], **make_scan_specs()
    )
    assert_same_rows(rows(result_df, *RESULT_COLUMNS), compute_reference_scans(records))


def test_scan_groups_with_distinct_removes_duplicates(spark):
    records = make_skewed_records()
    duplicated_df = create_df(spark, SCHEMA, records * 2)
    result_df = sequences.scan_groups(
        duplicated_df, ["key"], ["number"], distinct=True, **make_scan_specs()
    )
    assert_same_rows(rows(result_df, *RESULT_COLUMNS), compute_reference_scans(records))


def test_only_block_summaries_are_shuffled_after_sort(spark):
    input_df = create_df(spark, SCHEMA, make_skewed_records())
    plan = get_executed_plan(
        sequences.scan_groups(input_df, ["key"], ["number"], **make_scan_specs())
    )
    rows_plan, summaries_plan, _ = plan.split("== Initial Plan ==")[1].split("FileScan")
    assert "Exchange" not in rows_plan + summaries_plan.rpartition("Aggregate")[2]


def test_scan_groups_handles_empty_input(spark):
    assert sequences.scan_groups(
        create_df(spark, SCHEMA, []), [], ["number"], **make_scan_specs()
    ).isEmpty()


def test_hot_key_is_split_across_blocks(spark):
    skewed_df = spark.range(8000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    block_sizes = rows(
        sequences.partition_into_sorted_blocks(skewed_df, ["key", "id"])
        .groupBy(sequences.BLOCK)
        .count()
    )
    assert max(size for _, size in block_sizes) < 2500


def test_large_scan_is_split_despite_single_shuffle_partition(spark):
    input_df = spark.range(1_200_000).selectExpr("id % 2 AS key", "id")
    with session_settings(spark, SINGLE_PARTITION_SETTINGS):
        ranked_df = sequences.scan_groups(
            input_df, ["key"], ["id"], totals={"rank": F.lit(1)}
        )
        partition_sizes = count_rows_per_partition(
            ranked_df.filter("rank = id DIV 2 + 1")
        )
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) < 900_000


@pytest.mark.parametrize("max_buckets", [3, 1000])
def test_blocks_share_partitions_only_above_bucket_limit(
    spark, monkeypatch, max_buckets
):
    monkeypatch.setattr(sequences, "BLOCK_BYTES", 1000)
    records = make_skewed_records()
    with session_settings(
        spark, {"spark.sql.sources.bucketing.maxBuckets": str(max_buckets)}
    ):
        blocks_df = sequences.partition_into_sorted_blocks(
            create_df(spark, SCHEMA, records * 2), RESULT_COLUMNS[:2], True
        )
    result_df = sequences.scan_blocks(blocks_df, ["key"], **make_scan_specs())
    assert_same_rows(rows(result_df, *RESULT_COLUMNS), compute_reference_scans(records))
    n_blocks = blocks_df.select(sequences.BLOCK).distinct().count()
    assert sequences.count_blocks(blocks_df) == n_blocks > 30
    assert len(count_rows_per_partition(result_df.filter("total >= 0"))) == min(
        n_blocks, max_buckets
    )


@pytest.mark.parametrize("wide", ["text", "array(text)", "map(id, struct(id, text))"])
def test_wide_rows_are_split_across_partitions_regardless_of_compression(spark, wide):
    texts_df = spark.range(500).selectExpr("id", "rpad(id, 100000, 'x') AS text")
    with session_settings(spark, SINGLE_PARTITION_SETTINGS):
        numbered_df = sequences.with_ordinal(
            texts_df.selectExpr("id", wide), ["id"], "position"
        )
        assert max(count_rows_per_partition(numbered_df)) < 400
    assert rows(numbered_df, "id", "position") == [
        (number, number) for number in range(500)
    ]


def test_with_ordinal_has_no_gaps(spark):
    numbered_df = sequences.with_ordinal(
        spark.range(1000), [F.desc("id")], "position", start=5
    )
    assert rows(numbered_df) == [(number, 1004 - number) for number in range(1000)]
    assert sequences.with_ordinal(spark.range(0), ["id"], "position").isEmpty()
