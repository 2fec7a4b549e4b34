import random

import pytest
from pyspark.sql import functions as F

from statloom.operators.time_joins import join_latest, join_nearest
from tests.samples import make_timestamp
from tests.support import assert_same_rows, create_df, rows


@pytest.mark.parametrize(
    "join, looks_ahead", [(join_latest, False), (join_nearest, True)]
)
def test_asof_join_matches_brute_force(spark, join, looks_ahead):
    rng = random.Random(13)
    readings = [
        (key, make_timestamp(day), day)
        for key in "ab"
        for day in rng.sample(range(10, 90, 2), 6)
    ]
    left_rows = [
        (rng.choice("aaabc"), make_timestamp(rng.randrange(100))) for _ in range(300)
    ]
    left_rows += [
        ("a", None),
        (None, make_timestamp(50)),
        *[("b", make_timestamp(51))] * 100,
    ]

    def find_expected_match(key, time) -> tuple:
        candidates = [
            row
            for row in readings
            if row[0] == key and time and (looks_ahead or row[1] <= time)
        ]
        nearest = min(
            candidates, key=lambda row: (abs(row[1] - time), row[1]), default=[None] * 3
        )
        return key, time, *nearest[1:]

    result_df = join(
        create_df(spark, "key STRING, time TIMESTAMP_NTZ", left_rows),
        create_df(spark, "key STRING, read_at TIMESTAMP_NTZ, value INT", readings),
        ["key"],
        "time",
        "read_at",
    )
    assert_same_rows(rows(result_df), [find_expected_match(*row) for row in left_rows])


def test_right_side_rows_are_evaluated_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(value):
        call_count.add(1)
        return value

    readings_df = spark.range(0, 100, 10, 1).select(
        "id", count_calls("id").alias("value")
    )
    result_df = join_latest(
        create_df(spark, "time BIGINT", [(25,)]), readings_df, [], "time", "id"
    )
    assert rows(result_df) == [(25, 20, 20)]
    assert call_count.value == 10
