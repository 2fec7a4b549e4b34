import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from statloom.functions import text
from tests.support import evaluate_column_function


def test_like_ascii_matches_sqlite(spark):
    patterns = [
        "a%",
        "%A",
        "_",
        "a__%",
        "%or%",
        "[bsp]%",
        "é%",
        "%\\%",
        "a.c",
        "k",
        "",
        "%",
    ]
    values = [
        "Alfa",
        "a",
        "abc",
        "a\nc",
        "FOR",
        "[bsp]x",
        "b",
        "École",
        "école",
        "😀",
        "é",
    ]
    values += ["a\\b", "a.c", "\u212a", "a\n", "", None]
    with closing(sqlite3.connect(":memory:")) as conn:
        expected = [
            [
                conn.execute("SELECT ? LIKE ?", [value, pattern]).fetchone()[0]
                for pattern in patterns
            ]
            for value in values
        ]

    def match_patterns(value):
        return F.array(*(text.like_ascii(value, pattern) for pattern in patterns))

    assert evaluate_column_function(spark, match_patterns, values) == expected


@pytest.mark.parametrize("mode, expected", [("concat", "12 Elm 30"), ("numeric", 42.0)])
def test_combine_text(spark, mode, expected):
    def combine(street):
        return text.combine_text([street, F.lit(" 30")], mode)

    assert evaluate_column_function(spark, combine, ["12 Elm", None]) == [
        expected,
        None,
    ]


def test_combine_text_rejects_unknown_mode():
    with pytest.raises(ValueError, match="mode"):
        text.combine_text([], "sum")


def test_expand_missing(spark):
    cells = [["a", "", "—", "——"], [""], None]
    actual = evaluate_column_function(
        spark, lambda row: text.expand_missing(row, "—", 2), cells, "array<string>"
    )
    assert actual == [["a", None, None, "——"], [], None]
