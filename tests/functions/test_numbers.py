import math
import sqlite3
from contextlib import closing

import numpy as np
import pytest
from pyspark.errors import PySparkException

from statloom.functions import numbers
from tests.support import evaluate_column_function


def test_scale_round_matches_numpy_on_ties(spark):
    millions = np.arange(-4995, 20_000, 10, dtype=float)
    actual = evaluate_column_function(
        spark, lambda value: numbers.scale_round(value, 1000), millions, "double"
    )
    assert actual == np.round(millions / 1000, 2).tolist()


def test_finite(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        -1e308,
        *[None] * 4,
    ]


def test_parse_number(spark):
    cases = {"1,234,567": 1234567.0, "-0.25": -0.25, "007": 7.0, None: None}
    assert evaluate_column_function(spark, numbers.parse_number, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "text", ["", "n/a", "1e3", "NaN", ".5", "5.", "+5", "5\n", "5d", "٣"]
)
def test_parse_number_rejects_invalid_input(spark, text):
    with pytest.raises(PySparkException, match="not a number"):
        evaluate_column_function(spark, numbers.parse_number, [text])


def test_nullable_int(spark):
    years = [2025.0, math.nan, None]
    assert evaluate_column_function(spark, numbers.nullable_int, years, "double") == [
        2025,
        None,
        None,
    ]


def test_leading_number_matches_sqlite(spark):
    texts = [
        "68 Elm Road",
        "0142-002",
        "Elm Walk 7",
        " \t-3.5x",
        "1e3 Road",
        "2E",
        "4e+",
        ".5",
    ]
    texts += ["5.", "+7", "- 7", "", ".", "0x1F", "٣", "\u00a05", None]
    with closing(sqlite3.connect(":memory:")) as conn:
        expected = [
            conn.execute("SELECT ? + 0.0", [text]).fetchone()[0] for text in texts
        ]
    assert evaluate_column_function(spark, numbers.leading_number, texts) == expected


@pytest.mark.parametrize("thousands, form", [(True, "{:,.2f}"), (False, "{:.2f}")])
def test_format_amount(spark, thousands, form):
    amounts = [0.5, 100.01, 1234.5, -98765432.1, 1e15]
    actual = evaluate_column_function(
        spark,
        lambda value: numbers.format_amount(value, thousands),
        [*amounts, None],
        "double",
    )
    assert actual == [*map(form.format, amounts), None]
