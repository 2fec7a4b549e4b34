import pytest

from statloom.operators import frequencies
from tests.support import create_df, rows


@pytest.fixture
def gearboxes(spark):
    records = [
        (9, 3, 0),
        (2, 10, 1),
        (5, 3, 0),
        (4, None, 1),
        (7, 4, 1),
        (8, 4, 0),
        (6, 6, None),
    ]
    return create_df(spark, "row_no INT, gear BIGINT, am BIGINT", records)


def test_unpivoted_crosstab_matches_dense_counts(gearboxes):
    expected = [(3, 0, 2), (3, 1, 0), (4, 0, 1), (4, 1, 1), (10, 0, 0), (10, 1, 1)]
    unpivoted_df = frequencies.unpivot_crosstab(
        frequencies.crosstab(gearboxes, "gear", "am"), "am"
    )
    assert rows(unpivoted_df.selectExpr("gear", "int(am)", "n")) == expected
    dense_df = frequencies.dense_counts(gearboxes, "gear", "am")
    assert rows(dense_df) == [
        (*cell, position) for position, cell in enumerate(expected)
    ]


def test_crosstab_with_explicit_pivot_values(gearboxes):
    assert rows(frequencies.crosstab(gearboxes, "gear", "am", [0, 5])) == [
        (3, 2, 0),
        (4, 1, 0),
    ]


def test_dense_counts_is_empty_for_empty_input(gearboxes):
    assert frequencies.dense_counts(gearboxes.limit(0), "gear", "am").isEmpty()


def test_unique_values_are_ordered_by_first_occurrence(gearboxes):
    unique_df = frequencies.unique_values(gearboxes, ["gear"], "row_no")
    assert rows(unique_df, "position", "value", "first", "n", "n_distinct") == [
        (0, 10, 2, 1, 4),
        (1, None, 4, 1, 4),
        (2, 3, 5, 2, 4),
        (3, 6, 6, 1, 4),
        (4, 4, 7, 2, 4),
    ]


def test_unique_values_casts_mixed_types_to_string(spark):
    mixed_df = create_df(spark, "row_no INT, a INT, b STRING", [(1, 5, "x")])
    assert rows(frequencies.unique_values(mixed_df, ["a", "b"], "row_no"), "value") == [
        ("5",),
        ("x",),
    ]
