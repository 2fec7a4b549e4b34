"""Evaluation of multiple row predicates in a single scan."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.text import like_ascii


class WildcardSearch(NamedTuple):
    """A wildcard pattern for a string column. A negated search selects non-matching rows."""

    column: str
    pattern: str
    negated: bool = False


def match_rules(
    df: DataFrame, rules: Mapping[str, Column], tag: str = "rule"
) -> DataFrame:
    """Return each row once per matching rule, with the rule name as the first column.

    A rule that evaluates to null does not match.
    """
    matched_df = df.filter(reduce(operator.or_, rules.values()))
    matched_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return matched_df.select(F.explode(matched_rules).alias(tag), "*").dropna(
        subset=[tag]
    )


def match_searches(
    df: DataFrame, row_id: str, searches: Sequence[WildcardSearch]
) -> DataFrame:
    """Return each search with the id and ``value`` of every row it selects, excluding nulls."""
    results = (
        F.struct(
            F.lit(search.column).alias("column_name"),
            F.lit(search.pattern).alias("pattern"),
            F.lit(search.negated).alias("negated"),
            row_id,
            F.col(search.column).alias("value"),
            like_ascii(F.col(search.column), search.pattern).alias("matches"),
        )
        for search in searches
    )
    return (
        df.select(F.inline(F.array(*results)))
        .filter("matches <> negated")
        .drop("matches")
    )
