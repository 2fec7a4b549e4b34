"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.sequences import scan_groups
from statloom.sources.scratch import checkpointed


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null count ``n`` and each named quantile per group, omitting all-null groups.

    Quantile p is at position p * (n - 1) of the sorted non-null values, with linear interpolation,
    so 0 is the minimum and 1 the maximum. Spark's ``percentile`` returns the same result but holds
    all of a group's distinct values in the memory of a single task.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    weight = F.col("count")
    cumulative_df = scan_groups(
        checkpointed(counts),
        keys,
        [value_col],
        totals={"up_to": weight},
        remaining={"above": weight},
    )
    n = F.col("up_to") + F.col("above")

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(position < F.col("up_to"), F.col(value_col).cast("double")))

    def compute_quantile(p: float) -> Column:
        position = (n - 1) * float(p)
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return F.least(low + (high - low) * F.max(position % 1), high)

    return cumulative_df.groupBy(*keys).agg(
        F.max(n).alias("n"),
        *(compute_quantile(p).alias(name) for name, p in quantiles.items())
    )
