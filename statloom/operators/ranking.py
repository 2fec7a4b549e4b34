"""Ranking, top-N selection and sampling, over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.sequences import scan_groups


def head(
    frame: DataFrame, n: int, order: Sequence[Column | str], position: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows by a unique sort key, numbered from 1, without a full sort."""
    return _with_row_number(frame.orderBy(*order).limit(n), order, position)


def tail(
    frame: DataFrame, n: int, order: Sequence[str], position: str = "position"
) -> DataFrame:
    """Return the last ``n`` rows by a unique ascending sort key, numbered from 1 in that order."""
    return _with_row_number(
        frame.orderBy(*map(F.desc, order)).limit(n), order, position
    )


def rank_in_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """Rank the rows of each group from 1 by a unique sort key. Scales to groups of any size."""
    return scan_groups(frame, keys, order, totals={rank: F.lit(1)})


def top_n_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Null is treated as a regular key.

    Spark limits each input partition to ``n`` rows per group before the shuffle, which mitigates
    skew. That optimization only applies to small ``n``; otherwise groups are ranked in blocks.
    """
    threshold = frame.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked_df = frame.withColumn(rank, row_number)
    else:
        ranked_df = rank_in_group(frame, keys, order, rank)
    return ranked_df.filter(F.col(rank) <= n).withColumn(
        rank, F.col(rank).cast("bigint")
    )


def top_n_mean(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    rank_by: str | None = None,
    keep_null_group: bool = True,
) -> DataFrame:
    """Return the row count ``n_kept`` and the ``mean`` value of each group's top ``n`` rows.

    Rows are ranked in descending order of ``rank_by``, which defaults to ``value_col``. Nulls rank
    last; they count towards ``n_kept`` but are excluded from the mean.
    """
    if not keep_null_group:
        frame = frame.dropna(subset=list(keys))
    top_df = top_n_per_group(
        frame, keys, [F.desc_nulls_last(rank_by or value_col)], n, "_rank"
    )
    return top_df.groupBy(*keys).agg(
        F.count("*").alias("n_kept"), F.avg(value_col).alias("mean")
    )


def best_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked row of each group, with all columns taken from that same row."""
    return top_n_per_group(frame, keys, order, 1, "_rank").drop("_rank")


def sample_per_group(
    frame: DataFrame, keys: Sequence[str], row_id: str, n: int, seed: int = 0
) -> DataFrame:
    """Sample ``n`` rows uniformly from each group.

    The sample depends only on the ids and the seed, not on how the rows are stored or partitioned.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id)
    return top_n_per_group(frame, keys, [row_hash, row_id], n, "_rank").drop("_rank")


def _with_row_number(
    small_df: DataFrame, order: Sequence[Column | str], position: str
) -> DataFrame:
    row_number = F.row_number().over(Window.orderBy(*order))
    return small_df.select(row_number.cast("bigint").alias(position), "*")
