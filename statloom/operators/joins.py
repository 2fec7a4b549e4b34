"""Joins that tolerate skewed keys.

None of them forces a broadcast; Spark broadcasts a side automatically if it is small enough.
Otherwise both sides are shuffled, and each join is structured so that adaptive query execution
(AQE) can split a skewed key across tasks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.layout import union_all

# Adjacent buckets are merged, so a batch's ids produce at most half this many range predicates.
ID_RANGE_BUCKETS = 64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    AQE only splits a skewed join when both sides come directly from a shuffle. A lookup that was
    just grouped by the join key would reuse its partitioning, leaving the skewed key in one task.
    Replacing the key with an equivalent expression forces Spark to reshuffle the lookup.
    """
    rekeyed_df = lookup_df.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(rekeyed_df, list(keys), how)


def exclude_keys(df: DataFrame, keys: Sequence[str], *others: DataFrame) -> DataFrame:
    """Return rows whose key appears in none of the other DataFrames. Null keys never match.

    Deduplicate any of ``others`` first if it may contain many duplicates of a key.
    """
    return join_lookup(
        df, union_all(other.select(*keys) for other in others), keys, "left_anti"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears at least once in ``keys_df``."""
    return df.join(keys_df.select(key).distinct(), key, "left_semi")


def semi_join_with_pushdown(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Apply :func:`semi_join` on a numeric id, pushing the batch's id ranges down to the scan.

    If the table is roughly clustered by id, the cost scales with the batch size. An outlier id
    gets its own range instead of widening the main one.
    """
    ids = batch_df.select(key).dropna()
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return df.limit(0)
    bucket = F.floor(
        (F.col(key) - float(min_id)) / float(max_id - min_id + 1) * ID_RANGE_BUCKETS
    )
    ranges, prev_bucket_id = [], None
    for bucket_id, start, end in sorted(
        ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ):
        ranges.append(
            (ranges.pop()[0] if bucket_id - 1 == prev_bucket_id else start, end)
        )
        prev_bucket_id = bucket_id
    in_range = reduce(or_, (F.col(key).between(*bounds) for bounds in ranges))
    return semi_join(df.filter(in_range), ids, key)


def with_membership(
    df: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the three-valued result of SQL's ``key IN (SELECT key FROM lookup_df)``.

    The result is unknown (null) when there is no match and a comparison involves a null, so
    ``where(~col(name))`` is equivalent to ``NOT IN``. Spark's native ``NOT IN`` broadcasts the
    entire subquery regardless of its size.
    """
    keys = lookup_df.select(key)
    members_df = keys.dropna().distinct().withColumn(name, F.lit(True))
    is_unknown = keys.filter(F.col(key).isNull()).exists() | (
        F.col(key).isNull() & keys.exists()
    )
    is_member = F.coalesce(name, F.when(~is_unknown, False))
    return join_lookup(df, members_df, [key]).withColumn(name, is_member)


def outer_join_children(
    parents: DataFrame, children: DataFrame, key: str, keep_orphans: bool = False
) -> DataFrame:
    """Outer join parents to children, keeping childless parents and optionally orphaned children.

    AQE can't split a skewed key on the nullable side of an outer join, so this joins children to
    their parents and then unions in the childless parents. The output key comes from the parent.
    """
    keyed_parents = parents.withColumn("_parent_key", F.col(key))
    joined_df = children.join(keyed_parents, key, "left" if keep_orphans else "inner")
    joined_df = joined_df.withColumn(key, F.col("_parent_key")).drop("_parent_key")
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return union_all([joined_df, unmatched_parents], fill_missing=True)
