"""Update, delete and merge operations expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import exclude_keys, join_lookup
from statloom.operators.sequences import with_ordinal_and_count


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All assignments read the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, expr).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def update_matching(
    df: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows from ``updates``, including null values. Its keys must be unique."""
    columns = [name for name in updates.columns if name not in keys]
    update_structs = updates.select(*keys, F.struct(*columns).alias("_update"))
    update = F.col("_update")
    joined = join_lookup(df, update_structs, keys)
    updated = update_where(
        joined, update.isNotNull(), {name: update[name] for name in columns}
    )
    return updated.select(*df.columns)


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[Column | str], max_id: int
) -> tuple[DataFrame, int]:
    """Assign sequential ids after ``max_id`` by a unique ordering. Also return the new maximum."""
    numbered, n_rows = with_ordinal_and_count(df, order_by, key, start=max_id + 1)
    return numbered, max_id + n_rows


def replace_older(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert by key, replacing all of a key's rows when the incoming version is newer.

    Within each input, all rows of a key must have the same version. Stale and replayed batches are
    no-ops, so the operation is idempotent and batches can be applied in any order.
    """
    stored_versions = stored.groupBy(*keys).agg(
        F.max(F.struct(*version)).alias("_held")
    )
    is_newer = F.col("_held").isNull() | (F.struct(*version) > F.col("_held"))
    upserts = (
        incoming.join(stored_versions, list(keys), "left")
        .filter(is_newer)
        .drop("_held")
    )
    unchanged = exclude_keys(stored, keys, upserts.select(*keys).distinct())
    return unchanged.unionByName(upserts).select(*stored.columns)
