"""Incremental loads into warehouse tables. The first batch creates the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from statloom.operators.joins import exclude_keys, join_lookup
from statloom.sources.warehouse import Warehouse


def append(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Append all rows, creating the table if it doesn't exist."""
    if warehouse.exists(name):
        warehouse.insert(name, df)
    else:
        warehouse.replace(name, df)


def append_new(
    warehouse: Warehouse, name: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Append only rows whose key is not already in the table, making reruns idempotent."""
    if warehouse.exists(name):
        df = filter_new_rows(df, warehouse.read(name), keys)
    append(warehouse, name, df)


def filter_new_rows(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the target, first pruning the target to the incoming keys."""
    incoming_keys = df.select(*keys).distinct()
    existing_keys = join_lookup(
        target_df.select(*keys), incoming_keys, keys, "left_semi"
    )
    return exclude_keys(df, keys, existing_keys.distinct())


def merge_batch(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite the table as ``merge(existing_df, batch_df)``, or create it from the first batch.

    Returns the stored table. If the merge fails, the table is left unchanged.
    """
    if warehouse.exists(name):
        return warehouse.rewrite(name, merge(warehouse.read(name), batch_df))
    return warehouse.replace(name, batch_df)


def overwrite(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Atomically overwrite the table's contents, preserving its schema."""
    return merge_batch(warehouse, name, df, lambda _, batch_df: batch_df)
