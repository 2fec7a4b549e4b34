"""Row numbers, running totals and lag/lead values over ordered data of any size.

A window function processes each group in a single task, or the whole table if there are no groups.
This module range-partitions the rows into sorted blocks, so a skewed group spans many tasks. Each
block is processed independently, using per-block summary rows for the state it needs from other
blocks. The rows are shuffled once, for the sort.

Larger inputs produce more blocks rather than larger ones. Before sorting, the input is scanned to
estimate its size and to sample block boundaries, so materialize it if it is expensive to compute.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal
from statloom.operators.layout import estimate_memory_bytes
from statloom.sources.scratch import (
    materialize_bucketed,
    checkpointed,
    find_distinct_bucket_keys,
)

# Column names for a row's block id and its offset within the block.
BLOCK, PLACE = "_block", "_place"

# Target in-memory size of a block.
BLOCK_BYTES = 32 * 2**20

# Number of low bits monotonically_increasing_id() uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33

_NO_COLUMNS: Mapping[str, Column] = MappingProxyType({})


def partition_into_sorted_blocks(
    df: DataFrame, order: Sequence[Column | str], distinct: bool = False
) -> DataFrame:
    """Range-partition rows into sorted blocks of similar size, each small enough for one task.

    Range boundaries are sampled, so the blocks are materialized to keep them stable across passes.
    With ``distinct``, duplicate rows are dropped once range partitioning has co-located them.
    """
    n_blocks = _estimate_block_count(df)
    blocks = _range_partition(df, order, n_blocks, distinct)
    if not n_blocks:
        return materialize_bucketed(blocks, BLOCK)
    # These ids preserve block order and map to distinct buckets, so each block gets its own task.
    ids = find_distinct_bucket_keys(df.sparkSession, n_blocks)
    block_id = F.coalesce(
        F.get(collection_literal(ids, "array<int>"), BLOCK), ids[-1] + F.col(BLOCK)
    )
    return materialize_bucketed(blocks.withColumn(BLOCK, block_id), BLOCK, n_blocks)


def count_blocks(blocks: DataFrame) -> int:
    """Count the blocks from :func:`partition_into_sorted_blocks`, each stored as one file."""
    return len(blocks.inputFiles())


def with_ordinal(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order`` must be a unique sort key."""
    return with_ordinal_and_count(df, order, name, start)[0]


def with_ordinal_and_count(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of :func:`with_ordinal` and the row count, which needs no extra pass."""
    blocks = _range_partition(df, order, _estimate_block_count(df))
    return _assign_ordinals(checkpointed(blocks), name, start)


def with_contiguous_ids(
    materialized_df: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Renumber a materialized ``monotonically_increasing_id()`` consecutively from 0, in order."""
    return _assign_ordinals(_with_block_and_offset(materialized_df, id_col), name, 0)[0]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    distinct: bool = False,
    **scan_kwargs: Mapping[str, Column],
) -> DataFrame:
    """Sort rows into blocks and apply :func:`scan_blocks`. ``order`` must be unique per group."""
    blocks = partition_into_sorted_blocks(df, [*keys, *order], distinct)
    return scan_blocks(blocks, keys, **scan_kwargs).drop(BLOCK, PLACE)


def scan_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    *,
    totals: Mapping[str, Column] = _NO_COLUMNS,
    remaining: Mapping[str, Column] = _NO_COLUMNS,
    preceding: Mapping[str, Column] = _NO_COLUMNS,
    following: Mapping[str, Column] = _NO_COLUMNS,
) -> DataFrame:
    """Add window columns computed from the preceding or following rows in each group.

    Null is treated as a regular key; with no keys, the whole table is one group. Each mapping is
    from an output column name to its input expression:

    * ``totals``: the running sum up to and including the current row, 0 if there are no values;
    * ``remaining``: the sum after the current row, 0 if there are no values;
    * ``preceding``: the last non-null value before the current row;
    * ``following``: the first non-null value after the current row.

    ``blocks`` must come from :func:`partition_into_sorted_blocks`, sorted by ``keys`` first. Only a
    block's first and last groups can then span other blocks, so each block needs at most two
    summaries. These are joined to the block without shuffling its rows.
    """
    sum_cols = {
        name: F.zeroifnull(value) for name, value in {**totals, **remaining}.items()
    }
    lag_lead_cols = {**preceding, **following}
    input_df = blocks.withColumns({**sum_cols, **lag_lead_cols})
    segment_key = F.struct(*keys, BLOCK)

    def build_window_exprs(
        partition_by: Sequence[str], order: str, end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order)
        to_prev, to_current, to_end, full = (
            window.rowsBetween(Window.unboundedPreceding, upper_bound)
            for upper_bound in (-1, Window.currentRow, end, Window.unboundedFollowing)
        )
        # A window frame that starts after the current row would take quadratic time.
        return (
            {name: F.sum(name).over(to_end) for name in totals}
            | {
                name: F.sum(name).over(full) - F.sum(name).over(to_current)
                for name in remaining
            }
            | {name: F.last(name, ignorenulls=True).over(to_prev) for name in preceding}
            | {
                name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                for name in following
            }
        )

    summaries = input_df.groupBy(*keys, BLOCK).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max_by(name, _offset_if_not_null(name)).alias(name) for name in preceding),
        *(F.min_by(name, _offset_if_not_null(name)).alias(name) for name in following),
    )
    carry_exprs = build_window_exprs(keys, BLOCK, end=-1)
    carry_df = summaries.select(
        segment_key.alias("_part"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_n_parts"),
        F.struct(*(value.alias(name) for name, value in carry_exprs.items())).alias(
            "_outside"
        ),
    ).filter("_n_parts > 1")
    carry_map = F.map_from_entries(F.collect_list(F.struct("_part", "_outside"))).alias(
        "_carried"
    )
    carry_df = carry_df.groupBy(F.col("_part")[BLOCK].alias(BLOCK)).agg(carry_map)

    carry_values = F.try_element_at("_carried", segment_key)
    return (
        input_df.withColumns(
            build_window_exprs([BLOCK, *keys], PLACE, end=Window.currentRow)
        )
        .join(carry_df, BLOCK, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(carry_values[name]) for name in sum_cols}
            | {name: F.coalesce(name, carry_values[name]) for name in lag_lead_cols}
        )
        .drop("_carried")
    )


def _estimate_block_count(df: DataFrame) -> int | None:
    """Return a block count of at least one per core, or None if all rows fit in a single block."""
    n_blocks = math.ceil(estimate_memory_bytes(df) / BLOCK_BYTES)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_blocks, n_cores) if n_blocks > 1 else None


def _range_partition(
    df: DataFrame,
    order: Sequence[Column | str],
    n_blocks: int | None,
    distinct: bool = False,
) -> DataFrame:
    # Without an explicit partition count, AQE coalesces partitions by their compressed size.
    if n_blocks:
        blocks = df.repartitionByRange(n_blocks, *order)
    else:
        blocks = df.repartitionByRange(*order)
    blocks = (blocks.distinct() if distinct else blocks).sortWithinPartitions(*order)
    indexed_df = blocks.withColumn("_serial", F.monotonically_increasing_id())
    return _with_block_and_offset(indexed_df, "_serial")


def _with_block_and_offset(df: DataFrame, id_col: str) -> DataFrame:
    block_id = F.shiftright(id_col, _ROW_OFFSET_BITS).cast("int")
    offset = F.col(id_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return df.withColumns({BLOCK: block_id, PLACE: offset}).drop(id_col)


def _assign_ordinals(blocks: DataFrame, name: str, start: int) -> tuple[DataFrame, int]:
    sizes = dict(blocks.groupBy(BLOCK).count().collect())
    prior_sizes = (sizes.get(block_id, 0) for block_id in range(max(sizes, default=0)))
    block_starts = collection_literal(
        list(accumulate(prior_sizes, initial=start)), "array<bigint>"
    )
    ordinal = block_starts[F.col(BLOCK)] + F.col(PLACE)
    return blocks.withColumn(name, ordinal).drop(BLOCK, PLACE), sum(sizes.values())


def _offset_if_not_null(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col(PLACE))
