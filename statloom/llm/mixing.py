"""Mix sources to target weights while minimising repeated text.

The same text can appear in several sources, so sampling each source independently would oversample
shared texts. Instead, texts are aggregated by *pattern*, the set of sources that contain them, and
a minimum-cost flow determines how many words each pattern contributes to each source. Seeded
priorities then select whole documents that add up to those allocations.

Planning scans the texts once and never shuffles them. Only per-source and per-pattern totals are
collected to the driver, and both have a row limit.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.batches import create_local_dataframe
from statloom.llm.documents import (
    KEY_TYPE,
    WORD,
    row_key,
    seeded_fraction,
    text_or_empty,
)
from statloom.llm.flow import SourcePool, min_cost_max_flow
from statloom.operators.joins import join_lookup
from statloom.operators.sequences import scan_groups
from statloom.sources.scratch import materialize_parquet

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Number of documents on each side of a quota cutoff that may be swapped to get closer to the quota.
MAX_SWAP_CANDIDATES = 100

# The flow is solved on the driver, so the number of sources and arcs in the network is capped.
MAX_SOURCES, MAX_ARCS = 100_000, 1_000_000


def cycling_weights(sources: Sequence[Source]) -> list[int]:
    """Return the repeating weights 1, 2, 3, 1, 2, 3, ... in source order."""
    return [index % 3 + 1 for index in range(len(sources))]


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_repeats`` times a size."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    targets = [0.0] * len(sizes)
    weighted_sources = [source for source, weight in enumerate(weights) if weight]
    remaining_weight = sum(weights)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = total * weights[source] / remaining_weight
        targets[source] = float(min(share, max_repeats * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (with ``source``) to include in a mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` (at most ``max_repeats``), ``taken`` (words sampled), and the row's ``key``. The mix
    size is ``budget`` times the corpus word count. ``weights`` is either a mapping from source to
    weight, with missing sources defaulting to 0, or a callable that returns the weights for all
    sources, sorted by code point with null last.

    Every pattern is a node in the flow network, regardless of its word count. Texts without words
    get no copies. Duplicate rows are all counted and get the same number of copies. Long texts are
    never split, other columns are ignored, and empty input returns no rows. Raises ``ValueError``
    if there are more than ``MAX_SOURCES`` sources or ``MAX_ARCS`` (pattern, source) pairs.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    source = F.col("source").cast("string")
    rows = docs.select(row_key(docs, "source"), F.xxhash64("text"), source, word_count)
    rows = materialize_parquet(rows.toDF("key", "text_hash", "source", "size"))

    totals = rows.groupBy("source").sum("size")
    totals = dict(_collect_bounded(totals, MAX_SOURCES, "sources; group them first"))
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        sizes, source_weights, budget * sum(sizes), max_repeats
    )
    sources = zip(names, range(len(names)), sizes, targets)
    sources = create_local_dataframe(
        spark, sources, "name STRING, no INT, source_size BIGINT, target DOUBLE"
    )
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))

    units = rows.filter("size > 0").groupBy("key", "text_hash", "no", "size")
    units = units.agg(F.sum("size").alias("words"))
    unit_rates, remainders = _assign_sampling_rates(
        units, [round(t) for t in targets], max_repeats
    )
    copies = F.zeroifnull("copies")
    return join_lookup(
        rows, _round_rates_to_copies(unit_rates, remainders, seed), ["key"]
    ).select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "key",
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each row of ``docs`` by the number of copies that :func:`plan_mix` assigns it."""
    plan = plan_mix(docs, weights, **options).filter("copies <> 1")
    plan = materialize_parquet(plan.select("key", "copies").distinct())
    keyed = docs.select(
        row_key(docs, "source").alias("key"), F.struct("*").alias("row")
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    return join_lookup(keyed, plan, ["key"]).select("row", repeats).select("row.*")


def _collect_bounded(
    totals: DataFrame, max_rows: int, error_suffix: str
) -> list[tuple]:
    rows = totals.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"the mix has more than {max_rows} {error_suffix}")
    return rows


def _assign_sampling_rates(
    units: DataFrame, quotas: Sequence[int], max_repeats: int
) -> tuple[DataFrame, list[int]]:
    """Assign each sampling unit the ``rate`` of its pattern and source in the flow solution.

    Also returns each source's shortfall in words when all rates are rounded down.
    """
    spark = units.sparkSession
    source_words = units.groupBy("text_hash", "size", "no").agg(
        F.sum("words").alias("words")
    )
    text_sources = F.sort_array(F.collect_list(F.struct("no", "words"))).alias(
        "holders"
    )
    pattern = F.when(F.size("holders") > 1, F.xxhash64("holders.no"))
    texts = materialize_parquet(
        source_words.groupBy("text_hash", "size")
        .agg(text_sources)
        .withColumn("pattern", pattern)
    )
    arcs = texts.select("pattern", "size", F.inline("holders"))
    arcs = arcs.groupBy(F.coalesce("pattern", "no").alias("pool"), "no").sum(
        "size", "words"
    )

    pool_sizes, words_by_pool = {}, defaultdict(dict)
    for pool, source, size, words in sorted(
        _collect_bounded(arcs, MAX_ARCS, "arcs; group the sources")
    ):
        pool_sizes[pool], words_by_pool[pool][source] = size, words
    pools = [
        SourcePool(
            pool_sizes[pool],
            {source: max_repeats * words for source, words in source_words.items()},
        )
        for pool, source_words in words_by_pool.items()
    ]
    rates, remainders = [], [0] * len(quotas)
    for (pool, source_words), allocation in zip(
        words_by_pool.items(), min_cost_max_flow(pools, quotas)
    ):
        for source, words in allocation.items():
            rates.append((pool, source, words / source_words[source]))
            remainders[source] += words % source_words[source]

    shared_texts = texts.dropna(subset=["pattern"]).select("text_hash", "pattern")
    with_pattern = join_lookup(units, shared_texts, ["text_hash"])
    rates = F.broadcast(
        create_local_dataframe(spark, rates, "pool BIGINT, no INT, rate DOUBLE")
    )
    unit_rates = with_pattern.withColumn("pool", F.coalesce("pattern", "no")).join(
        rates, ["pool", "no"]
    )
    return (
        materialize_parquet(unit_rates.select("key", "no", "words", "rate")),
        remainders,
    )


def _round_rates_to_copies(
    unit_rates: DataFrame, remainders: Sequence[int], seed: int
) -> DataFrame:
    """Round each ``rate`` down or up to ``copies`` to make up each source's remainder.

    Units are rounded up in Pareto sampling order (Rosén, 1997), with the fractional part of the
    rate as the inclusion probability. The running total is computed in blocks to split hot sources.
    """
    spark = unit_rates.sparkSession
    fraction = F.col("rate") % 1
    draw = seeded_fraction(seed, "key")
    priority = draw / (1 - draw) * (1 - fraction) / fraction
    fractional_units = unit_rates.filter(fraction > 0).withColumn("priority", priority)
    ranked = scan_groups(
        fractional_units, ["no"], ["priority", "key"], totals={"total": F.col("words")}
    )
    quotas = create_local_dataframe(
        spark, enumerate(remainders), "no INT, remainder BIGINT"
    )
    ranked = ranked.join(F.broadcast(quotas), "no")
    ranked = materialize_parquet(
        ranked.selectExpr("key", "no", "words", "rate", "total - remainder AS excess")
    )

    swaps = _find_rounding_swaps(ranked).withColumn("swapped", F.lit(True))
    base_copies = F.col("rate").cast("int")
    is_rounded_up = (F.col("excess") <= 0) != F.col("swapped").isNotNull()
    rounded = ranked.join(swaps, "key", "left").select(
        "key", base_copies + is_rounded_up.cast("int")
    )
    return (
        unit_rates.filter(fraction == 0)
        .select("key", base_copies.alias("copies"))
        .union(rounded)
    )


def _find_rounding_swaps(ranked: DataFrame) -> DataFrame:
    """Return the ``key`` of each unit near a quota cutoff whose rounding should be flipped.

    Uses whichever option gets closer to the quota: fill the gap with unselected units, or add the
    first unselected unit, which overshoots, and drop selected units to offset the excess.
    """
    is_selected = F.col("excess") <= 0
    cutoff_rank = F.row_number().over(
        Window.partitionBy("no", is_selected).orderBy(F.abs("excess"))
    )
    near_cutoff = ranked.withColumn("turn", cutoff_rank).filter(
        F.col("turn") <= MAX_SWAP_CANDIDATES
    )
    unit = F.struct("turn", "words", "excess", "key")
    candidates = near_cutoff.groupBy("no").agg(
        F.sort_array(F.collect_list(F.when(is_selected, unit))).alias("drawn"),
        F.sort_array(F.collect_list(F.when(~is_selected, unit))).alias("waiting"),
    )
    next_unit = F.get("waiting", 0)
    added = _fill_gap_greedily(
        next_unit["words"] - next_unit["excess"], F.col("waiting")
    ).alias("added")
    dropped = _fill_gap_greedily(next_unit["excess"], F.col("drawn")).alias(
        "given_back"
    )
    options = candidates.select(next_unit["key"].alias("first"), added, dropped)
    exchange_keys = F.array_append("given_back.keys", F.col("first"))
    fill_keys_if_closer = F.when(
        F.col("added.gap") <= F.col("given_back.gap"), F.col("added.keys")
    )
    return options.select(
        F.explode(fill_keys_if_closer.otherwise(exchange_keys)).alias("key")
    )


def _fill_gap_greedily(gap: Column, units: Column) -> Column:
    """Select each unit that still fits, in order. Return the remaining ``gap`` and their ``keys``."""

    def make_state(gap: Column, keys: Column) -> Column:
        return F.struct(gap.alias("gap"), keys.alias("keys"))

    def add_if_fits(acc: Column, unit: Column) -> Column:
        updated = make_state(
            acc["gap"] - unit["words"], F.array_append(acc["keys"], unit["key"])
        )
        return F.when(unit["words"] <= acc["gap"], updated).otherwise(acc)

    return F.aggregate(
        units, make_state(gap, F.array().cast(f"ARRAY<{KEY_TYPE}>")), add_if_fits
    )
