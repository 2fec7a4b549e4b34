"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Items and documents are normalised to templates: case and punctuation are removed, and each number,
name and unit is replaced by a typed placeholder whose value is stored separately as a *slot*.
Sliding windows over the templates are hashed and joined. Aligned windows form a passage, which
matches only if its slot bindings are consistent: each value in the item maps to a single value in
the document, and distinct names stay distinct. Windows of plain words are joined as well, because
capitalisation cannot identify names in an all-uppercase or all-lowercase copy.

A Bloom filter of the benchmark windows drops nearly all non-matching windows before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import as_strings, map_partitions, split_text_batches
from statloom.llm.bloom import BloomFilter
from statloom.llm.documents import KEY_TYPE, row_key, exclude_row_keys
from statloom.llm.words import Words, mix_bits, split_words
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import materialize_parquet

# Token kinds. A slot value encodes its kind in the two lowest bits.
PLAIN, NUMBER, UNIT, NAME = range(4)

# English number words and their digits. Commas separate values; spaces separate synonyms.
NUMBER_WORDS = """
0 zero, 1 one, 2 two, 3 three, 4 four, 5 five, 6 six, 7 seven, 8 eight, 9 nine, 10 ten, 11 eleven,
12 twelve dozen, 13 thirteen, 14 fourteen, 15 fifteen, 16 sixteen, 17 seventeen, 18 eighteen,
19 nineteen, 20 twenty, 30 thirty, 40 forty, 50 fifty, 60 sixty, 70 seventy, 80 eighty, 90 ninety,
hundred, thousand, million, billion
"""

# Units of length, mass, volume, time, currency and other measures, in the same format.
UNIT_WORDS = """
mm millimetre millimetres millimeter millimeters, cm centimetre centimetres centimeter centimeters,
m metre metres meter meters, km kilometre kilometres kilometer kilometers,
inch inches, ft foot feet, yard yards, mile miles, mph, acre acres,
mg milligram milligrams, g gram grams, kg kilogram kilograms,
oz ounce ounces, lb lbs pound pounds, ton tons tonne tonnes,
ml millilitre millilitres milliliter milliliters, l litre litres liter liters,
cup cups, pint pints, gallon gallons,
second seconds, minute minutes, hour hours, day days, week weeks, month months, year years,
cent cents, dollar dollars, euro euros, pence, yen, rupee rupees,
percent, degree degrees, watt watts, volt volts, joule joules, calorie calories
"""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WINDOW_SCHEMA = "window BIGINT, templated BOOLEAN, place BIGINT, slots ARRAY<BIGINT>, n_tokens BIGINT"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent passages must cover ``min_tokens`` of the item's tokens, or ``min_coverage`` of a
    short item. Windows have ``window`` tokens, and a shorter item forms a single window. Items with
    fewer than ``shortest_item`` tokens are skipped because they would match by chance.

    Any two lists of numbers have the same template, so a passage must also preserve half a window
    of the item's wording, counted as its plain words plus its distinct unchanged names and units.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    shortest_item: int = 5


class Tokens(NamedTuple):
    """Tokens for a batch of texts: each token's ``row`` index, hash and slot value (0 if none)."""

    row: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray


# Maps (window hashes, window size, text length per token) to the indices of the windows to keep.
WindowSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document ``key`` and matching benchmark ``item_id``.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched, and ``changed_slots``
    counts its replaced values. Items with identical text are deduplicated to the smallest id.
    """
    tokens = _join_matching_windows(docs, benchmark, rules).select(
        "key",
        "item",
        "templated",
        "n_tokens",
        "start",
        (F.col("place") - F.col("start")).alias("shift"),
        F.posexplode(F.arrays_zip("original", "slots")).alias("offset", "binding"),
    )
    position = F.col("start") + F.col("offset")
    is_slot = F.col("binding.original") != 0
    passages = tokens.groupBy("key", "item", "templated", "n_tokens", "shift").agg(
        F.collect_set(position).alias("covered"),
        F.size(F.collect_set(F.when(~is_slot, position))).alias("n_plain"),
        F.collect_set(F.when(is_slot, F.col("binding"))).alias("bindings"),
    )
    n_unchanged_words = F.col("n_plain") + F.size(
        F.filter("bindings", _is_unchanged_word)
    )
    has_enough_words = 2 * n_unchanged_words >= F.least("n_tokens", F.lit(rules.window))
    changed = F.filter("bindings", lambda pair: pair["original"] != pair["slots"])[
        "original"
    ]
    matches = (
        passages.filter(has_enough_words & _are_bindings_consistent(F.col("bindings")))
        .groupBy("key", "item", "templated", "n_tokens")
        .agg(
            _count_distinct_elements(F.col("covered")).alias("matched"),
            _count_distinct_elements(changed).alias("changed"),
        )
        .withColumn("coverage", F.col("matched") / F.col("n_tokens"))
        .filter(
            (F.col("matched") >= rules.min_tokens)
            | (F.col("coverage") >= rules.min_coverage)
        )
    )
    is_verbatim = F.bool_or(~F.col("templated") & (F.col("coverage") == 1))
    return matches.groupBy("key", F.col("item.doc_id").alias("item_id")).agg(
        F.max("matched").alias("matched_tokens"),
        F.max("coverage").alias("coverage"),
        F.when(is_verbatim, 0).otherwise(F.max("changed")).alias("changed_slots"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted matching ``item_ids`` for each row.

    ``coverage`` is the maximum over matching items, and ``reparameterised`` is true if any match
    has changed values. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Duplicate rows get the same result. An item with a null ``item_id`` is matched but not
    listed. Long texts are searched in full, other columns are ignored, and empty input returns no
    rows.
    """
    doc_matches = find_benchmark_matches(docs, benchmark, rules).groupBy("key")
    doc_matches = doc_matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("changed_slots").alias("changed_slots"),
    )
    return join_lookup(
        docs.select(row_key(docs).alias("key")), doc_matches, ["key"]
    ).select(
        "key.doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("coverage").alias("coverage"),
        (F.zeroifnull("changed_slots") > 0).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows that contain an item from ``benchmark``, a table of ``item_id`` and ``text``."""
    return exclude_row_keys(docs, find_benchmark_matches(docs, benchmark, rules))


def plain_tokens(words: Words) -> Tokens:
    return Tokens(words.row, words.hashes[0], np.zeros_like(words.hashes[0]))


def template_tokens(words: Words) -> Tokens:
    """Convert words to tokens, replacing each number, unit and name with a placeholder.

    Any capitalised word is treated as a name. Adjacent words of the same kind, as in "1,250" or
    "Mary Ann", are merged into one order-sensitive slot. Synonyms such as "Seven" and "7", or "km"
    and "kilometres", are normalised to the same value.
    """
    hashes = words.hashes[0].copy()
    kinds = np.select([words.numeric, words.capitalised], [NUMBER, NAME], PLAIN).astype(
        np.uint64
    )
    lexicon_hashes, lexicon_kinds, lexicon_values = _lexicon()
    indices = np.searchsorted(lexicon_hashes, hashes) % len(lexicon_hashes)
    hits = np.flatnonzero(lexicon_hashes.take(indices) == hashes)
    kinds[hits], hashes[hits] = (
        lexicon_kinds[indices[hits]],
        lexicon_values[indices[hits]],
    )

    continues_slot = (kinds != PLAIN) & (kinds == np.roll(kinds, 1)) & (words.gap == 1)
    continues_slot &= words.row == np.roll(words.row, 1)
    starts = np.flatnonzero(~continues_slot)
    continuations = np.flatnonzero(continues_slot)
    slot_offsets = continuations - starts[np.searchsorted(starts, continuations) - 1]
    hashes[continuations] = mix_bits(
        hashes[continuations] + slot_offsets.astype(np.uint64)
    )
    values = np.add.reduceat(hashes, starts)
    kinds = kinds[starts]
    slots = np.where(kinds == PLAIN, kinds, (values << np.uint64(2)) | kinds)
    return Tokens(
        words.row[starts], np.where(kinds == PLAIN, values, mix_bits(kinds)), slots
    )


def _join_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join document windows to benchmark ``item`` windows with the same hash."""

    def select_by_item_length(
        hashes: np.ndarray, size: int, n_tokens: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero(np.minimum(n_tokens[: len(hashes)], rules.window) == size)

    items = benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    possible_sizes = range(min(rules.shortest_item, rules.window), rules.window + 1)
    item_windows = materialize_parquet(
        _windows(items, possible_sizes, select_by_item_length)
    )
    sizes = [
        size for (size,) in item_windows.select(F.size("slots")).distinct().collect()
    ]
    bloom = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_windows, F.col("window"))
    )
    candidates = _windows(
        docs, sizes, lambda hashes, *_: bloom.value.candidates(hashes)
    )
    item_windows = item_windows.withColumnsRenamed(
        {"key": "item", "place": "start", "slots": "original"}
    )
    return join_lookup(
        candidates.drop("n_tokens"), item_windows, ["window", "templated"], "inner"
    )


def _windows(
    df: DataFrame, sizes: Sequence[int], selector: WindowSelector
) -> DataFrame:
    """Extract the selected plain and templated windows from each text."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_text_batches(batches):
            words = split_words(as_strings(batch["text"]))
            for templated, tokens in (
                (False, plain_tokens(words)),
                (True, template_tokens(words)),
            ):
                for rows, columns in _select_windows(tokens, sizes, selector):
                    keys = batch["key"].take(rows)
                    yield {"key": keys, "templated": [templated] * len(keys), **columns}

    keyed_df = df.select(row_key(df).alias("key"), "text")
    return map_partitions(
        keyed_df, process_partition, f"key {KEY_TYPE}, {_WINDOW_SCHEMA}"
    )


def _select_windows(
    tokens: Tokens, sizes: Sequence[int], selector: WindowSelector
) -> Iterator[tuple[np.ndarray, dict]]:
    lengths = np.bincount(tokens.row)
    text_starts = np.cumsum(lengths) - lengths
    n_tokens = lengths.take(tokens.row)
    for size, hashes in _window_hashes(tokens.hashes, sizes):
        starts = selector(hashes, size, n_tokens)
        starts = starts[tokens.row[starts] == tokens.row[starts + size - 1]]
        if len(starts):
            slots = tokens.slots[starts[:, None] + np.arange(size)].view(np.int64)
            rows = tokens.row[starts]
            columns = {
                "window": hashes[starts].view(np.int64),
                "place": starts - text_starts[rows],
                "slots": slots.tolist(),
                "n_tokens": lengths[rows],
            }
            yield rows, columns


def _window_hashes(
    tokens: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    hashes = np.zeros(len(tokens) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + tokens[size - 1 :]
        if size in sizes:
            yield size, mix_bits(hashes)


@cache
def _lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted number and unit word hashes, their kinds, and their canonical-form hashes."""
    numbers = NUMBER_WORDS.split(",")
    units = UNIT_WORDS.split(",")
    words = split_words(numbers + units)
    hashes = words.hashes[0]
    kinds = np.where(words.row < len(numbers), NUMBER, UNIT).astype(np.uint64)
    values = hashes[np.searchsorted(words.row, words.row)]
    order = np.argsort(hashes)
    return hashes[order], kinds[order], values[order]


def _are_bindings_consistent(bindings: Column) -> Column:
    """Check that each item value has a single replacement and no two names share a replacement."""
    names = F.filter(bindings, lambda pair: pair["original"].bitwiseAND(3) == NAME)
    return _all_distinct(bindings["original"]) & _all_distinct(names["slots"])


def _is_unchanged_word(pair: Column) -> Column:
    return (pair["original"] == pair["slots"]) & (
        pair["original"].bitwiseAND(3) != NUMBER
    )


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _count_distinct_elements(arrays: Column) -> Column:
    """Count the distinct elements across all arrays in a group."""
    return F.size(F.array_distinct(F.flatten(F.collect_set(arrays)))).cast("bigint")
