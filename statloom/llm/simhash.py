"""Near-duplicate detection with SimHash fingerprints and a range join on bit counts.

Each fingerprint is split into segments, whose bit counts define a point on an integer grid.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower
bound on the fingerprints' Hamming distance. Points within ``d`` steps of each other share a cell
about ``d / 2`` steps from both. Exploding each point into those cells turns the range search into
an equi-join with no false negatives, and each candidate pair is then verified exactly.

Fingerprints are deduplicated first, and each cell only receives points from its neighbourhood.
This avoids an all-pairs comparison, however many exact or near duplicates there are.
"""

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from statloom.llm.batches import as_bytes, text_udf
from statloom.llm.documents import row_key, exclude_row_keys
from statloom.operators.components import connected_components
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import materialize_parquet

HASH_SEED = 42

_BYTES_PER_PASS, _SHINGLES_PER_PASS = 2**20, 2**15

_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half of the shingles, duplicates included.
    A text that is too short forms a single shingle. Null texts and texts without words hash to 0.
    """
    return text_udf(
        lambda texts: [_fingerprint(text, shingle_words) for text in as_bytes(texts)],
        "bigint",
    )(text)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low < high`` within Hamming distance ``max_distance``.

    ``segment_bits`` only affects performance. At distance 2, two-bit segments replicate a point to
    about 49 cells, and two unrelated points collide with probability 2e-11. Four-bit segments need
    31 cells, but the probability is 3e-7, which only scales to millions of documents. Every two
    extra bits of distance multiply the cell count by about twenty.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segment_bits must be 2, 4, 8, 16 or 32, and max_distance at least 0"
        )
    points = fingerprints.select("fingerprint").distinct()
    points = points.withColumn(
        "cell", F.expr(_segment_bit_counts_sql("fingerprint", segment_bits))
    )
    left = _explode_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "low", "cell"
    )
    right = _explode_neighbour_cells(
        points, (max_distance + 1) // 2, segment_bits
    ).toDF("high", "cell")
    is_match = f"low < high AND bit_count(low ^ high) <= {max_distance}"
    return (
        left.join(right.hint("merge"), "cell")
        .filter(is_match)
        .select("low", "high")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``group_size``, ``kept`` and ``key``.
    A group is a connected component, and ``component_id`` is its minimum ``doc_id`` (null only if
    all ids are null). ``kept`` flags the document with that id and any duplicates of its row. Texts
    without words all have fingerprint 0 and are matched like any others. Long texts are hashed in
    full, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(row_key(docs), fingerprint("text", shingle_words))
    fingerprints = materialize_parquet(fingerprints.toDF("key", "fingerprint"))
    roots = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance, segment_bits)
    )
    members = join_lookup(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"]
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))

    nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    groups = members.groupBy("root").agg(
        F.min_by("key", nulls_last).alias("leader"), F.count("*").alias("group_size")
    )
    canonical_key = F.coalesce("leader", "key")
    return join_lookup(members, groups.filter("group_size > 1"), ["root"]).select(
        "key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, even if the row with the minimum id is duplicated."""
    grouped = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = materialize_parquet(
        grouped.groupBy("key", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_row_keys(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("kept")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.join(tied_keys, row_key(docs) == tied_keys["key"], "left_semi")
    tied_docs = tied_docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    deduplicated = tied_docs.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _segment_bit_counts_sql(column: str, segment_bits: int) -> str:
    """Build SQL for a packed grid point, storing each segment's bit count at its bit offset."""
    return " | ".join(
        f"shiftleft(bigint(bit_count(({column} >>> {offset}) & {2**segment_bits - 1})), {offset})"
        for offset in range(0, 64, segment_bits)
    )


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Emit one row per ``fingerprint`` and ``cell`` within Manhattan distance ``radius``.

    A move is a signed axis number, or 0 for a no-op. No-ops come first, then axes in ascending
    order with no direction reversals, so each cell is generated by exactly one path.
    """
    n_axes = 64 // segment_bits
    offset = f"(abs(move) - 1) * {segment_bits}"
    count = f"((cell >>> ({offset})) & {2**segment_bits - 1})"
    new_count = f"({count} + int(sign(move)))"
    points = points.withColumn("last_move", F.lit(0))
    for _ in range(radius):
        points = (
            points.withColumn(
                "move", F.explode(F.sequence(F.lit(-n_axes), F.lit(n_axes)))
            )
            .filter("abs(move) > abs(last_move) OR move = last_move")
            .filter(f"{new_count} BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint",
                f"cell ^ shiftleft({count} ^ {new_count}, {offset}) AS cell",
                "move AS last_move",
            )
        )
    return points.select("fingerprint", "cell")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(xxh64_intdigest, _shingles(text, shingle_words), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_PASS), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(_iter_word_batches(text))
    first_shingle = list(islice(words, shingle_words))
    iterators = tee(chain(first_shingle, words), len(first_shingle))
    return map(
        b" ".join,
        zip(*(islice(it, offset, None) for offset, it in enumerate(iterators))),
    )


def _iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        space_match = _WHITE_SPACE.search(text, start + _BYTES_PER_PASS)
        end = space_match.start() if space_match else len(text)
        yield text[start:end].lower().split()
        start = end
