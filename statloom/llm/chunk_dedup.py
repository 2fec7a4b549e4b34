"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk boundary is placed at the
minimum of each sliding window. Boundaries depend only on nearby bytes, so an insertion does not
affect boundaries elsewhere and a duplicate passage yields the same chunks at any offset. Unlike
testing the hash against a mask, using the window minimum guarantees boundaries: any shared span of
``GEAR_BYTES + 2 * window + min_span_bytes`` bytes is found, unless it just repeats a short pattern.

Only digests and offsets are shuffled to find duplicates. Texts are shuffled once, to be rewritten.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from statloom.functions.expressions import let
from statloom.llm.batches import as_bytes, text_udf
from statloom.llm.documents import row_key, text_or_empty
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import materialize_parquet

# The 16-bit hash shifts by one bit per byte, so it depends on only this many trailing bytes.
GEAR_BYTES = 16

GEAR = np.frombuffer(
    b"".join(xxh3_64_digest(bytes([byte]))[:2] for byte in range(256)), "<u2"
)

# Added to the hash based on the next byte: prefer whitespace, then any UTF-8 character boundary.
_BOUNDARY_PENALTY = np.full(256, 1 << 16, np.uint32)
_BOUNDARY_PENALTY[list(b" \t\n\r")] = 0
_BOUNDARY_PENALTY[0x80:0xC0] = 2 << 16

_BYTES_PER_PASS = 2**20

_CHUNKS_SCHEMA = "struct<digest: array<bigint>, end: array<int>, bytes: array<int>, again: array<boolean>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, in four vectorised passes."""
    hashes = GEAR.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(text: bytes, window: int) -> np.ndarray:
    """Return the end offset of each chunk. Chunks average about half the window size."""
    data = np.frombuffer(text, np.uint8)
    ends = []
    for start in range(0, len(data), _BYTES_PER_PASS):
        context_start = max(0, start - 2 * window - GEAR_BYTES)
        cut_points = context_start + _find_cut_points(
            data[context_start : start + _BYTES_PER_PASS + window], window
        )
        ends.append(
            cut_points[(cut_points >= start) & (cut_points < start + _BYTES_PER_PASS)]
        )
    return np.concatenate([*ends, [len(data)]]) if text else np.zeros(0, np.int64)


def remove_repeated_passages(
    docs: DataFrame, window: int = 80, min_span_bytes: int = 80
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each row's text.

    Each chunk's first occurrence in the document with the smallest id (nulls last) is kept. Later
    occurrences are removed if they form a contiguous span of at least ``min_span_bytes``, which
    preserves common phrases. The defaults detect every duplicate passage of 256 bytes, about
    45 words. The output columns are:

    * ``doc_id`` and ``clean_text``, which is empty for null text;
    * ``removed_spans``, as UTF-8 offsets ``start`` and ``end``, and their total ``removed_bytes``;
    * ``repeated_bytes`` and ``has_repeats``, which also count first occurrences.

    Rows that share an id count as one document and are not deduplicated against each other. Long
    texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    if window < 4:
        raise ValueError("the window must hold a whole character, so at least 4 bytes")
    keyed_docs = docs.select(
        row_key(docs).alias("key"), text_or_empty().cast("binary").alias("data")
    )
    chunk_udf = text_udf(
        lambda texts: [_chunk_text(text, window) for text in as_bytes(texts)],
        _CHUNKS_SCHEMA,
    )
    chunked_docs = materialize_parquet(
        keyed_docs.select("key", chunk_udf("data").alias("chunk")).select(
            "key", "chunk.*"
        )
    )
    chunks = chunked_docs.select(
        "key.*", F.inline(F.arrays_zip("digest", "end", "bytes", "again"))
    )

    digest_stats = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("n")
    )
    duplicate_chunks = join_lookup(
        chunks, digest_stats.filter("n > 1"), ["digest"], "inner"
    )
    span = F.struct((F.col("end") - F.col("bytes")).alias("start"), "end")
    is_later_occurrence = F.col("again") | ~F.col("doc_id").eqNullSafe(F.col("owner"))
    spans = duplicate_chunks.groupBy(F.struct("doc_id", "content").alias("key")).agg(
        F.collect_set(span).alias("repeated"),
        F.collect_set(F.when(is_later_occurrence, span)).alias("later"),
    )
    merged_spans = spans.select(
        "key",
        _total_length(_merge_and_filter_spans(F.col("repeated"), min_span_bytes)).alias(
            "repeated_bytes"
        ),
        _merge_and_filter_spans(F.col("later"), min_span_bytes).alias("removed"),
    )

    removed_spans = F.coalesce("removed", F.array())
    return join_lookup(
        keyed_docs, merged_spans.filter("repeated_bytes > 0"), ["key"]
    ).select(
        "key.doc_id",
        let(F.col("data"), lambda data: _remove_spans(data, removed_spans)).alias(
            "clean_text"
        ),
        removed_spans.alias("removed_spans"),
        _total_length(removed_spans).alias("removed_bytes"),
        F.zeroifnull("repeated_bytes").alias("repeated_bytes"),
        F.col("repeated_bytes").isNotNull().alias("has_repeats"),
    )


def _find_cut_points(data: np.ndarray, window: int) -> np.ndarray:
    scores = gear_hashes(data[:-1]) + _BOUNDARY_PENALTY.take(data[1:])
    if len(scores) < window:
        return np.zeros(0, np.int64)
    padding = np.zeros(window - 1, np.uint32)
    window_minima = np.concatenate(
        [padding, _rolling_extreme(np.minimum, scores, window), padding]
    )
    candidates = np.flatnonzero(
        _rolling_extreme(np.maximum, window_minima, window) == scores
    )
    # A short repeating pattern has the same minimum in every period. Keep only the first tie.
    candidate_scores = scores.take(candidates)
    return (
        candidates[
            np.concatenate([[True], candidate_scores[1:] != candidate_scores[:-1]])
        ]
        + 1
    )


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute the rolling minimum or maximum by repeatedly doubling the covered width."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _chunk_text(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Return each chunk's digest, end offset, length and whether it occurs earlier in the text."""
    ends = find_chunk_boundaries(text, window).astype(np.int32)
    bounds = [0, *ends.tolist()]
    digests = b"".join(
        [xxh3_64_digest(text[start:end]) for start, end in zip(bounds, bounds[1:])]
    )
    digests = np.frombuffer(digests, "<i8")
    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[np.unique(digests, return_index=True)[1]] = False
    return digests, ends, ends - np.int32(bounds[:-1]), is_duplicate


def _merge_and_filter_spans(spans: Column, min_length: int) -> Column:
    """Merge adjacent spans and drop results shorter than ``min_length``."""
    starts = F.sort_array(F.array_except(spans["start"], spans["end"]))
    ends = F.sort_array(F.array_except(spans["end"], spans["start"]))
    merged_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        merged_spans, lambda span: span["end"] - span["start"] >= min_length
    )


def _total_length(spans: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "")
