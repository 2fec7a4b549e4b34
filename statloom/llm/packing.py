"""Pack tokenised documents into fixed-length training sequences without dropping tokens.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than a sequence are split. Chunks are packed with best-fit decreasing: longest first, each into the
fullest sequence with enough capacity, which a segment tree finds in logarithmic time.

Each task packs its own partition, one bounded-size shard at a time, so no shuffle is needed. A
shard contains thousands of chunks, which keeps padding well under one percent.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.llm.batches import as_strings, map_partitions, split_text_batches
from statloom.llm.tokenising import ByteBpe

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 2**22

# These limit worker memory usage and do not affect the output sequences.
_TEXT_BYTES_PER_CALL = 2**21
_TOKENS_PER_BATCH = 2**18

_COLUMNS = """
input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>, doc_ids ARRAY<BIGINT>,
doc_offsets ARRAY<BIGINT>, n_tokens INT, n_padding INT
"""


class DocumentChunk(NamedTuple):
    """A slice of a document's token ``ids`` that starts at ``offset`` and fits in one sequence."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


class CapacityTree:
    """Segment tree of open sequences by free space. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._waiting = [[] for _ in range(capacity + 1)]

    def offer(self, free_space: int, sequence: int) -> None:
        self._waiting[free_space].append(sequence)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(free_space, sequence)`` for ``size``, or ``None`` if nothing fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < size)
        free_space = node - self._first_leaf
        sequence = self._waiting[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free = free_space if self._waiting[free_space] else 0
        while node and self._greatest[node] != max_free:
            self._greatest[node] = max_free
            node, max_free = node // 2, max(max_free, self._greatest[node ^ 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's item indices, for sizes from 1 to ``capacity``. Ties keep input order."""
    tree, bins = CapacityTree(capacity), []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        free_space, bin_index = tree.take_tightest(sizes[item]) or (capacity, len(bins))
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        tree.offer(free_space - sizes[item], bin_index)
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    Each document ends with the end-of-text token, which is also used for padding. The columns are:

    * ``input_ids`` and ``position_ids``: rows of the two matrices, as little-endian unsigned
      integers of two bytes, or four where needed. Positions start at 0 in each segment.
    * ``cu_seqlens``: cumulative segment lengths from 0, as variable-length attention expects.
    * ``doc_ids`` and ``doc_offsets``: each segment's document and its token offset within it.
    * ``n_tokens`` and ``n_padding``.

    Null and empty texts produce no tokens. Duplicate rows are each packed, and null IDs are
    preserved. Equal-length chunks are placed in read order, so the same files produce the same
    sequences. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in _tokenise_into_shards(batches, tokenizer_bc.value, shard_tokens):
            yield from _pack_shard(shard, tokenizer_bc.value, sequence_length)

    texts = docs.filter("text <> ''").selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_partitions(texts, pack_partition, _COLUMNS)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences as Parquet to a new directory and read them back.

    Spark commits the files, so a failed task leaves no partial output.
    """
    sequences.write.option("parquet.enable.dictionary", False).parquet(path)
    return sequences.sparkSession.read.schema(_COLUMNS).parquet(path)


def as_matrices(sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode stored sequences into token ID and position matrices for a training loop."""
    if not len(sequences):
        return np.zeros((0, 0), "<u2"), np.zeros((0, 0), "<u2")
    length = sequences["n_tokens"][0].as_py() + sequences["n_padding"][0].as_py()

    def decode_matrix(rows: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(rows), f"<u{len(rows[0]) // length}").reshape(
            -1, length
        )

    return decode_matrix(sequences["input_ids"].to_pylist()), decode_matrix(
        sequences["position_ids"].to_pylist()
    )


def _tokenise_into_shards(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, shard_tokens: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Yield shards of ``(doc_id, ids)``, flushing each once it reaches ``shard_tokens`` tokens."""
    shard, n_tokens = [], 0
    end_of_text = np.array([tokenizer.end_of_text], tokenizer.dtype)
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CALL):
        encoded = tokenizer.encode(as_strings(batch["text"]))
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            shard.append((doc_id, np.concatenate([ids, end_of_text])))
            n_tokens += len(ids) + 1
            if n_tokens >= shard_tokens:
                yield shard
                shard, n_tokens = [], 0
    if shard:
        yield shard


def _pack_shard(
    shard: list[tuple[int | None, np.ndarray]], tokenizer: ByteBpe, length: int
) -> Iterator[dict]:
    """Bin-pack a whole shard, then build and yield its sequences in small batches."""
    chunks = [
        DocumentChunk(doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in shard
        for offset in range(0, len(ids), length)
    ]
    bins = best_fit_decreasing([len(chunk.ids) for chunk in chunks], length)
    sequences = [[chunks[item] for item in items] for items in bins]
    batch_size = max(1, _TOKENS_PER_BATCH // length)
    for start in range(0, len(sequences), batch_size):
        yield _build_sequence_batch(
            sequences[start : start + batch_size], tokenizer, length
        )


def _build_sequence_batch(
    sequences: list[list[DocumentChunk]], tokenizer: ByteBpe, length: int
) -> dict:
    position_range = np.arange(length, dtype="<u2" if length <= 2**16 else "<u4")
    ids = np.full((len(sequences), length), tokenizer.end_of_text, tokenizer.dtype)
    positions = np.zeros(ids.shape, position_range.dtype)
    cu_seqlens = [[0] for _ in sequences]
    for row, chunks in enumerate(sequences):
        for chunk in chunks:
            segment = slice(cu_seqlens[row][-1], cu_seqlens[row][-1] + len(chunk.ids))
            ids[row, segment], positions[row, segment] = (
                chunk.ids,
                position_range[: len(chunk.ids)],
            )
            cu_seqlens[row].append(segment.stop)
    return {
        "input_ids": [row.tobytes() for row in ids],
        "position_ids": [row.tobytes() for row in positions],
        "cu_seqlens": cu_seqlens,
        "doc_ids": [[chunk.doc_id for chunk in chunks] for chunks in sequences],
        "doc_offsets": [[chunk.offset for chunk in chunks] for chunks in sequences],
        "n_tokens": [ends[-1] for ends in cu_seqlens],
        "n_padding": [length - ends[-1] for ends in cu_seqlens],
    }
