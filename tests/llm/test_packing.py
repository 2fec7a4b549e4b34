import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet

from statloom.llm import packing
from statloom.llm.tokenising import SPLIT_PATTERN, ByteBpe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file()


@pytest.fixture(scope="module")
def plain_encoding(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def unpack_segments(table) -> list[tuple]:
    """Validate positions and padding, then return ``(doc_id, offset, token_ids)`` per segment."""
    segments = []
    for row, token_ids, positions in zip(
        table.to_pylist(), *packing.as_matrices(table)
    ):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert (
            len(set(token_ids[row["n_tokens"] :])) <= 1
            and not positions[row["n_tokens"] :].any()
        )
        for *segment_key, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((*segment_key, token_ids[start:end].tolist()))
    return segments


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text(" \n\t\u00a0\u2028\x1c\x85as'lt1.àé中😀", max_size=30), min_size=1)
)
def test_per_word_encoding_matches_tiktoken(tokenizer, plain_encoding, texts):
    actual = [token_ids.tolist() for token_ids in tokenizer.encode(texts)]
    assert actual == [plain_encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=300)
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + size)
    bins = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(300))


def test_packed_texts_round_trip_through_parquet(spark, tokenizer, tmp_path):
    texts = [prose(n, n % 70 + 1, "south") for n in range(800)]
    packed_df = packing.pack_documents(
        documents(spark, texts), tokenizer, 128, shard_tokens=6000
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    packing.write_packed(packed_df, str(tmp_path / "packed"))
    table = parquet.read_table(tmp_path / "packed")

    segments_by_doc = defaultdict(list)
    for doc_id, _, token_ids in sorted(unpack_segments(table)):
        segments_by_doc[doc_id].append(token_ids)
    for doc_id, text in enumerate(texts):
        *token_ids, last_token = np.concatenate(segments_by_doc[doc_id]).tolist()
        assert (tokenizer.decode(token_ids), last_token) == (
            text,
            tokenizer.end_of_text,
        )
        assert len(segments_by_doc[doc_id]) == len(token_ids) // 128 + 1
    assert sum(table["n_padding"].to_pylist()) < 0.05 * 128 * len(table)


def test_packs_across_batches_within_shard(spark):
    byte_tokenizer = ByteBpe({bytes([byte]): byte for byte in range(256)})
    # One long and one short text fill a sequence exactly, but the short texts arrive megabytes later.
    texts = ["a" * 1499] * 2000 + ["b" * 547] * 2000
    table = packing.pack_documents(
        documents(spark, texts).coalesce(1), byte_tokenizer
    ).toArrow()
    assert table["n_padding"].to_pylist() == [0] * 2000
    expected = [
        (n, 0, [*text.encode(), byte_tokenizer.end_of_text])
        for n, text in enumerate(texts)
    ]
    assert sorted(unpack_segments(table)) == expected


def test_large_vocabulary_uses_four_byte_token_ids(spark):
    large_vocab_tokenizer = ByteBpe(
        {bytes([byte]): 70_000 + byte for byte in range(256)}
    )
    table = packing.pack_documents(
        documents(spark, ["AB"]), large_vocab_tokenizer, 4
    ).toArrow()
    assert unpack_segments(table) == [(0, 0, [70_065, 70_066, 70_256])]


def test_handles_edge_case_rows(spark, tokenizer):
    segments = unpack_segments(
        packing.pack_documents(make_edge_case_documents(spark), tokenizer).toArrow()
    )
    doc_counts = Counter(doc_id for doc_id, offset, _ in segments if offset == 0)
    assert doc_counts == Counter(doc_id for doc_id, text, *_ in EDGE_CASE_ROWS if text)
    for doc_id, text, *_ in (row for row in EDGE_CASE_ROWS if doc_counts[row[0]] == 1):
        doc_segments = sorted(
            segment[1:] for segment in segments if segment[0] == doc_id
        )
        assert (
            tokenizer.decode(
                [token for _, token_ids in doc_segments for token in token_ids][:-1]
            )
            == text
        )
    assert (
        unpack_segments(
            packing.pack_documents(documents(spark, []), tokenizer).toArrow()
        )
        == []
    )
