import random

import numpy as np
import pytest

from statloom.llm import chunk_dedup
from statloom.llm.chunk_dedup import find_chunk_boundaries, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import rows


def split_into_chunks(text: str) -> list[bytes]:
    data = text.encode()
    bounds = [0, *find_chunk_boundaries(data, 80)]
    return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def test_gear_hashes_match_reference_recurrence():
    data = prose(1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(chunk_dedup.GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert chunk_dedup.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize("separator", [" ", ""])
def test_insertion_changes_only_nearby_chunks(separator):
    text = prose(2, 3000, "east").replace(" ", separator)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:777]}new{text[777:]}")
    assert "".join(chunk.decode() for chunk in before) == text
    assert len(before) > 300 and len(set(after) - set(before)) <= 5


def test_multi_pass_chunking_matches_single_pass(monkeypatch):
    text = prose(3, 2000) + "ab" * 900 + prose(4, 2000)
    single_pass_chunks = split_into_chunks(text)
    monkeypatch.setattr(chunk_dedup, "_BYTES_PER_PASS", 333)
    assert split_into_chunks(text) == single_pass_chunks


def test_deduplication_matches_sequential_reference(spark):
    rng = random.Random(5)
    passages = [prose(n, rng.randint(5, 80), "south") for n in range(40)]
    texts = [" ".join(rng.choices(passages, k=4)) for _ in range(30)]
    seen, expected = set(), []
    for text in texts:
        output = duplicate_run = b""
        for chunk in [*split_into_chunks(text), b""]:
            if chunk and chunk in seen:
                duplicate_run += chunk
            else:
                output = (
                    output + (duplicate_run if len(duplicate_run) < 80 else b"") + chunk
                )
                duplicate_run = b""
            seen.add(chunk)
        expected.append((output.decode(), len(text.encode()) - len(output)))
    result_df = remove_repeated_passages(documents(spark, texts))
    assert [
        row[1:] for row in rows(result_df, "doc_id", "clean_text", "removed_bytes")
    ] == expected


def test_removes_long_duplicate_passages_and_ignores_short_ones(spark):
    passages = [
        prose(1000 + n).encode()[:256].decode(errors="ignore") for n in range(100)
    ]
    texts = [f"{prose(n, n)} {passages[n % 100]} {prose(500 + n)}" for n in range(200)]
    texts += [
        f"{prose(2000 + n)} as everybody knows by now {prose(3000 + n)}"
        for n in range(100)
    ]
    result_df = remove_repeated_passages(documents(spark, texts))
    flags = rows(result_df.selectExpr("doc_id", "has_repeats", "removed_bytes > 0"))
    assert flags == [(n, n < 200, 100 <= n < 200) for n in range(300)]


def test_handles_edge_case_rows(spark):
    actual = rows(
        remove_repeated_passages(make_edge_case_documents(spark)),
        "doc_id",
        "clean_text",
    )
    assert [row[:1] for row in actual] == get_edge_case_ids()
    assert sorted(text for _, text in actual) == sorted(
        row[1] or "" for row in EDGE_CASE_ROWS
    )
    deduplicated_df = remove_repeated_passages(
        documents(spark, [(n, prose(1)) for n in (9, None, 3)])
    )
    assert rows(deduplicated_df, "doc_id", "clean_text") == [
        (None, ""),
        (3, prose(1)),
        (9, ""),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
