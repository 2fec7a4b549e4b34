import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from statloom.llm import simhash
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import evaluate_column_function, create_df, rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component by comparing all pairs."""
    roots = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and roots[
            a
        ] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "É é\u00a0x\x1cy z",
        "a b c d",
        "a a a a b",
    ]
    texts += [prose(1), LONG_TEXT]
    actual = [
        value % 2**64
        for value in evaluate_column_function(spark, simhash.fingerprint, texts)
    ]
    assert actual == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "distance, segment_bits", [(0, 2), (1, 32), (2, 2), (2, 4), (3, 4), (4, 8)]
)
def test_grid_join_matches_brute_force(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1, 0x5555555555555555}
    while len(fingerprints) < 300:
        flipped = rng.choice(sorted(fingerprints)) ^ (
            rng.choice([1, 3, 5]) << rng.randrange(64)
        )
        fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = create_df(
        spark, "fingerprint BIGINT", [(value,) for value in fingerprints] * 2
    )
    assert (
        rows(simhash.find_near_duplicate_pairs(fingerprints_df, distance, segment_bits))
        == expected
    )


def test_groups_near_duplicates_transitively(spark):
    words = prose(1, 1500).split()
    texts = [" ".join(words[start : start + 1200]) for start in range(0, 240, 2)]
    texts = [*map(prose, range(20)), *reversed(texts), *[prose(3).upper()] * 200]
    expected = brute_force_components(dict(enumerate(map(plain_fingerprint, texts))))
    docs = documents(spark, texts)
    assert (
        dict(rows(simhash.near_duplicate_groups(docs), "doc_id", "component_id"))
        == expected
    )
    deduplicated_rows = rows(simhash.drop_near_duplicates(docs), "doc_id")
    assert [doc_id for (doc_id,) in deduplicated_rows] == sorted(set(expected.values()))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = rows(simhash.near_duplicate_groups(docs), "doc_id", "component_id")
    assert actual == [
        (doc_id, 1 if doc_id in (2, 3) else doc_id) for (doc_id,) in get_edge_case_ids()
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in rows(deduplicated_df)] == [
        None,
        None,
        -(2**62),
        1,
        4,
        5,
        6,
        7,
        7,
    ]
    duplicates_df = documents(spark, [(None, "a b"), (9, "A B"), (9, "a  b")])
    assert rows(simhash.drop_near_duplicates(duplicates_df), "doc_id") == [(9,)]
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
