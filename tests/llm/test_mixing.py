import random
from collections import Counter
from itertools import combinations, product

import pytest

from statloom.llm import mixing
from statloom.llm.flow import SourcePool, min_cost_max_flow, repetition_cost_breakpoints
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import rows


def repetition_cost(pool: SourcePool, n_words: int) -> int:
    cost = allocated = 0
    for unit_cost, epochs in enumerate(repetition_cost_breakpoints(), 1):
        tier_end = min(n_words, int(epochs * pool.words))
        cost = cost + unit_cost * (tier_end - allocated)
        allocated = tier_end
        if allocated == n_words:
            return cost


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    source_groups = [[0], [0, 1], [1, 2], rng.sample(range(3), 2)]
    pools = [
        SourcePool(rng.randint(1, 6), {s: rng.randint(1, 3) for s in group})
        for group in source_groups
    ]
    quotas = [rng.randint(0, 4) for _ in range(3)]

    def score_flow(flow: list[dict]) -> tuple:
        is_feasible = all(
            sum(allocation.get(s, 0) for allocation in flow) <= q
            for s, q in enumerate(quotas)
        )
        pool_totals = [sum(allocation.values()) for allocation in flow]
        return (
            (sum(pool_totals), -sum(map(repetition_cost, pools, pool_totals)))
            if is_feasible
            else (-1,)
        )

    candidates_by_pool = [
        [
            dict(zip(p.limits, amounts))
            for amounts in product(*(range(n + 1) for n in p.limits.values()))
        ]
        for p in pools
    ]
    actual = min_cost_max_flow(pools, quotas)
    assert all(
        allocation in candidates
        for allocation, candidates in zip(actual, candidates_by_pool)
    )
    assert score_flow(actual) == max(map(score_flow, product(*candidates_by_pool)))


def test_capped_targets_redistribute_excess():
    assert mixing.allocate_capped_targets(
        [1000, 130, 10, 0], [1, 2, 3, 1], 1140, 3
    ) == [720, 390, 30, 0]
    assert mixing.allocate_capped_targets([10, 10], [0, 1], 100, 3) == [0, 30]


def test_sources_reach_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 20 + ["b", "É", None] * 6 + ["Z"]
    docs = documents(
        spark, [(n, prose(n, n % 97), None, sources[n % 39]) for n in range(2000)]
    )
    columns = "doc_id", "source", "size", "source_size", "target", "taken"
    plan = rows(mixing.plan_mix(docs, mixing.cycling_weights), *columns)
    sampled_words, targets = Counter(), {}
    for doc_id, source, size, _, targets[source], n_words in plan:
        assert size == doc_id % 97 and n_words in (0, size, 2 * size, 3 * size)
        sampled_words[source] += n_words
    assert all(
        sampled_words[source] == pytest.approx(targets[source], abs=5)
        for source in targets
    )
    assert (
        targets["hot"]
        == pytest.approx(3 * targets["É"])
        == pytest.approx(1.5 * targets[None])
    )
    assert all(row[4] == 3 * row[3] for row in plan if row[1] == "Z")
    assert (
        rows(mixing.plan_mix(docs.repartition(3), mixing.cycling_weights), *columns)
        == plan
    )


def test_shared_texts_are_allocated_to_constrained_source(spark):
    shared_rows = [
        (n, prose(n % 40, 10), None, "small" if n < 40 else "large") for n in range(80)
    ]
    exclusive_rows = [(n, prose(n, 10), None, "large") for n in range(80, 160)]
    weights = {"small": 1, "large": 1}
    plan_df = mixing.plan_mix(
        documents(spark, shared_rows + exclusive_rows), weights, 0.5
    )
    sampled_words = [n_words for _, n_words in rows(plan_df, "doc_id", "taken")]
    assert sum(sampled_words[:40]) == sum(sampled_words[40:]) == 400
    assert sum(sampled_words[80:]) == pytest.approx(400, abs=60)


def test_smallest_of_over_ten_thousand_overlaps_is_sampled_once(spark):
    small_overlap = [
        (f"shared{n}", source) for source in ("small", "large") for n in range(40)
    ]
    exclusive = [(f"own{n}", "large") for n in range(80)]
    site_pairs = enumerate(combinations(range(143), 2))
    large_overlaps = [
        (prose(n, 41), f"site {site}") for n, pair in site_pairs for site in pair
    ]
    records = [
        (n, text, None, source)
        for n, (text, source) in enumerate(small_overlap + exclusive + large_overlaps)
    ]
    budget = 80 / (160 + 41 * len(large_overlaps))
    plan_df = mixing.plan_mix(
        documents(spark, records), {"small": 1, "large": 1}, budget
    )
    sampled_words = [n_words for _, n_words in rows(plan_df, "doc_id", "taken")]
    assert (sum(sampled_words[80:160]), sum(sampled_words[160:])) == (40, 0)
    assert sampled_words[:80] == [1] * 40 + [0] * 40


def test_small_sources_are_within_half_a_document_of_target(spark):
    records = [(n, prose(n, 5 + n % 23), None, f"site {n % 300}") for n in range(3000)]
    plan_df = mixing.plan_mix(documents(spark, records), mixing.cycling_weights)
    totals = rows(plan_df.groupBy("source", "target").sum("taken"))
    assert len(totals) == 300
    assert (
        max(abs(sampled_words - round(target)) for _, target, sampled_words in totals)
        <= 27 / 2
    )


@pytest.mark.parametrize(
    "bound, message", [("MAX_SOURCES", "2 sources"), ("MAX_ARCS", "2 arcs")]
)
def test_rejects_oversized_flow_network(spark, monkeypatch, bound, message):
    monkeypatch.setattr(mixing, bound, 2)
    docs = documents(
        spark, [(n, prose(n), None, source) for n, source in enumerate("abc")]
    )
    with pytest.raises(ValueError, match=message):
        mixing.plan_mix(docs, mixing.cycling_weights)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    plan = rows(mixing.plan_mix(docs, mixing.cycling_weights), "doc_id", "copies")
    assert [row[:1] for row in plan] == get_edge_case_ids()
    assert [row for row in plan if row[1] < 3] == [(1, 0), (2, 0), (3, 0), (4, 1)]
    mixed_df = mixing.mix_documents(docs, mixing.cycling_weights)
    assert mixed_df.columns == docs.columns
    assert rows(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in plan for _ in range(copies)
    ]
    assert mixing.mix_documents(documents(spark, []), {}).isEmpty()
