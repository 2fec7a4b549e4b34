"""Test the built-in queries and pipeline on the sample corpus against pure Python references."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyarrow import parquet

import corpus_pipeline
from statloom.llm import queries
from statloom.llm.__main__ import main
from statloom.llm.inputs import read_documents
from statloom.sources.scratch import materialize_parquet
from tests.llm.corpus import documents, make_edge_case_documents
from tests.llm.test_line_frequency import counted_by_hand
from tests.llm.test_packing import unpack_segments
from tests.llm.test_sanitisation import find_reference_matches
from tests.llm.test_simhash import brute_force_components, plain_fingerprint


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def corpus(data_dir) -> dict[int, dict]:
    docs = parquet.read_table(f"{data_dir}/documents.parquet")
    labelled_docs = docs.join(
        parquet.read_table(f"{data_dir}/labels.parquet"), "doc_id"
    )
    return {doc["doc_id"]: doc for doc in labelled_docs.to_pylist()}


@pytest.fixture(scope="module")
def leaks(data_dir, corpus) -> set[int]:
    benchmark_items = parquet.read_table(f"{data_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    texts = [(doc_id, doc["text"].casefold()) for doc_id, doc in corpus.items()]
    return {
        doc_id
        for item in map(str.casefold, benchmark_items)
        for doc_id, text in texts
        if item in text
    }


@pytest.fixture
def results(spark, data_dir, corpus):
    def run_query(query) -> list[tuple]:
        """Run the query and pair each result row with its source document."""
        result_rows = query(spark, data_dir).collect()
        assert sorted(row.doc_id for row in result_rows) == sorted(corpus)
        return [(row, corpus[row.doc_id]) for row in result_rows]

    return run_query


def test_line_quality(results):
    for row, doc in results(queries.line_quality):
        assert row[1:6] == counted_by_hand(doc["text"])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not row.kept if row.base_failed else row.kept or row.removed_chars > 0


def test_document_languages(results):
    actual = results(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row, _ in actual
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in actual if row.held_out])
        > 0.98
    )


def test_deduplicated_passages(results):
    seen = set()
    for row, doc in sorted(
        results(queries.deduplicated_passages), key=lambda pair: pair[0].doc_id
    ):
        n_bytes = len(doc["text"].encode())
        assert len(row.clean_text.encode()) + row.removed_bytes == n_bytes
        assert row.clean_text == "" or doc["text"] not in seen or n_bytes < 80
        seen.add(doc["text"])


def test_personal_data_spans(results):
    for row, doc in results(queries.personal_data_spans):
        expected = find_reference_matches(doc["text"])
        kind_counts = Counter(kind for kind, *_ in expected)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(expected_spans) and bool(row.spans) == bool(
            expected_spans
        )


def test_benchmark_contamination(results, leaks):
    actual = results(queries.benchmark_contamination)
    assert {row.doc_id for row, _ in actual if row.contaminated} == leaks


def test_source_mix(results):
    sampled_words, targets = Counter(), {}
    for row, doc in results(queries.source_mix):
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    assert dict(sampled_words) == pytest.approx(targets, rel=0.02)


def test_toxicity_scores(results):
    labelled_results = [
        pair
        for pair in results(queries.toxicity_scores)
        if pair[1]["toxic"] is not None
    ]
    assert (
        np.mean(
            [
                row.predicted == doc["toxic"]
                for row, doc in labelled_results
                if row.held_out
            ]
        )
        > 0.93
    )


def test_near_duplicates(results, corpus):
    fingerprints = {
        doc_id: plain_fingerprint(doc["text"]) for doc_id, doc in corpus.items()
    }
    roots = brute_force_components(fingerprints)
    for row, _ in results(queries.near_duplicates):
        assert row[1:3] == (f"{fingerprints[row.doc_id]:016x}", roots[row.doc_id])


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, corpus, leaks):
    docs, id_counts_by_stage = read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize_parquet(
            stage(spark, docs, data_dir)
        )
        assert docs.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    non_toxic, deduplicated, decontaminated, mixed = id_counts_by_stage

    labelled_docs = [doc for doc in corpus.values() if doc["toxic"] is not None]
    assert (
        np.mean([(doc["doc_id"] in non_toxic) != doc["toxic"] for doc in labelled_docs])
        > 0.96
    )
    fingerprints = {
        doc_id: plain_fingerprint(corpus[doc_id]["text"]) for doc_id in non_toxic
    }
    assert deduplicated == Counter(set(brute_force_components(fingerprints).values()))
    assert set(decontaminated) == set(deduplicated) - leaks
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    segments = unpack_segments(
        corpus_pipeline.pack_sequences(spark, docs, data_dir).toArrow()
    )
    assert Counter(doc_id for doc_id, offset, _ in segments if offset == 0) == mixed


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows(spark, tmp_path, is_empty):
    tables = {
        "documents": (
            documents(spark, []) if is_empty else make_edge_case_documents(spark)
        ),
        "labels": spark.sql("SELECT bigint(NULL) AS doc_id, int(NULL) AS toxic"),
        "benchmark": spark.sql("SELECT bigint(NULL) AS item_id, string(NULL) AS text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    segments = unpack_segments(corpus_pipeline.run(spark, str(tmp_path)).toArrow())
    assert {row[0] for row in segments} == (
        set() if is_empty else {None, -(2**62), 4, 5, 6, 7}
    )


def test_cli_writes_query_output(spark, data_dir, corpus, tmp_path):
    main(["packed_sequences", "--data", data_dir, "--output", str(tmp_path / "result")])
    assert {
        row[0] for row in unpack_segments(parquet.read_table(tmp_path / "result"))
    } == set(corpus)
