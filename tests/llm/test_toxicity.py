"""The insults are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import text_cnn, toxicity
from statloom.llm.documents import balanced_sample
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    """Build document rows with an inflected insult at a random position in every fourth text."""
    records = []
    for doc_id in doc_ids:
        lang = ("north", "south", "north")[doc_id % 3]
        rng = random.Random(doc_id)
        words = prose(doc_id, 80, lang).split()
        if doc_id % 4 == 0:
            words[rng.randrange(80)] = rng.choice(["grumwit", "Dolthead"]) + rng.choice(
                "aeos"
            )
        records.append((doc_id, " ".join(words), lang))
    return records


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    labels = [(n, int(n % 4 == 0)) for n in range(900)] + [(None, 1), (1, None), (4, 0)]
    docs = documents(spark, make_labelled_rows(range(900)))
    return toxicity.train_toxicity_model(
        docs, create_df(spark, LABEL_SCHEMA, labels), max_training_rows=300
    )


def test_held_out_accuracy(spark, model):
    non_toxic_rows = rows(
        toxicity.drop_toxic(
            documents(spark, make_labelled_rows(range(1000, 1400))), model
        ),
        "doc_id",
    )
    assert len(set(non_toxic_rows) ^ {(n,) for n in range(1000, 1400) if n % 4}) <= 4
    assert set(model.thresholds) == {"north", "south"}


def test_detects_insult_at_end_of_long_text(spark, model):
    docs = documents(spark, [LONG_TEXT, f"{LONG_TEXT} grumwita"])
    assert rows(
        toxicity.classify_toxicity(docs, model), "doc_id", "threshold", "rejected"
    ) == [
        (0, 0.7, False),
        (1, 0.7, True),
    ]


def test_scores_are_independent_of_batching(model, monkeypatch):
    texts = text_cnn.word_buckets(
        ["", *(text for _, text, _ in make_labelled_rows(range(9))), "", "a"]
    )
    network = model.network.value
    unbatched_scores = [network.probabilities([text])[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_WORDS_PER_PASS", 41)
    assert network.probabilities(texts) == pytest.approx(unbatched_scores, rel=1e-4)


def test_gradients_match_finite_differences():
    texts = text_cnn.word_buckets([prose(n, 9) for n in range(4)])
    labels = np.array([0, 1, 1, 0])
    base_network = text_cnn.train(texts, labels, seed=0)
    rng = np.random.default_rng(1)
    params = [
        np.where(p != 0, rng.normal(size=p.shape) / 3, 0)
        for p in vars(base_network).values()
    ]
    network = text_cnn.TextCnn(*params)
    dense_grads, (row_indices, row_grads) = network.gradients(texts, labels)
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_perturbed_loss(param: np.ndarray, delta: np.ndarray) -> float:
        param += delta
        loss = -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()
        param -= delta
        return loss

    for param, grad in zip(params, [embedding_grad, *dense_grads]):
        step = 1e-3 * grad / np.linalg.norm(grad)
        loss_diff = compute_perturbed_loss(param, step) - compute_perturbed_loss(
            param, -step
        )
        assert loss_diff / 2e-3 == pytest.approx(np.linalg.norm(grad), rel=0.01)


def test_best_threshold_separates_classes_and_stays_near_default():
    def make_histogram(**counts: int) -> np.ndarray:
        return np.bincount(
            [int(name[1:]) for name in counts], list(counts.values()), 100
        )

    assert (
        toxicity.find_best_threshold(
            make_histogram(p5=90, p45=1), make_histogram(p30=20, p99=20)
        )
        == 0.3
    )
    assert (
        toxicity.find_best_threshold(
            make_histogram(p5=90, p85=30), make_histogram(p99=20)
        )
        == 0.86
    )
    assert (
        toxicity.find_best_threshold(make_histogram(p5=90), make_histogram(p99=20))
        == 0.7
    )
    assert (
        toxicity.find_best_threshold(make_histogram(p5=90), make_histogram(p30=3))
        == 0.7
    )


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    examples_df = spark.range(20_000).selectExpr(
        "id", "if(id < 50, 'rare', 'common') AS label"
    )
    sample = rows(balanced_sample(examples_df, "label", 500, seed=1))
    assert 400 < len(sample) <= 500 and [row[0] for row in sample[:50]] == list(
        range(50)
    )
    assert (
        rows(balanced_sample(examples_df.repartition(3), "label", 500, seed=1))
        == sample
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    actual = rows(toxicity.classify_toxicity(docs, model), "doc_id", "score")
    assert [row[:1] for row in actual] == get_edge_case_ids() and all(
        0 < row[1] < 0.7 for row in actual
    )
    assert rows(toxicity.drop_toxic(docs, model)) == rows(docs)
    assert toxicity.drop_toxic(documents(spark, []), model).isEmpty()

    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.train_toxicity_model(docs, labels_df).thresholds == {}


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train_toxicity_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    predictions_df = toxicity.classify_toxicity(documents(spark, ["a"]), model)
    assert rows(predictions_df) == [(0, 0.5, 0.7, False)]
