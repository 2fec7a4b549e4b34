from collections import Counter

import numpy as np
import pytest

from statloom.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import rows


def make_labelled_rows(start_id: int, n_rows: int, n_words: int) -> list[tuple]:
    # The last language is the minority class.
    langs = [*SYLLABLES][:2] * 10 + [*SYLLABLES][2:]
    doc_ids = range(start_id, start_id + n_rows)
    return [(n, prose(n, n_words, langs[n % 21]), langs[n % 21]) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return language.train_language_model(
        documents(spark, make_labelled_rows(0, 600, 30)), 150
    )


def test_held_out_accuracy(spark, model):
    held_out_rows = make_labelled_rows(1000, 300, 4)
    predictions = rows(
        language.identify_languages(documents(spark, held_out_rows), model)
    )
    assert (
        np.mean(
            [row[1] == expected[2] for row, expected in zip(predictions, held_out_rows)]
        )
        > 0.98
    )
    assert all(1 / 3 <= row[2] <= 1 for row in predictions)


def test_idf_uses_full_corpus_regardless_of_sample_size(model):
    texts = [row[1] for row in make_labelled_rows(0, 600, 30)]
    doc_freqs = Counter(
        feature for text in texts for feature in language.count_ngrams(text)[0]
    )
    expected = [1 + np.log(601 / (1 + n)) for n in doc_freqs.values()]
    assert model.idf[list(doc_freqs)] == pytest.approx(expected)


def test_predict_does_not_truncate_long_text(model):
    text = "kalo " + "! " * 200_000 + prose(1, 500, "east")
    assert model.predict(text)[0] == "east"


def test_l1_penalty_zeroes_weights(model):
    examples = [
        (language.tf_idf(text, model.idf), n % 2)
        for n, text, _ in make_labelled_rows(0, 20, 30)
    ]

    def count_nonzero_weights(l1: float) -> int:
        settings = language.FtrlSettings(l1=l1)
        rng = np.random.default_rng(0)
        weights = language.fit_ftrl(examples, 2, settings, rng)
        return np.count_nonzero(weights)

    assert (
        count_nonzero_weights(0)
        > count_nonzero_weights(0.05)
        > count_nonzero_weights(100)
        == 0
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(20_000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    predictions = rows(
        language.identify_languages(docs, language.train_language_model(docs))
    )
    assert [row[:1] for row in predictions] == get_edge_case_ids()
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0) for n in (1, 2, 3)
    ]
    assert {row[1] for row in predictions if row[0] == 7} == {"south"}
    assert model.predict("12 + 😀 \u0301") == ("und", 0)


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, model).isEmpty()
    assert model.predict("words") == ("und", 0)
