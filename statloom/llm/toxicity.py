"""Toxicity detection with a convolutional classifier and per-language thresholds.

Scoring is a single pass with no shuffle. Scores depend only on the text; null and empty texts are
scored as texts without words. Rows are scored independently, so null ids and duplicate rows need
no special handling.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal
from statloom.llm import text_cnn
from statloom.llm.batches import (
    as_strings,
    map_partitions,
    split_text_batches,
    text_udf,
)
from statloom.llm.bloom import BloomFilter
from statloom.llm.documents import balanced_sample, text_or_empty
from statloom.sources.scratch import materialize_parquet

DEFAULT_THRESHOLD = 0.7

# Number of score histogram bins. Thresholds are multiples of 1 / SCORE_STEPS.
SCORE_STEPS = 100

# Minimum examples per class to calibrate a language; below this it uses the default threshold.
MIN_CALIBRATION_EXAMPLES = 20

# Hold out one in N labelled documents, so that even small label sets have calibration data.
HOLDOUT_ONE_IN = 6


@dataclass(frozen=True)
class ToxicityModel:
    network: Broadcast[text_cnn.TextCnn]
    thresholds: Mapping[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        network = self.network
        return text_udf(lambda texts: _score_texts(network.value, texts), "double")(
            text
        )

    def threshold(self, lang: Column | str) -> Column:
        """Return the language's toxicity threshold, or the default if it is null or unknown."""
        threshold_map = collection_literal(dict(self.thresholds), "map<string,double>")
        return F.coalesce(
            F.try_element_at(threshold_map, lang), F.lit(DEFAULT_THRESHOLD)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 8000, seed: int = 0
) -> ToxicityModel:
    """Train a model on the ``docs`` (with ``lang``) that ``labels`` marks as ``toxic`` 0 or 1.

    The network is trained on the full text of a class-balanced sample of at most
    ``max_training_rows`` documents. The remaining labelled documents calibrate each language's
    threshold to maximise F1. Labels with nulls are ignored, and conflicting labels resolve to 1.
    Unless both classes are present, the score is constant: 0.5 if there are no labels at all.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    valid_labels = materialize_parquet(
        valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    )
    train_labels = valid_labels.filter(F.pmod(F.hash("doc_id"), HOLDOUT_ONE_IN) != 0)
    train_labels = materialize_parquet(
        balanced_sample(train_labels, "toxic", max_training_rows, seed)
    )

    docs = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), "lang"
    )
    network = docs.sparkSession.sparkContext.broadcast(
        _fit_network(docs, train_labels, seed)
    )
    holdout_labels = valid_labels.join(F.broadcast(train_labels), "doc_id", "left_anti")
    return ToxicityModel(
        network, _calibrate_language_thresholds(docs, holdout_labels, network)
    )


def classify_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``rejected`` for each row.

    Rows scoring at or above the threshold are rejected. Null, empty and long texts are scored like
    any other, without truncation, and duplicate rows are each scored. Other columns are ignored,
    and empty input returns no rows.
    """
    scored = docs.select(
        "doc_id",
        model.score("text").alias("score"),
        model.threshold("lang").alias("threshold"),
    )
    return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below their language's threshold."""
    return docs.filter(model.score("text") < model.threshold("lang"))


def find_best_threshold(clean: np.ndarray, toxic: np.ndarray) -> float:
    """Find the best-F1 threshold from score histograms, breaking ties towards the default."""
    if min(clean.sum(), toxic.sum()) < MIN_CALIBRATION_EXAMPLES:
        return DEFAULT_THRESHOLD
    true_positives, false_positives = (
        counts[::-1].cumsum()[::-1][1:] for counts in (toxic, clean)
    )
    f1 = 2 * true_positives / (true_positives + false_positives + toxic.sum())
    best_thresholds = (np.flatnonzero(f1 == f1.max()) + 1) / SCORE_STEPS
    return float(best_thresholds[np.abs(best_thresholds - DEFAULT_THRESHOLD).argmin()])


def _score_texts(network: text_cnn.TextCnn, texts: pa.Array) -> np.ndarray:
    return network.probabilities(text_cnn.word_buckets(as_strings(texts)))


def _fit_network(docs: DataFrame, labels: DataFrame, seed: int) -> text_cnn.TextCnn:
    labelled = docs.join(F.broadcast(labels), "doc_id")
    examples = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    examples = examples.select("text", "toxic").distinct().toArrow()
    examples = examples.sort_by([("text", "ascending"), ("toxic", "ascending")])
    batches = (
        as_strings(batch["text"]) for batch in split_text_batches(examples.to_batches())
    )
    texts = list(chain.from_iterable(map(text_cnn.word_buckets, batches)))
    return text_cnn.train(texts, examples["toxic"].to_numpy(), seed)


def _calibrate_language_thresholds(
    docs: DataFrame, labels: DataFrame, network: Broadcast
) -> dict:
    # Prefilter with a Bloom filter and score before joining the labels, to avoid shuffling text.
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    bloom = docs.sparkSession.sparkContext.broadcast(BloomFilter.of(labels, id_hash))

    def score_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filtered = (
            batch.take(bloom.value.candidates(batch["id_hash"].to_numpy()))
            for batch in batches
        )
        for chunk in split_text_batches(filtered):
            scores = _score_texts(network.value, chunk["text"])
            yield {"doc_id": chunk["doc_id"], "lang": chunk["lang"], "score": scores}

    candidates = docs.dropna(subset=["doc_id", "lang"]).select("*", id_hash)
    scored = map_partitions(
        candidates, score_labelled, "doc_id BIGINT, lang STRING, score DOUBLE"
    )
    score_bin = F.least(F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1))
    counts = scored.join(labels, "doc_id").groupBy("lang", "toxic", score_bin).count()

    histograms = defaultdict(lambda: np.zeros((2, SCORE_STEPS)))
    for lang, toxic, bin_index, n in counts.collect():
        histograms[lang][toxic, bin_index] = n
    return {
        lang: find_best_threshold(*histogram) for lang, histogram in histograms.items()
    }
