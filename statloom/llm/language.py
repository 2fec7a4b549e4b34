"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as an L2-normalised TF-IDF vector of hashed n-grams. The weights are
learned with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose L1 penalty leaves most of them exactly zero. Temperature scaling then converts the margins to
calibrated probabilities (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import (
    as_strings,
    map_partitions,
    split_text_batches,
    text_udf,
)
from statloom.llm.documents import balanced_sample
from statloom.llm.words import code_points, lower_case_letters, iter_text_chunks

UNDETERMINED = "und"

FEATURE_BITS = 18
MAX_NGRAM_SIZE = 3

# Hold out every Nth example of each language to calibrate the temperature.
CALIBRATE_ONE_IN = 6

# Augment each example with excerpts of these lengths, since short texts are harder to classify.
EXCERPT_CHARS = (20, 80)

_MULTIPLIER = np.uint32(2654435761)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters, including the L1 and L2 penalties.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by code point."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(
            _margins(self.weights, tf_idf(text, self.idf)) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled: DataFrame,
    max_training_rows: int = 4000,
    settings: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Document frequencies are counted over all remaining rows. The weights and temperature are fitted
    on a language-balanced sample of at most ``max_training_rows`` distinct rows.
    """
    labelled = (
        labelled.select("text", "lang").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    idf = _inverse_document_frequencies(labelled)
    sample = balanced_sample(labelled, "lang", max_training_rows, seed).toArrow()
    examples = list(zip(as_strings(sample["text"]), sample["lang"].to_pylist()))
    languages = sorted({lang for _, lang in examples})

    rng = np.random.default_rng(seed)
    training_set = []
    calibration_set = []
    lang_counts = dict.fromkeys(languages, 0)
    for text, lang in examples:
        lang_counts[lang] += 1
        starts = [rng.integers(max(1, len(text) - size)) for size in EXCERPT_CHARS]
        texts = [
            text,
            *(text[start : start + size] for start, size in zip(starts, EXCERPT_CHARS)),
        ]
        split = (
            training_set if lang_counts[lang] % CALIBRATE_ONE_IN else calibration_set
        )
        split += [(tf_idf(variant, idf), languages.index(lang)) for variant in texts]

    weights = fit_ftrl(training_set, len(languages), settings, rng)
    margins = np.array([_margins(weights, vector) for vector, _ in calibration_set])
    temperature = fit_temperature(margins, [label for _, label in calibration_set])
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, keeping duplicates.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties go to the first language by code point. Long texts are read in full,
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = text_udf(
        lambda texts: list(map(broadcast_model.value.predict, as_strings(texts))),
        "struct<lang_pred: string, score: double>",
    )
    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def count_ngrams(text: str) -> SparseVector:
    """Return the hashed n-grams of a text's lowercased letters and separators, with counts."""
    chunk_hashes = (_hash_ngrams(chunk) for _, chunk in iter_text_chunks(text))
    features, counts = np.unique(next(chunk_hashes), return_counts=True)
    for hashes in chunk_hashes:
        totals = np.bincount(hashes, minlength=2**FEATURE_BITS)
        totals[features] += counts
        features = np.flatnonzero(totals)
        counts = totals[features]
    return features, counts


def tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Return a sparse, L2-normalised TF-IDF vector with logarithmic term frequencies."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    n_classes: int,
    settings: FtrlSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit the feature-by-class weight matrix with elastic-net regularisation."""
    # z and n follow the paper: accumulated adjusted gradients and squared gradients, respectively.
    z_acc, n_acc = np.zeros((2, 2**FEATURE_BITS, n_classes), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return thresholded / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            (features, values), label = examples[index]
            z, n = z_acc.take(features, axis=0), n_acc.take(features, axis=0)
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradients = values[:, None] * errors
            n_acc[features] = n = n + gradients**2
            z_acc[features] = (
                z + gradients - (np.sqrt(n) - sqrt_n) / settings.alpha * weights
            )
    return compute_weights(z_acc, np.sqrt(n_acc))


def fit_temperature(margins: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Label smoothing allows for one more error than was observed. Without it, a perfectly classified
    sample would drive the temperature to zero and every score to 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (
        np.eye(margins.shape[1])[labels] * (1 - smoothing)
        + smoothing / margins.shape[1]
    )
    low, high = 0.01, 100.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(margins / mid) - targets) * margins).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    n_docs_idx = 2**FEATURE_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(n_docs_idx + 1, np.int64)
        for batch in split_text_batches(batches):
            counts[n_docs_idx] += len(batch)
            for text in as_strings(batch["text"]):
                counts[count_ngrams(text)[0]] += 1
        yield {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_df = map_partitions(
        docs.select("text"), count_partition, "feature BIGINT, n BIGINT"
    )
    totals = partial_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_docs_idx + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[n_docs_idx]) / (1 + counts[:n_docs_idx]))).astype(
        np.float32
    )


def _hash_ngrams(chunk: str) -> np.ndarray:
    letters = lower_case_letters().take(code_points(f" {chunk} "))
    ngrams = [letters * _MULTIPLIER]
    for length in range(1, MAX_NGRAM_SIZE):
        ngrams.append((ngrams[-1][:-1] ^ letters[length:]) * _MULTIPLIER)
    return np.concatenate(ngrams) >> np.uint32(32 - FEATURE_BITS)


def _margins(weights: np.ndarray, vector: SparseVector) -> np.ndarray:
    features, values = vector
    return values.astype(np.float64) @ weights.take(features, axis=0)


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)
