"""A convolutional text classifier over hashed word embeddings.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
convolutions of several widths, global max pooling and a logistic output layer. A word's embedding
is the sum of the hash-bucket embeddings of the word and its prefixes, so inflected forms share
parameters and a single hash collision has little effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from statloom.llm.words import split_words

N_BUCKETS = 2**19
DIMENSIONS = 8
PREFIXES = (4, 5, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

STEPS, TEXTS_PER_STEP = 300, 32
DENSE_RATE, EMBEDDING_RATE = 0.01, 0.5

# Additive smoothing for each bucket's class counts, so rare words start out neutral.
PRIOR_PSEUDOCOUNT = 4

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORDS_PER_PASS = 2**15

# Bucket 0 is the zero vector, used to pad both ends of every text.
_PADDING = np.zeros((1 + len(PREFIXES), _MAX_FILTER_WIDTH - 1), np.int32)

# All filters are stored at the maximum width. The mask selects each filter's active weights.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(DIMENSIONS)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


def word_buckets(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the embedding indices for each text, with one column per word."""
    words = split_words(texts, PREFIXES)
    buckets = (words.hashes & np.uint64(N_BUCKETS - 1)).astype(np.int32) + 1
    return np.split(
        buckets, np.searchsorted(words.row, np.arange(1, len(texts))), axis=1
    )


@dataclass
class TextCnn:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of class 1 for each text encoded by :func:`word_buckets`."""
        buckets, starts = _pad_and_concatenate(texts)
        maxima = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, starts[-1], _WORDS_PER_PASS):
            end = min(start + _WORDS_PER_PASS, starts[-1])
            conv_out = (
                self.filters
                @ self._windows(buckets[:, start : end + _MAX_FILTER_WIDTH - 1]).T
            )
            rows = slice(
                np.searchsorted(starts, start, "right") - 1,
                np.searchsorted(starts, end),
            )
            chunk_max = np.maximum.reduceat(
                conv_out, np.maximum(starts[rows] - start, 0), axis=1
            )
            maxima[:, rows] = np.maximum(maxima[:, rows], chunk_max)
        return self._classify(maxima.T)[1]

    def _windows(self, buckets: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(buckets[0], axis=0)
        for prefix_buckets in buckets[1:]:
            vectors += self.embeddings.take(prefix_buckets, axis=0)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS
        )
        return np.ascontiguousarray(windows[::DIMENSIONS])

    def _classify(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_bias, 0)
        logits = pooled.astype(np.float64) @ self.output + self.output_bias
        return pooled, np.exp(-np.logaddexp(0, -logits))

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Return the dense parameter gradients and sparse embedding gradients of the mean log loss.

        Gradients flow only through the window that max pooling selects for each filter.
        """
        buckets, starts = _pad_and_concatenate(texts)
        windows = self._windows(buckets)
        conv_out = self.filters @ windows.T
        max_indices = np.stack(
            [a + conv_out[:, a:b].argmax(1) for a, b in zip(starts, starts[1:])]
        )
        pooled, predictions = self._classify(
            conv_out[np.arange(len(self.filters)), max_indices]
        )

        grad_logits = (predictions - labels) / len(labels)
        grad_maxima = grad_logits[:, None] * self.output * (pooled > 0)
        grad_filters = (
            np.einsum("tf,tfw->fw", grad_maxima, windows[max_indices]) * _FILTER_MASK
        )
        dense_grads = (
            grad_filters,
            grad_maxima.sum(0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

        grad_vectors = (grad_maxima[:, :, None] * self.filters).reshape(-1, DIMENSIONS)
        rows = buckets[
            :, (max_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        ]
        return dense_grads, (rows.ravel(), np.tile(grad_vectors, (len(rows), 1)))


def train(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int) -> TextCnn:
    """Train the network, using Adam for the dense layers and SGD for the embeddings.

    With fewer than two classes present, the model always predicts the smoothed rate of class 1.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    if len(set(labels.tolist())) < 2:
        network.output[:] = 0
        network.output_bias[:] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        return network

    network.embeddings[:, 0] = _class_evidence(texts, labels)
    dense_params = (
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    batches = np.resize(rng.permutation(len(texts)), (STEPS, TEXTS_PER_STEP))
    for step, batch in enumerate(batches, 1):
        dense_grads, (rows, row_grads) = network.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        lr_scale = min(1.0, 2 * (1 - step / (STEPS + 1)))
        for param, grad, exp_avg, exp_avg_sq in zip(
            dense_params, dense_grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4
            param -= lr_scale * DENSE_RATE * exp_avg / (1 - 0.9**step) / denominator
        np.subtract.at(
            network.embeddings,
            rows,
            (lr_scale * EMBEDDING_RATE * row_grads).astype("f4"),
        )
        network.embeddings[0] = 0
    return network


def _init_network(rng: np.random.Generator) -> TextCnn:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    embeddings = sample_normal(0.01, N_BUCKETS + 1, DIMENSIONS)
    embeddings[0] = 0
    filters = sample_normal(0.1, *_FILTER_MASK.shape) * _FILTER_MASK
    filters[:, 0] += 1
    bias = sample_normal(0.5, len(filters)) - 1
    return TextCnn(
        embeddings,
        filters,
        bias,
        sample_normal(0.05, len(filters)) + 0.2,
        np.float32([-3]),
    )


def _class_evidence(texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each bucket's log-count ratio for class 1, to initialise one embedding dimension.

    Max pooling trains one window per filter, so a randomly initialised network overfits rare words
    long before it finds the few informative ones. Class 1 counts are reduced by one to prevent a
    text from leaking its own label.
    """
    counts = np.zeros((2, N_BUCKETS + 1))
    for buckets, label in zip(texts, labels):
        counts[label, buckets.ravel()] += 1
    positive_rate = labels.mean()
    positive_freq = np.maximum(counts[1] - 1, 0) / positive_rate + PRIOR_PSEUDOCOUNT
    negative_freq = counts[0] / (1 - positive_rate) + PRIOR_PSEUDOCOUNT
    return np.maximum(np.log(positive_freq / negative_freq), 0) / len(_PADDING)


def _pad_and_concatenate(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded, concatenated texts and the offset of each text's first window."""
    buckets = np.concatenate(
        [part for text in texts for part in (_PADDING, text)] + [_PADDING], 1
    )
    return buckets, np.cumsum(
        [0, *(text.shape[1] + _MAX_FILTER_WIDTH - 1 for text in texts)]
    )
