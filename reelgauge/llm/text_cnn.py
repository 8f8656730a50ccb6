"""A small convolutional text classifier.

The architecture follows Kim, "Convolutional neural networks for sentence classification" (EMNLP
2014): embeddings, filters of several widths, global max pooling, and a logistic output. Each word
vector is the sum of two hashed embeddings, one for the word and one for its prefix, so that
inflected forms share parameters.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelgauge.llm.batches import (
    hash_strings,
    counts_to_offsets,
    offsets_to_row_indices,
    split_words,
)

_STEM_LETTERS = 5
# Inference convolves this many positions at a time, regardless of text length.
_POSITIONS_PER_BLOCK = 2**14


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    # Of the 2^32 hash buckets, only the most frequent that occur in enough texts get an embedding.
    max_buckets: int = 2**17
    min_texts: int = 3
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two hash buckets per word, ignoring case and punctuation, and the text offsets."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\pP\pS]+", " ")
    words, offsets = split_words(normalised)
    encoded = words.dictionary_encode()
    stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LETTERS)
    buckets = np.stack(
        [hash_strings(encoded.dictionary), hash_strings(stems) >> 32], axis=1
    )
    return buckets.astype(np.uint32)[encoded.indices.to_numpy()], offsets


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass
class Network:
    """Model weights. `embeddings` has one row per bucket and a final zero row for unknown ones."""

    buckets: pd.Index
    embeddings: np.ndarray
    # Axes: (window position, embedding dimension, filter). Narrower filters are zero-padded.
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _lay_out(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices at each position and the padded text offsets.

        Padding prevents a window from spanning two texts and ensures that empty texts have a window.
        """
        width = len(self.filters)
        padded_offsets = offsets + width * np.arange(len(offsets))
        rows = np.full((padded_offsets[-1] + width, 2), -1)
        positions = np.arange(len(words)) + width * (
            offsets_to_row_indices(offsets) + 1
        )
        rows[positions] = self.buckets.get_indexer(words.ravel()).reshape(-1, 2)
        return rows, padded_offsets

    def _convolve(self, rows: np.ndarray) -> np.ndarray:
        """Return each filter's response at all but the last `width` (max filter width) positions."""
        width = len(self.filters)
        vectors = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        windows = np.hstack([vectors[shift : shift - width] for shift in range(width)])
        return self.filters.reshape(windows.shape[1], -1).T @ windows.T

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, _sigmoid(
            features.astype(float) @ self.output + self.output_bias
        )

    def predict(
        self, words: np.ndarray, offsets: np.ndarray, block: int = _POSITIONS_PER_BLOCK
    ) -> np.ndarray:
        """Return P(label = 1) for each text from `hash_words`, independent of the `block` size."""
        rows, bounds = self._lay_out(words, offsets)
        pooled = np.full((len(offsets) - 1, len(self.output)), -np.inf)
        for start in range(0, bounds[-1], block):
            responses = self._convolve(rows[start : start + block + len(self.filters)])
            first, stop = np.searchsorted(bounds[:-1], [start + 1, start + block])
            in_block = slice(first - 1, stop)
            maxima = np.maximum.reduceat(
                responses, np.maximum(bounds[in_block] - start, 0), axis=1
            )
            pooled[in_block] = np.maximum(pooled[in_block], maxima.T)
        return self._classify(pooled)[1]

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the mean cross-entropy loss through each filter's max-pooled window."""
        offsets = counts_to_offsets([len(text) for text in texts])
        rows, bounds = self._lay_out(np.concatenate(texts), offsets)
        responses = self._convolve(rows)
        argmax = np.stack(
            [lo + responses[:, lo:hi].argmax(axis=1) for lo, hi in pairwise(bounds)]
        )
        features, predicted = self._classify(
            responses[np.arange(len(responses)), argmax]
        )

        d_logits = (predicted - labels) / len(texts)
        d_pooled = np.outer(d_logits, self.output) * (features > 0)
        window_rows = rows[argmax[..., None] + np.arange(len(self.filters))]
        d_windows = np.einsum("tf,wdf->tfwd", d_pooled, self.filters)
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            d_embeddings,
            window_rows,
            d_windows[..., None, :].astype(d_embeddings.dtype),
        )
        d_embeddings[-1] = 0
        return {
            "embeddings": d_embeddings,
            "filters": np.einsum(
                "tf,tfwbd->wdf", d_pooled, self.embeddings[window_rows]
            ),
            "filter_bias": d_pooled.sum(axis=0),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }


def credible_log_odds(
    positives: np.ndarray, counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each bucket's log-odds ratio for label 1, shrunk towards 0 when evidence is weak.

    Among n uninformative buckets, the largest likelihood ratio is about n by chance alone.
    """
    rates = (positives + base_rate) / (counts + 1)
    pos_llr = np.log(rates / base_rate)
    neg_llr = np.log((1 - rates) / (1 - base_rate))
    total_llr = positives * pos_llr + (counts - positives) * neg_llr
    return (pos_llr - neg_llr) * _sigmoid(total_llr - np.log1p(len(counts)))


def _initial_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> Network:
    """Initialise small random weights, with one dimension per bucket set from its log-odds.

    Max pooling passes gradients to only a few windows per step, so a fully random initialisation
    would be very slow to find the few predictive words in a long text. Buckets and filters are
    distributed across dimensions so that different words contribute additively at any distance.
    """
    text_buckets = [np.unique(text) for text in texts]
    buckets, counts = np.unique(np.concatenate(text_buckets), return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[: settings.max_buckets]
    top_indices = top_indices[counts[top_indices] >= settings.min_texts]
    buckets = pd.Index(buckets[top_indices])
    counts = counts[top_indices]
    positives = np.zeros(len(buckets) + 1)
    for index in np.flatnonzero(labels):
        positives[buckets.get_indexer(text_buckets[index])] += 1
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    base_log_odds = np.log(base_rate / (1 - base_rate))
    log_odds = credible_log_odds(positives[:-1], counts, base_rate)

    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, settings.dimensions))
    # A word has two buckets, so each contributes half of the log-odds.
    embeddings[np.arange(len(buckets)), buckets % settings.dimensions] = log_odds / 2
    embeddings[-1] = 0
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(0, 0.1, (widths.max(), settings.dimensions, len(widths)))
    filter_ids = np.arange(len(widths))
    filters[:, filter_ids % settings.dimensions, filter_ids] += 1 / widths
    filters *= np.arange(len(filters))[:, None, None] < widths
    filter_bias = -rng.random(len(widths))
    output = np.full(len(widths), 4 / len(widths))
    weights = (embeddings, filters, filter_bias, output, np.array([base_log_odds - 2]))
    return Network(buckets, *(values.astype(np.float32) for values in weights))


def train_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> Network:
    """Train a network on one or more hashed texts with 0/1 labels.

    The filters and output layer use Adam. Embeddings use plain SGD, which keeps each word's updates
    proportional to its evidence and avoids overfitting to rare words.
    """
    rng = np.random.default_rng(settings.seed)
    network = _initial_network(texts, labels, settings, rng)
    filter_mask = network.filters != 0
    moments = {}
    for step in range(1, settings.steps + 1):
        batch = rng.choice(
            len(texts), min(settings.batch_size, len(texts)), replace=False
        )
        gradients = network.gradients([texts[index] for index in batch], labels[batch])
        network.embeddings -= settings.embedding_rate * gradients.pop("embeddings")
        gradients["filters"] *= filter_mask
        for name, gradient in gradients.items():
            mean, mean_sq = moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.999 * mean_sq + 0.001 * gradient**2
            moments[name] = mean, mean_sq
            update = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
            )
            getattr(network, name)[:] -= settings.learning_rate * update
    return network
