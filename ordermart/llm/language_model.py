"""A language classifier: mean-pooled hashed subword embeddings followed by a linear softmax layer.

The architecture follows Joulin et al., "Bag of tricks for efficient text classification". It is
trained with stochastic gradient descent on windows of one to a few dozen words, so it also performs
well on short texts. Confidence scores and rejection thresholds are calibrated on held-out texts.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa

from ordermart.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from ordermart.llm.words import split_words

BUCKET_BITS = 18
DIMENSIONS = 16
SUBWORD_BYTES = (1, 2, 3, 4, 5)

_MAX_WINDOW_LENGTH = 48
_WINDOW_BATCH_SIZE = 32
_CALIBRATION_WINDOWS = 6000
# Each embedding receives only a fraction of a text's gradient, so embeddings use a much higher learning rate.
_EMBEDDING_RATE, _OUTPUT_RATE = 12.0, 0.002


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``logits`` has one row per language: the output weights times each bucket's embedding.

    Averaging these logits is equivalent to projecting the mean embedding, and is cheaper to compute.
    Logits for a text of ``n`` words are scaled by ``scale * n ** length_power``. A text is rejected if its
    confidence or familiarity (the fraction of its subwords seen in training) is below the threshold.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    seen: np.ndarray
    scale: float = 1.0
    length_power: float = 0.0
    min_confidence: float = 0.0
    min_familiarity: float = 0.0

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language index, its probability and a rejection flag for each text."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        lengths = np.diff(offsets)
        logits, familiarity = self._means(
            *_hash_subwords(words.dictionary), words.indices.to_numpy(), lengths
        )
        probs = self._chances(logits, lengths)
        confidence = probs.max(axis=1)
        rejected = (confidence < self.min_confidence) | (
            familiarity < self.min_familiarity
        )
        return probs.argmax(axis=1), confidence, rejected

    def _means(
        self,
        buckets: np.ndarray,
        bucket_offsets: np.ndarray,
        word_ids: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Average ``logits`` and ``seen`` over the subwords of each text, given its word ids."""
        text_indices = parent_indices(lengths)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[word_ids], len(lengths))

        n_subwords = np.maximum(sum_by_text(np.diff(bucket_offsets)), 1)
        *logits, familiarity = (
            sum_by_text(np.add.reduceat(table[buckets], bucket_offsets[:-1]))
            / n_subwords
            for table in (*self.logits, self.seen)
        )
        return np.stack(logits, axis=1), familiarity

    def _chances(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        length_factor = np.minimum(lengths, _MAX_WINDOW_LENGTH) ** self.length_power
        return _softmax(logits * (self.scale * length_factor)[:, None])


def fit_language_model(
    texts: pa.Array,
    labels: pa.Array,
    steps_per_language: int = 150,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train on labelled texts of at least one word, holding out every tenth per language for calibration.

    The confidence threshold is the lowest at which the accepted calibration windows reach ``precision``.
    """
    languages, labels = np.unique(
        labels.to_numpy(zero_copy_only=False), return_inverse=True
    )
    if not len(languages):
        return LanguageModel(
            (), np.empty((0, 1 << BUCKET_BITS)), np.zeros(1 << BUCKET_BITS)
        )
    sample = _TrainingSample(texts, labels, np.random.default_rng(seed))
    held_out = np.zeros(len(labels), bool)
    held_out[np.argsort(labels, kind="stable")] = (
        concat_ranges(0, np.bincount(labels)) % 10 == 9
    )
    logits, seen = _train_sgd(
        sample,
        np.flatnonzero(~held_out),
        len(languages),
        steps_per_language * len(languages),
    )
    model = LanguageModel(tuple(languages), logits, seen)
    return (
        _calibrate_model(model, sample, np.flatnonzero(held_out), precision)
        if held_out.any()
        else model
    )


class _TrainingSample:
    """Labelled texts encoded as word ids, with the subword hash buckets of each word."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator):
        words, self._offsets = split_words(texts)
        words = words.dictionary_encode()
        self._words = words.indices.to_numpy()
        self._labels = labels
        self.random = rng
        self.buckets, self.bucket_offsets = _hash_subwords(words.dictionary)

    def stretches(
        self, text_indices: np.ndarray, n_windows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample random windows from the given texts and return their concatenated word ids, lengths and labels."""
        text_indices = self.random.choice(text_indices, n_windows)
        text_lengths = self._offsets[text_indices + 1] - self._offsets[text_indices]
        lengths = np.minimum(
            (_MAX_WINDOW_LENGTH ** self.random.random(n_windows)).astype(int),
            text_lengths,
        )
        starts = self._offsets[text_indices] + self.random.integers(
            text_lengths - lengths + 1
        )
        return (
            self._words[concat_ranges(starts, lengths)],
            lengths,
            self._labels[text_indices],
        )


def _train_sgd(
    sample: _TrainingSample, text_indices: np.ndarray, n_languages: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((DIMENSIONS, 1 << BUCKET_BITS), np.float32)
    output_weights = sample.random.normal(
        0, DIMENSIONS**-0.5, (n_languages, DIMENSIONS)
    )
    seen = np.zeros(1 << BUCKET_BITS, np.float32)
    for lr_scale in np.linspace(1, 0, steps, endpoint=False):
        word_ids, lengths, labels = sample.stretches(text_indices, _WINDOW_BATCH_SIZE)
        n_subwords = (
            sample.bucket_offsets[word_ids + 1] - sample.bucket_offsets[word_ids]
        )
        active_buckets, column_indices = np.unique(
            sample.buckets[concat_ranges(sample.bucket_offsets[word_ids], n_subwords)],
            return_inverse=True,
        )
        flat_indices = (
            np.repeat(parent_indices(lengths), n_subwords) * len(active_buckets)
            + column_indices
        )
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * len(active_buckets)
        ).reshape(len(lengths), len(active_buckets))
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        hidden = frequencies @ embeddings[:, active_buckets].T
        error = _softmax(hidden @ output_weights.T) - np.eye(n_languages)[labels]
        embeddings[:, active_buckets] -= (
            lr_scale * _EMBEDDING_RATE * (error @ output_weights).T @ frequencies
        )
        output_weights -= lr_scale * _OUTPUT_RATE * error.T @ hidden
        seen[active_buckets] = 1
    return output_weights.astype(np.float32) @ embeddings, seen


def _calibrate_model(
    model: LanguageModel,
    sample: _TrainingSample,
    text_indices: np.ndarray,
    precision: float,
) -> LanguageModel:
    word_ids, lengths, labels = sample.stretches(text_indices, _CALIBRATION_WINDOWS)
    logits, familiarity = model._means(
        sample.buckets, sample.bucket_offsets, word_ids, lengths
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate._chances(logits, lengths)[np.arange(len(labels)), labels] + 1e-6
        ).mean()

    grid = product(np.geomspace(0.125, 4, 16).tolist(), (0.0, 0.2, 0.4, 0.6, 0.8))
    model = min(
        (replace(model, scale=scale, length_power=power) for scale, power in grid),
        key=log_loss,
    )
    probs = model._chances(logits, lengths)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[confidence_order])
    meets_precision = cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    return replace(
        model,
        min_confidence=float(
            probs.max(axis=1)[confidence_order][meets_precision].min(initial=precision)
        ),
        min_familiarity=float(0.9 * np.quantile(familiarity, 1 - precision)),
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of each space-padded word and return the bucket ids and per-word offsets."""
    data, offsets = flatten_bytes(words)
    padded_lengths = np.diff(offsets) + 2
    padded = np.append(
        np.insert(data, np.repeat(offsets, 2)[1:-1], 0x20),
        np.zeros(max(SUBWORD_BYTES), np.uint8),
    )
    remaining_bytes = np.repeat(padded_lengths, padded_lengths) - concat_ranges(
        0, padded_lengths
    )
    hashes = np.empty((len(remaining_bytes), len(SUBWORD_BYTES)), np.uint32)
    hash_state = np.full(len(remaining_bytes), 0x811C9DC5, np.uint32)
    for size in SUBWORD_BYTES:
        hash_state = (
            hash_state ^ (hash_state >> 15) ^ padded[size - 1 :][: len(remaining_bytes)]
        ) * np.uint32(0x9E3779B1)
        hashes[:, size - 1] = hash_state >> (32 - BUCKET_BITS)
    counts = sum(np.maximum(padded_lengths - size + 1, 0) for size in SUBWORD_BYTES)
    return hashes[remaining_bytes[:, None] >= SUBWORD_BYTES].astype(
        np.intp
    ), lengths_to_offsets(counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
