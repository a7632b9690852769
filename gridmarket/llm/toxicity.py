"""Score toxicity with a bidirectional GRU with attention, over sliding windows of each document.

Each word is represented by a word embedding and a character embedding. The latter sums over the
word's byte 4-grams, so an insult is recognised in an unseen form, inside a compound or in a script
without spaces. Both are zero-initialised and trained only by backpropagation from document-level
labels.

Each window produces a non-negative evidence score, and a document's evidence is the sum over its
top-k windows. An ambiguous word therefore weighs more when it recurs, while extra windows cannot
lower a score and many clean windows cannot add up to a high one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridmarket.llm import gru
from gridmarket.llm.batches import map_arrow_slices, to_utf8_bytes
from gridmarket.llm.learning import (
    MAX_SAMPLE_BYTES,
    collect_balanced_sample,
    clean_binary_labels,
    fit_calibration,
    linear,
    rank_in_class,
    sigmoid,
)
from gridmarket.llm.words import SPACE, normalise_text, mix_hashes
from gridmarket.session import stage

WINDOW_WORDS = 32
STRIDE_WORDS = 24
BUCKET_BITS = 18
DIMENSIONS = 4
HIDDEN_UNITS = 8

# Longer runs of letters, such as clauses in a script without spaces, are split into several words.
MAX_WORD_BYTES = 24

POOLED_WINDOWS = 4

# Added to the evidence before taking its log for calibration, so smaller values are negligible.
MIN_EVIDENCE = 0.01

_BATCH_WINDOWS = 1_024
_HOLDOUT_DIVISOR = 5
_CALIBRATION_ROUNDS = 20

# Training hyperparameters: (clean, toxic) documents per batch, the evidence that maps to probability
# 0.5, and the assumed fraction of toxic labels with no signal in their text.
_BATCH_DOCUMENTS = (10, 6)
_EVEN_EVIDENCE = 5.0
_LABEL_NOISE = 0.02
_WORD_DROPOUT = 0.3
_WEIGHT_DECAY = 0.3
_NETWORK_LEARNING_RATE = 0.01
_WORD_LEARNING_RATE = 0.03
_CHARACTER_LEARNING_RATE = 0.1
_FINAL_LEARNING_RATE_FACTOR = 0.5


class WordFeatures(NamedTuple):
    """Hash buckets of words and of their n-grams, and the offset of each word's first n-gram."""

    buckets: np.ndarray
    grams: np.ndarray
    first_grams: np.ndarray


class Windows:
    """A batch of texts split into words, with overlapping windows covering each text."""

    def __init__(self, contents: Sequence[bytes]) -> None:
        normalised = [normalise_text(content) for content in contents]
        data = b"".join([*normalised, b" " * 4])
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        run_idx, chunk_idx = _enumerate_groups(-((starts - ends) // MAX_WORD_BYTES))
        self._fours = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
        self._starts = starts[run_idx] + chunk_idx * MAX_WORD_BYTES
        self._lengths = np.minimum(ends[run_idx] - self._starts, MAX_WORD_BYTES)

        word_bounds = np.searchsorted(
            self._starts, np.cumsum([0, *map(len, normalised)])
        )
        n_words = np.diff(word_bounds)
        n_extra_windows = -(-np.maximum(n_words - WINDOW_WORDS, 0) // STRIDE_WORDS)
        self._n_texts = len(normalised)
        self.owner, self._ordinal = _enumerate_groups(
            np.where(n_words > 0, 1 + n_extra_windows, 0)
        )
        self._first = word_bounds[self.owner] + self._ordinal * STRIDE_WORDS
        self._stop = np.minimum(self._first + WINDOW_WORDS, word_bounds[self.owner + 1])

    def batch(self, window_slice: slice) -> tuple[WordFeatures, np.ndarray]:
        """Return the windows' word features and the word index at each time step; -1 is padding."""
        first = self._first[window_slice]
        stop = self._stop[window_slice]
        window_idx, step = _enumerate_groups(stop - first)
        word_indices = np.full((WINDOW_WORDS, len(first)), -1)
        word_indices[step, window_idx] = np.arange(len(step))
        return self._words(first[window_idx] + step), word_indices

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the windows in ``mask``, e.g. to drop those that would receive no gradient."""
        self._first, self._stop = self._first[mask], self._stop[mask]
        self.owner, self._ordinal = _enumerate_groups(np.bincount(self.owner[mask]))

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return a mask of each text's top ``POOLED_WINDOWS`` windows by logit."""
        rank = np.empty_like(self._ordinal)
        rank[np.lexsort((-logits, self.owner))] = self._ordinal
        return rank < POOLED_WINDOWS

    def pool(self, logits: np.ndarray) -> np.ndarray:
        """Return each text's evidence: the sum of the softplus of its top-k window logits."""
        return np.bincount(
            self.owner, np.logaddexp(0, logits) * self.worst(logits), self._n_texts
        )

    def _words(self, word_indices: np.ndarray) -> WordFeatures:
        """Hash the selected words and their n-grams into buckets.

        Each byte has one n-gram: the previous byte, itself and the next two, up to a space.
        """
        word_idx, offset = _enumerate_groups(self._lengths[word_indices])
        grams = self._fours[self._starts[word_indices][word_idx] + offset - 1]
        grams = np.where(grams >> 16 & 0xFF == SPACE, grams & 0xFFFFFF, grams)
        gram_hashes = mix_hashes(grams.astype(np.uint64))
        first_grams = np.flatnonzero(offset == 0)
        word_hashes = np.add.reduceat(
            mix_hashes(gram_hashes * (2 * offset + 1).view(np.uint64)), first_grams
        )
        buckets = (
            hashes >> np.uint64(64 - BUCKET_BITS)
            for hashes in (mix_hashes(word_hashes), gram_hashes)
        )
        return WordFeatures(
            *(bucket_ids.view(np.int64) for bucket_ids in buckets), first_grams
        )


class ToxicityModel(NamedTuple):
    """Embedding tables (one column per hash bucket), network weights and calibration parameters."""

    words: np.ndarray
    characters: np.ndarray
    network: gru.Weights
    calibration: np.ndarray
    floor: float = 0.0

    def inputs(self, features: WordFeatures, word_indices: np.ndarray) -> np.ndarray:
        """Build the network inputs: both embeddings and a bias term, or zeros for padding."""
        char_embeddings = np.add.reduceat(
            self.characters.take(features.grams, axis=1), features.first_grams, 1
        )
        vectors = np.zeros((len(features.buckets) + 1, 2 * DIMENSIONS + 1), np.float32)
        vectors[:-1, :DIMENSIONS] = self.words.take(features.buckets, axis=1).T
        vectors[:-1, DIMENSIONS:-1] = char_embeddings.T
        vectors[:-1, -1] = 1
        return vectors.take(word_indices, axis=0)

    def window_logits(self, windows: Windows) -> np.ndarray:
        logits = np.empty(len(windows.owner))
        for start in range(0, len(logits), _BATCH_WINDOWS):
            window_slice = slice(start, start + _BATCH_WINDOWS)
            features, word_indices = windows.batch(window_slice)
            logits[window_slice], _ = gru.forward(
                self.network, self.inputs(features, word_indices), word_indices >= 0
            )
        return logits

    def evidence(self, contents: Sequence[bytes]) -> np.ndarray:
        """Return each text's pooled evidence, which is 0 only if it has no words."""
        windows = Windows(contents)
        return windows.pool(self.window_logits(windows))

    def scores(self, contents: pa.BinaryArray) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        evidence = self.evidence(contents.to_pylist())
        calibrated = linear(np.log(evidence + MIN_EVIDENCE)[:, None], self.calibration)
        return (self.floor + (1 - self.floor) * sigmoid(calibrated)) * (evidence > 0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = MAX_SAMPLE_BYTES,
    steps: int = 600,
) -> ToxicityModel:
    """Fit a model to the ``toxic`` labels of at most ``max_rows`` documents and ``max_bytes``.

    Labels other than 0 and 1 are ignored, and a document with both counts as toxic. Unless both
    classes are present, training is skipped and every text gets the smoothed toxic base rate.
    """
    valid_labels = clean_binary_labels(labels, "toxic", on_conflict=1).join(
        docs, "doc_id", "left_semi"
    )
    # Sample ids first, so a bounded broadcast join fetches the texts without shuffling them.
    id_sample = collect_balanced_sample(
        stage(valid_labels.withColumn("example", to_utf8_bytes("doc_id"))), max_rows
    )
    sampled_ids = docs.sparkSession.createDataFrame(id_sample).selectExpr(
        "doc_id", "label", "weight AS n_ids"
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("example")).join(
        broadcast(sampled_ids), "doc_id"
    )
    sample = collect_balanced_sample(stage(texts.drop("doc_id")), max_rows, max_bytes)
    targets = sample["label"].to_numpy()
    weights = np.multiply(sample["weight"], sample["n_ids"])
    return train(sample["example"].to_pylist(), targets, weights, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Every window of every text is scored, in bounded batches and without a shuffle. A text that is
    null or has no words scores 0. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id",
        map_arrow_slices(model.scores, "double", to_utf8_bytes("text")).alias("score"),
    )


def train(
    contents: Sequence[bytes], labels: np.ndarray, weights: np.ndarray, steps: int
) -> ToxicityModel:
    """Fit a model to texts given in random order. ``weights`` restore the true class balance.

    A fifth of the texts is held out to compute the calibration inputs, then included in a final
    fine-tuning phase at a lower learning rate.
    """
    rng = np.random.default_rng(0)
    has_words = np.array(
        [bool(normalise_text(content).strip()) for content in contents], bool
    )
    texts = np.array(contents, object)[has_words]
    labels = labels[has_words]
    weights = weights[has_words]
    model = ToxicityModel(
        *np.zeros((2, DIMENSIONS, 1 << BUCKET_BITS), np.float32),
        gru.Weights.initial(2 * DIMENSIONS + 1, HIDDEN_UNITS, rng),
        np.array([0, np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))]),
    )
    if len(set(labels)) < 2:
        return model
    is_holdout = rank_in_class(labels) % _HOLDOUT_DIVISOR == 0
    trainer = _Trainer(model, rng)
    trainer.run(texts[~is_holdout], labels[~is_holdout], steps, pace=1)
    if len(set(labels[is_holdout])) < 2:
        is_holdout[:] = True
    logits = np.log(model.evidence(texts[is_holdout]) + MIN_EVIDENCE)[:, None]
    trainer.run(texts, labels, steps // 3, pace=_FINAL_LEARNING_RATE_FACTOR)
    return _calibrate(model, logits, labels[is_holdout], weights[is_holdout])


def _calibrate(
    model: ToxicityModel, logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Fit Platt scaling with a probability floor, using expectation-maximisation.

    The floor accounts for toxic labels for which the network detects no signal. Without it they
    would flatten the calibration curve, and even clearly toxic texts would get moderate scores.
    """
    soft_labels = labels * np.where(logits[:, 0] > np.median(logits), 1.0, 0.5)
    for _ in range(_CALIBRATION_ROUNDS):
        calibration = fit_calibration(logits, soft_labels, weights)
        floor = (weights @ (labels - soft_labels) + 0.5) / (
            weights @ (1 - soft_labels) + 1
        )
        probs = sigmoid(linear(logits, calibration))
        soft_labels = labels * probs / (probs + floor * (1 - probs))
    return model._replace(calibration=calibration, floor=floor)


class _Trainer:
    """Minimises document-level cross-entropy, updating the model in place."""

    def __init__(self, model: ToxicityModel, rng: np.random.Generator) -> None:
        self._model, self._random = model, rng
        self._network = [gru.Adam(params, _WEIGHT_DECAY) for params in model.network]
        self._words = gru.Adagrad(model.words)
        self._characters = gru.Adagrad(model.characters)

    def run(
        self, texts: np.ndarray, labels: np.ndarray, steps: int, pace: float
    ) -> None:
        """Train on random batches, decaying linearly from ``pace`` times the base learning rates."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(steps):
            batch_indices = np.concatenate(
                list(map(self._random.choice, class_indices, _BATCH_DOCUMENTS))
            )
            self._step(
                Windows(texts[batch_indices]),
                labels[batch_indices],
                pace * (1 - step / steps),
            )

    def _step(self, windows: Windows, labels: np.ndarray, pace: float) -> None:
        windows.keep(windows.worst(self._model.window_logits(windows)))
        features, word_indices = windows.batch(slice(None))
        keep_mask = (self._random.random(word_indices.shape) >= _WORD_DROPOUT)[
            ..., None
        ]
        inputs = self._model.inputs(features, word_indices)
        inputs[..., :-1] *= keep_mask

        logits, backward = gru.forward(self._model.network, inputs, word_indices >= 0)
        probs = sigmoid(windows.pool(logits) - _EVEN_EVIDENCE)
        soft_labels = labels * probs / (probs + _LABEL_NOISE * (1 - probs))
        errors = (probs - soft_labels) / len(labels)
        d_network, d_inputs = backward(errors[windows.owner] * sigmoid(logits))
        d_words = (d_inputs * keep_mask).T[:, word_indices.T >= 0]

        for optimiser, gradient in zip(self._network, d_network):
            optimiser.step(gradient, _NETWORK_LEARNING_RATE * pace)
        n_grams = np.diff(features.first_grams, append=len(features.grams))
        d_grams = np.repeat(d_words[DIMENSIONS:-1], n_grams, axis=1)
        self._words.step(
            features.buckets, d_words[:DIMENSIONS], _WORD_LEARNING_RATE * pace
        )
        self._characters.step(features.grams, d_grams, _CHARACTER_LEARNING_RATE * pace)


def _enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and offset within its group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )
