"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It uses
hashed byte n-grams within words, so it needs no vocabulary and supports any script. An average over
few n-grams is noisy, so the softmax temperature is calibrated as a function of the n-gram count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridmarket.llm.batches import map_values, to_utf8_bytes
from gridmarket.llm.learning import MAX_SAMPLE_BYTES, collect_balanced_sample, softmax
from gridmarket.llm.words import SPACE, normalise_text

UNDETERMINED = "und"
BUCKET_BITS = 17
DIMENSIONS = 16

_LETTER_PATTERN = r"\p{L}"
_BLOCK_BYTES = 1 << 15
_EXCERPT_BYTES = (8, 1_024)
_CALIBRATION_EXCERPTS = 2_000
_HOLDOUT_DIVISOR = 5
_EMBEDDING_LEARNING_RATE = 20.0
_OUTPUT_LEARNING_RATE = 0.05


class LanguageModel(NamedTuple):
    """A trained language classifier: its labels, weights and calibration parameters.

    Logits are multiplied by ``sharpness * n / (n + half_trust)`` for a text of ``n`` subwords.
    Predictions with a calibrated probability below ``threshold`` are rejected.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0
    threshold: float = 0.5

    def logits(self, normalised: bytes) -> tuple[np.ndarray, int]:
        """Return the raw logits and subword count of a full text from ``words.normalise_text``."""
        total, n = np.zeros(DIMENSIONS), 0
        for start in range(0, len(normalised), _BLOCK_BYTES):
            ids = hash_subwords(
                normalised[start : start + _BLOCK_BYTES + 3], _BLOCK_BYTES
            )
            total += np.ones(len(ids), np.float32) @ self.embeddings.take(ids, axis=0)
            n += len(ids)
        return total / max(n, 1) @ self.output, n

    def predict(self, content: bytes) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by language name."""
        if not self.languages:
            return UNDETERMINED, 0.0
        logits, n = self.logits(normalise_text(content))
        probs = softmax(logits * self.sharpness * n / (n + self.half_trust))
        return self.languages[probs.argmax()], float(probs.max())


def hash_subwords(normalised: bytes, n_starts: int | None = None) -> np.ndarray:
    """Return the hash buckets of all 2- to 4-byte n-grams within a word and its bounding spaces.

    If ``n_starts`` is set, n-grams starting at or after that offset are left to the next block.
    """
    unigrams = np.frombuffer(normalised, np.uint8).astype(np.uint32)
    in_word = unigrams != SPACE
    bigrams = unigrams[:-1] << 8 | unigrams[1:]
    trigrams = bigrams[:-1] << 8 | unigrams[2:]
    fourgrams = trigrams[:-1] << 8 | unigrams[3:]
    masks = in_word[:-1] | in_word[1:], in_word[1:-1], in_word[1:-2] & in_word[2:-1]
    ngrams = [
        grams[:n_starts][mask[:n_starts]]
        for grams, mask in zip((bigrams, trigrams, fourgrams), masks)
    ]
    return np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = MAX_SAMPLE_BYTES,
    steps_per_language: int = 2_000,
    precision: float = 0.99,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample capped at ``max_rows`` and ``max_bytes``.

    Documents with no language label or no letters are ignored. A fifth of the sample is held out to
    calibrate the probabilities and to choose the lowest rejection threshold at which the accepted
    predictions reach the target ``precision``.
    """
    labelled = docs.filter(col("text").rlike(_LETTER_PATTERN)).select(
        to_utf8_bytes("text").alias("example"),
        col("lang").cast("string").alias("label"),
    )
    sample = collect_balanced_sample(labelled, max_rows, max_bytes)
    texts_by_language: dict[str, list[bytes]] = {}
    for language, content in zip(
        sample["label"].to_pylist(), sample["example"].to_pylist()
    ):
        texts_by_language.setdefault(language, []).append(normalise_text(content))
    languages = sorted(texts_by_language)
    rng = np.random.default_rng(0)
    # Subwords unseen in training keep zero embeddings, so unknown scripts get uniform probabilities.
    model = LanguageModel(
        languages,
        np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32),
        rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
            np.float32
        ),
    )
    if not languages:
        return model
    groups = [texts_by_language[language] for language in languages]
    training = _sample_excerpts(
        [texts[len(texts) // _HOLDOUT_DIVISOR :] for texts in groups], rng
    )
    holdout = _sample_excerpts(
        [texts[: len(texts) // _HOLDOUT_DIVISOR] or texts for texts in groups], rng
    )
    _run_sgd(model, training, steps_per_language * len(languages))
    return _calibrate(model, list(islice(holdout, _CALIBRATION_EXCERPTS)), precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and a ``rejected`` flag per row.

    Each text is processed in full, in blocks, with no shuffle. A rejected prediction still reports
    the most likely language. Texts that are null or have no letters get 'und' with score 0 and are
    rejected, as are all texts if the model has no languages. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input gives empty output.
    """
    prediction = map_values(
        model.predict, "lang string, score double", to_utf8_bytes("text")
    )
    has_letter = col("text").rlike(_LETTER_PATTERN)
    score = when(col("has_letter"), col("best.score")).otherwise(0.0)
    return docs.select(
        "doc_id", has_letter.alias("has_letter"), prediction.alias("best")
    ).select(
        "doc_id",
        when(col("has_letter"), col("best.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        score.alias("score"),
        (score < model.threshold).alias("rejected"),
    )


def _sample_excerpts(
    groups: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> Iterator[tuple[int, bytes]]:
    """Yield random excerpts of log-uniform length indefinitely, cycling through the languages."""
    min_length, max_length = _EXCERPT_BYTES
    while True:
        for language, texts in enumerate(groups):
            text_draw, start_draw, length_draw = rng.random(3)
            text = texts[int(text_draw * len(texts))]
            length = int(min_length * (max_length / min_length) ** length_draw)
            start = int(start_draw * max(0, len(text) - length))
            yield language, text[start : start + length]


def _run_sgd(
    model: LanguageModel, excerpts: Iterator[tuple[int, bytes]], steps: int
) -> None:
    """Train the model in place with SGD on cross-entropy loss and linear learning rate decay."""
    embeddings = model.embeddings
    output = model.output
    for step, (language, excerpt) in enumerate(islice(excerpts, steps)):
        ids, counts = np.unique(hash_subwords(excerpt), return_counts=True)
        frequencies = (counts / max(1, counts.sum())).astype(np.float32)
        vectors = embeddings.take(ids, axis=0)
        hidden = frequencies @ vectors
        error = softmax(hidden @ output)
        error[language] -= 1
        error *= 1 - step / steps
        embeddings[ids] = vectors - frequencies[:, None] * (
            _EMBEDDING_LEARNING_RATE * (output @ error)
        )
        output -= _OUTPUT_LEARNING_RATE * hidden[:, None] * error


def _calibrate(
    model: LanguageModel, excerpts: Sequence[tuple[int, bytes]], precision: float
) -> LanguageModel:
    labels = np.array([language for language, _ in excerpts])
    logits, sizes = map(
        np.array, zip(*(model.logits(excerpt) for _, excerpt in excerpts))
    )

    def compute_probs(sharpness: float, half_trust: float) -> np.ndarray:
        return softmax(logits * (sharpness * sizes / (sizes + half_trust))[:, None])

    def log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            compute_probs(*params)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    best_params = min(
        product(np.geomspace(0.25, 32, 15), np.geomspace(1, 512, 10)), key=log_loss
    )
    calibrated = compute_probs(*best_params)
    confidence_order = np.argsort(-calibrated.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum(
        (calibrated.argmax(axis=1) == labels)[confidence_order]
    )
    valid_cutoffs = confidence_order[
        cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    ]
    threshold = calibrated[valid_cutoffs[-1]].max() if len(valid_cutoffs) else 1.0
    return model._replace(
        sharpness=float(best_params[0]),
        half_trust=float(best_params[1]),
        threshold=max(0.5, float(threshold)),
    )
