"""A quality classifier that is co-trained on a document's content and on its page metadata.

Each view has its own calibrated logistic regression. In every round, both models score all
unlabelled documents, and each adds high-confidence pseudo-labels to the other's training set (Blum
and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998). Calibration and the
final combination of the views use only out-of-fold predictions on ground-truth labels.

- Content view: character and word distributions, and repetition statistics.
- Metadata view: page attributes that do not depend on reading the text, namely its source, declared
  language, raw and compressed size, and line layout.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gridmarket.llm.batches import map_arrow_slices, map_values, to_utf8_bytes
from gridmarket.llm.learning import (
    collect_balanced_sample,
    clean_binary_labels,
    fit_calibration,
    fit_logistic,
    linear,
    rank_in_class,
    sigmoid,
)
from gridmarket.llm.skew import checkpoint_and_maybe_broadcast
from gridmarket.llm.words import hash_words
from gridmarket.session import stage

METADATA_COLUMNS = ("source", "lang")
QUALITY_THRESHOLD = 0.5

_WORD_BUCKETS = 64
_TAG_BUCKETS = 32
# Control bytes share one class, and non-ASCII bytes share another.
_BYTE_CLASSES = np.array([0, *range(32, 129)])
_N_CONTENT_FEATURES = len(_BYTE_CLASSES) + _WORD_BUCKETS + 5
_N_METADATA_FEATURES = _TAG_BUCKETS + 7
_VIEW_SLICES = (
    slice(0, _N_CONTENT_FEATURES),
    slice(_N_CONTENT_FEATURES, _N_CONTENT_FEATURES + _N_METADATA_FEATURES),
)

_N_FOLDS = 3
_L2_PENALTY = 10.0
_PSEUDO_LABEL_WEIGHT = 0.25


class QualityModel(NamedTuple):
    """A linear model of the calibrated logit for each view, plus one that combines the two.

    Features are clipped to the ``bounds`` of the training examples to avoid extrapolation, for
    example on a page far longer than any seen in training.
    """

    views: Sequence[np.ndarray]
    combination: np.ndarray
    bounds: tuple[np.ndarray | float, np.ndarray | float]
    metadata_columns: Sequence[str]
    # Number of pseudo-labels used to train the content view and the metadata view, respectively.
    n_pseudo_labels: tuple[int, int] = (0, 0)

    def view_logits(self, features: np.ndarray) -> np.ndarray:
        clipped = features.clip(*self.bounds)
        return np.column_stack(
            [
                linear(clipped[:, columns], coefficients)
                for columns, coefficients in zip(_VIEW_SLICES, self.views)
            ]
        )


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def page_features(content: bytes, tags: Sequence[str]) -> bytes | None:
    """Return both views' features as packed float16, or ``None`` if the document has no words."""
    words = hash_words(content)
    if not len(words):
        return None
    data = np.frombuffer(content, np.uint8)
    byte_counts = np.bincount(data, minlength=256)
    sorted_words = np.sort(words)
    run_ends = np.flatnonzero(sorted_words[1:] != sorted_words[:-1])
    word_counts = np.diff(run_ends, prepend=-1, append=len(words) - 1)
    bucket_counts = np.bincount(
        words.astype(np.uint8) % _WORD_BUCKETS, minlength=_WORD_BUCKETS
    )
    repetition_features = [
        len(word_counts) / len(words),
        (word_counts.max() - 1) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        np.count_nonzero(words[2:] == words[:-2]) / len(words),
        np.log(len(data) / len(words)),
    ]

    tag_buckets = np.array(
        [zlib.crc32(tag.encode()) % _TAG_BUCKETS for tag in tags], int
    )
    line_lengths = list(map(len, content.split(b"\n")))
    compressed_size = len(zlib.compress(content, 1))
    layout_features = [
        np.log(len(data)),
        np.log(compressed_size),
        min(1.0, compressed_size / len(data)),
        np.log(len(line_lengths)),
        np.log(max(line_lengths)),
        sum(length < 40 for length in line_lengths) / len(line_lengths),
        byte_counts[0x80:0xC0].sum() / len(data),
    ]
    feature_groups = [
        np.sqrt(np.add.reduceat(byte_counts, _BYTE_CLASSES) / len(data)),
        np.sqrt(bucket_counts / len(words)),
        repetition_features,
        np.bincount(tag_buckets, minlength=_TAG_BUCKETS),
        layout_features,
    ]
    return np.concatenate(feature_groups).astype(np.float16).tobytes()


class CoTrainingConfig(NamedTuple):
    """Co-training settings: at most ``max_labelled`` true labels and ``rounds`` of pseudo-labelling.

    Each round samples up to ``per_round`` new pseudo-labels from all documents where one view
    reaches ``confidence`` and the other view does not reach it for the opposite class.
    """

    metadata_columns: Sequence[str] = METADATA_COLUMNS
    max_labelled: int = 4_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.95


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on all documents, seeded by those with a ``quality`` value in ``labels``.

    Labels other than 0 and 1 are treated as missing, and a document with conflicting labels as low
    quality. Unless both classes are present, no model is trained and every text with at least one
    word scores 0.5, so it is kept.
    """
    return _co_train(
        _with_labels(_extract_features(docs, config.metadata_columns), labels), config
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``kept`` per row.

    Scores are probabilities of good quality, computed on full texts with no shuffle; ``score``
    combines both views. A score equal to ``threshold`` is kept. A text that is null or has no words
    scores 0, and a null or missing metadata column is treated as unknown. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input gives empty output.
    """
    return _build_score_report(
        _extract_features(docs, model.metadata_columns), model, threshold
    )


def remove_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all columns unchanged."""
    pages = _extract_features(docs, model.metadata_columns)
    return pages.filter(_predict_scores(model)["score"] >= threshold).select("row.*")


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Run ``fit_quality_model`` and ``score_quality`` on the same documents, reading them once."""
    features = _with_labels(_extract_features(docs, config.metadata_columns), labels)
    return _build_score_report(features, _co_train(features, config), threshold)


def fit_and_filter(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that ``fit_and_score`` keeps, with all columns unchanged."""
    pages = _extract_features(docs, config.metadata_columns)
    features = _with_labels(pages, labels)
    rejected = features.filter(
        _predict_scores(_co_train(features, config))["score"] < threshold
    )
    return pages.join(
        checkpoint_and_maybe_broadcast(rejected.select("page")), "page", "left_anti"
    ).select("row.*")


def _extract_features(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, the ``row`` struct, the join key ``page`` and features (``example``)."""
    available_columns = (name for name in metadata_columns if name in docs.columns)
    tags = array(
        *(
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in available_columns
        )
    )
    inputs = to_utf8_bytes("text"), array_compact(tags.cast("array<string>"))
    example = map_values(page_features, "binary", *inputs).alias("example")
    page_key = struct("doc_id", xxhash64(*inputs).alias("variant")).alias("page")
    return docs.select("doc_id", struct("*").alias("row"), page_key, example)


def _with_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = clean_binary_labels(labels, "quality", on_conflict=0)
    return stage(pages.drop("row").join(valid_labels, "doc_id", "left"))


def _co_train(features: DataFrame, config: CoTrainingConfig) -> QualityModel:
    sample = collect_balanced_sample(
        features.select("example", "label"), config.max_labelled
    )
    labelled = _Examples(
        _unpack_features(sample["example"]),
        sample["label"].to_numpy(),
        sample["weight"].to_numpy(),
    )
    if len(set(labelled.labels)) < 2:
        zero_coefficients = [
            np.zeros(columns.stop - columns.start + 1) for columns in _VIEW_SLICES
        ]
        return QualityModel(
            zero_coefficients, np.zeros(3), (0.0, 0.0), config.metadata_columns
        )

    unlabelled = features.filter(isnull("label") & isnotnull("example")).select(
        "example"
    )
    pseudo_features = labelled.features[:0]
    encoded_labels = labelled.labels[:0]
    sampled_keys = []
    model = _fit_and_combine_views(
        labelled, pseudo_features, encoded_labels, config.metadata_columns
    )
    for round_number in range(config.rounds):
        candidates = _propose_pseudo_labels(unlabelled, model, config.confidence)
        candidates = candidates.withColumn("key", xxhash64("example", "label"))
        if sampled_keys:
            candidates = candidates.filter(
                f"key NOT IN ({', '.join(map(str, sampled_keys))})"
            )
        round_sample = collect_balanced_sample(
            candidates, config.per_round, seed=round_number
        )
        if not round_sample.num_rows:
            break
        sampled_keys += round_sample["key"].to_pylist()
        pseudo_features = np.vstack(
            [pseudo_features, _unpack_features(round_sample["example"])]
        )
        encoded_labels = np.append(encoded_labels, round_sample["label"].to_numpy())
        model = _fit_and_combine_views(
            labelled, pseudo_features, encoded_labels, config.metadata_columns
        )
    return model


def _build_score_report(
    pages: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    scored = pages.select("doc_id", _predict_scores(model).alias("all")).select(
        "doc_id", "all.*"
    )
    return scored.withColumn("kept", col("score") >= threshold)


def _unpack_features(packed: pa.Array | Sequence[bytes]) -> np.ndarray:
    rows = packed if isinstance(packed, Sequence) else packed.to_pylist()
    values = np.frombuffer(b"".join(rows), np.float16)
    return values.reshape(len(rows), _N_CONTENT_FEATURES + _N_METADATA_FEATURES).astype(
        float
    )


def _predict_scores(model: QualityModel) -> Column:
    def score_batch(examples: pa.BinaryArray) -> list[tuple]:
        packed = examples.to_pylist()
        logits = model.view_logits(_unpack_features([row for row in packed if row]))
        scores = np.zeros((len(packed), 3))
        scores[[row is not None for row in packed]] = sigmoid(
            np.column_stack([logits, linear(logits, model.combination)])
        )
        return list(map(tuple, scores.tolist()))

    output_schema = "content_score double, metadata_score double, score double"
    return map_arrow_slices(score_batch, output_schema, col("example"))


def _propose_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Return all candidate pseudo-labels, with ``label`` encoded as 2 * source view + class."""

    def predict_probabilities(packed: pa.BinaryArray) -> list[list[float]]:
        return sigmoid(model.view_logits(_unpack_features(packed))).tolist()

    def confident_label(view: int) -> Column:
        probability = col("chances")[view]
        return when(probability >= confidence, 1).when(probability <= 1 - confidence, 0)

    encoded_labels = (
        when(
            ~confident_label(1 - view).eqNullSafe(1 - confident_label(view)),
            2 * view + confident_label(view),
        )
        for view in (0, 1)
    )
    view_probabilities = map_arrow_slices(
        predict_probabilities, "array<double>", col("example")
    )
    scored = unlabelled.withColumn("chances", view_probabilities)
    return scored.select("example", explode(array(*encoded_labels)).alias("label"))


def _fit_and_combine_views(
    labelled: _Examples,
    pseudo_features: np.ndarray,
    encoded_labels: np.ndarray,
    metadata_columns: Sequence[str],
) -> QualityModel:
    """Fit each view on the true labels and the other view's pseudo-labels, then combine them."""
    views = []
    out_of_fold_logits = []
    n_pseudo_labels = []
    for view, columns in enumerate(_VIEW_SLICES):
        from_other_view = encoded_labels // 2 != view
        coefficients, logits = _fit_view(
            labelled._replace(features=labelled.features[:, columns]),
            pseudo_features[from_other_view, columns],
            encoded_labels[from_other_view] % 2,
        )
        views.append(coefficients)
        out_of_fold_logits.append(logits)
        n_pseudo_labels.append(int(from_other_view.sum()))
    combination = fit_calibration(
        np.column_stack(out_of_fold_logits), labelled.labels, labelled.weights
    )
    all_features = np.vstack([labelled.features, pseudo_features])
    bounds = (all_features.min(axis=0), all_features.max(axis=0))
    return QualityModel(
        views, combination, bounds, metadata_columns, tuple(n_pseudo_labels)
    )


def _fit_view(
    labelled: _Examples, pseudo_features: np.ndarray, pseudo_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a view's calibrated raw-feature coefficients and out-of-fold ``labelled`` logits."""
    mean = labelled.features.mean(axis=0)
    scale = labelled.features.std(axis=0) + 0.02
    features = (np.vstack([labelled.features, pseudo_features]) - mean) / scale
    labels = np.append(labelled.labels, pseudo_labels)
    folds = np.append(
        rank_in_class(labelled.labels) % _N_FOLDS, np.full(len(pseudo_labels), -1)
    )
    weights = np.where(folds < 0, _PSEUDO_LABEL_WEIGHT, 1.0)

    full_model = fit_logistic(features, labels, weights, _L2_PENALTY)
    logits = np.zeros(len(labels))
    for fold in range(_N_FOLDS):
        train_mask = folds != fold
        fold_model = full_model
        if len(set(labels[train_mask])) == 2:
            fold_model = fit_logistic(
                features[train_mask],
                labels[train_mask],
                weights[train_mask],
                _L2_PENALTY,
                full_model,
            )
        logits[~train_mask] = linear(features[~train_mask], fold_model)
    logits = logits[folds >= 0]

    slope, intercept = fit_calibration(
        logits[:, None], labelled.labels, labelled.weights
    )
    raw_coefficients = slope * full_model[:-1] / scale
    return (
        np.append(
            raw_coefficients,
            slope * full_model[-1] + intercept - raw_coefficients @ mean,
        ),
        slope * logits + intercept,
    )
