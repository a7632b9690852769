"""Size-bounded training samples and numerical helpers shared by the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

MAX_SAMPLE_BYTES = 32 * 1024 * 1024

_RANDOM_DRAW_RANGE = 2**53


def collect_balanced_sample(
    df: DataFrame, max_rows: int, max_bytes: int = MAX_SAMPLE_BYTES, seed: int = 0
) -> pa.Table:
    """Collect a stratified sample of at most ``max_rows`` distinct rows and ``max_bytes`` of data.

    Bytes are measured on the binary ``example`` column. Each non-null ``label`` gets an equal
    quota, so rare labels are included in full, and ``weight`` is the number of input rows each
    example represents. Rows are sampled and ordered by hash, so the result is independent of
    partitioning.

    Every label gets at least one example, regardless of example size. If a label's sample exceeds
    its byte quota, the longest examples are dropped. A single example over the quota is truncated.
    """
    size = octet_length("example")
    uniform = (
        pmod(xxhash64("example", "label", lit(seed)), _RANDOM_DRAW_RANGE)
        / _RANDOM_DRAW_RANGE
    )
    valid_df = df.filter(isnotnull("label") & isnotnull("example"))
    aggregates = {
        "n_rows": count("*"),
        "n_bytes": F.sum(size + 1),
        "lowest": F.min(uniform),
    }
    strata = (
        valid_df.groupBy("label")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .orderBy(desc("n_rows"), "label")
        .take(max_rows)
    )
    if not strata:
        return valid_df.limit(0).withColumn("weight", lit(1.0)).toArrow()
    labels = lit([s.label for s in strata]).cast(f"array<{dict(df.dtypes)['label']}>")

    def lookup_by_label(values: list[float]) -> Column:
        return try_element_at(map_from_arrays(labels, lit(values)), "label")

    sampling_rates = [
        min(max_rows / s.n_rows, max_bytes / s.n_bytes) / len(strata) for s in strata
    ]
    bytes_per_label = max_bytes // len(strata)
    size_window = Window.partitionBy("label").orderBy(size, "draw")
    draw = (uniform - lookup_by_label([s.lowest for s in strata])) / lookup_by_label(
        sampling_rates
    )
    sample = (
        valid_df.withColumn("draw", draw)
        .filter(col("draw") < 1)
        .withColumn("example", substring("example", 1, bytes_per_label))
        .dropDuplicates(["draw", "label"])
        .orderBy("draw", "label")
        .limit(max_rows)
        .withColumn("so_far", F.sum(size).over(size_window))
        .filter(col("so_far") <= bytes_per_label)
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
        .drop_columns(["draw", "so_far"])
    )
    sampled_labels = sample["label"].to_pylist()
    weights = {
        s.label: s.n_rows / max(1, sampled_labels.count(s.label)) for s in strata
    }
    return sample.append_column(
        "weight", pa.array(map(weights.get, sampled_labels), pa.float64())
    )


def clean_binary_labels(labels: DataFrame, column: str, on_conflict: int) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping null ids and any other values."""
    label = col(column).try_cast("int")
    valid_df = labels.select("doc_id", label.alias("label")).filter(
        col("label").isin(0, 1)
    )
    resolve_conflict = F.max if on_conflict else F.min
    return (
        valid_df.dropna()
        .groupBy("doc_id")
        .agg(resolve_conflict("label").alias("label"))
    )


def rank_in_class(labels: np.ndarray) -> np.ndarray:
    """Return each example's 1-based rank within its binary class, for stratified folds."""
    return np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    initial_coefs: np.ndarray | None = None,
) -> np.ndarray:
    """Fit ridge logistic regression by damped Newton steps. The intercept is the last coefficient."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = weights / weights.mean()
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)

    def loss(beta: np.ndarray) -> float:
        logits = design @ beta
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits) + ridge @ beta**2 / 2
        )

    coefs = np.zeros(len(ridge)) if initial_coefs is None else initial_coefs
    while True:
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - targets)) + ridge * coefs
        scaled = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
        if not gradient @ step > 1e-3:
            return coefs


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling to one or more columns of model scores on held-out examples.

    Targets are smoothed away from 0 and 1 to avoid overconfidence on small, well-separated samples.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    return fit_logistic(scores, targets, weights, penalty=1e-3)


def linear(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return a fitted model's logits. Each row's sum is independent of its position in the batch."""
    return (features * coefficients[:-1]).sum(axis=-1) + coefficients[-1]
