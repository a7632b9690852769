"""Iterative sigma clipping to separate a series' spikes from its baseline."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    when,
)

from gridmarket.operators.joins import SizedFrame, dimension_join, measure
from gridmarket.session import checkpoint

# Maximum number of distinct values in a series that is processed in a single task.
MAX_VALUES_PER_TASK = 2_000_000

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12

_RESULT_SCHEMA = "n_prices bigint, n_spikes bigint, n_rounds int, base_mean double, base_stddev double"


def trim_spikes(
    df: DataFrame,
    key: str,
    value_col: str,
    sigmas: float = 3.0,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` population standard deviations from the mean.

    Returns one row per ``key`` with ``n_prices``, ``n_spikes``, ``n_rounds`` (the iterations that
    removed values), and the ``base_mean`` and ``base_stddev`` of the remaining values. If a series
    contains an infinite value, nothing is removed and both statistics are null.

    Each series is reduced to a histogram of its distinct values. Histograms that fit in one task
    are clipped there. Larger ones stay distributed and require one aggregation per iteration.
    """
    if sigmas < 1:
        raise ValueError("a limit below one deviation could remove every value")
    values = df.select(key, col(value_col).alias("value")).dropna()
    distinct_counts = values.groupBy(key).agg(
        approx_count_distinct("value").alias("n_values")
    )
    large_keys = measure(
        distinct_counts.where(col("n_values") > max_values_per_task).select(key)
    )

    def build_histogram(how: str) -> DataFrame:
        series = dimension_join(values, large_keys, [key], how)
        return series.groupBy(key, "value").agg(count("*").alias("copies"))

    def clip_group(pdf: pd.DataFrame) -> pd.DataFrame:
        stats = _sigma_clip(pdf["value"].to_numpy(), pdf["copies"].to_numpy(), sigmas)
        return pd.DataFrame([(pdf[key].iloc[0], *stats)])

    schema = f"{key} {dict(df.dtypes)[key]}, {_RESULT_SCHEMA}"
    trimmed = (
        build_histogram("left_anti").groupBy(key).applyInPandas(clip_group, schema)
    )
    if large_keys.n_bytes:
        trimmed = trimmed.unionByName(
            _sigma_clip_distributed(build_histogram("left_semi"), key, sigmas)
        )
    is_finite = F.abs("base_mean") + col("base_stddev") < np.inf
    base_stats = {
        name: when(is_finite, col(name)) for name in ("base_mean", "base_stddev")
    }
    return trimmed.withColumns(base_stats)


def _sigma_clip(values: np.ndarray, counts: np.ndarray, sigmas: float) -> tuple:
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    n_prices, n_rounds = counts.sum(), 0
    if not np.isfinite(values).all():
        return n_prices, 0, 0, np.nan, np.nan
    while True:
        center = values[len(values) // 2]
        mean = center + np.average(values - center, weights=counts)
        stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
        is_spike = np.abs(values - mean) > sigmas * stddev * _TOLERANCE_FACTOR
        if not is_spike.any():
            return n_prices, n_prices - counts.sum(), n_rounds, mean, stddev
        values = values[~is_spike]
        counts = counts[~is_spike]
        n_rounds = n_rounds + 1


def _sigma_clip_distributed(histogram: DataFrame, key: str, sigmas: float) -> DataFrame:
    """Sigma-clip by narrowing ``low`` and ``high``, since retained values always form a range."""
    histogram = checkpoint(histogram)
    initial_state = histogram.groupBy(key).agg(
        F.sum("copies").alias("n_prices"),
        lit(0).alias("n_rounds"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("base_mean"),
    )
    state = measure(_narrow_bounds(histogram, measure(initial_state), key, sigmas))
    while not state.rows.where("has_spikes").isEmpty():
        state = measure(_narrow_bounds(histogram, state, key, sigmas))
    return state.rows.drop("low", "high", "has_spikes")


def _narrow_bounds(
    histogram: DataFrame, state: SizedFrame, key: str, sigmas: float
) -> DataFrame:
    counts = col("copies")
    offset = col("value") - col("base_mean")
    moments = (
        dimension_join(histogram, state, [key], "inner")
        .where(col("value").between(col("low"), col("high")))
        .groupBy(key, "n_prices", "n_rounds", "base_mean")
        .agg(
            F.sum(counts).alias("n_left"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            (F.sum(counts * offset) / F.sum(counts)).alias("shift"),
            (F.sum(counts * offset * offset) / F.sum(counts)).alias("square"),
        )
    )
    lowest = col("lowest")
    highest = col("highest")
    shift = col("shift")
    mean = when(lowest == highest, lowest).otherwise(col("base_mean") + shift)
    variance = greatest(col("square") - shift * shift, lit(0.0))
    stddev = when(lowest == highest, 0.0).otherwise(sqrt(variance))
    threshold = sigmas * stddev * _TOLERANCE_FACTOR
    low = greatest(lowest, nanvl(mean - threshold, lowest))
    high = least(highest, nanvl(mean + threshold, highest))
    has_spikes = (low > lowest) | (high < highest)
    return moments.select(
        key,
        "n_prices",
        (col("n_prices") - col("n_left")).alias("n_spikes"),
        (col("n_rounds") + has_spikes.cast("int")).alias("n_rounds"),
        mean.alias("base_mean"),
        stddev.alias("base_stddev"),
        low.alias("low"),
        high.alias("high"),
        has_spikes.alias("has_spikes"),
    )
