"""Infer grid constraints from congestion prices by matrix factorisation.

A node's congestion price is the sum, over the constraints that bind in an hour, of each
constraint's shadow price times the node's exposure to it. The node-by-hour matrix therefore has
low rank, and alternating least squares (ALS) can factorise it from the observed entries.

Any rotation of the factors fits equally well. Real constraints bind rarely and at different
times, so a quartimax rotation is used to make the hourly series as sparse as possible.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    posexplode,
    sqrt,
    timestamp_seconds,
    unix_seconds,
)

from gridmarket.functions import clock
from gridmarket.operators.frames import create_literal_df
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.operators.prices import interval_prices
from gridmarket.operators.ranking import number_rows
from gridmarket.session import checkpoint_with_aggregates, resolve_output_dir
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import Source, open_source

CELLS_PER_BLOCK = 2_000_000
INITIAL_ITERATIONS = 6
EXPOSURES_SCHEMA = (
    "node string, pattern int, exposure double, pattern_share double, n_hours bigint"
)
INTENSITIES_SCHEMA = "ts_utc timestamp, pattern int, intensity double"
FIT_SCHEMA = "iterations int, rmse double, explained_share double"


class CongestionPatterns(NamedTuple):
    """Factorisation result. Exposure times intensity, summed over patterns, approximates price."""

    exposures: DataFrame
    intensities: DataFrame
    fit: DataFrame


def congestion_patterns(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    n_patterns: int = 5,
    market: str | None = "da",
) -> DataFrame:
    """Return each node's ``exposure`` to the main patterns in a market's hourly congestion prices.

    Patterns are numbered by descending strength, and ``pattern_share`` is their fraction of the
    explained congestion. Exposure is in $/MWh at the pattern's root-mean-square intensity, and
    ``n_hours`` is the node's observation count. ``market=None`` averages both markets.
    Writes three tables under ``target``: ``exposures``, ``intensities`` (when each pattern binds)
    and ``fit`` (iteration count, RMSE and share of congestion explained).
    """
    prices = open_source(spark, source).cleaned("energy_prices", market)
    hourly_prices = prices.withColumn("ts_utc", clock.utc_hour("ts_utc"))
    patterns = factorise(interval_prices(hourly_prices, "congestion_price"), n_patterns)
    output_dir = resolve_output_dir(spark, target, "congestion")
    for name, df in patterns._asdict().items():
        Table(spark, f"{output_dir}/{name}").replace(df)
    return Table(spark, f"{output_dir}/exposures").read()


def factorise(
    prices: DataFrame, n_patterns: int, tolerance: float = 1e-3
) -> CongestionPatterns:
    """Factorise a DataFrame with one ``congestion_price`` per ``node`` and hourly ``ts_utc``.

    The iteration count doubles until the normalised MSE improves by less than ``tolerance``.
    """
    spark = prices.sparkSession
    price = col("congestion_price")
    prices, stats = checkpoint_with_aggregates(
        prices.filter(F.abs(price) < math.inf),
        n=count("*"),
        scale=sqrt(avg(price * price)),
    )
    if not stats["scale"]:
        schemas = EXPOSURES_SCHEMA, INTENSITIES_SCHEMA, FIT_SCHEMA
        return CongestionPatterns(
            *(spark.createDataFrame([], schema) for schema in schemas)
        )

    node_counts = prices.groupBy("node").agg(count("*").alias("n_hours"))
    nodes = measure(number_rows(node_counts, [], ["node"], "id"))
    ratings = dimension_join(prices, nodes, ["node"], "inner").select(
        col("id").alias("user"),
        (unix_seconds("ts_utc") / clock.SECONDS_PER_HOUR).cast("int").alias("item"),
        (price / stats["scale"]).alias("rating"),
    )
    estimator = ALS(rank=n_patterns, regParam=0.005, seed=0)
    estimator.setNumBlocks(max(4, math.ceil(stats["n"] / CELLS_PER_BLOCK)))
    model, iterations, normalised_mse = _fit_until_converged(
        estimator, ratings, tolerance
    )
    fit_metrics = (
        iterations,
        stats["scale"] * math.sqrt(normalised_mse),
        1 - normalised_mse,
    )

    intensity_basis = _fit_sparse_basis(model.itemFactors, n_patterns)
    exposure_basis = np.linalg.pinv(intensity_basis).T * stats["scale"]
    node_moments = _moment_tensors(model.userFactors, n_patterns, (2,))[2]
    strength = np.einsum("ap,ab,bp->p", exposure_basis, node_moments, exposure_basis)
    pattern_order = np.argsort(-strength)
    shares = (strength[pattern_order] / strength.sum()).tolist()

    def project_factors(
        factors: DataFrame, basis: np.ndarray, value_col: str
    ) -> DataFrame:
        rotated = array(
            *(_dot_product(direction) for direction in basis.T[pattern_order])
        )
        exploded = factors.select("id", posexplode(rotated).alias("pattern", value_col))
        return exploded.withColumn("pattern", col("pattern") + 1)

    exposures = project_factors(model.userFactors, exposure_basis, "exposure").join(
        nodes.rows, "id"
    )
    share = get(lit(shares), col("pattern") - 1).alias("pattern_share")
    hour_start = timestamp_seconds(col("id").cast("long") * clock.SECONDS_PER_HOUR)
    return CongestionPatterns(
        exposures.select("node", "pattern", "exposure", share, "n_hours"),
        project_factors(model.itemFactors, intensity_basis, "intensity").select(
            hour_start.alias("ts_utc"), "pattern", "intensity"
        ),
        create_literal_df(spark, [fit_metrics], FIT_SCHEMA),
    )


def _fit_until_converged(
    estimator: ALS, ratings: DataFrame, tolerance: float
) -> tuple[ALSModel, int, float]:
    """Return the model, iteration count and MSE. Iterations double as MLlib has no warm start."""
    iterations = INITIAL_ITERATIONS
    previous_mse = math.inf
    while True:
        model = estimator.setMaxIter(iterations).fit(ratings)
        error = col("prediction") - col("rating")
        (mse,) = model.transform(ratings).agg(avg(error * error)).first()
        if not previous_mse - mse >= tolerance:
            return model, iterations, mse
        iterations, previous_mse = 2 * iterations, mse


def _factor_col(index: int) -> Column:
    return col("features")[index].cast("double")


def _dot_product(direction: np.ndarray) -> Column:
    return sum(
        _factor_col(index) * float(weight) for index, weight in enumerate(direction)
    )


def _moment_tensors(
    factors: DataFrame, rank: int, orders: tuple[int, ...]
) -> dict[int, np.ndarray]:
    """Compute the factors' raw moment tensor for each order in a single aggregation."""
    terms = [
        term for n in orders for term in combinations_with_replacement(range(rank), n)
    ]
    products = (" * ".join(f"double(features[{i}])" for i in term) for term in terms)
    means = dict(
        zip(terms, factors.selectExpr(*(f"avg({p})" for p in products)).first())
    )
    return {
        n: np.reshape(
            [means[tuple(sorted(t))] for t in product(range(rank), repeat=n)],
            [rank] * n,
        )
        for n in orders
    }


def _fit_sparse_basis(hour_factors: DataFrame, rank: int) -> np.ndarray:
    """Fit a basis that maps hourly factors to sparse, unit-scale, positively skewed series."""
    moments = _moment_tensors(hour_factors, rank, (2, 3, 4))
    eigenvalues, eigenvectors = np.linalg.eigh(moments[2])
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    basis = whitening
    for _ in range(200):
        gradient = whitening.T @ np.einsum(
            "abcd,bp,cp,dp->ap", moments[4], basis, basis, basis
        )
        u, _, vh = np.linalg.svd(gradient)
        basis = whitening @ u @ vh
    skew = np.einsum("abc,ap,bp,cp->p", moments[3], basis, basis, basis)
    return basis * np.where(skew < 0, -1, 1)
