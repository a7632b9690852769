"""Similarity search and clustering of nodes and days by their 24-hour day-ahead price profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
)

from gridmarket.functions import clock
from gridmarket.operators.neighbours import nearest_neighbours
from gridmarket.operators.prices import (
    HOURS_PER_DAY,
    hourly_profiles,
    in_bounds_interval_prices,
)
from gridmarket.session import checkpoint_with_aggregates, resolve_output_dir
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import Source, open_source

Centroid = Sequence[float]

PROFILES_PER_TASK = 100_000

# Clustering has converged once at most this fraction of profiles is nearer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.01


def similar_nodes(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Find each node's ``k`` nearest neighbours by mean daily profile.

    The neighbours can serve as proxies for a node with little history.
    """
    prices = in_bounds_interval_prices(
        open_source(spark, source).cleaned("energy_prices", "da")
    )
    return nearest_neighbours(hourly_profiles(prices, ["node"]), "node", "profile", k)


def price_shape_clusters(
    spark: SparkSession, source: Source, target: str | None = None, k: int = 6
) -> DataFrame:
    """Assign each node's daily profile to one of ``k`` clusters, with its centroid distance.

    Profiles are not normalised, so price level matters as well as shape. The centroids are written
    to the ``centres`` table.
    """
    prices = in_bounds_interval_prices(
        open_source(spark, source).cleaned("energy_prices", "da")
    )
    dated_prices = prices.withColumn("local_date", clock.local_date("ts_utc"))
    assignments, centroids = cluster_profiles(
        hourly_profiles(dated_prices, ["node", "local_date"]), k
    )
    centroids_df = spark.range(1).select(
        posexplode(lit(centroids).cast("array<array<double>>")).alias(
            "cluster_id", "centre"
        )
    )
    Table(
        spark, f"{resolve_output_dir(spark, target, 'price_shapes')}/centres"
    ).replace(centroids_df)
    return assignments


def cluster_profiles(profiles: DataFrame, k: int) -> tuple[DataFrame, list[Centroid]]:
    """Run k-means on ``profile``; return rows with ``cluster_id`` and ``distance``, and centroids.

    MLlib's initialisation depends on input partitioning, so rows are partitioned and sorted by key
    to make the result reproducible on any Spark cluster size. MLlib can leave a cluster empty and
    returns centroids that lag by one iteration, so its result is refined with exact iterations.
    """
    keys = profiles.drop("profile").columns
    profiles, stats = checkpoint_with_aggregates(profiles, n=count("*"))
    if not stats["n"]:
        return profiles.selectExpr(*keys, "0 AS cluster_id", "0D AS distance"), []

    rounded = array(
        *(F.round(col("profile")[hour], 6) for hour in range(HOURS_PER_DAY))
    )
    features_df = (
        profiles.repartition(max(4, math.ceil(stats["n"] / PROFILES_PER_TASK)), *keys)
        .sortWithinPartitions(*keys)
        .select(array_to_vector(rounded).alias("features"))
    )
    model = KMeans(k=k, seed=0, maxIter=100, tol=0.1).fit(features_df)
    assignment_centroids, centroids = _refine_centroids(
        profiles, [c.tolist() for c in model.clusterCenters()], k
    )
    assignments = profiles.withColumn(
        "cluster_id", _nearest_centroid_id(assignment_centroids)
    )
    distance = sqrt(_squared_distance(get(lit(centroids), "cluster_id")))
    return (
        assignments.select(*keys, "cluster_id", distance.alias("distance")),
        centroids,
    )


def _squared_distance(centre: Column | Centroid) -> Column:
    diffs = (col("profile")[hour] - centre[hour] for hour in range(HOURS_PER_DAY))
    return sum(diff * diff for diff in diffs)


def _nearest_centroid_id(centroids: Sequence[Centroid]) -> Column:
    candidates = (
        struct(_squared_distance(c), lit(i).alias("id"))
        for i, c in enumerate(centroids)
    )
    return array_min(array(*candidates))["id"]


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Iterate until no cluster is empty and almost every profile is nearest to its cluster's mean.

    Returns the centroids used for assignment and the means of the resulting clusters.
    """
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    while True:
        clusters = (
            profiles.groupBy(_nearest_centroid_id(centroids).alias("cluster_id"))
            .agg(mean_profile)
            .collect()
        )
        means = [mean for _, mean in sorted(clusters)]
        outlier = _find_farthest_profile(profiles, means) if len(means) < k else None
        if outlier is None and len(means) == len(centroids):
            misassigned = (
                _nearest_centroid_id(centroids) != _nearest_centroid_id(means)
            ).cast("int")
            if profiles.agg(avg(misassigned)).first()[0] <= MAX_MISASSIGNED_FRACTION:
                return centroids, means
        centroids = [*means, outlier] if outlier else means


def _find_farthest_profile(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the profile farthest from its nearest centroid, or ``None`` if all match one."""
    nearest_sq_distance = array_min(array(*map(_squared_distance, centroids)))
    max_sq_distance, profile = profiles.agg(
        F.max(struct(nearest_sq_distance, "profile"))
    ).first()[0]
    return profile if max_sq_distance > 1e-16 else None
