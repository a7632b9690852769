"""Approximate nearest neighbour search using a forest of random-projection trees.

Each tree recursively splits the points at their median projection onto the line between two random
points, and only points in the same leaf are compared (Dasgupta and Freund, 2008). Work per tree is
linear, and the number of trees grows more slowly than the square root of the number of points. The
upper levels are fitted to a sample and partition the points across tasks, which build the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, xxhash64

from gridmarket.operators.ranking import top_n
from gridmarket.session import checkpoint_with_aggregates

LEAF_SIZE = 1_024
LEAVES_PER_TASK = 32
MAX_SAMPLE = 65_536

# Base tree count, and the exponent that scales it with the number of leaves. On 24-dimensional
# noise (the worst case), under 5% of the neighbours found are more than 10% too far away.
_TREES, _TREE_GROWTH = 3, 0.3
_SAMPLE_PER_BRANCH = 64


class _TreeNode(NamedTuple):
    """A splitting hyperplane and its two child nodes."""

    direction: np.ndarray
    level: float
    sides: tuple[_TreeNode | None, _TreeNode | None]


def n_trees(n_points: int, leaf_size: int = LEAF_SIZE) -> int:
    """Return the number of trees to build. Each compares a point with up to ``leaf_size`` others."""
    return (
        math.ceil(_TREES * (n_points / leaf_size) ** _TREE_GROWTH)
        if n_points > leaf_size
        else 1
    )


def nearest_neighbours(
    points: DataFrame, key: str, vector: str, k: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each point.

    Returns ``key``, ``neighbour_rank``, ``neighbour`` and the exact Euclidean ``distance``.
    ``key`` names a unique string column and ``vector`` an array of doubles. The search is exact
    for up to ``leaf_size`` points.
    """
    leaf_size = max(leaf_size, 2 * k + 2)
    # Append a tiny jitter coordinate so that the trees can split identical points.
    jitter = xxhash64(key) / 2.0**83
    jittered = points.select(
        col(key).alias("id"), array_append(vector, jitter).alias("vector")
    )
    jittered, stats = checkpoint_with_aggregates(jittered, n=count("*"))
    depth = math.ceil(math.log2(max(1, stats["n"] / (leaf_size * LEAVES_PER_TASK))))
    sample_size = min(MAX_SAMPLE, _SAMPLE_PER_BRANCH << depth) if depth else 0
    sample = np.array(
        [row.vector for row in jittered.orderBy(F.hash("id"), "id").take(sample_size)]
    )
    tree_ids = range(n_trees(stats["n"], leaf_size))
    roots = [
        _build_tree(sample, depth, np.random.default_rng(tree_id))
        for tree_id in tree_ids
    ]

    def add_branch_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, root in enumerate(roots):
                branch_ids = tree_id << depth | _assign_branches(
                    _to_matrix(batch["vector"]), root
                )
                yield batch.append_column("branch", pa.array(branch_ids))

    def search_branch(branch: pa.Table) -> pa.Table:
        branch = branch.sort_by("id")
        ids = branch["id"]
        vectors = _to_matrix(branch["vector"].combine_chunks())
        rng = np.random.default_rng(branch["branch"][0].as_py())
        matches = []
        for leaf in _split_into_leaves(vectors, np.arange(len(ids)), leaf_size, rng):
            # Request k + 1 neighbours because each point also matches itself.
            nearest, distances = _nearest_in_leaf(vectors[leaf, :-1], k + 1)
            matches.append(
                (
                    leaf.repeat(nearest.shape[1]),
                    leaf[nearest].ravel(),
                    distances.ravel(),
                )
            )
        query_indices, neighbour_indices, distances = map(np.concatenate, zip(*matches))
        columns = [ids.take(query_indices), ids.take(neighbour_indices), distances]
        return pa.table(columns, [key, "neighbour", "distance"])

    candidates = (
        jittered.mapInArrow(
            add_branch_ids, "id string, vector array<double>, branch long"
        )
        .groupBy("branch")
        .applyInArrow(search_branch, f"{key} string, neighbour string, distance double")
        .filter(col(key) != col("neighbour"))
        .repartition(key)
        .dropDuplicates([key, "neighbour"])
    )
    ranked = top_n(candidates, [key], ["distance", "neighbour"], k, "neighbour_rank")
    return ranked.select(key, "neighbour_rank", "neighbour", "distance")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _random_direction(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the unit vector between two random points, with a jitter component of 1 appended."""
    point_a, point_b = vectors[rng.choice(len(vectors), 2, replace=False), :-1]
    direction = (
        point_a - point_b
        if (point_a != point_b).any()
        else rng.normal(size=len(point_a))
    )
    return np.append(direction / np.linalg.norm(direction), 1)


def _build_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> _TreeNode | None:
    if not depth or len(sample) < 2:
        return None
    direction = _random_direction(sample, rng)
    projections = sample @ direction
    threshold = np.median(projections)
    halves = (sample[projections <= threshold], sample[projections > threshold])
    return _TreeNode(
        direction,
        threshold,
        tuple(_build_tree(half, depth - 1, rng) for half in halves),
    )


def _assign_branches(vectors: np.ndarray, node: _TreeNode | None) -> np.ndarray:
    """Return each vector's path through the tree as an integer with one bit per split."""
    branch_ids = np.zeros(len(vectors), np.int64)
    if node and len(vectors):
        is_above = vectors @ node.direction > node.level
        for side, child in enumerate(node.sides):
            branch_ids[is_above == side] = side + 2 * _assign_branches(
                vectors[is_above == side], child
            )
    return branch_ids


def _split_into_leaves(
    vectors: np.ndarray, indices: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if len(indices) <= leaf_size:
        yield indices
    else:
        projections = vectors[indices] @ _random_direction(vectors[indices], rng)
        for half in np.array_split(indices[np.argsort(projections)], 2):
            yield from _split_into_leaves(vectors, half, leaf_size, rng)


def _nearest_in_leaf(leaf: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``n`` nearest neighbours in the leaf.

    Distances are recomputed directly to avoid floating-point cancellation.
    """
    n, centred = min(n, len(leaf)), leaf - leaf[0]
    nearest = np.argpartition(
        (centred**2).sum(axis=1) - 2 * centred @ centred.T, n - 1
    )[:, :n]
    return nearest, np.linalg.norm(leaf[nearest] - leaf[:, None], axis=2)
