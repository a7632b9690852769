"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree is a sorted array of random-hyperplane hashes, with one bit per hyperplane (Bawa, Condie
and Ganesan, "LSH Forest", 2005). It is range-partitioned across the cluster into ranges of roughly
equal size, so a hash prefix identifies the few ranges that a query has to probe.

1. Descent. In each tree, a query probes the range containing its own hash and scores the rows under
   the longest prefix that matches enough of them.
2. Ascent. The furthest neighbour so far sets the depth at which an equally similar vector is found
   with probability ``recall`` (Aumüller et al., "PUFFINN", 2019). All trees ascend to that depth
   together. A query whose descent already covered that depth needs no further probes.

Identical vectors are deduplicated first, on both sides. Each hash ends in a few tie-break bits from
an ordinary hash, so even a large cluster of near-duplicate vectors is split across many ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrays_zip,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
    zip_with,
)

from gridmarket.llm.batches import map_arrow_slices
from gridmarket.operators.frames import first_per_group
from gridmarket.operators.joins import fact_join, salted_lookup_join
from gridmarket.operators.ranking import top_n
from gridmarket.session import stage

HASH_BITS = 48
NUM_TREES = 16
RANGE_ROWS = 2_048

# Maximum number of ranges per tree. Bounds the size of the sample and of the range boundary table.
MAX_RANGES = 65_536

# Minimum rows scored per tree during descent, and maximum queries per block when probing a range.
DESCENT_ROWS = 32
BLOCK_QUERIES = 2_048

_TIEBREAK_BITS = 63 - HASH_BITS
_SAMPLE_PER_RANGE = 8
# For each depth, a mask of the hash bits that follow a prefix of that length.
_SUFFIX_MASKS = np.array(
    [2 ** (63 - depth) - 1 for depth in range(HASH_BITS + 1)], np.int64
)

_RANGE_KEYS = ["length", "tree", "part"]
_RESULT_SCHEMA = (
    "query long, tree int, depth int, ids array<long>, scores array<double>"
)


@dataclass(frozen=True)
class Forest:
    """Range partition boundaries: for each tree, the starting hash of every range but the first."""

    limits: np.ndarray

    @classmethod
    def over(cls, members: DataFrame, num_trees: int, range_rows: int) -> Forest:
        """Compute range boundaries from the quantiles of a deterministic, hash-based sample."""
        n_ranges = min(1 + members.count() // range_rows, MAX_RANGES)
        sample = members.select(xxhash64("vec_id").alias("draw"), "strings")
        sample = (
            sample.orderBy("draw")
            .limit(n_ranges * _SAMPLE_PER_RANGE)
            .toArrow()["strings"]
        )
        sorted_hashes = np.sort(
            sample.combine_chunks().flatten().to_numpy().reshape(-1, num_trees).T
        )
        return cls(sorted_hashes[:, _SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE].copy())

    def parts(self, depth: Column) -> Column:
        """Return the ``first`` and ``last`` range covered by a prefix of ``strings``, per tree.

        ``home`` is the range that contains the full hash.
        """

        def find_ranges(hash_lists: pa.ListArray, depths: pa.Array) -> pa.StructArray:
            hashes = _to_matrix(hash_lists)
            mask = _SUFFIX_MASKS[depths.to_numpy()][:, None]
            range_ids = [
                _to_list_array(self._part_of(key))
                for key in (hashes & ~mask, hashes | mask, hashes)
            ]
            return pa.StructArray.from_arrays(range_ids, ["first", "last", "home"])

        return_schema = "first array<int>, last array<int>, home array<int>"
        return map_arrow_slices(find_ranges, return_schema, col("strings"), depth)

    def _part_of(self, hashes: np.ndarray) -> np.ndarray:
        range_ids = [
            bounds.searchsorted(keys, "right")
            for bounds, keys in zip(self.limits, hashes.T)
        ]
        return np.array(range_ids, np.int32).T


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.9,
    num_trees: int = NUM_TREES,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by cosine similarity.

    Returns ``query_id``, ``rank``, ``vec_id``, the cosine ``score`` and ``n_visits``, the number of
    ranges probed for the query. Each true neighbour is found with probability at least ``recall``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each row is a
    candidate for every query of the same dimension, except the query with the same id. A query with
    fewer than ``k`` candidates returns them all. Ties are broken by lowest id. Rows are excluded if
    their id is null or their vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids keep their lexicographically lowest vector. Empty input gives empty output.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError(f"cannot search for {k} neighbours with a recall of {recall}")
    # Fetch k + 1, as one may be the query itself. Further copies of a vector would lose every tie.
    n_neighbours = k + 1
    valid_queries = _clean_vectors(queries)
    members = top_n(
        _clean_vectors(vectors), ["vector"], ["vec_id"], n_neighbours, "copy"
    ).drop("copy")
    members = stage(_with_lsh_hashes(members, num_trees))
    distinct_queries = _with_lsh_hashes(
        valid_queries.select("vector").distinct(), num_trees
    )
    distinct_queries = stage(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )

    forest = Forest.over(members, num_trees, range_rows)
    results = fact_join(
        distinct_queries,
        _search_forest(members, distinct_queries, forest, n_neighbours, recall),
        ["query"],
    )
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["vec_id"] != col("query_id")
    )
    return (
        salted_lookup_join(
            valid_queries,
            results.select("vector", "nearest", "n_visits"),
            ["vector"],
            ["vec_id"],
        )
        .withColumnRenamed("vec_id", "query_id")
        .select(
            "query_id",
            "n_visits",
            posexplode(F.slice(neighbours, 1, k)).alias("place", "near"),
        )
        .selectExpr(
            "query_id", "place + 1 AS rank", "near.vec_id", "near.score", "n_visits"
        )
    )


def _search_forest(
    members: DataFrame,
    queries: DataFrame,
    forest: Forest,
    n_neighbours: int,
    recall: float,
) -> DataFrame:
    """Run the descent and ascent phases and return ``nearest`` and ``n_visits`` per ``query``.

    Both phases join the same ranges within one plan, so the forest is shuffled only once.
    """
    ranges = (
        _explode_by_tree(members, forest, lit(HASH_BITS))
        .withColumnRenamed("home", "part")
        .repartition(*_RANGE_KEYS)
        .groupBy(*_RANGE_KEYS)
        .agg(collect_list(struct("string", "vec_id", "vector")).alias("members"))
    )
    descent_probes = _explode_by_tree(
        queries, forest, lit(HASH_BITS)
    ).withColumnRenamed("home", "part")
    descent = _probe_ranges(
        ranges, descent_probes.withColumn("depth", lit(-1)), n_neighbours
    )

    required_depth = _required_prefix_depth(
        get("nearest", n_neighbours - 1)["score"], len(forest.limits), recall
    )
    descent_depth = try_element_at(map_from_entries("depths"), col("tree"))
    is_covered = (col("part") == col("home")) & (descent_depth <= col("depth"))
    ascent_probes = (
        fact_join(
            queries, _merge_results_by_query(descent, n_neighbours), ["query"], "left"
        )
        .withColumn("depth", required_depth)
        .transform(_explode_by_tree, forest, col("depth"))
        # At the root every tree contains all rows, so probing one tree is enough.
        .filter("depth > 0 OR tree = 0")
        .withColumn("part", explode(sequence("first", "last")))
        .filter(~is_covered.eqNullSafe(True))
    )
    return _merge_results_by_query(
        descent.union(_probe_ranges(ranges, ascent_probes, n_neighbours)), n_neighbours
    )


def _explode_by_tree(rows: DataFrame, forest: Forest, depth: Column) -> DataFrame:
    """Explode to one row per ``tree``, with its hash ``string`` and the ``Forest.parts`` fields."""
    range_columns = (
        col("parts")[name].alias(name) for name in ("first", "last", "home")
    )
    tree_entries = arrays_zip(col("strings").alias("string"), *range_columns)
    return (
        rows.withColumn("parts", forest.parts(depth))
        .select(*rows.columns, posexplode_outer(tree_entries).alias("tree", "place"))
        .select(*rows.columns, size("vector").alias("length"), "tree", "place.*")
        .drop("strings")
    )


def _required_prefix_depth(cosine: Column, num_trees: int, recall: float) -> Column:
    """Return the greatest depth at which a vector this similar is found with probability ``recall``.

    A prefix match in any one tree is enough. A null cosine gives depth 0, the empty prefix.
    """
    clamped_cosine = least(greatest(cosine, lit(1e-12 - 1)), lit(1 - 1e-12))
    bit_collision_prob = 1 - acos(clamped_cosine) / math.pi
    per_tree_recall = 1 - (1 - recall) ** (1 / num_trees)
    depth = math.log(per_tree_recall) / log(bit_collision_prob)
    return least(floor(depth), lit(HASH_BITS)).cast("int")


def _probe_ranges(ranges: DataFrame, probes: DataFrame, n_neighbours: int) -> DataFrame:
    """Join probes to their ranges in bounded blocks and score them. Depth -1 requests a descent."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, members, queries in zip(*batch.columns):
                yield _score_range(
                    tree.as_py(), members.values, queries.values, n_neighbours
                )

    row_number = F.row_number().over(Window.partitionBy(*_RANGE_KEYS).orderBy("query"))
    blocks = (
        probes.withColumn("block", floor(row_number / BLOCK_QUERIES))
        .groupBy(*_RANGE_KEYS, "block")
        .agg(
            collect_list(struct("string", "query", "vector", "depth")).alias("visitors")
        )
    )
    joined = fact_join(blocks, ranges, _RANGE_KEYS).select(
        "tree", "members", "visitors"
    )
    # The descent has two consumers. They reuse this exchange only if they filter and prune it alike.
    return (
        joined.mapInArrow(score_batches, _RESULT_SCHEMA)
        .filter(isnotnull("query"))
        .repartition("query")
    )


def _merge_results_by_query(results: DataFrame, n_neighbours: int) -> DataFrame:
    """Return the deduplicated ``nearest`` rows, ``n_visits`` and tree ``depths`` per ``query``."""
    candidates = zip_with(
        "scores",
        "ids",
        lambda score, vec_id: struct(
            -score, vec_id.alias("vec_id"), score.alias("score")
        ),
    )
    sorted_candidates = sort_array(flatten(collect_list(candidates)))
    return (
        results.groupBy("query")
        .agg(
            sorted_candidates.alias("all"),
            expr("count(tree, depth)").alias("n_visits"),
            collect_list(struct("tree", "depth")).alias("depths"),
        )
        .withColumn(
            "all", F.filter("all", lambda x, i: ~x.eqNullSafe(get("all", i - 1)))
        )
        .select(
            "query",
            F.slice("all", 1, n_neighbours).alias("nearest"),
            "n_visits",
            "depths",
        )
    )


def _score_range(
    tree: int, members: pa.StructArray, queries: pa.StructArray, n_neighbours: int
) -> pa.RecordBatch:
    """Return each query's nearest neighbours among the rows of one range that share its prefix."""
    hashes, ids = (members.field(name).to_numpy() for name in ("string", "vec_id"))
    order = np.argsort(hashes)
    hashes = hashes[order]
    ids = ids[order]
    vectors = _l2_normalise(_to_matrix(members.field("vector"))[order])

    query_hashes, requested_depths = (
        queries.field(name).to_numpy() for name in ("string", "depth")
    )
    lows = hashes.searchsorted(query_hashes[:, None] & ~_SUFFIX_MASKS)
    highs = hashes.searchsorted(query_hashes[:, None] | _SUFFIX_MASKS, "right")
    descent_depths = (
        highs - lows >= min(max(DESCENT_ROWS, n_neighbours), len(ids))
    ).sum(axis=1) - 1
    depths = np.where(requested_depths < 0, descent_depths, requested_depths).astype(
        np.int32
    )

    query_vectors = _l2_normalise(_to_matrix(queries.field("vector")))
    nearest = []
    cosines = []
    for query, low, high, depth in zip(query_vectors, lows, highs, depths):
        matches = slice(low[depth], high[depth])
        # Unlike matmul, einsum rounds identically in every row and range, so equal vectors tie.
        top_ids, scores = _select_top_k(
            ids[matches], np.einsum("ij,j->i", vectors[matches], query), n_neighbours
        )
        nearest.append(top_ids)
        cosines.append(scores)
    columns = [
        queries.field("query"),
        np.full_like(depths, tree),
        depths,
        nearest,
        cosines,
    ]
    return pa.record_batch(columns, ["query", "tree", "depth", "ids", "scores"])


def _select_top_k(
    ids: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = cosines >= np.partition(cosines, -k)[-k]
        ids = ids[is_candidate]
        cosines = cosines[is_candidate]
    order = np.lexsort((ids, -cosines))[:k]
    return ids[order], cosines[order]


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = rows.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    typed_df = valid_df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "embedding AS vector"
    )
    return first_per_group(typed_df, ["vec_id"], ["vector"])


def _with_lsh_hashes(rows: DataFrame, num_trees: int) -> DataFrame:
    """Add a ``strings`` column with one LSH hash of ``vector`` per tree."""

    def hash_vectors(vectors: pa.ListArray, tiebreaks: pa.Array) -> pa.ListArray:
        lengths = vectors.value_lengths().to_numpy()
        packed = np.zeros((len(vectors), num_trees, 8), np.uint8)
        for length in np.unique(lengths):
            hyperplanes = np.random.default_rng(0).standard_normal(
                (length, num_trees * HASH_BITS)
            )
            signs = (
                _l2_normalise(_to_matrix(vectors.filter(lengths == length)))
                @ hyperplanes
                > 0
            )
            bits = np.packbits(signs.reshape(-1, num_trees, HASH_BITS), axis=2)
            packed[lengths == length, :, -HASH_BITS // 8 :] = bits
        return _to_list_array(
            packed.view(">i8")[..., 0] << _TIEBREAK_BITS | tiebreaks.to_numpy()[:, None]
        )

    tiebreak = pmod(xxhash64("vector"), 2**_TIEBREAK_BITS)
    return rows.withColumn(
        "strings",
        map_arrow_slices(hash_vectors, "array<long>", col("vector"), tiebreak),
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors in float64. Scaling by a power of two first prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents, dtype=float)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
