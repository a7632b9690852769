"""Cluster near-duplicate documents with b-bit MinHash, without comparing all pairs in a cluster.

Documents with identical shingle sets collapse into one vertex. Vertices that share an LSH bucket
are candidates. Popcounts on their packed sketches filter out clearly dissimilar pairs, and the rest
are verified against their full shingle sets. This runs in two passes:

1. Each member of a bucket is compared with one pivot, the member with the lowest fraction of unique
   shingles. This connects a large cluster of near duplicates in time linear in its size.
2. If a bucket still spans several components, the members outside its largest component are
   compared with the other members in a tiled join, skipping size classes for which they have too
   few shared shingles to match. Every candidate edge that could merge two components is checked.

An estimate cannot separate pairs just below the threshold from those above it, and edited copies or
shared passages produce many such pairs. Two exact bounds on the overlap prune them before any text
is fetched: the number of shingles a candidate shares with any other candidate, and its
``parities``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridmarket.llm import minhash
from gridmarket.llm.batches import map_values, to_utf8_bytes
from gridmarket.llm.corpus import NULL_ID_SENTINEL, pack_keyed_rows, select_keyed_texts
from gridmarket.llm.skew import (
    hint_build_side,
    find_hot_keys,
    checkpoint_and_maybe_broadcast,
    estimate_source_bytes,
    salted_join,
)
from gridmarket.operators.components import connected_components
from gridmarket.session import stage

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
TILE_ROWS = 512
MAX_UNSPLIT_BUCKET_ROWS = 32
SIZE_CLASS_RATIO = 1.02
LINKS_PER_TASK = 500_000

_PROFILE_COLUMNS = ("vertex", "n_shingles", "n_shared", "sketch", "parities")


class _MatchRule(NamedTuple):
    """Match criteria for two documents: shingle width and minimum Jaccard similarity."""

    width: int
    threshold: float

    def allows(
        self, n_differing: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Check if two sets of combined size ``total_size`` match despite ``n_differing`` items."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return n_differing * (denominator + numerator) <= total_size * (
            denominator - numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents match if their shingle sets (``minhash.shingle_set``) have a Jaccard similarity of
    at least ``threshold``. Each connected component is identified by its lowest document id, and
    that document is kept. There are no false positives; a true match is missed with probability at
    most twice ``minhash.FALSE_NEGATIVE_RATE``.

    A text that is null or has no words has no shingles and never matches. Runtime is linear in text
    length. Duplicate rows and null or duplicate ids follow ``corpus.document_key``, and a component
    of null ids has a null ``component_id``. Other columns are ignored, and empty input gives empty
    output.
    """
    return _with_canonical_document(docs, _MatchRule(shingle_words, threshold)).select(
        "doc_id",
        "n_shingles",
        coalesce(nullif("first.id", lit(NULL_ID_SENTINEL)), "doc_id").alias(
            "component_id"
        ),
        (col("doc") == col("first")).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, with all columns unchanged."""
    clustered = _with_canonical_document(docs, _MatchRule(shingle_words, threshold))
    duplicates = clustered.filter(col("doc") != col("first")).select("doc")
    dedup_window = Window.partitionBy("doc").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        pack_keyed_rows(docs)
        .join(
            hint_build_side(duplicates, estimate_source_bytes(docs)), "doc", "left_anti"
        )
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def _with_canonical_document(docs: DataFrame, rule: _MatchRule) -> DataFrame:
    """Return each row's ``doc``, ``doc_id``, ``n_shingles`` and canonical document (``first``)."""
    banding = minhash.Banding.catching(rule.threshold)

    def compute_signature(content: bytes) -> tuple:
        return minhash.signature(content, rule.width, banding)

    texts = select_keyed_texts(docs)
    signatures = stage(
        texts.withColumn(
            "signature",
            map_values(
                compute_signature, minhash.SIGNATURE_SCHEMA, to_utf8_bytes("text")
            ),
        ).select("doc", "doc_id", "signature.*")
    )
    shingle_sets = stage(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_print")
        .agg(
            F.min("doc").alias("doc"),
            count("*").alias("n_rows"),
            *(first(name).alias(name) for name in ("n_shingles", "sketch", "buckets")),
        )
        .withColumn("vertex", monotonically_increasing_id())
    )
    canonical_docs = _select_canonical_documents(
        shingle_sets, _find_duplicate_components(shingle_sets, texts, rule)
    )
    rows = signatures.select("doc", "doc_id", "n_shingles", "set_print")
    hot_keys = find_hot_keys(shingle_sets.select("set_print", "n_rows"))
    empty_docs = rows.filter(col("n_shingles") == 0).withColumn("first", col("doc"))
    return salted_join(rows, canonical_docs, "set_print", hot_keys).unionByName(
        empty_docs
    )


def _find_duplicate_components(
    shingle_sets: DataFrame, texts: DataFrame, rule: _MatchRule
) -> DataFrame:
    """Return the ``component`` of each ``vertex`` that is connected to a lower-numbered vertex."""

    def compute_parities(content: bytes) -> np.ndarray:
        return minhash.parities(minhash.shingle_hashes(content, rule.width))

    vertex_buckets = shingle_sets.select("vertex", explode("buckets").alias("bucket"))
    shared_buckets = stage(
        vertex_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    hot_buckets = find_hot_keys(shared_buckets)
    candidates = stage(
        salted_join(
            vertex_buckets,
            hint_build_side(shared_buckets, estimate_source_bytes(shingle_sets)),
            "bucket",
            hot_buckets,
        )
        .groupBy("vertex")
        .agg(collect_list("bucket").alias("buckets"))
        .join(shingle_sets.select("vertex", "doc", "n_shingles", "sketch"), "vertex")
    )
    contents = stage(
        texts.join(
            checkpoint_and_maybe_broadcast(candidates.select("doc", "vertex")), "doc"
        )
        .select("vertex", to_utf8_bytes("text").alias("content"))
        .dropDuplicates(["vertex"])
        .withColumn(
            "parities", map_values(compute_parities, "array<long>", col("content"))
        )
    )
    profiles = stage(_with_shared_shingle_counts(candidates, contents, rule))

    pivot_pairs = stage(_find_pivot_pairs(profiles, hot_buckets, rule))
    components = _compute_connected_components(_confirmed(pivot_pairs, contents, rule))
    labelled = profiles.join(components, "vertex", "left")
    labelled = stage(labelled.withColumn("component", coalesce("component", "vertex")))
    unchecked_pairs = stage(
        _find_cross_component_pairs(labelled, hot_buckets, rule).join(
            pivot_pairs, ["low", "high"], "left_anti"
        )
    )
    if unchecked_pairs.isEmpty():
        return components
    return _compute_connected_components(
        _confirmed(unchecked_pairs, contents, rule).union(components)
    )


def _with_shared_shingle_counts(
    candidates: DataFrame, contents: DataFrame, rule: _MatchRule
) -> DataFrame:
    """Add ``n_shared``, the number of shingles that also occur in another candidate.

    Candidates with too few shared shingles to reach the threshold are dropped.
    """

    def hash_shingles(content: bytes) -> np.ndarray:
        return minhash.shingle_hashes(content, rule.width).view(np.int64)

    unique_counts = (
        contents.withColumn(
            "shingles", map_values(hash_shingles, "array<long>", col("content"))
        )
        .select("vertex", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.max("vertex").alias("vertex"))
        .filter(col("n_holders") == 1)
        .groupBy("vertex")
        .count()
    )
    n_shingles = col("n_shingles")
    return (
        candidates.join(unique_counts, "vertex", "left")
        .withColumn("n_shared", n_shingles - coalesce("count", lit(0)))
        .filter(rule.allows(n_shingles - col("n_shared"), n_shingles + col("n_shared")))
        .join(contents.select("vertex", "parities"), "vertex")
        .select("buckets", *_PROFILE_COLUMNS)
    )


def _find_pivot_pairs(
    profiles: DataFrame, hot_buckets: list, rule: _MatchRule
) -> DataFrame:
    """Return the likely matches between each bucket's pivot and its other members."""
    unique_fraction = 1 - col("n_shared") / col("n_shingles")
    members = profiles.select(
        explode("buckets").alias("bucket"),
        struct(unique_fraction, *_PROFILE_COLUMNS).alias("other"),
    )
    pivots = members.groupBy("bucket").agg(F.min("other").alias("one"))
    return _likely_pairs(
        salted_join(members, pivots, "bucket", hot_buckets), "vertex", rule
    )


def _find_cross_component_pairs(
    labelled: DataFrame, hot_buckets: list, rule: _MatchRule
) -> DataFrame:
    """Return the likely matches that share a bucket but belong to different components."""
    members = stage(_split_multi_component_buckets(labelled, hot_buckets))
    best_case = struct(
        F.min("profile.n_shingles").alias("n_shingles"),
        F.max("profile.n_shared").alias("n_shared"),
    )
    cells = members.groupBy("bucket", "cell").agg(
        count("*").alias("n_members"), best_case.alias("best_case")
    )
    probes = stage(
        salted_join(
            members.filter("is_outsider").select("bucket", "profile"),
            cells,
            "bucket",
            hot_buckets,
        )
        .filter(_can_reach_threshold(col("profile"), col("best_case"), rule))
        .select("cell", "n_members", "profile")
    )
    probed_cells = probes.groupBy("cell", "n_members").agg(
        count("*").alias("n_visitors")
    )
    hot_cells = find_hot_keys(
        probed_cells.selectExpr("cell", "n_members + n_visitors AS n_rows")
    )

    def assign_tiles(
        df: DataFrame, this_side: str, other_side: str, profile_alias: str
    ) -> DataFrame:
        n_this_tiles, n_other_tiles = (
            ceil(col(f"n_{side}") / TILE_ROWS) for side in (this_side, other_side)
        )
        return salted_join(
            df.select("cell", "profile"), probed_cells, "cell", hot_cells
        ).select(
            "cell",
            pmod(xxhash64("profile.vertex"), n_this_tiles).alias(this_side),
            explode(sequence(lit(0), n_other_tiles - 1)).alias(other_side),
            col("profile").alias(profile_alias),
        )

    (mean_tiles,) = probes.agg(avg(ceil(col("n_members") / TILE_ROWS))).first()
    replicated_bytes = estimate_source_bytes(probes) * (mean_tiles or 0)
    candidate_pairs = assign_tiles(members, "members", "visitors", "other").join(
        hint_build_side(
            assign_tiles(probes, "visitors", "members", "one"), replicated_bytes
        ),
        ["cell", "members", "visitors"],
    )
    return _likely_pairs(candidate_pairs, "component", rule)


def _split_multi_component_buckets(labelled: DataFrame, hot_buckets: list) -> DataFrame:
    """Return the ``profile`` and ``cell`` of each member of a multi-component ``bucket``.

    A bucket with more than ``MAX_UNSPLIT_BUCKET_ROWS`` members is split into one cell per size
    class, with classes a factor of ``SIZE_CLASS_RATIO`` apart. ``is_outsider`` flags the members
    outside the bucket's largest component.
    """
    members = labelled.select(
        explode("buckets").alias("bucket"),
        struct("component", *_PROFILE_COLUMNS).alias("profile"),
    )
    multi_component_buckets = (
        members.groupBy("bucket", "profile.component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("n_components"),
            F.sum("count").alias("n_members"),
            F.max(struct("count", "component"))["component"].alias("largest"),
        )
        .filter(col("n_components") > 1)
    )
    size_class = floor(log(SIZE_CLASS_RATIO, "profile.n_shingles"))
    return salted_join(members, multi_component_buckets, "bucket", hot_buckets).select(
        "bucket",
        xxhash64(
            "bucket", when(col("n_members") > MAX_UNSPLIT_BUCKET_ROWS, size_class)
        ).alias("cell"),
        (col("profile.component") != col("largest")).alias("is_outsider"),
        "profile",
    )


def _can_reach_threshold(left: Column, right: Column, rule: _MatchRule) -> Column:
    """Check whether two profiles would match at the maximum overlap that ``n_shared`` allows."""
    total_size = left.n_shingles + right.n_shingles
    return rule.allows(
        total_size - 2 * least(left.n_shared, right.n_shared), total_size
    )


def _likely_pairs(
    candidate_pairs: DataFrame, distinct_field: str, rule: _MatchRule
) -> DataFrame:
    """Return the (low, high) pairs whose profiles ``one`` and ``other`` could still match."""
    left, right = col("one"), col("other")
    estimated_jaccard = minhash.estimate_jaccard(left.sketch, right.sketch)
    min_difference = minhash.min_symmetric_difference(left.parities, right.parities)
    return (
        candidate_pairs.filter(left[distinct_field] != right[distinct_field])
        .filter(_can_reach_threshold(left, right, rule))
        .filter(estimated_jaccard > minhash.estimate_lower_bound(rule.threshold))
        .filter(rule.allows(min_difference, left.n_shingles + right.n_shingles))
        .select(least(left.vertex, right.vertex), greatest(left.vertex, right.vertex))
        .toDF("low", "high")
        .distinct()
    )


def _confirmed(pairs: DataFrame, contents: DataFrame, rule: _MatchRule) -> DataFrame:
    """Return the (low, high) pairs whose exact Jaccard similarity reaches the threshold."""

    def is_match(left: bytes, right: bytes) -> bool:
        left_set = minhash.shingle_set(left, rule.width)
        right_set = minhash.shingle_set(right, rule.width)
        return rule.allows(len(left_set ^ right_set), len(left_set) + len(right_set))

    hot_vertices = find_hot_keys(
        pairs.select(explode(array("low", "high"))).groupBy("col").count()
    )
    for endpoint in ("low", "high"):
        endpoint_contents = contents.select("vertex", "content").toDF(
            endpoint, f"of_{endpoint}"
        )
        pairs = salted_join(pairs, endpoint_contents, endpoint, hot_vertices)
    match_condition = map_values(is_match, "boolean", col("of_low"), col("of_high"))
    return pairs.filter(match_condition).select("low", "high")


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components``, first contracting each partition's edges to stars for speed."""

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [np.empty((2, 0), int), *(np.array(batch.columns) for batch in batches)]
        )
        vertices, (src, dst) = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(vertices))
        while (root[src] != root[dst]).any():
            lower, higher = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"low": vertices[root], "high": vertices})

    edges = stage(edges)
    partitioned_edges = edges.repartition(1 + edges.count() // LINKS_PER_TASK)
    return stage(
        connected_components(
            partitioned_edges.mapInArrow(contract_to_stars, "low long, high long")
        )
    )


def _select_canonical_documents(
    shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each ``set_print`` to the canonical document (``first``) of its component."""
    labelled = stage(
        shingle_sets.join(components, "vertex", "left").select(
            "set_print", "doc", coalesce("component", "vertex").alias("component")
        )
    )
    canonical_docs = labelled.groupBy("component").agg(F.min("doc").alias("first"))
    hot_components = find_hot_keys(components.groupBy("component").count())
    return salted_join(labelled, canonical_docs, "component", hot_components).select(
        "set_print", "first"
    )
