from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq

from gridmarket.llm import lsh_forest, queries
from gridmarket.llm.lsh_forest import find_nearest_neighbours
from tests.llm.texts import get_executed_plan, with_colliding_columns


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def compute_recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5 against exact cosine search. Also validate every rank and score."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = result_df.orderBy("query_id", "rank").collect()
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, n) for query_id in query_ids for n in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        similarities, neighbours = (
            unit_vectors @ unit_vectors[query_id],
            rows[5 * i : 5 * i + 5],
        )
        similarities[query_id] = -2
        assert all(
            abs(row.score - similarities[row.vec_id]) < 1e-12 for row in neighbours
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-similarities)[:5])
        )
    return hits / len(rows)


def test_recall_on_largest_sample(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert compute_recall(result_df, vectors, range(0, len(vectors), 50)) >= 0.9


def test_recall_over_many_ranges_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "BLOCK_QUERIES", 50)
    vectors = np.random.default_rng(0).standard_normal((1_500, 16))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 3 = 0"), range_rows=100
    )
    assert compute_recall(result_df, vectors, range(0, 1_500, 3)) >= 0.9


def test_clustered_queries_probe_few_ranges_and_index_is_shuffled_once(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((300, 48)), 20, axis=0)
    vectors += 0.3 * rng.standard_normal(vectors.shape)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), range_rows=100
    )
    assert (
        np.mean([row.n_visits for row in result_df.collect()])
        < 0.05 * 60 * lsh_forest.NUM_TREES
    )
    final_plan = get_executed_plan(result_df).partition("== Initial Plan")[0]
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(length.*REPARTITION_BY_COL", final_plan
            )
        )
        == 1
    )
    assert final_plan.count("MapInArrow") == 2
    assert compute_recall(result_df, vectors, range(0, len(vectors), 50)) >= 0.9


def test_ties_are_broken_by_lowest_id(spark):
    embeddings_df = embeddings(
        spark, ((n, [0.1, 0.7, -0.3, 0.9, 0.2]) for n in range(300, 0, -1))
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 3"), range_rows=2
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        1,
        2,
        4,
        5,
        6,
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (1, [-1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [5.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=4),
    ]
    embeddings_df = with_colliding_columns(embeddings(spark, rows))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2)")
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
    ]
    assert find_nearest_neighbours(embeddings(spark, []), embeddings_df).collect() == []
    assert find_nearest_neighbours(embeddings_df, embeddings(spark, [])).collect() == []
