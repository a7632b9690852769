"""Test that results are unchanged when Spark recomputes shuffle output after executor loss."""

from __future__ import annotations

import pytest

from gridmarket.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.repeated_lines,
        queries.near_duplicate_groups,
        queries.embedding_neighbours,
        queries.packed_pieces,
        queries.source_divergence,
        queries.resampled_documents,
    ],
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, tiny, query):
    result = query(spark, tiny)
    expected = sorted(result.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == expected
