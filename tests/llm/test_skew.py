"""Test that hash joins are used only after a size check and match the sort-merge fallback."""

from __future__ import annotations

import os

import pytest

from gridmarket.llm import skew
from gridmarket.llm.line_dedup import dedup_lines
from gridmarket.llm.near_dedup import without_near_duplicates
from gridmarket.llm.suffix_dedup import dedup_passages
from tests.llm.texts import by_id, documents, get_executed_plan


def test_size_estimate_uses_file_sizes_and_treats_unknown_sources_as_unbounded(
    spark, tiny
):
    path = f"{tiny}/documents.parquet"
    docs = spark.read.parquet(path)
    assert skew.estimate_source_bytes(docs.select("doc_id")) == os.path.getsize(path)
    assert skew.estimate_source_bytes(docs.union(docs)) == 2 * os.path.getsize(path)
    assert skew.estimate_source_bytes(documents(spark, [(1, "text")])) > 2**60


@pytest.mark.parametrize(
    "operator", [dedup_lines, dedup_passages, without_near_duplicates]
)
def test_oversized_partitions_fall_back_to_sort_merge_join(
    spark, tiny, monkeypatch, operator
):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    hash_join_df = operator(docs)
    monkeypatch.setattr(skew, "HASHED_PARTITION_BYTES", 1)
    merge_join_df = operator(docs)
    assert "ShuffledHashJoin" in get_executed_plan(
        hash_join_df
    ) and "ShuffledHashJoin" not in get_executed_plan(merge_join_df)
    assert by_id(merge_join_df) == by_id(hash_join_df)
