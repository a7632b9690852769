from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, lpad, when, xxhash64

from gridmarket.llm import skew
from gridmarket.llm.learning import collect_balanced_sample


@pytest.fixture
def rows(spark):
    return spark.range(20_000).select(
        lpad(col("id").cast("string"), 100, "0").cast("binary").alias("example"),
        when(col("id") < 30, "rare").when(col("id") < 19_000, "common").alias("label"),
    )


def test_balanced_sample_is_bounded_and_keeps_all_rare_label_rows(rows):
    sample = collect_balanced_sample(rows, max_rows=400)
    label_counts = Counter(sample["label"].to_pylist())
    assert (
        label_counts["rare"] == 30
        and 150 < label_counts["common"] < 250
        and None not in label_counts
    )
    assert sum(sample["weight"].to_pylist()) == pytest.approx(19_000)
    assert (
        50
        < collect_balanced_sample(rows, max_rows=400, max_bytes=10_000).num_rows
        <= 100
    )


def test_balanced_sample_is_independent_of_partitioning(rows):
    assert collect_balanced_sample(rows.repartition(7), 100) == collect_balanced_sample(
        rows.coalesce(1), 100
    )


def test_salted_join_on_hot_key_preserves_rows(spark):
    skewed_df = spark.range(9_000).select(
        "id", greatest(col("id") - 3_000, lit(0)).alias("key")
    )
    hot_keys = skew.find_hot_keys(skewed_df.groupBy("key").count())
    lookup_df = skewed_df.select("key").distinct()
    assert hot_keys == [0]
    assert (
        skew.salted_join(skewed_df, lookup_df, "key", hot_keys)
        .select("id")
        .distinct()
        .count()
        == 9_000
    )
    assert skew.salted_join(skewed_df, lookup_df, "key", hot_keys).count() == 9_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 2**11)
    df = spark.range(200_000).select("id", xxhash64("id").alias("key"))
    filtered_df = skew.apply_bloom_filter(df, df.filter("id < 10000"), "key")
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 0.015 * 190_000
