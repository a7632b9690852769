"""Tests for physical plan properties that affect performance at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from gridmarket.jobs import discover_jobs
from gridmarket.operators.frames import deduplicate_with_counts
from gridmarket.operators.joins import dimension_join, salted_lookup_join, measure
from gridmarket.operators.ranking import number_rows
from gridmarket.plans import settlement
from gridmarket.plans.settlement import join_awards_to_nodes
from gridmarket.session import checkpoint
from tests.rows import award, resource_node_row, price, collect_sorted

JOBS = discover_jobs()


def get_explain_output(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def without_adaptive_help(spark):
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    "name, pushed, columns",
    [
        ("revenue_index", "", "timestamp:timestamp,market:string,revenue:double"),
        (
            "prices_for_node_union",
            "EqualTo(market_run_id,DAM), GreaterThanOrEqual(opr_dt,2025-01-01)",
            "node:string,market_run_id:string,intervalstarttime:timestamp,opr_dt:date,lmp:double,"
            "congestion_price:double",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny, name, pushed, columns
):
    plan = get_explain_output(JOBS[name](spark, tiny), "formatted")
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize(
    "name", ["net_load", "revenue_reconciliation", "volume_weighted_prices"]
)
def test_interval_tables_are_not_broadcast_regardless_of_file_size(spark, tiny, name):
    assert "Broadcast" not in get_explain_output(JOBS[name](spark, tiny))


def test_top_hours_are_limited_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .* 4, Partial",
        get_explain_output(JOBS["top_bottom_hours"](spark, tiny)),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, without_adaptive_help
):
    facts_df = spark.range(0, 9_000, 1, 64).withColumn("key", lit("hot"))
    lookup_df = spark.range(1).select(lit("hot").alias("key"), lit(7).alias("value"))
    salted_df = dimension_join(
        facts_df, measure(lookup_df), ["key"], "inner", broadcast_limit=0
    )
    for joined_df in (
        salted_df,
        salted_lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"]),
    ):
        counts_df = joined_df.filter("value = 7").groupBy(spark_partition_id()).count()
        partition_sizes = [row["count"] for row in counts_df.collect()]
        assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 3_000


def test_row_numbers_are_consecutive_across_partitions(spark, without_adaptive_help):
    df = spark.range(500).withColumn("is_hot", col("id") >= 20)
    numbered_df = number_rows(df, ["is_hot"], [desc("id")], "place")
    assert collect_sorted(numbered_df, "id", "place") == [
        (n, (500 if n >= 20 else 20) - n) for n in range(500)
    ]


def test_award_node_join_distributes_high_fanout_key_across_partitions(spark):
    resource_expr = "'POOL' AS resource_id"
    date_expr = "DATE'2024-05-01'"
    awards_df = spark.range(288).selectExpr(
        resource_expr, f"{date_expr} AS date", "id AS award"
    )
    nodes_df = spark.range(3_000).selectExpr(
        resource_expr, f"{date_expr} AS snapshot_date", "'N' || id AS node_id"
    )
    joined_df = join_awards_to_nodes(checkpoint(awards_df), checkpoint(nodes_df))
    joined_df = joined_df.withColumn("task", spark_partition_id())
    task_counts = (
        joined_df.groupBy("task")
        .agg(count("*"), count_distinct("award", "node"))
        .collect()
    )
    assert (
        sum(row[1] for row in task_counts)
        == sum(row[2] for row in task_counts)
        == 288 * 3_000
    )
    assert max(row[1] for row in task_counts) < 288 * 3_000 / 3


def test_prices_are_filtered_to_awarded_nodes_and_hours_before_join(
    spark, market, monkeypatch
):
    noon = "2025-07-01T12:00"
    night = "2025-07-01T23:00"
    awards = [
        award(noon, "ifm energy", name, volume_mw=2)
        for name in ("B1", "B1", "B2", None)
    ]
    source = market(
        index_volume=[*awards, {**awards[0], "timestamp": None}],
        resource_nodes=[
            resource_node_row("B1", "A"),
            resource_node_row("B1", None),
            resource_node_row("B2", None),
        ]
        + [resource_node_row("solar farm", "B"), resource_node_row(None, "B")],
        energy_prices=[
            price(noon, 10, "A"),
            price(noon, 20, "A"),
            price(noon, 99, "A", "RTM"),
        ]
        + [price(night, 99, "A"), price(noon, 99, "B"), price(noon, 99, None)],
    )
    joined_prices = []
    original_fact_join = settlement.fact_join

    def spy_fact_join(left, right, *args):
        if "lmp" in right.columns:
            joined_prices.extend(collect_sorted(right, "node", "lmp"))
        return original_fact_join(left, right, *args)

    monkeypatch.setattr(settlement, "fact_join", spy_fact_join)
    result_df = settlement.battery_congestion_value(spark, source)
    assert joined_prices == [("A", 15)]
    assert collect_sorted(
        result_df, "resource_id", "n_awards", "n_unpriced", "energy_value"
    ) == [
        ("B1", 3, 1, 60),
        ("B2", 1, 1, None),
    ]


def test_deduplication_scales_partitions_and_aggregates_only_after_shuffle(spark):
    n_rows = 5_000_000
    deduplicated_df = deduplicate_with_counts(
        spark.range(n_rows).withColumn("at", lit(0)), "at"
    )
    assert (
        "Aggregate" not in get_explain_output(deduplicated_df).partition("Exchange")[2]
    )
    partition_sizes = [
        row[1]
        for row in deduplicated_df.groupBy(spark_partition_id()).sum("copies").collect()
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 550_000


def test_deduplication_preaggregates_skewed_rows_before_shuffle(spark):
    price_literals = "0.0D, double('-0.0'), double('NaN'), NULL"
    input_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, NULL, id DIV 8) AS node",
        f"array({price_literals})[int(id % 4)] AS lmp",
        "map('unit', id % 5 = 0) AS notes",
        "id AS at",
    )
    deduplicated_df = deduplicate_with_counts(input_df, "at", rows_per_task=1_000)
    assert "Aggregate" in get_explain_output(deduplicated_df).rpartition("Exchange")[2]
    reference_df = input_df.groupBy("node", "lmp", "notes").agg(
        count("*").alias("copies"), F.min("at").alias("first_at")
    )
    actual_df, expected_df = (
        df.withColumns({"lmp": df.lmp.cast("string"), "notes": df.notes["unit"]})
        for df in (deduplicated_df, reference_df)
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
