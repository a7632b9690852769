"""Impact of battery commissioning on nodal prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, datediff, when

from gridmarket.edition import SNAPSHOT_DATE
from gridmarket.functions import clock
from gridmarket.market import DAY_AHEAD, SYSTEM_HUB
from gridmarket.operators.frames import create_literal_df
from gridmarket.operators.joins import (
    dimension_join,
    fact_join,
    filter_by_keys,
    union_keys,
    salted_lookup_join,
    measure,
)
from gridmarket.operators.prices import in_bounds_interval_prices
from gridmarket.operators.spreads import full_day_spreads
from gridmarket.periods import DateLike
from gridmarket.session import checkpoint, stage
from gridmarket.sources.datasets import Selection
from gridmarket.sources.warehouse import MarketSource, Source, open_source


def commissioning_impact(
    spark: SparkSession,
    source: Source,
    snapshot: DateLike = SNAPSHOT_DATE,
    window_days: int = 90,
    control: str = SYSTEM_HUB,
) -> DataFrame:
    """Compare the spread premium at each battery's nodes before and after commissioning.

    A node's premium is its day-ahead four-hour spread minus that of the ``control`` node on the
    same day, which controls for season and weather. It is averaged over the ``window_days`` before
    the commissioning date and the ``window_days`` starting on that date. ``impact`` is the change,
    so a negative value means the spread narrowed. Battery-node pairs without prices are included.
    """
    if window_days < 1:
        raise ValueError(f"a window needs at least one day, not {window_days}")
    market_source = open_source(spark, source)
    sites = checkpoint(_commissioned_battery_nodes(market_source, snapshot))
    premiums = _daily_premiums(market_source, sites.select("node"), control)

    days_since_cod = datediff("local_date", "cod")
    before, after = (
        when(cond, col("premium")) for cond in (days_since_cod < 0, days_since_cod >= 0)
    )
    # Aggregate once per (node, cod) instead of per battery, so the join fan-out at a hub node is
    # bounded by the number of distinct dates.
    window_stats = (
        fact_join(sites.select("node", "cod").distinct(), premiums, ["node"])
        .filter(days_since_cod.between(-window_days, window_days - 1))
        .groupBy("node", "cod")
        .agg(
            count(before).alias("n_before"),
            count(after).alias("n_after"),
            avg(before).alias("premium_before"),
            avg(after).alias("premium_after"),
        )
    )
    return (
        salted_lookup_join(
            sites, window_stats, ["node", "cod"], spread_by=["resource_id"]
        )
        .fillna(0, ["n_before", "n_after"])
        .select(
            "resource_id",
            col("node").alias("node_id"),
            *window_stats.drop("node").columns,
        )
        .withColumn("impact", col("premium_after") - col("premium_before"))
    )


def _commissioned_battery_nodes(
    market_source: MarketSource, snapshot: DateLike
) -> DataFrame:
    """Return one row per stand-alone battery and ``node``, excluding unparseable ``cod`` values."""
    selection = Selection.snapshot(snapshot)
    batteries = market_source.cleaned("master_list", None, selection).select(
        "resource_id", clock.parse_leading_date("cod").alias("cod")
    )
    mappings = market_source.raw("resource_nodes", None, selection)
    resource_nodes = (
        mappings.select("resource_id", col("node_id").alias("node")).dropna().distinct()
    )
    return dimension_join(
        resource_nodes, measure(batteries.dropna()), ["resource_id"], "inner"
    )


def _daily_premiums(
    market_source: MarketSource, nodes: DataFrame, control: str
) -> DataFrame:
    """Return each node's daily ``premium`` for days when both it and ``control`` have a spread."""
    node_keys = union_keys(
        nodes, create_literal_df(nodes.sparkSession, [[control]], "node string")
    )
    prices = filter_by_keys(
        market_source.cleaned("energy_prices", DAY_AHEAD.name), node_keys
    )
    spreads = stage(full_day_spreads(in_bounds_interval_prices(prices), ["node"]))
    baseline = spreads.filter(col("node") == control).selectExpr(
        "local_date", "spread AS base"
    )
    return dimension_join(spreads, measure(baseline), ["local_date"], "inner").select(
        "node", "local_date", (col("spread") - col("base")).alias("premium")
    )
