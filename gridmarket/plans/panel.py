"""Hourly panel table for ad-hoc price analysis and modeling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from gridmarket.functions import clock
from gridmarket.market import DAY_AHEAD, HUB_REGION, MAIN_AREA, REAL_TIME, Market
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.operators.revenue import normalize_by_capacity
from gridmarket.session import resolve_output_dir
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import MarketSource, Source, open_source

NODE_COLUMNS = ("da_lmp", "da_congestion", "rt_lmp")
SYSTEM_MEAN_COLUMNS = ("load_mw", "solar_mw", "wind_mw", "reg_up", "reg_down")


def hourly_market_panel(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    area: str = MAIN_AREA,
    region: str = HUB_REGION,
) -> DataFrame:
    """Write the ``hourly_panel`` table of hourly nodal prices joined with system metrics.

    There is one row per node and UTC hour with a day-ahead or real-time record, even if its price
    is null. Each row has the node's mean prices, the mean load, solar and wind of ``area``, the
    mean day-ahead regulation prices of ``region`` and the fleet's revenue per MW. Metrics with no
    input values are null. The table is partitioned by local month.
    """
    market_source = open_source(spark, source)

    def market_avg(market: Market, column: str) -> Column:
        return avg(when(col("market") == market.name, col(column)))

    price_aggs = (
        market_avg(DAY_AHEAD, "lmp"),
        market_avg(DAY_AHEAD, "congestion_price"),
        market_avg(REAL_TIME, "lmp"),
    )
    node_prices = (
        market_source.cleaned("energy_prices")
        .groupBy("node", clock.utc_hour("ts_utc").alias("hour_start"))
        .agg(*(expr.alias(name) for name, expr in zip(NODE_COLUMNS, price_aggs)))
    )
    system_metrics = measure(_hourly_system_metrics(market_source, area, region))
    panel = dimension_join(node_prices, system_metrics, ["hour_start"], "left").select(
        "node",
        "hour_start",
        clock.local_time("hour_start").alias("local_time"),
        *NODE_COLUMNS,
        *SYSTEM_MEAN_COLUMNS,
        "revenue_per_mw",
        clock.local_month("hour_start").alias("month"),
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, target, 'panel')}/hourly_panel", "month"
    )
    table.replace(panel)
    return table.read().drop("month")


def _hourly_system_metrics(
    market_source: MarketSource, area: str, region: str
) -> DataFrame:
    """Aggregate system metrics per ``hour_start``, unioning the four inputs to avoid joins."""
    fuel_mix = market_source.cleaned("fuel_mix").filter(col("baa_id") == area)
    regulation = market_source.cleaned("as_prices", DAY_AHEAD.name).filter(
        col("anc_region") == region
    )
    metric_dfs = (
        market_source.cleaned("area_load")
        .filter(col("baa_id") == area)
        .select("ts_utc", "load_mw"),
        fuel_mix.selectExpr("ts_utc", "solar AS solar_mw", "wind AS wind_mw"),
        regulation.select("ts_utc", "reg_up", "reg_down"),
        market_source.cleaned("index_revenue").select("ts_utc", "revenue"),
    )
    hourly_metrics = (
        union_by_name(metric_dfs)
        .groupBy(clock.utc_hour("ts_utc").alias("hour_start"))
        .agg(
            *(avg(name).alias(name) for name in SYSTEM_MEAN_COLUMNS),
            F.sum("revenue").alias("revenue_per_mw"),
        )
        .withColumn("local_date", clock.local_date("hour_start"))
    )
    normalized = normalize_by_capacity(
        hourly_metrics, market_source.cleaned("index_capacity"), ["revenue_per_mw"]
    )
    return normalized.drop("local_date")
