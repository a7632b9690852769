"""Settlement analyses: battery-level awards, revenue, reconciliation and benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
)

from gridmarket.edition import CURRENT_PERIOD, REFERENCE_PERIOD, SNAPSHOT_DATE
from gridmarket.functions import clock
from gridmarket.functions.numeric import (
    KW_PER_MW,
    coalesce_zero,
    ranking_key,
    deterministic_sum,
    total,
    weighted_mean,
)
from gridmarket.market import DAY_AHEAD, REAL_TIME
from gridmarket.operators.fleet import (
    CAPACITY_COLUMN,
    battery_versions,
    effective_capacity,
    mask_contains_day,
)
from gridmarket.operators.frames import first_per_group, union_by_name
from gridmarket.operators.joins import (
    as_of_join,
    fact_join,
    filter_by_keys,
    salted_lookup_join,
)
from gridmarket.operators.prices import interval_prices
from gridmarket.operators.ranking import number_rows
from gridmarket.operators.revenue import normalize_by_capacity
from gridmarket.operators.spreads import full_day_spreads
from gridmarket.periods import DateLike, DateRange, Period, in_any_period
from gridmarket.session import checkpoint, stage
from gridmarket.sources.cleaning import drop_mislabelled_reserves
from gridmarket.sources.datasets import Selection
from gridmarket.sources.warehouse import Source, open_source

AWARD_KEYS = ["timestamp", "resource_id", "market"]

# Award labels for delivered energy. Residual unit commitment only reserves energy.
DELIVERED_ENERGY_LABELS = ("ifm energy", "fmm energy", "rtd energy")

# Maps each energy award label that has a published nodal price to the market of that price.
PRICE_MARKET_BY_LABEL = {"ifm energy": DAY_AHEAD.name, "rtd energy": REAL_TIME.name}

# A standby payment, so its volume times price does not represent an energy sale.
STANDBY_AWARD_LABEL = "ruc energy"

MINUTES_PER_DAY = 24 * 60

# Maximum number of salt buckets per resource and day when joining a pooled resource to its nodes.
NODE_BUCKETS = 64


def _mean_award_prices(prices: DataFrame) -> DataFrame:
    """Average prices per award key, so that price revisions do not duplicate awards in a join."""
    non_null_prices = prices.filter(col("price").isNotNull())
    return non_null_prices.groupBy(*AWARD_KEYS).agg(avg("price").alias("price"))


def _with_mwh(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn("mwh", col("volume_mw") * col("period_length") / 60)


def _settlement_date_range(revenue: DataFrame) -> DateRange:
    """Return the range of operating days in ``revenue``, or an arbitrary day if it is empty."""
    start, end = revenue.agg(F.min("date"), date_add(F.max("date"), 1)).first()
    return DateRange(start, end) if start else DateRange.day(SNAPSHOT_DATE)


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare settled revenue to awarded volume times price, per battery, label and operating day.

    ``n_unvalued`` counts awards with a missing volume, period length or price.
    """
    tables = open_source(spark, source)
    has_keys = col("resource_id").isNotNull() & col("market").isNotNull()
    awards = (
        _with_mwh(tables.raw("index_volume").filter(has_keys))
        .groupBy(*AWARD_KEYS, "date")
        .agg(
            count("*").alias("n_awards"),
            count("mwh").alias("n"),
            F.sum("mwh").alias("mwh"),
        )
        .transform(
            fact_join, _mean_award_prices(tables.raw("index_price")), AWARD_KEYS, "left"
        )
    )
    n_valued = when(col("price").isNotNull(), col("n")).otherwise(0)
    return (
        union_by_name([awards, tables.raw("index_revenue").filter(has_keys)])
        .groupBy("resource_id", "market", col("date").alias("local_date"))
        .agg(
            F.sum(col("mwh") * col("price")).alias("expected_revenue"),
            F.sum("revenue").alias("settled_revenue"),
            coalesce(F.sum("n_awards"), lit(0)).alias("n_awards"),
            coalesce(F.sum(col("n_awards") - n_valued), lit(0)).alias("n_unvalued"),
        )
    )


def volume_weighted_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fleet's monthly volume-weighted sell and buy prices for each product."""
    tables = open_source(spark, source)
    volumes = drop_mislabelled_reserves(tables.raw("index_volume"))
    traded = volumes.filter((col("volume_mw") != 0) & (col("period_length") > 0))
    side = when(col("volume_mw") > 0, "sell").otherwise("buy").alias("side")
    return (
        _with_mwh(traded)
        .groupBy(*AWARD_KEYS, trunc("date", "month").alias("month_start"), side)
        .agg(F.sum(F.abs("mwh")).alias("mwh"))
        .transform(fact_join, _mean_award_prices(tables.raw("index_price")), AWARD_KEYS)
        .groupBy("month_start", "market", "side")
        .agg(
            F.sum("mwh").alias("volume_mwh"),
            weighted_mean(col("price"), col("mwh")).alias("weighted_price"),
        )
    )


def revenue_change_attribution(
    spark: SparkSession,
    source: Source,
    reference: Period = REFERENCE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Decompose the change in award value per MW into a price effect and a volume effect.

    Returns one row per market label and side. Quantities are signed MWh per MW of daily fleet
    capacity, and prices are quantity-weighted. ``price_effect`` is the price change times the
    current quantity, and ``volume_effect`` is the remainder of ``value_change``, so a product
    traded in only one period has only a volume effect. The periods may overlap.
    """
    tables = open_source(spark, source)
    periods = {"ref": reference, "curr": current}

    def read_for_periods(name: str) -> DataFrame:
        df = tables.raw(name).withColumn("ts_utc", col("timestamp"))
        df = df.filter(
            in_any_period([reference, current]) & (col("market") != STANDBY_AWARD_LABEL)
        )
        return drop_mislabelled_reserves(df)

    def period_sum(period_name: str, value_col: str) -> Column:
        return F.sum(when(col(f"in_{period_name}"), col(value_col)))

    traded = read_for_periods("index_volume").filter(
        "volume_mw != 0 AND period_length > 0"
    )
    side = when(col("volume_mw") > 0, "sell").otherwise("buy").alias("side")
    period_flags = (
        period.has_instant(col("timestamp")).alias(f"in_{name}")
        for name, period in periods.items()
    )
    daily_totals = (
        _with_mwh(traded)
        .groupBy(*AWARD_KEYS, side)
        .agg(F.sum("mwh").alias("mwh"))
        .transform(
            fact_join, _mean_award_prices(read_for_periods("index_price")), AWARD_KEYS
        )
        .groupBy(
            "market",
            "side",
            clock.local_date("timestamp").alias("local_date"),
            *period_flags,
        )
        .agg(
            F.sum("mwh").alias("quantity"),
            F.sum(col("mwh") * col("price")).alias("value"),
        )
    )
    capacity = tables.cleaned("index_capacity").filter(col("mw_capacity") > 0)
    price_change = col("curr_price") - col("ref_price")
    value_change = coalesce_zero(period_sum("curr", "value")) - coalesce_zero(
        period_sum("ref", "value")
    )
    return (
        normalize_by_capacity(daily_totals, capacity, ["quantity", "value"])
        .filter(isnotnull("quantity"))
        .groupBy("market", "side")
        .agg(
            *(
                coalesce_zero(period_sum(name, "quantity")).alias(f"{name}_quantity")
                for name in periods
            ),
            *(
                try_divide(
                    period_sum(name, "value"), period_sum(name, "quantity")
                ).alias(f"{name}_price")
                for name in periods
            ),
            value_change.alias("value_change"),
        )
        .withColumn("price_effect", coalesce_zero(price_change * col("curr_quantity")))
        .withColumn("volume_effect", col("value_change") - col("price_effect"))
    )


def battery_revenue_league(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all batteries each month by revenue per kW, using each day's registered capacity.

    Ranking uses sums that are independent of row order, so batteries with equal earnings always
    tie. Ties are broken by ascending resource id.
    """
    tables = open_source(spark, source)
    revenue = tables.raw("index_revenue")
    versions = battery_versions(tables.raw("unit_capabilities"))
    capacities = effective_capacity(versions, _settlement_date_range(revenue))
    capacity_kw = col("capacity") * KW_PER_MW
    monthly_revenue = (
        revenue.filter(col("revenue").isNotNull())
        .groupBy("resource_id", "date")
        .agg(
            F.sum("revenue").alias("revenue"),
            deterministic_sum(col("revenue"), 8).alias("steady"),
        )
        .withColumn("month_start", trunc("date", "month"))
        .transform(fact_join, capacities, ["resource_id", "month_start"])
        .filter(mask_contains_day("days", dayofmonth("date")) & (col("capacity") > 0))
        .groupBy("month_start", "resource_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(col("revenue") / capacity_kw).alias("revenue_per_kw"),
            ranking_key(deterministic_sum(col("steady") / capacity_kw, 13)).alias(
                "score"
            ),
        )
    )
    rank_order = [desc("score"), col("resource_id")]
    return number_rows(
        checkpoint(monthly_revenue), ["month_start"], rank_order, "league_rank"
    ).drop("score")


def battery_capture_rate(
    spark: SparkSession, source: Source, snapshot: DateLike = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each resource's energy revenue as a share of its nodal spread benchmark.

    The daily benchmark is the resource's capacity times the mean day-ahead four-hour spread across
    its nodes. Only days with both a benchmark and energy settlements are included.
    """
    tables = open_source(spark, source)
    selection = Selection.snapshot(snapshot)
    master_list = tables.raw("master_list", selection=selection)
    capacities = first_per_group(master_list, ["resource_id"], ["row_no"]).filter(
        col(CAPACITY_COLUMN) > 0
    )
    resource_nodes = tables.raw("resource_nodes", selection=selection)
    node_map = resource_nodes.select(
        "resource_id", col("node_id").alias("node")
    ).distinct()
    prices = filter_by_keys(
        tables.cleaned("energy_prices", "da"), node_map.select("node")
    )
    spreads = full_day_spreads(interval_prices(prices), ["node"])
    revenue_arrays = (
        tables.raw("index_revenue")
        .filter(col("market").endswith(" energy"))
        .groupBy("resource_id", col("date").alias("local_date"))
        .agg(total("revenue").alias("revenue"))
        .groupBy("resource_id")
        .agg(collect_list(struct("local_date", "revenue")).alias("days"))
    )
    # Join each resource's daily revenue to its nodes as a single array row, so that the fan-out
    # for a pooled resource with many nodes is distributed across many tasks.
    daily_metrics = (
        salted_lookup_join(
            node_map, revenue_arrays, ["resource_id"], spread_by=["node"]
        )
        .select("resource_id", "node", inline("days"))
        .transform(fact_join, spreads, ["node", "local_date"])
        .groupBy("resource_id", "local_date")
        .agg(F.max("revenue").alias("revenue"), avg("spread").alias("spread"))
    )
    return (
        daily_metrics.join(
            capacities.select("resource_id", CAPACITY_COLUMN), "resource_id"
        )
        .groupBy("resource_id")
        .agg(
            count("*").alias("n_days"),
            F.sum("revenue").alias("energy_revenue"),
            F.sum(col(CAPACITY_COLUMN) * col("spread")).alias("benchmark_revenue"),
        )
        .withColumn("capture_rate", try_divide("energy_revenue", "benchmark_revenue"))
    )


def battery_congestion_value(spark: SparkSession, source: Source) -> DataFrame:
    """Value each battery's monthly energy awards at nodal prices, with the congestion component.

    Each award is priced at the mean across the nodes mapped to the battery on that day, using only
    nodes with both a price and a congestion component for the interval. ``n_unpriced`` counts
    awards with no such node.
    """
    tables = open_source(spark, source)
    group_keys = ["resource_id", "date", "market", "ts_utc"]
    awards = stage(
        _with_mwh(tables.raw("index_volume").withColumnRenamed("timestamp", "ts_utc"))
        .filter(col("market").isin(*PRICE_MARKET_BY_LABEL) & (col("period_length") > 0))
        .dropna(subset=["resource_id", "volume_mw"])
        .groupBy(*group_keys)
        .agg(count("*").alias("n"), F.sum("mwh").alias("mwh"))
    )
    node_map = (
        tables.raw("resource_nodes")
        .select("resource_id", "snapshot_date", "node_id")
        .distinct()
    )
    awarded_node_map = filter_by_keys(node_map, awards.select("resource_id"))
    price_cols = ["lmp", "congestion_price"]
    hour = clock.utc_hour("ts_utc")
    awarded_hours = awards.select("market", hour.alias("hour")).replace(
        PRICE_MARKET_BY_LABEL, subset="market"
    )
    prices = (
        tables.cleaned("energy_prices")
        .dropna(subset=price_cols)
        .transform(
            filter_by_keys, awarded_node_map.select(col("node_id").alias("node"))
        )
        .withColumn("hour", hour)
        .transform(filter_by_keys, awarded_hours)
        .groupBy("node", "market", "ts_utc")
        .agg(*(avg(c).alias(c) for c in price_cols))
        .replace(
            {market: label for label, market in PRICE_MARKET_BY_LABEL.items()},
            subset=["market"],
        )
    )
    return (
        join_awards_to_nodes(awards, awarded_node_map)
        .transform(fact_join, prices, ["node", "market", "ts_utc"], "left")
        .groupBy(*group_keys)
        .agg(
            F.max("n").alias("n"),
            F.max("mwh").alias("mwh"),
            *(avg(c).alias(c) for c in price_cols),
        )
        .groupBy("resource_id", "market", trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("n").alias("n_awards"),
            F.sum(when(isnull("lmp"), col("n")).otherwise(0)).alias("n_unpriced"),
            F.sum(col("mwh") * col("lmp")).alias("energy_value"),
            F.sum(col("mwh") * col("congestion_price")).alias("congestion_value"),
        )
    )


def join_awards_to_nodes(awards: DataFrame, node_map: DataFrame) -> DataFrame:
    """Left join each award to every ``node`` in its resource's latest snapshot as of that day.

    Unmatched awards appear once with a null node. ``node_map`` must be deduplicated. The join is
    salted: nodes are hashed into buckets, and awards are replicated only to their resource's
    non-empty buckets. This spreads a pooled resource's day across many tasks without replicating
    the awards of a single-node battery.
    """
    day_keys = ["resource_id", "date"]
    snapshot_keys = ["resource_id", "snapshot_date"]
    salted_nodes = node_map.select(
        *snapshot_keys,
        col("node_id").alias("node"),
        pmod(xxhash64("node_id"), NODE_BUCKETS).alias("slice"),
    )
    used_buckets = salted_nodes.groupBy(*snapshot_keys).agg(
        collect_set("slice").alias("slices")
    )
    bucket_history = used_buckets.withColumn("date", col("snapshot_date"))
    daily_buckets = as_of_join(
        awards.select(*day_keys).distinct(), bucket_history, ["resource_id"], "date"
    ).select(*day_keys, "snapshot_date", explode("slices").alias("slice"))
    join_inputs = (
        fact_join(awards, daily_buckets.drop("snapshot_date"), day_keys, "left"),
        fact_join(daily_buckets, salted_nodes, [*snapshot_keys, "slice"]).drop(
            "snapshot_date"
        ),
    )
    # Set the partition count explicitly, since AQE would otherwise coalesce these small inputs.
    num_partitions = int(awards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = (
        df.repartition(num_partitions, *day_keys, "slice") for df in join_inputs
    )
    return fact_join(*repartitioned, [*day_keys, "slice"], "left").drop("slice")


def owner_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly revenue by owner, by zone and in total, using ownership as of each day.

    Revenue before a resource's first snapshot, or with missing attributes, is labelled 'unknown'.
    """
    tables = open_source(spark, source)
    ownership = first_per_group(
        tables.raw("master_list"), ["resource_id", "snapshot_date"], ["row_no"]
    ).select("resource_id", col("snapshot_date").alias("date"), "zone", "owner_or_qf")
    daily_revenue = tables.raw("index_revenue").groupBy("resource_id", "date")
    daily_revenue = daily_revenue.agg(total("revenue").alias("revenue"))
    yearly_revenue = (
        as_of_join(daily_revenue, ownership, ["resource_id"], "date")
        .fillna("unknown", subset=["zone", "owner_or_qf"])
        .groupBy(
            "resource_id", year("date").alias("revenue_year"), "zone", "owner_or_qf"
        )
        .agg(F.sum("revenue").alias("revenue"))
    )
    rollup_cols = ["revenue_year", "zone", "owner_or_qf"]
    rollup_level = get(lit(["owner", "zone", "total"]), bit_count(grouping_id()))
    return (
        yearly_revenue.groupingSets(
            [rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols
        )
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("revenue").alias("revenue"),
            count_distinct("resource_id").alias("n_resources"),
        )
        .fillna("ALL", subset=["zone", "owner_or_qf"])
        .select(
            "revenue_year",
            "rollup_level",
            "zone",
            "owner_or_qf",
            "revenue",
            "n_resources",
        )
    )


def fleet_cycling(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fleet's MWh discharged, MWh charged and equivalent full ``cycles`` per local day.

    Later market runs adjust earlier ones, so each battery's energy awards are first netted per
    five-minute interval, regardless of their duration. Cycles are discharged energy divided by the
    fleet's storage capacity. ``n_unusable`` counts awards starting that day that lack a volume or
    a positive period length and therefore contribute no energy.
    """
    tables = open_source(spark, source)
    interval_minutes = REAL_TIME.minutes
    length = col("period_length")
    offset = col("offset")
    mwh = col("mwh")
    is_usable = isnotnull("volume_mw") & (length > 0)
    unusable_count = F.sum("n_unusable").alias("n_unusable")

    def split_awards(awards: DataFrame, max_minutes: int) -> DataFrame:
        """Split awards into intervals of up to ``max_minutes``; split by day first to cap array size."""
        offsets = sequence(lit(0), length - 1, lit(max_minutes))
        intervals = awards.withColumn("offset", explode(offsets))
        return intervals.withColumns(
            {
                "timestamp": clock.add_minutes("timestamp", offset),
                "period_length": least(length - offset, lit(max_minutes)),
            }
        )

    daily_totals = (
        tables.raw("index_volume")
        .filter(col("market").isin(*DELIVERED_ENERGY_LABELS))
        .select(
            "resource_id",
            "timestamp",
            when(is_usable, length).otherwise(1).alias("period_length"),
            when(is_usable, col("volume_mw")).alias("mw"),
            when(is_usable, 0).otherwise(1).alias("n_unusable"),
        )
        .transform(split_awards, MINUTES_PER_DAY)
        .groupBy("resource_id", "timestamp", length)
        .agg(F.sum("mw").alias("mw"), unusable_count)
        .transform(split_awards, interval_minutes)
        .groupBy("resource_id", "timestamp")
        .agg(F.sum(col("mw") * length / 60).alias("mwh"), unusable_count)
        .groupBy(clock.local_date("timestamp").alias("local_date"))
        .agg(
            total(when(mwh > 0, mwh)).alias("discharged_mwh"),
            total(when(mwh < 0, -mwh)).alias("charged_mwh"),
            unusable_count,
        )
        .withColumn("cycles", col("discharged_mwh"))
    )
    return normalize_by_capacity(
        daily_totals, tables.cleaned("index_capacity"), ["cycles"], "mwh"
    )


def settlement_completeness(
    spark: SparkSession, source: Source, delays: Sequence[int] = (2, 7, 30, 90)
) -> DataFrame:
    """Compute the share of each month's settled dollars ingested within ``delays`` days of delivery.

    This indicates how provisional a recent index figure is. Payments and charges both count at
    their absolute value, since either changes the index when it arrives.
    """
    abs_revenue = F.abs("revenue")
    lag_days = datediff(clock.local_date("ingested_at"), "date")
    shares = (
        try_divide(total(when(lag_days <= n, abs_revenue)), F.sum(abs_revenue)).alias(
            f"known_{n}d"
        )
        for n in delays
    )
    return (
        open_source(spark, source)
        .raw("index_revenue")
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"), *shares, F.max(lag_days).alias("max_delay_days")
        )
    )
