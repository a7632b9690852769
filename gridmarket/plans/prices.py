"""Nodal price statistics: spreads, negative-price streaks, hourly shapes, basis and spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    signum,
    sort_array,
    stddev_samp,
    trunc,
    try_divide,
    unix_date,
    when,
)

from gridmarket.edition import SNAPSHOT_DATE
from gridmarket.functions import clock
from gridmarket.functions.numeric import ranking_key
from gridmarket.market import TRADING_HUB
from gridmarket.operators.arbitrage import daily_arbitrage
from gridmarket.operators.fleet import battery_nodes
from gridmarket.operators.frames import SKEW_THRESHOLD_ROWS, split_skewed_keys
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.operators.prices import (
    HOURS_PER_DAY,
    hourly_profiles,
    interval_prices,
    in_bounds_interval_prices,
)
from gridmarket.operators.ranking import flag_median, top_n
from gridmarket.operators.resampling import fill_gaps
from gridmarket.operators.spreads import (
    daily_spreads,
    top_bottom_spread,
    full_day_spreads,
    market_interval_count,
    top_and_bottom_prices,
)
from gridmarket.operators.streaks import daily_negative_runs
from gridmarket.operators.trimming import trim_spikes
from gridmarket.periods import DateLike
from gridmarket.sources.cleaning import filter_standalone_batteries
from gridmarket.sources.datasets import Selection
from gridmarket.sources.warehouse import Source, open_source

SERIES_KEYS = ["market", "node"]
DURATION_CURVE_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def _load_prices(
    spark: SparkSession, source: Source, market: str | None = None
) -> DataFrame:
    return open_source(spark, source).cleaned("energy_prices", market)


def daily_tb_spreads(
    spark: SparkSession,
    source: Source,
    market: str | None = None,
    hours: Sequence[int] = (1, 2, 4),
    in_hours: bool = False,
) -> DataFrame:
    """Compute each node's daily top-bottom spreads ``tb<hours>`` over all ingested prices.

    Real-time spreads sum twelve prices per hour; ``in_hours`` rescales them to be comparable with
    day-ahead spreads. Missing days within a node's history are filled with spreads of 0.
    """
    interval_counts = {f"tb{n}": market_interval_count(n) for n in hours}
    spreads = daily_spreads(
        _load_prices(spark, source, market), ["node", "market"], interval_counts
    )
    if in_hours:
        spreads = spreads.withColumns(
            {name: col(name) / market_interval_count(1) for name in interval_counts}
        )
    return fill_gaps(
        spreads,
        SERIES_KEYS,
        "local_date",
        empty=dict.fromkeys(["n_rows", *interval_counts], 0),
    )


def daily_negative_duration(
    spark: SparkSession, source: Source, market: str | None = None
) -> DataFrame:
    """Compute each node's longest daily run of negative prices, in rows rather than hours."""
    daily_runs = daily_negative_runs(
        _load_prices(spark, source, market), ["node", "market"]
    )
    fill_values = dict.fromkeys(["n_rows", "n_negative", "longest_run"], 0)
    return fill_gaps(daily_runs, SERIES_KEYS, "local_date", empty=fill_values)


def top_bottom_hours(spark: SparkSession, source: Source, hours: int = 4) -> DataFrame:
    """Rank each node's highest (discharge) and lowest (charge) priced day-ahead hours per day."""
    ranked = top_and_bottom_prices(_load_prices(spark, source, "da"), ["node"], hours)
    return ranked.select("node", "local_date", "side", "price_rank", "ts_utc", "lmp")


def rolling_tb4_spread(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compute each node's daily day-ahead four-hour spread with its rolling mean and maximum.

    The window spans calendar days. Days without a spread are skipped rather than counted as 0.
    """
    spreads = full_day_spreads(
        interval_prices(_load_prices(spark, source, "da")), ["node"]
    )
    rolling_window = Window.partitionBy("node").orderBy(unix_date("local_date"))
    rolling_window = rolling_window.rangeBetween(1 - days, Window.currentRow)
    return spreads.select(
        "node",
        "local_date",
        col("spread").alias("tb4"),
        count("*").over(rolling_window).alias("n_days"),
        avg("spread").over(rolling_window).alias(f"mean_{days}d"),
        F.max("spread").over(rolling_window).alias(f"max_{days}d"),
    )


def battery_spread_ranking(
    spark: SparkSession,
    source: Source,
    top: int = 10,
    snapshot: DateLike = SNAPSHOT_DATE,
) -> DataFrame:
    """Return the ``top`` battery nodes per month, ranked by mean day-ahead four-hour spread."""
    market_source = open_source(spark, source)
    selection = Selection.snapshot(snapshot)
    batteries = filter_standalone_batteries(
        market_source.raw("master_list", selection=selection)
    )
    resource_nodes = battery_nodes(
        batteries, market_source.raw("resource_nodes", selection=selection)
    )
    nodes = measure(resource_nodes.groupBy("node").agg(count("*").alias("n_batteries")))
    prices = dimension_join(
        _load_prices(spark, market_source, "da"), nodes, ["node"], "left_semi"
    )
    monthly_spreads = (
        full_day_spreads(interval_prices(prices), ["node"])
        .groupBy(trunc("local_date", "month").alias("month_start"), "node")
        .agg(avg("spread").alias("mean_tb4"), count("*").alias("n_days"))
    )
    order_by = [ranking_key(col("mean_tb4")).desc(), "node"]
    top_nodes = top_n(monthly_spreads, ["month_start"], order_by, top, "node_rank")
    return top_nodes.join(nodes.rows, "node").select(
        "month_start", "node_rank", "node", "mean_tb4", "n_days", "n_batteries"
    )


def perfect_foresight_arbitrage(
    spark: SparkSession,
    source: Source,
    storage_hours: int = 4,
    efficiency: float = 0.85,
) -> DataFrame:
    """Compute a battery's maximum day-ahead arbitrage revenue per MW for each node and day.

    Unlike the top-bottom spread, this requires charging before discharging, accounts for
    efficiency losses and allows multiple cycles.
    """
    prices = interval_prices(_load_prices(spark, source, "da"))
    return daily_arbitrage(prices, ["node"], storage_hours, efficiency)


def dispatch_backtest(
    spark: SparkSession, source: Source, hours: int = 4, history_days: int = 7
) -> DataFrame:
    """Backtest how much of each day's spread a battery captures when scheduled on past prices.

    At each node, the battery charges in the ``hours`` with the lowest mean price over the previous
    ``history_days`` complete days and discharges in those with the highest. ``best_spread`` is the
    perfect-foresight spread, and ``capture_to_date`` is the ratio of cumulative achieved spread to
    cumulative best spread.
    """
    prices = in_bounds_interval_prices(_load_prices(spark, source, "da"))
    dated_prices = prices.withColumn("local_date", clock.local_date("ts_utc"))
    node_window = Window.partitionBy("node").orderBy("local_date")
    lookback_window = node_window.rowsBetween(-history_days, -1)
    profile = col("profile")
    forecast = array(
        *(avg(profile[hour]).over(lookback_window) for hour in range(HOURS_PER_DAY))
    )

    def compare_forecasts(left: Column, right: Column) -> Column:
        """Sort ascending. The sort is stable, so ties within tolerance stay in hour order."""
        diff = left.expected - right.expected
        return when(F.abs(diff) > 1e-9, signum(diff)).otherwise(0).cast("int")

    sorted_by_forecast = array_sort(
        arrays_zip("expected", "profile"), compare_forecasts
    )["profile"]
    running_totals = (
        F.sum(name).over(node_window) for name in ("achieved_spread", "best_spread")
    )
    return (
        hourly_profiles(dated_prices, ["node", "local_date"])
        .withColumns(
            {
                "n_history": count("*").over(lookback_window).cast("int"),
                "expected": forecast,
            }
        )
        .filter(col("n_history") > 0)
        .select(
            "node",
            "local_date",
            "n_history",
            top_bottom_spread(sorted_by_forecast, lit(hours)).alias("achieved_spread"),
            top_bottom_spread(sort_array(profile), lit(hours)).alias("best_spread"),
        )
        .withColumn("capture_to_date", try_divide(*running_totals))
    )


def day_ahead_real_time_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the spread between hourly day-ahead and real-time prices by node and local month."""
    da, rt = col("da"), col("rt")
    hourly_prices = (
        _load_prices(spark, source)
        .groupBy("node", clock.utc_hour("ts_utc").alias("hour_start"))
        .agg(
            *(avg(when(col("market") == m, col("lmp"))).alias(m) for m in ("da", "rt"))
        )
        .filter(da.isNotNull() & rt.isNotNull())
    )
    return hourly_prices.groupBy(
        "node", clock.local_month("hour_start").alias("month_start")
    ).agg(
        count("*").alias("n_hours"),
        avg(da).alias("mean_da"),
        avg(rt).alias("mean_rt"),
        avg(F.abs(rt - da)).alias("mean_abs_spread"),
        F.max(rt - da).alias("max_rt_premium"),
    )


def hub_basis(spark: SparkSession, source: Source, hub: str = TRADING_HUB) -> DataFrame:
    """Summarize monthly basis risk: each node's day-ahead price minus the trading hub's."""
    prices = _load_prices(spark, source, "da")
    is_hub = col("node") == hub
    hub_prices = interval_prices(prices.filter(is_hub)).select(
        "ts_utc", col("lmp").alias("hub")
    )
    basis = col("lmp") - col("hub")
    return (
        interval_prices(prices.filter(~is_hub))
        .join(hub_prices, "ts_utc")
        .groupBy("node", clock.local_month("ts_utc").alias("month_start"))
        .agg(
            count("*").alias("n_intervals"),
            avg(basis).alias("mean_basis"),
            stddev_samp(basis).alias("stddev_basis"),
            F.min(basis).alias("min_basis"),
            F.max(basis).alias("max_basis"),
        )
    )


def hourly_price_shape(
    spark: SparkSession,
    source: Source,
    market: str | None = None,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute mean price, exact median and negative share by node, quarter and local hour.

    Nodes with more than ``crowded_rows`` prices are treated as skewed keys, and their medians are
    computed across multiple tasks.
    """
    group_keys = [*SERIES_KEYS, "quarter_start", "clock_hour"]
    lmp, weight = col("lmp"), col("copies")
    prices = (
        _load_prices(spark, source, market)
        .withColumn("quarter_start", trunc(clock.local_date("ts_utc"), "quarter"))
        .withColumn("clock_hour", clock.local_hour("ts_utc"))
    )

    def summarize(weighted_prices: DataFrame, median: Column) -> DataFrame:
        return weighted_prices.groupBy(*group_keys).agg(
            F.sum(weight).alias("n_prices"),
            (F.sum(lmp * weight) / F.sum(weight)).alias("mean_lmp"),
            median.alias("median_lmp"),
            (F.sum(when(lmp < 0, weight).otherwise(0)) / F.sum(weight)).alias(
                "negative_share"
            ),
        )

    unskewed_df, skewed_df = split_skewed_keys(
        prices.filter(lmp.isNotNull()), "node", crowded_rows
    )
    shapes = summarize(unskewed_df.withColumn("copies", lit(1)), F.median(lmp))
    if skewed_df is None:
        return shapes
    histogram = skewed_df.groupBy(*group_keys, "lmp").agg(count("*").alias("copies"))
    flagged = flag_median(histogram, group_keys, "lmp", "copies")
    return shapes.unionByName(summarize(flagged, avg(when(col("is_median"), lmp))))


def approx_price_percentiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = DURATION_CURVE_PERCENTILES,
    accuracy: int = 4_000,
) -> DataFrame:
    """Approximate the market-wide price duration curve per local month with a mergeable sketch.

    Every returned price occurs in the data, with a rank error of at most ``n_prices / accuracy``.
    """
    fractions = [percent / 100 for percent in percents]
    return (
        _load_prices(spark, source)
        .filter(col("lmp").isNotNull())
        .groupBy("market", clock.local_month("ts_utc").alias("month_start"))
        .agg(
            count("*").alias("n_prices"),
            percentile_approx("lmp", fractions, accuracy).alias("curve"),
        )
        .select(
            "*", inline(arrays_zip(lit(list(percents)), "curve")).alias("pct", "lmp")
        )
        .select("market", "month_start", "pct", "n_prices", "lmp")
    )


def price_spike_filter(
    spark: SparkSession, source: Source, sigmas: float = 3.0
) -> DataFrame:
    """Compute each node's real-time baseline price and spike count by iterative sigma clipping."""
    return trim_spikes(_load_prices(spark, source, "rt"), "node", "lmp", sigmas)
