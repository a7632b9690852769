"""Top-bottom spreads: the gain from buying a day's lowest-priced hours and selling its highest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import array_sum
from gridmarket.market import MARKETS
from gridmarket.operators.ranking import top_n

# Number of salt buckets per series and day, used to pre-aggregate the extreme prices.
DAY_SALT_BUCKETS = 4_096


def interval_count(hours: int, resolution: int) -> int:
    """Return the number of ``resolution``-minute intervals on each side of a spread of ``hours``."""
    n = hours * (60 // resolution) if resolution > 0 else 0
    if n < 1:
        raise ValueError(
            f"{hours} hour(s) hold no interval at a {resolution}-minute resolution"
        )
    return n


def market_interval_count(hours: int) -> Column:
    """Return ``interval_count`` at the resolution of each row's ``market``."""
    return coalesce(
        *(
            when(col("market") == m.name, interval_count(hours, m.minutes))
            for m in MARKETS
        )
    )


def daily_spreads(
    prices: DataFrame,
    keys: Sequence[str],
    interval_counts: Mapping[str, Column | int],
    value: str = "lmp",
) -> DataFrame:
    """Compute the sum of each local day's ``n`` highest prices minus the sum of its ``n`` lowest.

    ``interval_counts`` maps an output column to its ``n``: a number or an expression over ``keys``.
    Returns ``keys``, ``local_date``, ``n_rows`` and those columns. Equal prices count
    separately and the top and bottom may overlap, so a day of at most ``n`` prices has a spread
    of 0. A day with a null price has a null spread.

    Each day is salted by input partition, and each bucket keeps only its highest and lowest prices.
    A node with millions of duplicate rows is therefore never collected in one task.
    """
    day_keys = [*keys, "local_date"]
    max_n = array_max(array(*(lit(n) for n in interval_counts.values())))
    sorted_prices = col("_ordered")
    extremes = concat(_lowest_n(sorted_prices, max_n), _highest_n(sorted_prices, max_n))
    partial_aggs = (
        prices.withColumn("local_date", clock.local_date("ts_utc"))
        .withColumn("_slice", spark_partition_id() % DAY_SALT_BUCKETS)
        .groupBy(*day_keys, "_slice")
        .agg(
            count("*").alias("n_rows"),
            sort_array(collect_list(value)).alias("_ordered"),
        )
        .select(
            *day_keys,
            "n_rows",
            (size(sorted_prices) == col("n_rows")).alias("_complete"),
            when(size(sorted_prices) > 2 * max_n, extremes)
            .otherwise(sorted_prices)
            .alias("_ends"),
        )
    )
    daily_aggs = partial_aggs.groupBy(*day_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        bool_and("_complete").alias("_complete"),
        sort_array(flatten(collect_list("_ends"))).alias("_ordered"),
    )
    spreads = (
        when(col("_complete"), top_bottom_spread(sorted_prices, lit(n))).alias(name)
        for name, n in interval_counts.items()
    )
    return daily_aggs.select(*day_keys, "n_rows", *spreads)


def _lowest_n(sorted_prices: Column, n: Column) -> Column:
    return F.slice(sorted_prices, 1, n)


def _highest_n(sorted_prices: Column, n: Column) -> Column:
    return F.slice(sorted_prices, greatest(size(sorted_prices) - n + 1, lit(1)), n)


def top_bottom_spread(sorted_prices: Column, n: Column) -> Column:
    """Return the sum of an array's last ``n`` values minus the sum of its first ``n``.

    Both sums use the same order, so rounding cannot make the spread of a sorted array negative.
    """
    return array_sum(_highest_n(sorted_prices, n)) - array_sum(
        _lowest_n(sorted_prices, n)
    )


def full_day_spreads(
    hourly_prices: DataFrame, keys: Sequence[str], hours: int = 4
) -> DataFrame:
    """Compute the ``spread`` of each day with enough prices that the top and bottom do not overlap.

    The input has one price per series and hour, so a day is a short array and needs no salting.
    """
    n = interval_count(hours, 60)
    sorted_prices = col("_ordered")
    return (
        hourly_prices.groupBy(*keys, clock.local_date("ts_utc").alias("local_date"))
        .agg(sort_array(collect_list("lmp")).alias("_ordered"))
        .filter(size(sorted_prices) >= 2 * n)
        .select(
            *keys,
            "local_date",
            top_bottom_spread(sorted_prices, lit(n)).alias("spread"),
        )
    )


def top_and_bottom_prices(prices: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return each local day's ``n`` highest and lowest prices, with ``side`` and ``price_rank``.

    Rank 1 is the most extreme price, and ties go to the earlier interval on both sides.
    """
    prices_by_side = prices.filter(col("lmp").isNotNull()).select(
        *keys,
        clock.local_date("ts_utc").alias("local_date"),
        explode(lit(["top", "bottom"])).alias("side"),
        "ts_utc",
        "lmp",
    )
    sort_key = when(col("side") == "top", -col("lmp")).otherwise(col("lmp"))
    return top_n(
        prices_by_side,
        [*keys, "local_date", "side"],
        [sort_key, "ts_utc"],
        n,
        "price_rank",
    )
