"""Price aggregations shared by several analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    floor,
    pmod,
    posexplode,
    size,
    timestamp_micros,
    unix_micros,
)

from gridmarket.functions import clock
from gridmarket.market import PRICE_CAP, PRICE_FLOOR

HOURS_PER_DAY = 24


def interval_prices(prices: DataFrame, value: str = "lmp") -> DataFrame:
    """Deduplicate hourly prices to one per ``node`` and ``ts_utc`` by averaging non-null values.

    Duplicates are aggregated before the shuffle, so a node's downstream row count depends on the
    date range and not on how often it was delivered. Each day is shuffled as one wide row, which
    is far cheaper than 24 rows and co-locates its hours for later daily aggregations. Timestamps
    that are not on the hour get separate rows.
    """
    micros = unix_micros("ts_utc")
    hour = floor(
        pmod(micros, HOURS_PER_DAY * clock.MICROS_PER_HOUR) / clock.MICROS_PER_HOUR
    )
    hour_offset = col("_hour") * clock.MICROS_PER_HOUR
    return (
        prices.withColumn("_hour", hour)
        .groupBy("node", (micros - hour_offset).alias("_origin"))
        .agg(_means_by_hour(value).alias("_means"))
        .select("node", "_origin", posexplode("_means").alias("_hour", value))
        .filter(col(value).isNotNull())
        .withColumn("ts_utc", timestamp_micros(col("_origin") + hour_offset))
        .select("node", "ts_utc", value)
    )


def _means_by_hour(value: str) -> Column:
    """Build an aggregate expression: an array of the mean ``value`` per ``_hour`` from 0 to 23."""
    hours = range(HOURS_PER_DAY)
    return array(*(expr(f"avg(IF(_hour = {hour}, {value}, NULL))") for hour in hours))


def in_bounds_interval_prices(prices: DataFrame) -> DataFrame:
    """Apply ``interval_prices`` to the rows between the bid floor and cap, for model fitting."""
    return interval_prices(prices.filter(col("lmp").between(PRICE_FLOOR, PRICE_CAP)))


def hourly_profiles(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``profile``: an array of its mean price for local hours 0 to 23.

    Groups with a missing hour are dropped.
    """
    return (
        prices.withColumn("_hour", clock.local_hour("ts_utc"))
        .groupBy(*keys)
        .agg(array_compact(_means_by_hour("lmp")).alias("profile"))
        .filter(size("profile") == HOURS_PER_DAY)
    )
