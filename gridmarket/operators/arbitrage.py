"""Optimal battery dispatch with perfect foresight of the day's prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
)

from gridmarket.functions import clock


def daily_arbitrage(
    hourly_prices: DataFrame, keys: Sequence[str], storage_hours: int, efficiency: float
) -> DataFrame:
    """Return ``n_hours`` and the maximum ``profit`` in dollars per MW for each local day.

    The battery starts and ends the day empty. Each hour it idles, charges 1 MWh at the price, or
    discharges 1 MWh at ``efficiency`` times the price. The input has one row per series and hour,
    so each day is a small array, solved by dynamic programming over the state of charge (SoC).
    """
    if storage_hours < 1 or not 0 < efficiency <= 1:
        raise ValueError(
            "a battery stores at least one hour, at an efficiency in (0, 1]"
        )
    soc_levels = range(storage_hours + 1)

    def update_profits(profits: Column, hour: Column) -> Column:
        price = hour["lmp"]
        next_profits = []
        for soc in soc_levels:
            charge = [profits[soc - 1] - price] if soc > 0 else []
            discharge = (
                [profits[soc + 1] + efficiency * price] if soc < storage_hours else []
            )
            next_profits.append(greatest(profits[soc], *charge, *discharge))
        return array(*next_profits)

    initial_profits = lit([0.0] + [float("-inf")] * storage_hours)
    hours = sort_array(collect_list(struct("ts_utc", "lmp")))
    return hourly_prices.groupBy(
        *keys, clock.local_date("ts_utc").alias("local_date")
    ).agg(
        count("*").alias("n_hours"),
        aggregate(hours, initial_profits, update_profits)[0].alias("profit"),
    )
