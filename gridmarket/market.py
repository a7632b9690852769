"""Wholesale market constants and conventions shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MARKET_ZONE = "America/Los_Angeles"

# Default hubs, region and area for the standard reports.
SYSTEM_HUB = "DGAP_CISO-APND"
TRADING_HUB = "TH_MIDVALE_GEN-APND"
HUB_REGION = "AS_SYSTEM_EXP"
MAIN_AREA = "MAIN"

# Energy source codes in the plant registry. LESR is "limited energy storage resource".
BATTERY = "LESR"
SOLAR = "SUN"

# Bid floor and cap in $/MWh. A price outside this range is a data error.
PRICE_FLOOR = -150.0
PRICE_CAP = 2000.0

# Incorrect labels that the source data uses for non-spinning reserve awards.
MISLABELLED_RESERVES = ("fmm nr", "ifm nr")


@dataclass(frozen=True)
class Market:
    """An energy market's internal name, operator run ID and interval length."""

    name: str
    run_id: str
    minutes: int


DAY_AHEAD = Market("da", "DAM", 60)
REAL_TIME = Market("rt", "RTM", 5)
MARKETS = (DAY_AHEAD, REAL_TIME)


def select_markets(name: str | None) -> tuple[Market, ...]:
    """Return the market matching ``name``, or both markets if ``name`` is ``None``."""
    selected = tuple(market for market in MARKETS if name in (None, market.name))
    if not selected:
        raise ValueError(f"unknown market {name!r}: expected 'da' or 'rt'")
    return selected


def market_name(run_id_col: str = "market_run_id") -> Column:
    """Map a run ID column to 'da' or 'rt', or to null for any other run."""
    run_id = col(run_id_col)
    return when(run_id == DAY_AHEAD.run_id, DAY_AHEAD.name).when(
        run_id == REAL_TIME.run_id, REAL_TIME.name
    )


def interval_minutes(market: Column) -> Column:
    """The interval length for a column of market names; null for an unknown market."""
    return when(market == DAY_AHEAD.name, DAY_AHEAD.minutes).when(
        market == REAL_TIME.name, REAL_TIME.minutes
    )
