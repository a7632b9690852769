"""Numeric expressions that follow the market's conventions for nulls and units."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, rint, try_divide, when

KW_PER_MW = 1_000
MW_PER_GW = 1_000
MWH_PER_TWH = 1_000_000
DAYS_PER_YEAR = 365


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0.0))


def total(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return sum((coalesce_zero(column) for column in columns), lit(0.0))


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: weighted mean of the non-null values; null if their weights sum to 0."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def has_variance(value: Column | str) -> Column:
    """Aggregate function: check if values differ by more than a mean's floating-point error."""
    return F.max(value) - F.min(value) > 1e-12 * F.max(F.abs(value))


def deterministic_sum(value: Column, decimals: int) -> Column:
    """Aggregate function: sum the values rounded to ``decimals``, independently of row order.

    Doubles add integers exactly up to 2^53, which is far cheaper than decimal arithmetic.
    """
    return F.sum(rint(value * 10.0**decimals)) / 10.0**decimals


def ranking_key(value: Column) -> Column:
    """Quantize ``value`` in steps of about 1e-10, so floating-point error does not break ties.

    The step is a power of two because decimal values often fall exactly between decimal steps.
    """
    return rint(value * 2.0**33)


def pct_change(old_value: Column, new_value: Column) -> Column:
    """Return the percent change from the signed base (-10 to -20 is +100); null if it is 0."""
    return try_divide(100 * (new_value - old_value), old_value)


def annualise_per_kw(dollars_per_mw: Column, days: Column) -> Column:
    """Convert revenue per MW over ``days`` days to dollars per kW-year."""
    return try_divide(dollars_per_mw * DAYS_PER_YEAR, days) / KW_PER_MW
