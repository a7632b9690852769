"""The battery revenue index and views of its underlying settlement labels and volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gridmarket.functions import clock
from gridmarket.functions.labels import (
    BY_MARKET,
    BY_RUN,
    BY_SERVICE,
    COARSE,
    ServiceGrouping,
    display_label,
)
from gridmarket.functions.numeric import total
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.revenue import long_index, wide_index
from gridmarket.sources.warehouse import Source, open_source

# Market products that batteries can be awarded.
AWARD_LABELS = (
    *(
        f"{run} {product}"
        for run in ("ifm", "fmm")
        for product in ("energy", "ru", "rd", "sr", "nsr")
    ),
    "rtd energy",
    "ruc energy",
)


def revenue_index(
    spark: SparkSession,
    source: Source,
    norm: str = "mw",
    grouping: ServiceGrouping = BY_MARKET,
    on: str = "local_time",
    services: Sequence[str] | None = None,
) -> DataFrame:
    """Compute fleet revenue per unit of capacity for each 5-minute interval, by service group.

    ``norm`` is 'mw' for power capacity or 'mwh' for storage capacity. Both occurrences of the
    repeated DST fall-back hour are summed unless ``on`` is 'ts_utc'. ``services`` specifies the
    pivot columns up front.
    """
    market_source = open_source(spark, source)
    revenue = market_source.cleaned("index_revenue")
    capacity = market_source.cleaned("index_capacity")
    return wide_index(revenue, capacity, norm, grouping, on, services)


def revenue_index_per_mwh(
    spark: SparkSession, source: Source, norm: str = "mwh"
) -> DataFrame:
    """Compute the index per MWh of storage, grouped into energy and ancillary services."""
    return revenue_index(spark, source, norm, COARSE)


def revenue_index_by_service(
    spark: SparkSession, source: Source, norm: str = "mw"
) -> DataFrame:
    """Compute the index in long format, broken down by energy run and ancillary service."""
    market_source = open_source(spark, source)
    return long_index(
        market_source.cleaned("index_revenue"),
        market_source.cleaned("index_capacity"),
        norm,
    )


def market_label_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each settlement label in use with its row count, groupings and display label.

    Useful for spotting misspelled labels, which the index silently counts as ancillary services.
    """
    market_source = open_source(spark, source)
    labels = union_by_name(
        market_source.raw(name).select("market")
        for name in ("index_revenue", "index_volume", "index_price")
    )
    return (
        labels.filter(col("market").isNotNull())
        .groupBy("market")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "service": BY_SERVICE.classify("market"),
                "run_group": BY_RUN.classify("market"),
                "default_group": BY_MARKET.classify("market"),
                "coarse_group": COARSE.classify("market"),
                "display_label": display_label("market"),
            }
        )
    )


def volume_pivot(
    spark: SparkSession, source: Source, labels: Sequence[str] = AWARD_LABELS
) -> DataFrame:
    """Pivot the fleet's awarded MW to one row per local start time and one column per label.

    A value is null if there is no award. An award with a null volume counts as 0.
    """
    awards = (
        open_source(spark, source)
        .cleaned("contracted_volumes")
        .filter(col("market").isin(*labels))
        .groupBy("ts_utc", "market")
        .agg(total("volume_mw").alias("volume_mw"))
    )
    pivot_columns = (
        F.sum(when(col("market") == label, col("volume_mw"))).alias(
            label.replace(" ", "_")
        )
        for label in labels
    )
    return awards.groupBy(clock.local_time("ts_utc").alias("local_time")).agg(
        *pivot_columns
    )
