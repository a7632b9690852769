"""Jobs that analyse load, net load, and wind and solar output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    posexplode,
    trunc,
    try_divide,
    when,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import weighted_mean
from gridmarket.market import MAIN_AREA
from gridmarket.operators import demand
from gridmarket.operators.prices import interval_prices
from gridmarket.operators.resampling import resample
from gridmarket.sources.warehouse import Source, open_source

FORECAST_RUN, OUTCOME_RUN = "DAM", "ACTUAL"


def net_load(spark: SparkSession, source: Source, on: str = "local_time") -> DataFrame:
    """Compute load minus solar and wind for each matching pair of readings in an area.

    Pass ``on='ts_utc'`` to distinguish the two occurrences of the hour repeated when DST ends.
    """
    market_source = open_source(spark, source)
    joined = demand.net_load(
        market_source.cleaned("area_load"), market_source.cleaned("fuel_mix"), on=on
    )
    return joined.select("baa_id", on, "net_load")


def resample_load(
    spark: SparkSession,
    source: Source,
    freqs: Sequence[str] = ("hour", "day", "month", "quarter"),
) -> DataFrame:
    """Resample each area's load to local-time bins, keeping empty bins to show missing readings."""
    load = open_source(spark, source).cleaned("area_load")
    readings = load.select(
        "baa_id",
        clock.local_time("ts_utc").alias("local_time"),
        col("load_mw").alias("load"),
    )
    return resample(readings, ["load"], freqs, keys=["baa_id"]).select(
        "baa_id",
        "freq",
        "bin_label",
        col("load_count").alias("n_values"),
        "load_sum",
        "load_mean",
        "load_min",
        "load_max",
    )


def net_load_ramps(spark: SparkSession, source: Source, hours: int = 3) -> DataFrame:
    """Compute each area's daily min and max net load and the largest ramp-up starting that day."""
    market_source = open_source(spark, source)
    readings = demand.mean_readings(
        market_source.cleaned("area_load"),
        market_source.cleaned("fuel_mix"),
        ["baa_id", "ts_utc"],
    )
    # Each reading is the start of one ramp and the end of the ramp that began ``hours`` earlier.
    ramp_starts = array("ts_utc", clock.add_minutes("ts_utc", -60 * hours))
    net_load_mw = col("load_mw") - demand.solar_and_wind()
    is_ramp_start = col("role") == 0
    ramps = (
        readings.select("*", posexplode(ramp_starts).alias("role", "start"))
        .groupBy("baa_id", "start")
        .agg(
            F.max(when(is_ramp_start, net_load_mw)).alias("opening"),
            F.max(when(~is_ramp_start, net_load_mw)).alias("closing"),
        )
        .filter(col("opening").isNotNull())
    )
    return ramps.groupBy("baa_id", clock.local_date("start").alias("local_date")).agg(
        F.min("opening").alias("min_net_load"),
        F.max("opening").alias("max_net_load"),
        F.max(col("closing") - col("opening")).alias("max_ramp"),
    )


def net_load_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's mean load and net load by quarter and local hour of day.

    The midday dip caused by solar (the duck curve) creates the price spreads that batteries trade.
    Each interval with both readings is counted once, even if it has duplicate records.
    """
    market_source = open_source(spark, source)
    readings = demand.mean_readings(
        market_source.cleaned("area_load"),
        market_source.cleaned("fuel_mix"),
        ["baa_id", "ts_utc"],
    )
    return readings.groupBy(
        "baa_id",
        trunc(clock.local_date("ts_utc"), "quarter").alias("quarter_start"),
        clock.local_hour("ts_utc").alias("clock_hour"),
    ).agg(
        count("*").alias("n_intervals"),
        avg("load_mw").alias("mean_load"),
        avg(col("load_mw") - demand.solar_and_wind()).alias("mean_net_load"),
    )


def solar_capture_price(
    spark: SparkSession, source: Source, area: str = MAIN_AREA
) -> DataFrame:
    """Compute each node's monthly day-ahead price, weighted by ``area``'s solar output.

    ``capture_rate`` is its ratio to the unweighted monthly mean, and falls as midday solar grows.
    """
    market_source = open_source(spark, source)
    solar_weights = (
        market_source.cleaned("fuel_mix")
        .filter((col("baa_id") == area) & col("solar").isNotNull())
        .groupBy(clock.utc_hour("ts_utc").alias("hour_start"))
        .agg(greatest(avg("solar"), lit(0.0)).alias("weight"))
    )
    return (
        interval_prices(market_source.cleaned("energy_prices", "da"))
        .withColumn("hour_start", clock.utc_hour("ts_utc"))
        .join(solar_weights, "hour_start")
        .groupBy("node", clock.local_month("ts_utc").alias("month_start"))
        .agg(
            count("*").alias("n_hours"),
            avg("lmp").alias("mean_price"),
            weighted_mean(col("lmp"), col("weight")).alias("capture_price"),
        )
        .withColumn("capture_rate", try_divide("capture_price", "mean_price"))
    )


def renewable_forecast_error(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly bias and MAE of each hub's day-ahead wind and solar forecasts.

    Each hour is counted once, even if it is duplicated across landed files.
    """
    series_keys = ["trading_hub", "renewable_type"]
    run_id = col("market_run_id")
    forecast, actual = (
        avg(when(run_id == r, col("mw"))) for r in (FORECAST_RUN, OUTCOME_RUN)
    )
    hourly_errors = (
        open_source(spark, source)
        .cleaned("renewables")
        .dropna(subset=[*series_keys, "ts_utc"])
        .groupBy(*series_keys, "ts_utc")
        .agg((forecast - actual).alias("error"))
        .filter(col("error").isNotNull())
    )
    return hourly_errors.groupBy(
        *series_keys, clock.local_month("ts_utc").alias("month_start")
    ).agg(
        count("*").alias("n_hours"),
        avg("error").alias("bias_mw"),
        avg(F.abs("error")).alias("mae_mw"),
    )
