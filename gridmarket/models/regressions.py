"""Per-node and per-battery least-squares regressions, solved from aggregated moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_r2,
    regr_slope,
    var_pop,
    when,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import MW_PER_GW, has_variance
from gridmarket.market import HUB_REGION, MAIN_AREA, SYSTEM_HUB
from gridmarket.operators.demand import mean_readings
from gridmarket.operators.prices import interval_prices, in_bounds_interval_prices
from gridmarket.operators.spreads import full_day_spreads
from gridmarket.sources.datasets import Selection
from gridmarket.sources.warehouse import Source, open_source

MIN_DAYS = 5

# Two regressors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def price_net_load_regression(
    spark: SparkSession, source: Source, area: str = MAIN_AREA
) -> DataFrame:
    """Regress each node's day-ahead price on ``area``'s hourly net load, in $/MWh per GW.

    The fit is null if net load is constant. ``r_squared`` is also null if the price is constant.
    """
    warehouse = open_source(spark, source)
    hour_start = clock.utc_hour("ts_utc")
    load, fuel_mix = (
        warehouse.cleaned(name)
        .filter(col("baa_id") == area)
        .withColumn("hour_start", hour_start)
        for name in ("area_load", "fuel_mix")
    )
    net_gw = (col("load_mw") - col("solar") - col("wind")) / MW_PER_GW
    hourly_net_load = mean_readings(load, fuel_mix, ["hour_start"]).select(
        "hour_start", net_gw.alias("gw")
    )
    return (
        in_bounds_interval_prices(warehouse.cleaned("energy_prices", "da"))
        .withColumn("hour_start", hour_start)
        .join(hourly_net_load.filter(col("gw").isNotNull()), "hour_start")
        .groupBy("node")
        .agg(
            count("*").alias("n_hours"),
            when(has_variance("gw"), regr_slope("lmp", "gw")).alias("slope"),
            when(has_variance("gw"), regr_intercept("lmp", "gw")).alias("intercept"),
            when(has_variance("gw") & has_variance("lmp"), regr_r2("lmp", "gw")).alias(
                "r_squared"
            ),
        )
    )


def revenue_driver_regression(
    spark: SparkSession,
    source: Source,
    node: str = SYSTEM_HUB,
    region: str = HUB_REGION,
) -> DataFrame:
    """Regress each battery's daily revenue on the hub's four-hour spread and the regulation price.

    The coefficients are null if there are fewer than five days or no unique solution.
    """
    warehouse = open_source(spark, source)
    hub_prices = interval_prices(
        warehouse.cleaned("energy_prices", "da", Selection.of(None, node))
    )
    regulation_prices = (
        warehouse.cleaned("as_prices", "da")
        .filter(col("anc_region") == region)
        .groupBy(col("operating_date").alias("local_date"))
        .agg(avg(col("reg_up") + col("reg_down")).alias("regulation"))
    )
    daily_df = (
        warehouse.raw("index_revenue")
        .groupBy("resource_id", col("date").alias("local_date"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(
            full_day_spreads(hub_prices, []).join(regulation_prices, "local_date"),
            "local_date",
        )
        .dropna()
    )
    var_s = var_pop("spread")
    var_r = var_pop("regulation")
    cov_sr = covar_pop("spread", "regulation")
    cov_s = covar_pop("spread", "revenue")
    cov_r = covar_pop("regulation", "revenue")
    determinant = var_s * var_r - cov_sr * cov_sr
    is_full_rank = has_variance("spread") & has_variance("regulation")
    is_full_rank &= determinant > COLLINEARITY_TOLERANCE * var_s * var_r
    divisor = when((count("*") >= MIN_DAYS) & is_full_rank, determinant)
    spread_coef = (cov_s * var_r - cov_r * cov_sr) / divisor
    regulation_coef = (cov_r * var_s - cov_s * cov_sr) / divisor
    explained_mean = spread_coef * avg("spread") + regulation_coef * avg("regulation")
    return daily_df.groupBy("resource_id").agg(
        count("*").alias("n_days"),
        (avg("revenue") - explained_mean).alias("intercept"),
        spread_coef.alias("spread_coef"),
        regulation_coef.alias("regulation_coef"),
    )
