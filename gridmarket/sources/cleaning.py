"""Cleaning transformations, one per raw table.

Interval tables get ``ts_utc``, the interval start timestamp, and ``local_time``, its wall-clock
equivalent. Redundant interval columns are dropped and unknown columns pass through. Duplicates,
corrections and rows with null values are retained, so each analysis decides how to handle them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gridmarket.functions import clock
from gridmarket.market import BATTERY, MARKETS, MISLABELLED_RESERVES, market_name
from gridmarket.operators.fleet import REGISTRY_DATE_COLUMNS
from gridmarket.operators.frames import first_per_group
from gridmarket.sources import schemas
from gridmarket.sources.schemas import TableSchema, quoted

# The master-list columns that describe a battery.
BATTERY_ATTRIBUTES = (
    "resource_id",
    "gen_unit_name",
    "net_dependable_capacity",
    "nameplate_capacity",
    "owner_or_qf",
    "energy_source",
    "zone",
    "pto_area",
    "cod",
    "baa_id",
    "udc",
)


def _project(raw: DataFrame, schema: TableSchema, *columns: Column | str) -> DataFrame:
    extra_cols = (quoted(name) for name in raw.columns if name not in schema.columns)
    return raw.select(*columns, *extra_cols)


def _timestamp_columns(ts_col: str) -> tuple[Column, Column]:
    return clock.local_time(ts_col).alias("local_time"), col(ts_col).alias("ts_utc")


def _area_timestamp_columns() -> tuple[Column, Column]:
    return (
        clock.parse_local_time_prefix("interval_start_local").alias("local_time"),
        col("interval_start_utc").alias("ts_utc"),
    )


def _clean_prices(
    raw: DataFrame, schema: TableSchema, location_col: str, *value_cols: str
) -> DataFrame:
    return _project(
        raw.filter(col("market_run_id").isin(*(market.run_id for market in MARKETS))),
        schema,
        market_name().alias("market"),
        location_col,
        *_timestamp_columns("intervalstarttime"),
        *value_cols,
        col("opr_dt").alias("operating_date"),
    )


def _clean_awards(
    raw: DataFrame, schema: TableSchema, *value_cols: Column | str
) -> DataFrame:
    return _project(
        raw,
        schema,
        *_timestamp_columns("timestamp"),
        "resource_id",
        "market",
        *value_cols,
    )


def clean_energy_prices(raw: DataFrame) -> DataFrame:
    """Clean day-ahead and real-time nodal prices, setting ``market`` to 'da' or 'rt'."""
    value_cols = "lmp", "congestion_price", "ingested_at"
    return _clean_prices(raw, schemas.ENERGY_PRICES, "node", *value_cols)


def clean_as_prices(raw: DataFrame) -> DataFrame:
    """Clean day-ahead and 15-minute regulation prices, setting ``market`` to 'da' or 'rt'."""
    return _clean_prices(raw, schemas.AS_PRICES, "anc_region", "reg_up", "reg_down")


def clean_index_revenue(raw: DataFrame) -> DataFrame:
    return _clean_awards(raw, schemas.INDEX_REVENUE, "revenue", "ingested_at")


def clean_index_price(raw: DataFrame) -> DataFrame:
    return _clean_awards(raw, schemas.INDEX_PRICE, "price", "price_unit")


def clean_index_volume(raw: DataFrame) -> DataFrame:
    return _clean_awards(raw, schemas.INDEX_VOLUME, "volume_mw")


def drop_mislabelled_reserves(awards: DataFrame) -> DataFrame:
    """Filter out awards with an incorrect reserve label. Rows with a null label are kept."""
    label = col("market")
    return awards.filter(label.isNull() | ~label.isin(*MISLABELLED_RESERVES))


def clean_contracted_volumes(raw: DataFrame) -> DataFrame:
    awards = drop_mislabelled_reserves(raw)
    operating_date = col("date").alias("operating_date")
    return _clean_awards(awards, schemas.INDEX_VOLUME, "volume_mw", operating_date)


def clean_index_capacity(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed("date", "local_date")


def clean_area_load(raw: DataFrame) -> DataFrame:
    """Clean load readings, using the local time reported by each area."""
    load = col("load").alias("load_mw")
    return _project(raw, schemas.AREA_LOAD, "baa_id", *_area_timestamp_columns(), load)


def clean_fuel_mix(raw: DataFrame) -> DataFrame:
    """Clean generation by fuel type, using the local time reported by each area."""
    return _project(
        raw,
        schemas.FUEL_MIX,
        "baa_id",
        *_area_timestamp_columns(),
        "solar",
        "wind",
        "natural_gas",
    )


def with_operating_day(renewables: DataFrame) -> DataFrame:
    """Fill null ``opr_dt`` values with the local date of the interval."""
    operating_date = coalesce("opr_dt", clock.local_date("intervalstarttime"))
    return renewables.withColumn("opr_dt", operating_date)


def clean_renewables(raw: DataFrame) -> DataFrame:
    """Clean wind and solar forecasts and actuals, keeping the source file name if available."""
    source_file = (
        col("file_name") if "file_name" in raw.columns else lit(None).cast("string")
    )
    return raw.select(
        source_file.alias("file_name"),
        *_timestamp_columns("intervalstarttime"),
        "trading_hub",
        "renewable_type",
        "market_run_id",
        "mw",
        "note",
        col("opr_dt").alias("operating_date"),
    )


def clean_unit_capabilities(raw: DataFrame) -> DataFrame:
    """Parse the registry's date strings. Values such as 'TBD' become null and the row is kept."""
    return raw.withColumns(
        {name: clock.parse_registry_time(name) for name in REGISTRY_DATE_COLUMNS}
    )


def filter_standalone_batteries(master_list: DataFrame) -> DataFrame:
    """Filter the master list to commissioned batteries that are not aggregates of other units."""
    return master_list.filter(
        (col("resource_agg_type") == "N")
        & (col("energy_source") == BATTERY)
        & col("cod").isNotNull()
    )


def clean_master_list(raw: DataFrame) -> DataFrame:
    """Deduplicate to the first qualifying row per standalone battery and snapshot."""
    batteries = filter_standalone_batteries(raw)
    deduplicated = first_per_group(
        batteries, ["resource_id", "snapshot_date"], ["row_no"]
    )
    return deduplicated.select(*BATTERY_ATTRIBUTES, "snapshot_date")


def clean_resource_nodes(raw: DataFrame) -> DataFrame:
    """Return the resource-to-node mapping unchanged."""
    return raw
