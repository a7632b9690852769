"""Date-range reads of the raw tables.

Each read filters to ``start <= day < end`` and returns all columns. If ``end`` is omitted, the
range ends before today. Dates are local operating days, or UTC days for tables filtered by
timestamp. Sorting a large result requires a shuffle that few callers need, so only ``read_range``
supports it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmarket.edition import SNAPSHOT_DATE, YEAR_TO_DATE
from gridmarket.market import BATTERY, MAIN_AREA, SOLAR
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.joins import filter_by_keys, intersect_keys, union_keys
from gridmarket.periods import DateLike, DateRange
from gridmarket.session import resolve_output_dir
from gridmarket.sources.datasets import Selection
from gridmarket.sources.renewables import DecodedRenewables
from gridmarket.sources.warehouse import Source, open_source

YEAR_START = YEAR_TO_DATE.first

# Event-time column names used by the raw tables, from finest to coarsest granularity.
TIME_COLUMNS = (
    "intervalstarttime",
    "timestamp",
    "interval_start_utc",
    "date",
    "snapshot_date",
)


def read_range(
    spark: SparkSession,
    source: Source,
    dataset: str,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
    market: str | None = None,
    nodes: str | Iterable[str] | None = None,
    keys: DataFrame | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read a date range of any dataset, optionally filtered by ``keys`` and sorted by time."""
    selection = Selection.of(DateRange.of(start, end), nodes)
    df = open_source(spark, source).raw(dataset, market, selection)
    if keys is not None:
        df = filter_by_keys(df, keys)
    return df.orderBy(get_time_column(df)) if ordered else df


def get_time_column(raw: DataFrame) -> str:
    """Return the name of the column used to sort a raw table by time."""
    column_names = {name.lower() for name in raw.columns}
    return next(name for name in TIME_COLUMNS if name in column_names)


def read_energy_prices(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
    market: str = "da",
    nodes: str | Iterable[str] | None = None,
) -> DataFrame:
    """Read one market's prices by operating day for one node, a list of nodes or all nodes."""
    return read_range(spark, source, "energy_prices", start, end, market, nodes)


def read_energy_prices_rt(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read 5-minute real-time prices for all nodes, filtered by operating day."""
    return read_energy_prices(spark, source, start, end, "rt")


def read_as_prices(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
    market: str = "da",
) -> DataFrame:
    """Read one market's ancillary-service prices by operating day; 'rt' is the 15-minute market."""
    return read_range(spark, source, "as_prices", start, end, market)


def read_as_prices_rt(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read the 15-minute market's ancillary-service prices, filtered by operating day."""
    return read_as_prices(spark, source, start, end, "rt")


def read_contracted_volumes(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read the volumes awarded to batteries, filtered by operating day."""
    return read_range(spark, source, "contracted_volumes", start, end)


def read_index_capacity(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read the fleet's daily power and energy capacity."""
    return read_range(spark, source, "index_capacity", start, end)


def read_index_price(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read the prices paid to batteries, filtered by timestamp."""
    return read_range(spark, source, "index_price", start, end)


def read_index_revenue(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read 5-minute battery revenues, filtered by timestamp."""
    return read_range(spark, source, "index_revenue", start, end)


def read_index_volume(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read the volumes awarded to batteries, filtered by timestamp."""
    return read_range(spark, source, "index_volume", start, end)


def read_fuel_mix(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Read generation by fuel type, filtered by timestamp."""
    return read_range(spark, source, "fuel_mix", start, end)


def read_renewables(
    spark: SparkSession,
    source: Source,
    start: DateLike = YEAR_START,
    end: DateLike | None = None,
    target: str | None = None,
) -> DataFrame:
    """Read wind and solar forecasts and actuals from the landed files, filtered by operating day.

    Rows without an operating day fall back to the interval's local date. Files are decoded into
    the ``DecodedRenewables`` at ``target``, which also tracks rejected files. Later reads with the
    same target decode only new files and scan only the requested months.
    """
    decoded = DecodedRenewables(spark, resolve_output_dir(spark, target, "renewables"))
    decoded.take_in(open_source(spark, source).renewable_files())
    return decoded.rows(DateRange.of(start, end))


def read_unit_capabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Read the full plant registry, leaving its date columns as strings."""
    return open_source(spark, source).raw("unit_capabilities")


def prices_for_node_union(
    spark: SparkSession,
    source: Source,
    dates: DateRange = YEAR_TO_DATE,
    snapshot: DateLike = SNAPSHOT_DATE,
) -> DataFrame:
    """Return day-ahead prices at nodes mapped to a registered battery or a listed solar plant."""
    tables = open_source(spark, source)
    selection = Selection.snapshot(snapshot)
    batteries = tables.raw("unit_capabilities").filter(col("energy_source") == BATTERY)
    solar = tables.raw("master_list", selection=selection).filter(
        col("energy_source") == SOLAR
    )
    resources = union_keys(batteries.select("resource_id"), solar.select("resource_id"))
    node_map = tables.raw("resource_nodes", selection=selection).select(
        "resource_id", "node_id"
    )
    nodes = (
        node_map.distinct()
        .join(resources, "resource_id")
        .select(col("node_id").alias("node"))
    )
    prices = read_range(
        spark, tables, "energy_prices", dates.first, dates.final, "da", keys=nodes
    )
    return prices.select(
        "node", "intervalstarttime", "opr_dt", "lmp", "congestion_price"
    )


def revenue_for_resource_intersection(
    spark: SparkSession,
    source: Source,
    dates: DateRange = YEAR_TO_DATE,
    snapshot: DateLike = SNAPSHOT_DATE,
    area: str = MAIN_AREA,
    zone: str = "SOUTH",
) -> DataFrame:
    """Return revenue for resources registered as batteries in ``area`` and located in ``zone``."""
    tables = open_source(spark, source)
    batteries = tables.raw("unit_capabilities").filter(
        (col("energy_source") == BATTERY) & (col("baa_id") == area)
    )
    master_list = tables.raw("master_list", selection=Selection.snapshot(snapshot))
    resources = intersect_keys(
        batteries.select("resource_id"),
        master_list.filter(col("zone") == zone).select("resource_id"),
    )
    revenue = read_range(
        spark, tables, "index_revenue", dates.first, dates.final, keys=resources
    )
    return revenue.select(
        col("timestamp").alias("ts_utc"), "resource_id", "market", "revenue"
    )


def stack_index_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Union the revenue, volume and price tables, tagging each row with its ``source_table``."""
    tables = open_source(spark, source)
    combined = union_by_name(
        tables.raw(name).select(lit(name).alias("source_table"), "*")
        for name in ("index_revenue", "index_volume", "index_price")
    )
    return combined.withColumnsRenamed({"timestamp": "ts_utc", "date": "local_date"})
