"""Build the cleaned tables.

Each job writes to the store at ``target`` and returns the rows read back from it. A rerun with the
same target reuses completed data, adds missing data and redoes interrupted writes.
An unreadable raw file fails the job before anything is written, except for wind and solar files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, trunc

from gridmarket.edition import FLEET_HISTORY, HISTORY, SNAPSHOT_DATE, YEAR_TO_DATE
from gridmarket.functions import clock
from gridmarket.market import SYSTEM_HUB, Market
from gridmarket.operators.fleet import battery_nodes
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.joins import filter_by_keys
from gridmarket.periods import DateLike, DateRange, as_date
from gridmarket.session import resolve_output_dir, run_concurrently
from gridmarket.sources.cleaning import filter_standalone_batteries
from gridmarket.sources.coverage import Coverage
from gridmarket.sources.datasets import DATASETS, SELECT_ALL, STORED_TABLES, Selection
from gridmarket.sources.files import deliver
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.warehouse import Source

INTERVAL_TABLES = (
    "energy_prices_da",
    "energy_prices_rt",
    "as_prices_da",
    "as_prices_rt",
    "index_revenue",
    "index_price",
    "index_volume",
    "contracted_volumes",
    "area_load",
    "fuel_mix",
)


def curate(
    spark: SparkSession,
    source: Source | None,
    target: str | None,
    dataset: str,
    selection: Selection = SELECT_ALL,
    market: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Build or reuse a dataset's cleaned table, from ``files`` if given, else from ``source``."""
    store = CuratedStore(
        spark, resolve_output_dir(spark, target, dataset), source, {dataset: files}
    )
    return store.cleaned(dataset, market, selection).drop("operating_date")


def warehouse_price_pull(
    spark: SparkSession,
    source: Source | None,
    target: str | None = None,
    market: str | None = None,
    nodes: str | Iterable[str] = SYSTEM_HUB,
    dates: DateRange = YEAR_TO_DATE,
) -> DataFrame:
    """Load prices for ``nodes``, cheapest source first: cleaned table, landed files, warehouse.

    Warehouse extracts are landed as raw Parquet before cleaning. Pass ``source=None`` to run
    offline against the data already in ``target``.
    """
    store = CuratedStore(
        spark, resolve_output_dir(spark, target, "price_pull"), source, land_pulls=True
    )
    prices = store.cleaned("energy_prices", market, Selection.of(dates, nodes))
    return prices.select(
        "market", "node", "local_time", "ts_utc", "lmp", "congestion_price"
    )


def curate_energy_prices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    market: str | None = None,
    refresh_month: DateLike | None = None,
) -> DataFrame:
    """Curate prices for all nodes in local time, one table per market.

    If ``refresh_month`` is set, that date's month is reloaded in completed tables at ``target``.
    """
    target = resolve_output_dir(spark, target, "energy_prices")
    if refresh_month:
        CuratedStore(spark, target, source).refresh_month(
            "energy_prices", refresh_month, market
        )
    return curate(spark, source, target, "energy_prices", market=market)


def curate_battery_node_prices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    market: str | None = None,
    dates: DateRange = HISTORY,
    snapshot: DateLike = SNAPSHOT_DATE,
) -> DataFrame:
    """Curate prices for the nodes that have a stand-alone battery on the ``snapshot`` date."""
    dataset = DATASETS["energy_prices"]
    selection = Selection(dates)
    markets = dataset.markets(market)
    store = CuratedStore(
        spark, resolve_output_dir(spark, target, "battery_node_prices"), source
    )

    def read_raw(market: Market) -> DataFrame:
        snapshot_selection = Selection.snapshot(snapshot)
        batteries = filter_standalone_batteries(
            store.raw("master_list", selection=snapshot_selection)
        )
        nodes = battery_nodes(
            batteries, store.raw("resource_nodes", selection=snapshot_selection)
        )
        return filter_by_keys(
            store.raw(dataset.name, market.name, selection), nodes.select("node")
        )

    def build_table(market: Market) -> DataFrame:
        table_name = f"battery_node_prices_{market.name}/{as_date(snapshot)}"
        return store.materialize(
            table_name, dataset, Coverage([selection]), lambda _: read_raw(market)
        )

    return union_by_name(run_concurrently(spark, build_table, markets)).drop(
        "ingested_at", "operating_date"
    )


def curate_as_prices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    market: str | None = None,
    dates: DateRange = HISTORY,
) -> DataFrame:
    """Curate all regions' regulation prices for a range of operating days, one table per market."""
    return curate(spark, source, target, "as_prices", Selection(dates), market)


def curate_contracted_volumes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: DateRange = HISTORY,
) -> DataFrame:
    """Curate awarded volumes for a range of operating days, excluding mislabelled reserve rows."""
    return curate(spark, source, target, "contracted_volumes", Selection(dates))


def curate_index_volume(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: DateRange = HISTORY,
) -> DataFrame:
    """Curate awarded volumes for a range of UTC days, without filtering by label."""
    return curate(spark, source, target, "index_volume", Selection(dates))


def curate_index_price(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: DateRange = HISTORY,
) -> DataFrame:
    """Curate the prices paid to batteries for a range of UTC days, including revisions."""
    return curate(spark, source, target, "index_price", Selection(dates))


def curate_index_revenue(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: DateRange = HISTORY,
) -> DataFrame:
    """Curate the 5-minute revenues that feed the index, for a range of UTC days."""
    return curate(spark, source, target, "index_revenue", Selection(dates))


def curate_index_capacity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: DateRange = FLEET_HISTORY,
) -> DataFrame:
    """Curate the daily capacity used as the index denominator. Missing days are not filled."""
    return curate(spark, source, target, "index_capacity", Selection(dates))


def curate_load(
    spark: SparkSession,
    source: Source | None,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Curate load readings for all areas, from ``source`` or a directory of raw ``files``."""
    return curate(spark, source, target, "area_load", files=files)


def curate_fuel_mix(
    spark: SparkSession,
    source: Source | None,
    target: str | None = None,
    files: str | None = None,
    dates: DateRange = HISTORY,
) -> DataFrame:
    """Curate output by fuel for a UTC date range, from ``source`` or a raw ``files`` directory."""
    return curate(spark, source, target, "fuel_mix", Selection(dates), files=files)


def curate_renewables(
    spark: SparkSession,
    source: Source | None,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Curate wind and solar output from the source's landed files, a directory or a single file.

    Rejected files are listed with their reasons in ``CuratedStore.rejected("renewables")``.
    """
    if files:
        return curate(spark, source, target, "renewables", files=files)
    dataset = DATASETS["renewables"]
    store = CuratedStore(spark, resolve_output_dir(spark, target, dataset.name), source)

    def read_raw(_: Coverage) -> DataFrame:
        return store.accept(
            dataset.name, deliver(store.renewable_files(), dataset.schema)
        )

    cleaned = store.materialize(dataset.name, dataset, Coverage([SELECT_ALL]), read_raw)
    return cleaned.drop("operating_date")


def curate_unit_capabilities(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Curate the full plant registry, parsing its date strings."""
    return curate(spark, source, target, "unit_capabilities")


def curate_master_list(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    day: DateLike = SNAPSHOT_DATE,
) -> DataFrame:
    """Curate one row per stand-alone battery with a commissioning date, stored newest first."""
    batteries = curate(spark, source, target, "master_list", Selection.snapshot(day))
    return batteries.drop("snapshot_date")


def curate_resource_nodes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    day: DateLike = SNAPSHOT_DATE,
) -> DataFrame:
    """Curate one day's resource-to-node mapping as received, with no fallback to another day."""
    return curate(spark, source, target, "resource_nodes", Selection.snapshot(day))


def refresh_all_datasets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    datasets: Sequence[str] = INTERVAL_TABLES,
    rebuild: bool = False,
) -> DataFrame:
    """Build the interval tables concurrently over all dates and return a manifest.

    Completed tables are skipped unless ``rebuild`` is set, so an interrupted run can be resumed.
    A dataset's two market tables are built in one pass over its source if neither exists yet.
    The manifest is computed from the stored files and has one row per table and local month.
    """
    if not datasets or any(name not in INTERVAL_TABLES for name in datasets):
        raise ValueError(
            f"unknown dataset in {list(datasets)}: expected some of {INTERVAL_TABLES}"
        )
    store = CuratedStore(spark, resolve_output_dir(spark, target, "refresh"), source)
    markets_by_dataset: dict[str, list[str | None]] = defaultdict(list)
    for dataset, market in map(STORED_TABLES.get, dict.fromkeys(datasets)):
        markets_by_dataset[dataset.name].append(market and market.name)

    def build_dataset(name: str) -> DataFrame:
        market = (
            markets_by_dataset[name][0] if len(markets_by_dataset[name]) == 1 else None
        )
        cleaned = store.cleaned(name, market, rebuild=rebuild)
        table_name = (
            concat(lit(f"{name}_"), "market") if DATASETS[name].by_market else lit(name)
        )
        return cleaned.select(
            table_name.alias("dataset"), clock.local_time("ts_utc").alias("time")
        )

    return (
        union_by_name(run_concurrently(spark, build_dataset, markets_by_dataset))
        .groupBy(
            "dataset", trunc(col("time").cast("date"), "month").alias("month_start")
        )
        .agg(
            count("*").alias("n_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
