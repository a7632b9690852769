"""Battery asset jobs: master data, node mappings and change history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide

from gridmarket.edition import FLEET_HISTORY, SNAPSHOT_DATE
from gridmarket.operators import fleet
from gridmarket.operators.components import connected_components
from gridmarket.operators.frames import first_per_group, union_by_name
from gridmarket.operators.joins import dimension_join, salted_lookup_join, measure
from gridmarket.periods import DateLike, DateRange
from gridmarket.session import checkpoint, resolve_output_dir
from gridmarket.sources.archive import Fetch
from gridmarket.sources.cleaning import BATTERY_ATTRIBUTES
from gridmarket.sources.coverage import Coverage
from gridmarket.sources.datasets import DATASETS, Selection
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import Source, open_source

SNAPSHOT_DATASETS = ("master_list", "resource_nodes")
TRACKED_ATTRIBUTES = ("energy_source", "net_dependable_capacity", "owner_or_qf")


def asset_database(
    spark: SparkSession, source: Source, snapshot: DateLike = SNAPSHOT_DATE
) -> DataFrame:
    """Return one row per stand-alone battery and node mapping, with a null node if unmapped."""
    market_source = open_source(spark, source)
    selection = Selection.snapshot(snapshot)
    snapshots = (
        market_source.cleaned(name, None, selection) for name in SNAPSHOT_DATASETS
    )
    return _join_resource_nodes(*snapshots).drop("snapshot_date")


def pull_asset_databases(
    spark: SparkSession,
    archive: Fetch | None,
    target: str | None,
    days: Iterable[DateLike],
) -> DataFrame:
    """Load the ``asset_database`` for each of ``days`` from a store, with its ``snapshot_date``.

    The store at ``target`` reads each day from its cleaned snapshot, falls back to landed rows
    (e.g. from a backfill), and fetches only missing days from ``archive``. A failed request raises.
    """
    store = CuratedStore(
        spark, resolve_output_dir(spark, target, "assets"), archive=archive
    )
    requested = Coverage(map(Selection.snapshot, days))
    if not requested:
        empty_dfs = (
            spark.createDataFrame([], DATASETS[name].schema.ddl)
            for name in SNAPSHOT_DATASETS
        )
        return _join_resource_nodes(*empty_dfs)
    return _join_resource_nodes(
        *(store.cleaned(name, None, requested) for name in SNAPSHOT_DATASETS)
    )


def _join_resource_nodes(
    master_list: DataFrame, resource_nodes: DataFrame
) -> DataFrame:
    join_keys = ["resource_id", "snapshot_date"]
    batteries = measure(master_list.select("snapshot_date", *BATTERY_ATTRIBUTES))
    mappings = resource_nodes.select(*join_keys, "node_id")
    # Union an inner and an anti join: a left join cannot split a skewed battery with many mappings.
    unmapped = batteries.rows.join(
        mappings.select(*join_keys).distinct(), join_keys, "anti"
    )
    return union_by_name(
        [dimension_join(mappings, batteries, join_keys, "inner"), unmapped]
    ).select("snapshot_date", *BATTERY_ATTRIBUTES, "node_id")


def battery_assets(spark: SparkSession, source: Source) -> DataFrame:
    """Return all battery registry versions with a commissioning date, at day granularity."""
    return fleet.battery_versions(open_source(spark, source).raw("unit_capabilities"))


def master_list_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each resource's fuel, capacity and owner.

    Each snapshot is deduplicated by keeping the first row per resource.
    """
    master_list = open_source(spark, source).raw("master_list")
    snapshots = first_per_group(
        master_list, ["resource_id", "snapshot_date"], ["row_no"]
    )
    history = fleet.build_scd2_history(
        snapshots, master_list, "resource_id", TRACKED_ATTRIBUTES
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, target, 'assets')}/master_list_history"
    )
    table.replace(history)
    return table.read()


def registry_version_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlaps and gaps in each resource's registry versions, which distort fleet totals."""
    return fleet.version_conflicts(open_source(spark, source).raw("unit_capabilities"))


def fleet_capacity_reconciliation(
    spark: SparkSession, source: Source, dates: DateRange = FLEET_HISTORY
) -> DataFrame:
    """Compute the daily share of registered battery capacity covered by the index."""
    market_source = open_source(spark, source)
    registry_capacity = fleet.fleet_capacity(
        battery_assets(spark, market_source), dates
    )
    return registry_capacity.join(
        market_source.cleaned("index_capacity"), "local_date", "left"
    ).select(
        "local_date",
        "n_batteries",
        col("capacity").alias("registry_mw"),
        col("mw_capacity").alias("index_mw"),
        try_divide("mw_capacity", "capacity").alias("index_share"),
    )


def resource_site_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group resources that ever shared a pricing node, directly or transitively.

    The group id is the lowest resource id in the connected component. Each node is represented by
    its lowest resource id, so the edge count is linear rather than quadratic in its resources.
    """
    mappings = open_source(spark, source).raw("resource_nodes")
    edges = checkpoint(mappings.select("resource_id", "node_id").distinct())
    anchors = edges.groupBy("node_id").agg(F.min("resource_id").alias("anchor"))
    edges = checkpoint(
        salted_lookup_join(edges, anchors, ["node_id"], spread_by=["resource_id"])
    )
    components = connected_components(edges.select("resource_id", "anchor"))

    members = checkpoint(
        edges.groupBy("resource_id")
        .agg(count_if(col("anchor") == col("resource_id")).alias("n_anchored"))
        .join(
            components.withColumnRenamed("vertex", "resource_id"), "resource_id", "left"
        )
        .withColumn("group_id", coalesce("component", "resource_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("n_resources"), F.sum("n_anchored").alias("n_nodes")
    )
    members_with_sizes = salted_lookup_join(
        members, group_sizes, ["group_id"], spread_by=["resource_id"]
    )
    return members_with_sizes.select(
        "resource_id", "group_id", "n_resources", "n_nodes"
    )
