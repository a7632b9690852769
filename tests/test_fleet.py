import itertools
import random
from datetime import date
from pathlib import Path

import pytest

from gridmarket.operators.components import connected_components
from gridmarket.periods import DateRange
from gridmarket.plans import assets, charts, settlement
from tests.rows import (
    award,
    capacity,
    master_list_row,
    resource_node_row,
    collect_sorted,
    version,
)


def test_fleet_buildout_uses_oldest_active_version(spark, market, target):
    registry = [
        version("A", 100, "2021-01-10", "2021-01-01", "2021-03-01"),
        version("A", 150, "2021-01-10", "2021-02-01"),
        version("B", 50, "2021-02-15", "2021-01-01"),
        version("C", 999, "2021-01-01", None),
        version("D", 999, "TBD", "2021-01-01"),
    ]
    source = market(unit_capabilities=registry)
    dates = DateRange.of("2021-01-01", "2021-04-15")
    assert collect_sorted(
        charts.fleet_buildout(spark, source, target, dates=dates)
    ) == [
        ("month", date(2021, 1, 31), 100, None),
        ("month", date(2021, 2, 28), 100, 50),
        ("month", date(2021, 3, 31), 150, 50),
        ("quarter", date(2021, 3, 31), 200, None),
    ]
    assert Path(target, "buildout/fleet_quarterly.csv").read_text() == (
        "period_end,Existing Capacity,New Capacity\n2021-03-31,200.0,\n"
    )


def test_older_version_takes_precedence_once_commissioned(spark, market):
    registry = [
        version("A", 1, "2021-01-31", "2020-01-01", "2021-02-02"),
        version("A", None, "2020-01-01", "2020-06-01"),
        version("A", 7, "2020-01-01", "2020-06-01", "2021-02-03"),
    ]
    source = market(unit_capabilities=registry, index_capacity=[])
    daily_df = assets.fleet_capacity_reconciliation(
        spark, source, DateRange.of("2021-01-30", "2021-02-04")
    )
    assert [row[1:3] for row in collect_sorted(daily_df)] == [
        (1, 7),
        (1, 1),
        (1, 1),
        (1, 7),
        (1, 0),
    ]


def test_month_without_index_capacity_stays_null(spark, market):
    daily_rows = [
        capacity("2021-01-30", 100),
        capacity("2021-01-31", None),
        capacity("2021-03-05", 130),
    ]
    monthly_df = charts.index_buildout(
        spark, market(index_capacity=daily_rows), freqs=["month"]
    )
    assert [row[2:] for row in collect_sorted(monthly_df)] == [
        (100, None),
        (100, None),
        (None, None),
    ]


def test_rejects_unknown_capacity_source(spark, tiny):
    with pytest.raises(ValueError, match="unknown capacity source"):
        charts.index_buildout(spark, tiny, "nameplate_capacity")


def test_adjacent_intervals_are_not_overlaps_or_gaps(spark, market):
    intervals = [
        ("01", "05"),
        ("05", "09"),
        ("05", "07"),
        ("05", "07"),
        ("12", None),
        ("20", "20"),
    ]
    registry = [
        version("A", 1, None, f"2024-01-{start}", end and f"2024-01-{end}")
        for start, end in intervals
    ]
    source = market(unit_capabilities=[*registry, version("B", 1, None, None)])
    assert collect_sorted(assets.registry_version_conflicts(spark, source)) == [
        ("A", 4, 1, 3),
        ("B", 0, 0, 0),
    ]


def test_asset_database_uses_first_battery_row_with_commissioning_date(spark, market):
    source = market(
        master_list=[
            master_list_row(3, "A", zone="LATER"),
            master_list_row(1, "A", zone="UNDATED", cod=None),
            master_list_row(2, "A", zone="FIRST"),
            master_list_row(4, "B"),
            master_list_row(5, "C", resource_agg_type="Y"),
        ],
        resource_nodes=[
            resource_node_row("A", "N1"),
            resource_node_row("A", "N1"),
            resource_node_row("B", "N2", "2025-01-01"),
        ],
    )
    assert collect_sorted(
        assets.asset_database(spark, source), "resource_id", "zone", "node_id"
    ) == [
        ("A", "FIRST", "N1"),
        ("A", "FIRST", "N1"),
        ("B", None, None),
    ]


def test_history_closes_version_when_resource_is_missing_from_snapshot(
    spark, market, target
):
    resource_days = [("A", 1), ("A", 2), ("B", 3), ("A", 4)]
    source = market(
        master_list=[
            master_list_row(n, resource, f"2024-01-0{n}")
            for resource, n in resource_days
        ]
    )
    history_df = assets.master_list_history(spark, source, target)
    assert collect_sorted(
        history_df, "resource_id", "valid_from", "valid_to", "n_snapshots"
    ) == [
        ("A", date(2024, 1, 1), date(2024, 1, 3), 2),
        ("A", date(2024, 1, 4), None, 1),
        ("B", date(2024, 1, 3), date(2024, 1, 4), 1),
    ]


def test_null_owner_is_not_forward_filled_from_earlier_snapshot(spark, market):
    source = market(
        master_list=[
            master_list_row(1, "B1", "2024-02-01", owner_or_qf="Ada"),
            master_list_row(2, "B1", "2024-03-01"),
        ],
        index_revenue=[
            award(f"2024-0{month}-01", "ifm ru", revenue=month) for month in (1, 2, 3)
        ],
    )
    rollup_df = settlement.owner_revenue_rollup(spark, source).filter(
        "rollup_level = 'owner'"
    )
    assert collect_sorted(rollup_df, "owner_or_qf", "revenue") == [
        ("Ada", 2),
        ("unknown", 4),
    ]


def test_revenue_ranking_ties_are_independent_of_row_order(spark, market):
    amounts = dict(zip("ABCDEF", itertools.permutations([0.1, 1e7 + 0.2, -1e7])))
    source = market(
        unit_capabilities=[
            version(name, 0.001, "2020-01-01", "2020-01-01") for name in amounts
        ],
        index_revenue=[
            award("2024-01-01", "ifm ru", name, revenue=amount)
            for name in amounts
            for amount in amounts[name]
        ],
    )
    ranking_df = settlement.battery_revenue_league(spark, source)
    assert collect_sorted(ranking_df, "league_rank", "resource_id") == list(
        enumerate("ABCDEF", start=1)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**9])
def test_connected_components_on_long_chain_and_large_star(spark, broadcast_limit):
    vertices = random.Random(0).sample(range(400), 400)
    chain, (hub, *spokes) = vertices[:100], vertices[100:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        (hub, hub),
        (999, None),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), broadcast_limit
    )
    assert dict(collect_sorted(labels_df)) == {
        vertex: min(component)
        for component in (chain, vertices[100:])
        for vertex in sorted(component)[1:]
    }


def test_site_groups_do_not_link_resource_to_node_with_same_id(spark, market):
    edges = [
        ("A", "B"),
        ("B", "X"),
        ("C", "X"),
        ("C", "Y"),
        ("D", "Y"),
        ("E", None),
        ("F", None),
    ]
    source = market(resource_nodes=[resource_node_row(*edge) for edge in edges])
    assert collect_sorted(assets.resource_site_groups(spark, source)) == [
        ("A", "A", 1, 1),
        *((resource, "B", 3, 2) for resource in "BCD"),
        ("E", "E", 1, 0),
        ("F", "F", 1, 0),
    ]
