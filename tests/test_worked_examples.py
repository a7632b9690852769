"""Test each job on small market datasets, with expected results hand-calculated from its spec."""

from datetime import date, datetime, timedelta
from pathlib import Path

from pytest import approx

from gridmarket.market import SYSTEM_HUB, TRADING_HUB
from gridmarket.periods import Period
from gridmarket.plans import charts, demand, index, prices, quality, reads, settlement
from gridmarket.plans.impact import commissioning_impact
from gridmarket.plans.panel import hourly_market_panel
from tests.rows import (
    NAN,
    ancillary,
    award,
    capacity,
    column,
    hourly_prices,
    to_utc,
    master_list_row,
    resource_node_row,
    price,
    area_reading,
    collect_sorted,
    version,
)

DAY, NEXT_DAY = "2024-05-01", "2024-05-02"
MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)


def make_prices_with_spread(day, spread, node):
    """Build eight hourly prices where the top four sum to ``spread`` more than the bottom four."""
    return hourly_prices(day, [10] * 4 + [10 + spread / 4] * 4, node=node)


def test_revenue_reconciliation(spark, market):
    priced_award = award(DAY, "fmm ru", volume_mw=8, period_length=15)
    source = market(
        index_volume=[
            priced_award,
            priced_award,
            award(DAY, "fmm ru", volume_mw=NAN),
            award(DAY, None),
        ]
        + [award(NEXT_DAY, "fmm ru", volume_mw=1)],
        index_price=[award(DAY, "fmm ru", price=p) for p in (10, 20, None, NAN)],
        index_revenue=[award(DAY, "fmm ru", revenue=r) for r in (25, 25, NAN)]
        + [award(DAY, "ifm sr", revenue=None), award(DAY, "ifm sr", None, revenue=9)],
    )
    assert collect_sorted(settlement.revenue_reconciliation(spark, source)) == [
        ("B1", "fmm ru", MAY_1, 60, 50, 3, 1),
        ("B1", "fmm ru", MAY_2, None, None, 1, 1),
        ("B1", "ifm sr", MAY_1, None, None, 0, 0),
    ]


def test_volume_weighted_prices(spark, market):
    label = "ifm energy"
    source = market(
        index_volume=[
            award(DAY, label, volume_mw=mw) for mw in (1.5, 1.5, -2, 0, None, NAN)
        ]
        + [award(NEXT_DAY, label, volume_mw=2, period_length=n) for n in (30, 0)]
        + [award(DAY, "ifm nr", volume_mw=5), award(DAY, label, None, volume_mw=5)],
        index_price=[award(DAY, label, price=p) for p in (10, 30, NAN)]
        + [award(NEXT_DAY, label, price=60), award(DAY, "ifm nr", price=1)]
        + [award(DAY, label, None, price=1)],
    )
    assert collect_sorted(settlement.volume_weighted_prices(spark, source)) == [
        (MAY_1, label, "buy", 2, 20),
        (MAY_1, label, "sell", 4, 30),
    ]


def test_battery_capture_rate(spark, market):
    capacities = [("B1", 2), ("B1", 99), ("B2", NAN), ("B2", 5)]
    source = market(
        master_list=[
            master_list_row(n, r, net_dependable_capacity=mw)
            for n, (r, mw) in enumerate(capacities)
        ],
        resource_nodes=[
            *(resource_node_row("B1", n) for n in ("A", "A", "B", None)),
            resource_node_row("B2", "A"),
        ],
        energy_prices=make_prices_with_spread(DAY, 40, "A")
        + make_prices_with_spread(DAY, 80, "B")
        + hourly_prices(NEXT_DAY, [*range(7), NAN], node="A"),
        index_revenue=[award(DAY, "rtd energy", revenue=r) for r in (15, 15, None, NAN)]
        + [award(DAY, "ifm ru", revenue=7), award(NEXT_DAY, "ifm energy", revenue=7)]
        + [award(DAY, "ifm energy", "B2", revenue=7)],
    )
    assert collect_sorted(settlement.battery_capture_rate(spark, source)) == [
        ("B1", 1, 30, 120, 0.25)
    ]


def test_battery_spread_ranking(spark, market):
    node_mappings = [
        ("B1", "a"),
        ("B1", "B"),
        ("B1", "B"),
        ("B2", "B"),
        ("B2", "C"),
        ("planned", "D"),
    ]
    source = market(
        master_list=[
            master_list_row(1, "B1"),
            master_list_row(2, "B2"),
            master_list_row(3, "planned", cod=None),
        ],
        resource_nodes=[resource_node_row(*mapping) for mapping in node_mappings],
        energy_prices=make_prices_with_spread(DAY, 40, "a") * 2
        + [price(DAY, NAN, "a"), price(DAY, None, "a")]
        + make_prices_with_spread(DAY, 20, "B")
        + make_prices_with_spread(NEXT_DAY, 60, "B")
        + make_prices_with_spread(DAY, 44, "C")
        + make_prices_with_spread(DAY, 400, "D"),
    )
    assert collect_sorted(prices.battery_spread_ranking(spark, source)) == [
        (MAY_1, 1, "C", 44, 1, 1),
        (MAY_1, 2, "B", 40, 2, 2),
        (MAY_1, 3, "a", 40, 1, 1),
    ]


def test_hub_basis(spark, market):
    hub_prices = (
        hourly_prices(DAY, [10, 10, 10, NAN], node=TRADING_HUB)
        + [price(DAY, 40, TRADING_HUB)] * 2
    )
    node_prices = hourly_prices(DAY, [28, 11, 14, 99, 99]) + hourly_prices(
        DAY, [None, 7], node="N2"
    )
    assert collect_sorted(
        prices.hub_basis(spark, market(energy_prices=hub_prices + node_prices))
    ) == [
        ("N1", MAY_1, 3, 1, approx(3), -2, 4),
        ("N2", MAY_1, 1, -3, None, -3, -3),
    ]


def test_day_ahead_real_time_spread(spark, market):
    rt_prices = [
        ("00:00", 6),
        ("00:00", 6),
        ("00:55", 12),
        ("00:05", NAN),
        ("01:00", 14),
        ("02:00", 9),
    ]
    rows = hourly_prices(DAY, [10, 20, None]) + [
        price(f"{DAY}T{t}", lmp, run="RTM") for t, lmp in rt_prices
    ]
    result_df = prices.day_ahead_real_time_spread(spark, market(energy_prices=rows))
    assert collect_sorted(result_df) == [("N1", MAY_1, 2, 15, 11, 4, -2)]


def test_hourly_price_shape(spark, market):
    repeated_dst_hour_rows = [
        price("2024-11-03T01:00-07:00", -4),
        price("2024-11-03T01:00-08:00", 0),
    ]
    rows = repeated_dst_hour_rows + [
        price("2024-12-01T01", lmp) for lmp in (10, 10, None, NAN)
    ]
    source = market(energy_prices=[*rows, price("2024-12-01T01", 5, run="HASP")])
    for row_threshold in (0, 100):
        result_df = prices.hourly_price_shape(spark, source, crowded_rows=row_threshold)
        assert collect_sorted(result_df) == [
            ("da", "N1", date(2024, 10, 1), 1, 4, 4, 5, 0.25)
        ]


def test_solar_capture_price(spark, market):
    solar_output = [
        ("00:00", -5),
        ("01:00", 50),
        ("01:00", 50),
        ("01:30", 200),
        ("02:00", 300),
    ]
    source = market(
        energy_prices=hourly_prices(DAY, [60, 20, 10, 99])
        + hourly_prices(DAY, [8, NAN], node="N2"),
        fuel_mix=[
            area_reading(f"{DAY}T{t}", solar=mw)
            for t, mw in [*solar_output, ("03:00", NAN)]
        ]
        + [area_reading(f"{DAY}T03", "EAST", solar=1)],
    )
    assert collect_sorted(demand.solar_capture_price(spark, source)) == [
        ("N1", MAY_1, 3, 30, 12.5, approx(12.5 / 30)),
        ("N2", MAY_1, 1, 8, None, None),
    ]


def test_volume_pivot(spark, market):
    pdt_hour = "2024-11-03T01:00-07:00"
    pst_hour = "2024-11-03T01:00-08:00"
    rows = [award(pdt_hour, "ifm ru", volume_mw=2)] * 2 + [
        award(pst_hour, "ifm ru", "B2", volume_mw=3)
    ]
    rows += [award(pdt_hour, "ifm rd", volume_mw=mw) for mw in (None, NAN)]
    rows += [award(DAY, label, volume_mw=9) for label in ("ifm nr", "IFM ru", None)]
    result_df = index.volume_pivot(spark, market(index_volume=rows))
    assert collect_sorted(
        result_df, "local_time", "ifm_ru", "ifm_rd", "ifm_energy"
    ) == [(datetime(2024, 11, 3, 1), 7, 0, None)]


def test_distinct_price_rows(spark, market):
    late_ts = to_utc(NEXT_DAY)
    rows = [
        price(DAY, 5),
        price(DAY, 5, ingested_at=late_ts),
        price(DAY, 6, ingested_at=late_ts),
    ]
    rows += [
        price(DAY, NAN, ingested_at=late_ts),
        price(DAY, None),
        price(DAY, 5, "N1 "),
    ]
    result_df = quality.distinct_price_rows(spark, market(energy_prices=rows))
    assert collect_sorted(result_df, "node", "lmp", "copies", "first_ingested_at") == [
        ("N1", None, 2, to_utc(DAY)),
        ("N1", 5, 2, to_utc(DAY)),
        ("N1", 6, 1, late_ts),
        ("N1 ", 5, 1, to_utc(DAY)),
    ]


def test_congestion_prices(spark, market):
    quotes = [("2023-12-31T23", 1), ("2024-01-01", 2), ("2024-01-01", 2), (DAY, NAN)]
    quotes += [("2025-06-30", 3), ("2025-06-30T01", 4)]
    rows = [price(ts, 0, congestion_price=value) for ts, value in quotes]
    result_df = charts.congestion_prices(
        spark, market(energy_prices=[*rows, price(DAY, 0, run="RTM")])
    )
    assert column(result_df, "congestion_price", "local_time") == [2, 2, None, 3]


def test_new_operational_assets(spark, market, target):
    versions = [
        version("future", NAN, "2031-01-01 00:00:00", None),
        *[
            version(
                "first day", 5, "2025-01-01", "2024-06-08 05:00:00+00:00", "2024-07-01"
            )
        ]
        * 2,
        *(version("old", 5, cod, None) for cod in ("2024-12-31", "TBD", None)),
        version("misspelt", 5, "2025-02-01", None, source="lesr"),
    ]
    result_df = charts.new_operational_assets(
        spark, market(unit_capabilities=versions), target
    )
    assert collect_sorted(result_df) == [
        *[
            (
                "first day",
                5,
                date(2025, 1, 1),
                date(2024, 6, 8),
                date(2024, 7, 1),
                "MAIN",
            )
        ]
        * 2,
        ("future", None, date(2031, 1, 1), None, None, "MAIN"),
    ]
    part_files = sorted(Path(target, "buildout/new_since_2025-01-01").rglob("*.csv"))
    exported_names = [
        line.split(",")[1]
        for path in part_files
        for line in path.read_text().splitlines()[1:]
    ]
    assert exported_names == ["first day", "first day", "future"]


def test_revenue_index_by_service(spark, market):
    revenues = [
        ("ifm ru", 4),
        ("ifm ru", 4),
        ("fmm ru", 2),
        ("rtd energy", NAN),
        (None, 6),
    ]
    rows = [award(DAY, label, revenue=amount) for label, amount in revenues]
    source = market(
        index_revenue=[
            *rows,
            award(f"{DAY}T01", "ifm", revenue=2),
            award(NEXT_DAY, "ifm ru"),
        ],
        index_capacity=[capacity(DAY, 2), capacity(NEXT_DAY, 0)],
    )
    result_df = index.revenue_index_by_service(spark, source)
    assert column(result_df, "service", "local_time") == ["", "rtd_energy", "ru"] * 3
    values = column(result_df, "revenue_per_mw", "local_time", "service")
    assert values == [3, 0, 5, 1, 0, 0, None, None, None]


def test_stack_index_tables(spark, market):
    source = market(
        index_revenue=[award(DAY, "ifm ru", revenue=1)] * 2,
        index_volume=[award(DAY, None, volume_mw=NAN, period_length=15)],
        index_price=[award(DAY, "ifm ru", None, price=3, price_unit="$/MW")],
    )
    ts_utc = to_utc(DAY)
    assert collect_sorted(reads.stack_index_tables(spark, source)) == [
        (
            "index_price",
            ts_utc,
            MAY_1,
            None,
            "ifm ru",
            None,
            None,
            None,
            None,
            3,
            "$/MW",
        ),
        *[
            (
                "index_revenue",
                ts_utc,
                MAY_1,
                "B1",
                "ifm ru",
                1,
                ts_utc,
                None,
                None,
                None,
                None,
            )
        ]
        * 2,
        ("index_volume", ts_utc, MAY_1, "B1", None, None, None, None, 15, None, None),
    ]


def test_net_load_shape(spark, market):
    noon_ts = f"{DAY}T12:00"
    later_ts = "2024-06-30T12:55"
    unmatched_ts = f"{DAY}T12:05"
    source = market(
        area_load=[area_reading(noon_ts, load=100)] * 3
        + [area_reading(later_ts, load=200), area_reading(unmatched_ts, load=900)],
        fuel_mix=[area_reading(noon_ts, solar=30, wind=NAN)] * 2
        + [area_reading(later_ts, solar=40, wind=10)],
    )
    result_df = demand.net_load_shape(spark, source)
    assert collect_sorted(result_df) == [("MAIN", date(2024, 4, 1), 12, 2, 150, 110)]


def test_fleet_cycling(spark, market):
    awards = [
        *[award(DAY, "ifm energy", volume_mw=4)] * 2,
        award(DAY, "fmm energy", volume_mw=-12, period_length=15),
        award(DAY, "ifm ru", volume_mw=99),
        award(DAY, "ifm energy", "B2", volume_mw=1, period_length=1_500),
        *(
            award(DAY, "rtd energy", volume_mw=9, period_length=n)
            for n in (None, 0, -5)
        ),
        award(DAY, "rtd energy", volume_mw=NAN),
    ]
    source = market(index_volume=awards, index_capacity=[capacity(DAY, 5, 20)])
    assert collect_sorted(settlement.fleet_cycling(spark, source)) == [
        (MAY_1, approx(6 + 24), approx(1), 4, approx(1.5)),
        (MAY_2, approx(1), 0, 0, None),
    ]


def test_settlement_completeness(spark, market):
    settlements = [
        (2, 10),
        (2, 10),
        (3, -30),
        (31, 25),
        (91, 25),
        (120, NAN),
        (0, None),
    ]
    rows = [
        award(
            DAY, "ifm ru", revenue=amount, ingested_at=to_utc(DAY) + timedelta(lag_days)
        )
        for lag_days, amount in settlements
    ]
    result_df = settlement.settlement_completeness(spark, market(index_revenue=rows))
    assert collect_sorted(result_df) == [(MAY_1, 7, 0.2, 0.5, 0.5, 0.75, 120)]


def test_battery_congestion_value(spark, market):
    quotes = [
        ("A", 10, 1),
        ("A", 30, 3),
        ("A", 999, NAN),
        ("B", 40, -4),
        ("old", 999, 9),
    ]
    source = market(
        index_volume=[award(DAY, "ifm energy", volume_mw=-3, period_length=30)] * 2
        + [award(NEXT_DAY, "ifm energy", volume_mw=mw) for mw in (1, NAN)]
        + [award(DAY, "rtd energy", volume_mw=1)],
        resource_nodes=[
            resource_node_row("B1", node, DAY) for node in ("A", "A", "B", "unpriced")
        ]
        + [
            resource_node_row("B1", "old", "2024-04-01"),
            resource_node_row("B1", None, NEXT_DAY),
        ],
        energy_prices=[
            price(DAY, lmp, node, congestion_price=congestion)
            for node, lmp, congestion in quotes
        ]
        + [price(NEXT_DAY, 50, "A")],
    )
    assert collect_sorted(settlement.battery_congestion_value(spark, source)) == [
        ("B1", "ifm energy", MAY_1, 3, 1, -90, 3),
        ("B1", "rtd energy", MAY_1, 1, 1, None, None),
    ]


def test_dispatch_backtest(spark, market):
    rising_prices = list(range(24))
    prices_by_day = {
        "01": [5] * 24,
        "02": rising_prices[:23],
        "09": rising_prices,
        "10": rising_prices[::-1],
    }
    rows = [
        row
        for day, values in prices_by_day.items()
        for row in hourly_prices(f"2024-05-{day}", values)
    ]
    rows.append(price("2024-05-09", 9999))
    result_df = prices.dispatch_backtest(spark, market(energy_prices=rows))
    assert collect_sorted(result_df) == [
        ("N1", date(2024, 5, 9), 1, 80, 80, 1),
        ("N1", date(2024, 5, 10), 2, -80, 80, 0),
    ]


def test_price_series_repair(spark, market):
    late_ingest = {"ingested_at": to_utc(NEXT_DAY)}
    rows = [
        price(DAY, 99),
        price(DAY, 5, **late_ingest),
        price(DAY, 10, **late_ingest),
        price(DAY, 9999, **late_ingest),
    ]
    rows += [price(f"{DAY}T01", NAN), price(f"{DAY}T02:30", 20), price(f"{DAY}T15", 1)]
    result_df = quality.price_series_repair(spark, market(energy_prices=rows))
    assert column(result_df, "lmp", "ts_utc") == [10, 14, 18, 20, 1]
    assert column(result_df, "is_filled", "ts_utc") == [False, True, True, False, False]


def test_weekly_market_report(spark, market, tmp_path):
    revenue_by_ts = {
        "2023-12-31T23": 99,
        "2024-01-07T23": 8,
        "2024-01-15": 6,
        "2024-01-16": 99,
    }
    capacity_by_day = {"07": 2, "08": 3, "14": NAN, "15": 6}
    source = market(
        index_revenue=[
            award(ts, None, revenue=amount) for ts, amount in revenue_by_ts.items()
        ],
        index_capacity=[
            capacity(f"2024-01-{day}", mw) for day, mw in capacity_by_day.items()
        ],
        energy_prices=hourly_prices("2024-01-02", [-3, 9, NAN], node=SYSTEM_HUB)
        + [price("2024-01-02", 99), price("2024-02-01", 99, SYSTEM_HUB)],
        area_load=[
            area_reading("2024-01-21T23", load=2_000),
            area_reading("2024-01-21", "EAST", load=1),
        ],
    )
    path = tmp_path / "new" / "weekly.csv"
    assert collect_sorted(charts.weekly_market_report(spark, source, path)) == [
        (date(2024, 1, 7), 4, 2, None, 3, -3, 9, 1, None),
        (date(2024, 1, 14), 0, 3, 1, None, None, None, 0, None),
        (date(2024, 1, 21), 1, 6, 3, None, None, None, 0, 2),
    ]
    assert [line[:10] for line in path.read_text().splitlines()[1:]] == [
        "2024-01-07",
        "2024-01-14",
        "2024-01-21",
    ]


def test_index_buildout_handles_week_spanning_two_months(spark, market):
    capacity_rows = [
        capacity("2024-04-30", 1),
        capacity("2024-05-05", 2),
        capacity("2024-05-06", 4),
    ]
    result_df = charts.index_buildout(
        spark, market(index_capacity=capacity_rows), freqs=["week", "month"]
    )
    assert collect_sorted(result_df, "freq", "period_end", "new_capacity") == [
        ("month", date(2024, 4, 30), None),
        ("month", date(2024, 5, 31), 3),
        ("week", date(2024, 5, 5), None),
        ("week", date(2024, 5, 12), 2),
    ]


def test_commissioning_impact(spark, market):
    def make_price_rows(node, spread_by_offset):
        spread_by_day = {
            str(MAY_1 + timedelta(offset)): spread
            for offset, spread in spread_by_offset.items()
        }
        return [
            row
            for day, spread in spread_by_day.items()
            for row in make_prices_with_spread(day, spread, node)
        ]

    node_spreads = {-91: 400, -90: 48, -1: 40, 0: 20, 5: 400, 89: 12, 90: 400}
    source = market(
        master_list=[
            master_list_row(1, "B", cod=f"{DAY} 00:00:00"),
            master_list_row(2, "B", cod="2020-01-01"),
            master_list_row(3, "undated", cod="TBD"),
        ],
        resource_nodes=[
            resource_node_row(b, n)
            for b in ("B", "undated")
            for n in ("N", "N", "Z", None)
        ],
        energy_prices=[
            *make_price_rows("N", node_spreads),
            *make_price_rows(
                SYSTEM_HUB, {offset: 8 for offset in node_spreads if offset != 5}
            ),
            price(DAY, 9_999, "N"),
        ],
    )
    assert collect_sorted(commissioning_impact(spark, source)) == [
        ("B", "N", MAY_1, 2, 2, 36, 8, -28),
        ("B", "Z", MAY_1, 0, 0, None, None, None),
    ]


def test_hourly_market_panel(spark, market):
    pdt_hour = "2024-11-03T01:00-07:00"
    pst_hour = "2024-11-03T01:00-08:00"
    source = market(
        energy_prices=[
            *(price(pdt_hour, lmp, congestion_price=1) for lmp in (10, 20, NAN)),
            price("2024-11-03T01:55-07:00", 7, run="RTM"),
            price(pst_hour, None, run="RTM"),
            price(DAY, 5, run="HASP"),
        ],
        area_load=[
            area_reading(pdt_hour, a, load=mw)
            for a, mw in (("X", 2), ("X", 4), ("MAIN", 99))
        ],
        fuel_mix=[
            area_reading(pst_hour, "X", solar=6, wind=NAN),
            area_reading(DAY, "X", solar=1, wind=1),
        ],
        as_prices=[
            ancillary(pdt_hour, 8, 9, "R"),
            ancillary(pdt_hour, 99, 99, "R", "RTM"),
        ],
        index_revenue=[award(pdt_hour, None, revenue=5)] * 2
        + [award(pst_hour, "ifm ru", revenue=NAN)],
        index_capacity=[capacity("2024-11-03", 4)],
    )
    local_time = datetime(2024, 11, 3, 1)
    assert collect_sorted(hourly_market_panel(spark, source, area="X", region="R")) == [
        ("N1", to_utc(pdt_hour), local_time, 15, 1, 7, 3, None, None, 8, 9, 2.5),
        (
            "N1",
            to_utc(pst_hour),
            local_time,
            None,
            None,
            None,
            None,
            6,
            None,
            None,
            None,
            None,
        ),
    ]


def test_revenue_change_attribution(spark, market):
    trades = [
        (DAY, "ifm energy", 4, 10),
        (NEXT_DAY, "ifm energy", 12, 30),
        (NEXT_DAY, "ifm energy", -2, 30),
        (NEXT_DAY, "ruc energy", 9, 9),
        ("2024-05-03", "ifm energy", 9, 9),
    ]
    source = market(
        index_volume=[award(day, label, volume_mw=mw) for day, label, mw, _ in trades],
        index_price=[
            award(day, label, price=trade_price)
            for day, label, _, trade_price in trades
        ],
        index_capacity=[
            capacity(DAY, 2),
            capacity(NEXT_DAY, 2),
            capacity("2024-05-03", 0),
        ],
    )
    overlapping_periods = Period.of("one day", DAY, DAY), Period.of(
        "three days", DAY, "2024-05-03"
    )
    assert collect_sorted(
        settlement.revenue_change_attribution(spark, source, *overlapping_periods)
    ) == [
        ("ifm energy", "buy", 0, -1, None, 30, -30, 0, -30),
        ("ifm energy", "sell", 2, 8, 10, 25, 180, 120, 60),
    ]
