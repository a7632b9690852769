import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmarket.operators.spreads import daily_spreads, interval_count
from gridmarket.operators.streaks import daily_negative_runs
from gridmarket.operators.trimming import trim_spikes
from gridmarket.periods import Period
from gridmarket.plans import prices as jobs
from gridmarket.plans.charts import price_extremes
from gridmarket.plans.quality import approx_price_coverage, price_gap_report
from gridmarket.sources.cleaning import clean_energy_prices
from gridmarket.sources.warehouse import open_source
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    NAN,
    ZONE,
    column,
    hourly_prices,
    to_utc,
    price,
    make_raw_df,
    collect_sorted,
)

daily_prices_strategy = st.lists(
    st.lists(
        st.integers(-5, 5) | st.integers(-5, 5) | st.none(), min_size=1, max_size=24
    ),
    min_size=5,
    max_size=25,
)


def make_prices_with_node_per_day(days):
    return [
        row
        for n, day in enumerate(days)
        for row in hourly_prices("2024-05-01", day, node=f"{n:03}")
    ]


def cleaned(spark, days, partitions=1):
    raw_df = make_raw_df(spark, "energy_prices", make_prices_with_node_per_day(days))
    return clean_energy_prices(raw_df).repartition(partitions)


def test_two_hour_spreads(spark):
    days = [
        [10, -5, 40, 20, 0, 30],
        [1, 5, 9],
        [7],
        [5, 5, 5, 5, 9],
        [1, None, 9, 3],
        [NAN],
    ]
    spreads_df = daily_spreads(cleaned(spark, days), ["node"], {"tb": 2})
    assert column(spreads_df, "tb", "node") == [75, 8, 0, 4, None, None]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(days=daily_prices_strategy, n=st.integers(1, 5), partitions=st.integers(1, 4))
def test_spreads_and_negative_runs_match_reference_under_any_partitioning(
    spark, days, n, partitions
):
    prices_df = cleaned(spark, days, partitions)
    assert column(daily_spreads(prices_df, ["node"], {"tb": n}), "tb", "node") == [
        None if None in day else sum(sorted(day)[-n:]) - sum(sorted(day)[:n])
        for day in days
    ]
    signs = (
        "".join("-" if value and value < 0 else " " for value in day) for day in days
    )
    assert column(daily_negative_runs(prices_df, ["node"]), "longest_run", "node") == [
        max(map(len, day.split(" "))) for day in signs
    ]


def test_real_time_spreads_can_be_scaled_to_hours(spark, market):
    source = market(
        energy_prices=[price("2024-05-01", lmp, run="RTM") for lmp in (10, 30) * 12]
    )
    assert column(jobs.daily_tb_spreads(spark, source), "tb1") == [240]
    assert column(jobs.daily_tb_spreads(spark, source, in_hours=True), "tb1") == [20]


@pytest.mark.parametrize("hours, resolution", [(0, 60), (4, 120), (-1, 5), (4, 0)])
def test_spread_requires_at_least_one_interval(hours, resolution):
    with pytest.raises(ValueError, match="no interval"):
        interval_count(hours, resolution)


def test_negative_run_resets_at_midnight_and_nulls_but_not_missing_hours(spark, market):
    lmp_by_time = {
        "01T22": -1,
        "01T23": -1,
        "02T00": -1,
        "02T01": None,
        "02T02": -1,
        "02T05": -1,
        "04T00": 0,
    }
    source = market(
        energy_prices=[price(f"2024-05-{ts}", lmp) for ts, lmp in lmp_by_time.items()]
    )
    runs_df = jobs.daily_negative_duration(spark, source)
    assert column(runs_df, "longest_run", "local_date") == [2, 2, 0, 0]
    assert column(runs_df, "n_rows", "local_date") == [2, 4, 0, 1]


def test_negative_prices_are_counted_before_same_interval_correction_ends_run(
    spark, market
):
    rows = hourly_prices("2024-05-01", [-1, 5, -1]) + hourly_prices(
        "2024-05-01", [-2, -3]
    )
    runs_df = jobs.daily_negative_duration(spark, market(energy_prices=rows))
    assert collect_sorted(runs_df, "n_rows", "n_negative", "longest_run") == [(5, 4, 3)]


def test_top_bottom_hours_break_ties_by_earliest_hour(spark, market):
    source = market(energy_prices=hourly_prices("2024-05-01", [5, 9, 9, 5, NAN]))
    assert collect_sorted(
        jobs.top_bottom_hours(spark, source, hours=1), "side", "ts_utc"
    ) == [
        ("bottom", to_utc("2024-05-01T00")),
        ("top", to_utc("2024-05-01T01")),
    ]


def test_price_extremes_are_filtered_by_period(spark, market, target):
    source = market(energy_prices=hourly_prices("2024-05-01", range(72)))
    extremes_df = price_extremes(
        spark, source, target, Period.of("p", "2024-05-02", "2024-05-03")
    )
    assert collect_sorted(extremes_df) == [
        ("N1", date(2024, 5, 2), 24, 47),
        ("N1", date(2024, 5, 3), 48, 48),
    ]
    (csv_path,) = Path(target, "markets/price_extremes").rglob("*.csv")
    assert csv_path.read_text().startswith(
        "node,local_date,Daily Minimum,Daily Maximum\n"
    )


def test_gaps_span_days_and_ignore_dst_transitions(spark, market):
    rows = hourly_prices("2024-11-02", [1] * 50 + [None, NAN, 1]) + [
        price("2024-11-07T04:30", 1)
    ]
    gaps_df = price_gap_report(spark, market(energy_prices=rows * 2))
    assert collect_sorted(gaps_df, "gap_start", "gap_end", "missing_intervals") == [
        (to_utc("2024-11-04T01"), to_utc("2024-11-04T03"), 2),
        (to_utc("2024-11-04T04"), to_utc("2024-11-07T04:30"), 73),
    ]


def test_arbitrage_profit_matches_brute_force_optimum(spark, market):
    def brute_force_profit(day):
        return max(
            sum(
                -lmp if action > 0 else 0.85 * lmp * -action
                for action, lmp in zip(schedule, day)
            )
            for schedule in itertools.product((-1, 0, 1), repeat=len(day))
            if not sum(schedule)
            and all(0 <= charge <= 2 for charge in itertools.accumulate(schedule))
        )

    rng = random.Random(0)
    days = [[rng.randint(-30, 60) for _ in range(rng.randint(1, 8))] for _ in range(40)]
    source = market(energy_prices=make_prices_with_node_per_day(days))
    profits_df = jobs.perfect_foresight_arbitrage(spark, source, storage_hours=2)
    assert column(profits_df, "profit", "node") == pytest.approx(
        [brute_force_profit(day) for day in days]
    )


@pytest.mark.parametrize("max_values_per_task", [0, 20, 10_000])
def test_single_task_and_distributed_trimming_match_reference(
    spark, max_values_per_task
):
    def compute_trimmed_stats(values):
        remaining, n_passes = values, 0
        while True:
            mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
            inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
            if inliers == remaining:
                return len(values), len(values) - len(remaining), n_passes, mean, stddev
            remaining, n_passes = inliers, n_passes + 1

    rng = random.Random(0)
    series = {
        "constant": [0.1] * 30,
        "exactly three deviations": [0.0] * 9 + [10.0],
        "ladder": [0.7] * 40 + [10.0**n for n in range(1, 5)],
        "noisy": [rng.gauss(30, 5) for _ in range(300)] + [900.0, 900.0, -150.0],
        "single": [5.0],
    }
    rows = [
        (node, value) for node, values in series.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "node string, lmp double")
    for node, *actual in collect_sorted(
        trim_spikes(df, "node", "lmp", 3, max_values_per_task)
    ):
        assert actual == pytest.approx(compute_trimmed_stats(series.pop(node)))
    assert not series


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_approx_percentiles_are_observed_prices_within_rank_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    exact = run_sql(
        """SELECT if(market_run_id = 'DAM', 'da', 'rt') AS market, list(lmp ORDER BY lmp) AS prices,
                  date_trunc('month', timezone('America/Los_Angeles', intervalstarttime))::DATE AS m
           FROM energy_prices WHERE market_run_id IN ('DAM', 'RTM') AND NOT isnan(lmp)
           GROUP BY ALL""",
        folder,
    )
    sorted_prices = {
        (row["market"], row["m"]): row["prices"] for row in exact.to_pylist()
    }
    curves = defaultdict(list)
    for market_name, month, pct, n, lmp in collect_sorted(
        jobs.approx_price_percentiles(spark, folder)
    ):
        ranks = (
            rank
            for rank, value in enumerate(sorted_prices[market_name, month], start=1)
            if value == lmp
        )
        assert n == len(sorted_prices[market_name, month])
        assert any(abs(rank - pct / 100 * n) <= 0.001 * n + 1 for rank in ranks)
        curves[market_name, month].append(lmp)
    assert curves.keys() == sorted_prices.keys()
    assert all(curve == sorted(curve) and len(curve) == 9 for curve in curves.values())


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_coverage_estimates_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = run_sql(
        """SELECT market_run_id, date_trunc('month', opr_dt)::DATE, count(*), count(DISTINCT node),
                  count(DISTINCT (node, intervalstarttime))
           FROM energy_prices GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    estimates = collect_sorted(approx_price_coverage(spark, folder))
    for estimate, row in zip(estimates, exact.to_pylist(), strict=True):
        expected = tuple(row.values())
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_rolling_window_uses_calendar_days(spark, market):
    days = [str(date(2024, 1, 1) + timedelta(days=n)) for n in (0, 29, 30)]
    rows = [
        row
        for n, day in enumerate(days)
        for row in hourly_prices(day, [0] * 7 + [30 - n])
    ]
    rolling_df = jobs.rolling_tb4_spread(
        spark, market(energy_prices=rows + hourly_prices("2024-01-09", [9]))
    )
    assert collect_sorted(rolling_df, "tb4", "n_days", "max_30d") == [
        (28, 2, 29),
        (29, 2, 30),
        (30, 1, 30),
    ]


@pytest.mark.parametrize("max_values_per_task", [0, 100])
def test_infinite_price_yields_null_trimmed_stats(spark, max_values_per_task):
    series = {
        "high": [1.0, 2.0, math.inf],
        "only": [-math.inf],
        "both": [math.inf, -math.inf],
    }
    rows = [(node, value) for node, values in series.items() for value in values]
    df = spark.createDataFrame(rows, "node string, lmp double")
    assert collect_sorted(trim_spikes(df, "node", "lmp", 3, max_values_per_task)) == [
        (node, len(series[node]), 0, 0, None, None) for node in sorted(series)
    ]


def test_skew_handling_does_not_change_medians(spark, messy):
    prices_df = (
        open_source(spark, messy).cleaned("energy_prices").filter("lmp IS NOT NULL")
    )
    max_node_rows = max(column(prices_df.groupBy("node").count(), "count"))
    for skew_threshold in (0, max_node_rows - 1):
        actual_df = jobs.hourly_price_shape(spark, messy, crowded_rows=skew_threshold)
        assert_same_rows(actual_df, jobs.hourly_price_shape(spark, messy))


@pytest.mark.parametrize("day", ["2024-05-01", "2024-11-03", "2024-03-10"])
def test_negative_runs_match_reference_for_aligned_and_unaligned_timestamps(spark, day):
    rng, rows, expected = random.Random(0), [], []
    for node in range(40):
        n_intervals = rng.choice([40, 275])
        minutes = [
            5 * rng.randrange(n_intervals) + rng.choice([0, 0, 0, 1, 4])
            for _ in range(60)
        ]
        values = rng.choices([-1, 0, None], [node, 2, 1], k=60)
        node_prices = [
            (to_utc(day) + timedelta(minutes=m), lmp) for m, lmp in zip(minutes, values)
        ]
        node_prices.sort(
            key=lambda row: (row[0].astimezone(ZONE).time(), row[0], row[1] != -1)
        )
        runs = itertools.groupby(lmp for _, lmp in node_prices)
        expected.append(
            max((len(list(run)) for lmp, run in runs if lmp == -1), default=0)
        )
        rows += [price(ts, lmp, f"{node:02}") for ts, lmp in node_prices]
    prices_df = clean_energy_prices(make_raw_df(spark, "energy_prices", rows))
    assert (
        column(daily_negative_runs(prices_df, ["node"]), "longest_run", "node")
        == expected
    )
