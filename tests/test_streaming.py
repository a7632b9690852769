"""Test that streaming views match batch results regardless of arrival order or restarts."""

import itertools
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gridmarket.sources import schemas
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.table import BatchId
from gridmarket.streaming import demand, prices, renewables, revenue
from gridmarket.streaming.runner import run_available_now, read_stream, replay, start
from tests.compare import assert_same_rows
from tests.landed_files import make_edge_case_files
from tests.rows import (
    column,
    to_utc,
    price,
    make_raw_df,
    make_raw_table,
    area_reading,
    collect_sorted,
    write_tables,
)

JOBS = (
    prices.stream_price_ingest,
    prices.stream_latest_prices,
    prices.stream_hourly_price_bars,
    prices.stream_negative_episodes,
    revenue.stream_revenue_index,
    demand.stream_net_load,
)


@pytest.fixture(scope="module")
def shuffled(messy, tmp_path_factory):
    """Copy the messy dataset, splitting each table into two files of out-of-order rows."""
    folder = tmp_path_factory.mktemp("shuffled")
    for file in Path(messy).glob("*.parquet"):
        table = pq.read_table(file)
        (folder / file.name).mkdir()
        pq.write_table(table[: len(table) // 2], folder / file.name / "1.parquet")
        pq.write_table(table[len(table) // 2 :], folder / file.name / "2.parquet")
    return str(folder)


def run_with_restart_after_each_commit(monkeypatch, job):
    original_create = FileSystem.create

    def commit_and_interrupt(*args):
        original_create(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "create", commit_and_interrupt)
        for n_restarts in itertools.count():
            try:
                return job(), n_restarts
            except (InterruptedError, StreamingQueryException) as error:
                assert "stopped by the test" in str(error) and n_restarts < 10


def test_files_are_ingested_exactly_once_across_restarts(
    spark, messy, shuffled, target, monkeypatch
):
    result_df, _ = run_with_restart_after_each_commit(
        monkeypatch,
        lambda: renewables.stream_file_ingest(spark, shuffled, target, batches=2),
    )
    assert_same_rows(result_df, renewables.stream_file_ingest(spark, messy, batches=1))
    view = renewables.DailyRenewables(spark, target)
    assert (view.cleaned.read().count(), view.rejected.read().count()) == (32, 7)


def test_running_query_ingests_new_files(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    view = renewables.DailyRenewables(spark, target)
    stream_df = read_stream(spark, str(landing_dir), schemas.RENEWABLE_FILES)
    query = start(view, stream_df, processingTime="100 milliseconds")
    try:
        for n, name in enumerate(("cut_off.zip", "_hidden.txt")):
            file_row = {"file_name": name, "content": make_edge_case_files()[name]}
            table = make_raw_table("renewable_files", [file_row])
            pq.write_table(table, tmp_path / f"{n}.parquet")
            (landing_dir / f"{n}.parquet").hardlink_to(tmp_path / f"{n}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert column(view.rejected.read(), "file_name") == ["cut_off.zip"]
    assert collect_sorted(view.read(), "market_run_id", "mean_mw") == [
        ("ACTUAL", 7.5),
        ("DAM", 7),
    ]


def test_late_file_merges_episodes_across_midnight(spark, tmp_path, target):
    feed_dir = tmp_path / "energy_prices.parquet"
    feed_dir.mkdir()

    def ingest_file(name, lmp_by_time):
        rows = [
            price(f"2024-05-{ts}Z", lmp, run="RTM") for ts, lmp in lmp_by_time.items()
        ]
        pq.write_table(
            make_raw_table("energy_prices", rows), feed_dir / f"{name}.parquet"
        )
        stream_df = read_stream(spark, str(feed_dir), schemas.ENERGY_PRICES)
        return collect_sorted(
            run_available_now(prices.NegativeEpisodes(spark, target), stream_df).drop(
                "node"
            )
        )

    assert (
        len(ingest_file("first", {"01T23:50": -1, "01T23:55": 4, "02T00:00": -2})) == 2
    )
    assert ingest_file("late", {"01T23:55": -3, "02T00:00": -9}) == [
        (to_utc("2024-05-01T23:50Z"), to_utc("2024-05-02T00:05Z"), 3, -9)
    ]


def test_late_price_rewrites_only_affected_episodes(spark, target):
    view = prices.NegativeEpisodes(spark, target)

    def apply_batch(batch_number, *rows):
        view.apply(
            view.prepare(make_raw_df(spark, "energy_prices", rows)),
            BatchId("test", batch_number),
        )

    start_ts = to_utc("2024-05-01T12:00Z")
    two_day_episode = (
        price(start_ts + timedelta(minutes=5 * n), -1, run="RTM") for n in range(576)
    )
    apply_batch(0, *two_day_episode, price("2024-06-01T12:00Z", -1, run="RTM"))
    unaffected_files = view.table.read([date(2024, 6, 1)]).inputFiles()
    apply_batch(
        1, price("2024-05-01T11:55Z", -7, run="RTM"), price("2024-07-01", -1, run="RTM")
    )
    assert collect_sorted(view.read(), "n_intervals", "min_lmp") == [
        (1, -1),
        (1, -1),
        (577, -7),
    ]
    assert view.table.read([date(2024, 6, 1)]).inputFiles() == unaffected_files


def apply_readings_batch(spark, view, batch_number, load=(), fuel_mix=()):
    feeds = make_raw_df(spark, "area_load", load), make_raw_df(
        spark, "fuel_mix", fuel_mix
    )
    view.apply(view.prepare(*feeds), BatchId("test", batch_number))


def test_batch_joins_only_stored_readings_for_matching_hours(
    spark, target, monkeypatch
):
    view = demand.LiveNetLoad(spark, target)
    readings = [
        area_reading(f"2024-05-01T{hour:02}:00Z", load=100, wind=1)
        for hour in range(24)
    ]
    apply_readings_batch(spark, view, 0, readings, readings[1:-1])
    join_input_counts = []
    original_net_load = demand.net_load

    def spy_net_load(load, fuel_mix, on):
        join_input_counts.append((load.count(), fuel_mix.count()))
        return original_net_load(load, fuel_mix, on=on)

    monkeypatch.setattr(demand, "net_load", spy_net_load)
    next_day_reading = area_reading("2024-05-02T00:00Z", load=50, wind=2)
    apply_readings_batch(
        spark,
        view,
        1,
        [next_day_reading],
        [readings[0], readings[-1], next_day_reading],
    )
    assert join_input_counts == [(1, 3), (2, 2)]
    assert column(view.read(), "net_load") == [48] + [99] * 24


def test_join_emits_each_match_once_with_late_duplicate_and_null_key_readings(
    spark, target
):
    view = demand.LiveNetLoad(spark, target)
    ts = "2024-05-01T23:59:59.999999Z"
    null_key_rows = [
        area_reading(ts, None),
        {**area_reading(ts), "interval_start_utc": None},
    ]
    batches = [
        ([area_reading(ts, load=10), *null_key_rows], null_key_rows),
        ([], []),
        (
            [area_reading(ts, load=None), *null_key_rows],
            [area_reading(ts, wind=1)] * 2 + null_key_rows,
        ),
        ([area_reading(ts, load=20)], [area_reading(ts, "OTHER", wind=5)]),
    ]
    for batch_number, feeds in enumerate(batches):
        apply_readings_batch(spark, view, batch_number, *feeds)
    assert column(view.read(), "net_load") == [None, None, 9, 9, 19, 19]


@pytest.mark.parametrize("batches", [1, 3])
def test_rerun_processes_only_new_files(spark, tmp_path, target, batches):
    (tmp_path / "energy_prices.parquet").mkdir()
    for days in ([5], [1, 2, 3, 4], []):
        for day in days:
            table = make_raw_table("energy_prices", [price(f"2024-05-0{day}", day)])
            pq.write_table(
                table, tmp_path / f"energy_prices.parquet/day {day}+é.parquet"
            )
        latest_df = prices.stream_latest_prices(spark, str(tmp_path), target, batches)
    assert collect_sorted(latest_df, "lmp", "n_seen") == [(5, 5)]


def test_replay_rejects_file_modified_after_streaming(spark, tmp_path, target):
    write_tables(tmp_path, energy_prices=[price("2024-05-01", 1)])
    replay(spark, str(tmp_path), schemas.ENERGY_PRICES, "ingested_at", target)
    write_tables(
        tmp_path, energy_prices=[price("2024-05-01", 1), price("2024-05-02", 2)]
    )
    with pytest.raises(ValueError, match="changed after it was streamed"):
        replay(spark, str(tmp_path), schemas.ENERGY_PRICES, "ingested_at", target)


def test_single_file_is_replayed_in_multiple_batches(spark, tiny, target):
    first_result = collect_sorted(
        prices.stream_latest_prices(spark, tiny, target, batches=4)
    )
    assert len(list(Path(target, "latest_prices/commits").glob("*.json"))) == 4
    assert (
        collect_sorted(prices.stream_latest_prices(spark, tiny, target, batches=4))
        == first_result
    )
