import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from gridmarket.plans import incremental
from gridmarket.plans.quality import price_quality_quarantine
from gridmarket.sources.cleaning import clean_index_capacity
from gridmarket.sources.table import BatchId, Table
from gridmarket.sources.warehouse import FrameWarehouse, open_source
from gridmarket.streaming.revenue import stream_revenue_index
from tests.compare import assert_same_rows
from tests.rows import (
    award,
    capacity,
    column,
    to_utc,
    price,
    make_raw_df,
    make_raw_table,
    collect_sorted,
    write_tables,
)


def test_price_upsert_is_idempotent_and_order_independent(spark, messy, target):
    raw_df = open_source(spark, messy).raw("energy_prices")
    batches = list(
        incremental.split_by_ingestion_time(raw_df, ["2024-05-01", "2025-03-01"])
    )
    table = incremental.current_prices_table(spark, target)
    for i in (2, 0, 1, 0):
        incremental.upsert_prices(table, batches[i])
    expected_df = incremental.price_corrections_upsert(spark, messy)
    assert_same_rows(table.read().select(*expected_df.columns), expected_df)


def test_stale_update_does_not_overwrite_newer_null_price(spark, target):
    table = incremental.current_prices_table(spark, target)
    for lmp, ingested_at in (
        (10, "2024-01-02"),
        (None, "2024-01-09"),
        (30, "2024-01-05"),
    ):
        batch = [price("2024-01-01", lmp, ingested_at=to_utc(ingested_at))]
        incremental.upsert_prices(table, make_raw_df(spark, "energy_prices", batch))
    assert column(table.read(), "lmp") == [None]


def test_late_settlements_apply_once_and_rewrite_only_affected_partitions(
    spark, target
):
    days = ("2024-01-01", "2024-01-02")
    capacity_df = clean_index_capacity(
        make_raw_df(spark, "index_capacity", [capacity(d, 2) for d in days])
    )
    table = incremental.daily_index_table(spark, target)

    def add_batch(batch_name, *settled_days):
        rows = [award(f"{day}T23", "ifm ru", revenue=10) for day in settled_days]
        incremental.add_settlements(
            table,
            make_raw_df(spark, "index_revenue", rows),
            capacity_df,
            BatchId(batch_name),
        )

    add_batch("first", *days)
    unaffected_files = table.read([date(2024, 1, 2)]).inputFiles()
    add_batch("late", days[0], days[0])
    add_batch("late", days[0], days[0])
    assert collect_sorted(table.read(), "local_date", "n_rows", "revenue_per_mw") == [
        (date(2024, 1, 1), 3, 15),
        (date(2024, 1, 2), 1, 5),
    ]
    assert table.read([date(2024, 1, 2)]).inputFiles() == unaffected_files


@pytest.mark.parametrize("arrival", ["2025-06-20", "2025-06-02", "2024-01-01"])
def test_reruns_ingest_late_rows_once_regardless_of_cutoffs(
    spark, market, target, arrival
):
    def run_job(rows, *cutoffs):
        source = market(index_revenue=rows, index_capacity=[capacity("2025-06-02", 5)])
        index_df = incremental.revenue_index_incremental(spark, source, target, cutoffs)
        return collect_sorted(index_df, "n_rows", "revenue", "revenue_per_mw")

    first_row = award("2025-06-02", "ifm ru", revenue=10)
    late_row = award("2025-06-02", "ifm ru", revenue=5, ingested_at=to_utc(arrival))
    assert run_job([first_row], "2025-05-01") == [(1, 10, 2)]
    assert run_job([first_row, late_row], "2025-05-01") == [(2, 15, 3)]
    assert run_job([first_row, late_row], "2025-05-01", "2025-06-10") == [(2, 15, 3)]


@pytest.mark.parametrize(
    "job", [incremental.revenue_index_incremental, stream_revenue_index]
)
def test_late_or_revised_capacity_updates_stored_index(spark, tmp_path, target, job):
    def run_job(*megawatts):
        capacity_rows = [
            capacity(day, mw) for day, mw in zip(days, megawatts) if mw is not None
        ]
        index_df = job(
            spark, write_tables(tmp_path, index_capacity=capacity_rows), target
        )
        return column(index_df, "revenue_per_mw", index_df.columns[0]), set(
            index_df.inputFiles()
        )

    days = [f"2024-0{month}-15" for month in (1, 2, 3, 4)]
    write_tables(
        tmp_path, index_revenue=[award(day, "ifm ru", revenue=10) for day in days]
    )
    (first, first_files), (second, second_files) = run_job(None, 2, 2, 2), run_job(
        5, 4, None, 2
    )
    assert (first, second) == ([None, 5, 5, 5], [2, 2.5, None, 5])
    assert len(first_files & second_files) == 1


def test_rerun_scans_only_required_files(spark, tmp_path, target):
    def write_source_file(name, day, revenue, ingested_at):
        row = award(day, "ifm ru", revenue=revenue, ingested_at=to_utc(ingested_at))
        pq.write_table(make_raw_table("index_revenue", [row]), folder / name)

    def run_job():
        index_df = incremental.revenue_index_incremental(
            spark, folder.parent, target, cutoffs=()
        )
        return collect_sorted(index_df, "local_date", "n_rows", "revenue")

    (folder := tmp_path / "raw [1]" / "index_revenue.parquet").mkdir(parents=True)
    write_tables(folder.parent, index_capacity=[])
    for day in (1, 2, 3, 4):
        write_source_file(f"day {day}", f"2024-01-0{day}", day, "2024-02-01")
    run_job()
    # Corrupt the first day's file, preserving its size and mtime, to verify it is not read again.
    original_stat = (folder / "day 1").stat()
    (folder / "day 1").write_bytes(b"?" * original_stat.st_size)
    os.utime(
        folder / "day 1", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    write_source_file("late", "2024-01-01", 10, "2024-03-01")
    write_source_file("backdated", "2024-01-02", 20, "2024-01-15")
    write_source_file("day 3", "2024-01-03", 30, "2024-02-01")
    (folder / "day 4").unlink()
    expected = [
        (date(2024, 1, 1), 2, 11),
        (date(2024, 1, 2), 2, 22),
        (date(2024, 1, 3), 1, 30),
    ]
    assert run_job() == run_job() == expected


def test_in_memory_source_is_reconciled_against_all_rows(spark, target):
    for revenue in (10, 7):
        revenue_df = make_raw_df(
            spark, "index_revenue", [award("2024-01-01", "ifm ru", revenue=revenue)]
        )
        capacity_df = make_raw_df(spark, "index_capacity", [])
        source = FrameWarehouse(index_revenue=revenue_df, index_capacity=capacity_df)
        index_df = incremental.revenue_index_incremental(
            spark, source, target, cutoffs=()
        )
        assert column(index_df, "revenue") == [revenue]


def test_every_price_row_is_passed_or_quarantined_unchanged(spark, messy, target):
    result_df = price_quality_quarantine(spark, messy, target)
    raw_df = open_source(spark, messy).raw("energy_prices")
    passed_df, quarantined_df = (
        Table(spark, f"{target}/{name}").read() for name in ("passed", "quarantine")
    )
    assert_same_rows(
        passed_df.select(*raw_df.columns).union(quarantined_df.select(*raw_df.columns)),
        raw_df,
    )
    counts = collect_sorted(Table(spark, f"{target}/reason_counts").read())
    assert (
        counts == collect_sorted(result_df.groupBy("reason").count())
        and len(counts) == 5
    )
