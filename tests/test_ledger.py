"""File pruning: a store reads only the landed files and splits that may contain its missing dates.

To verify that a file is skipped, the tests corrupt it while preserving its size and mtime.
"""

import gzip
import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmarket.periods import DateRange
from gridmarket.plans.ingestion import load_history
from gridmarket.plans.quality import landed_file_calendar
from gridmarket.sources import ledger
from gridmarket.sources.datasets import Selection
from gridmarket.sources.schemas import SchemaError
from gridmarket.sources.store import CuratedStore
from tests.landed_files import HEADER, make_zip
from tests.rows import column, to_utc, price, make_raw_table, collect_sorted

FUEL_MIX_HEADER = "baa_id,interval_start_local,interval_start_utc,solar,wind"


def readings(*days: int, **extra_columns: str) -> str:
    """Return a CSV of noon readings for days in May 2024, with solar set to the day of month."""
    rows = (["A", *[f"2024-05-{day:02d}T12:00:00Z"] * 2, str(day), "0"] for day in days)
    return "\n".join(
        [
            ",".join([FUEL_MIX_HEADER, *extra_columns]),
            *(",".join([*r, *extra_columns.values()]) for r in rows),
        ]
    )


def may(start_day: int, end_day: int) -> DateRange:
    return DateRange(date(2024, 5, start_day), date(2024, 5, end_day))


def corrupt_preserving_mtime(
    path: Path, start: int = 0, end: int | None = None
) -> None:
    original_stat = path.stat()
    content = bytearray(path.read_bytes())
    content[start:end] = b"\xff" * len(content[start:end])
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "source/fuel_mix").mkdir(parents=True)
    return tmp_path / "source/fuel_mix"


@pytest.fixture
def fuel(spark, folder, target):
    def read_cleaned(dates, route="landing"):
        locations = {"landing": {"fuel_mix": str(folder)}, "warehouse": folder.parent}
        store = CuratedStore(spark, target, **{route: locations[route]})
        return store.cleaned("fuel_mix", None, Selection(dates))

    return read_cleaned


@pytest.mark.parametrize("route", ["landing", "warehouse"])
def test_extending_date_range_reads_only_overlapping_files(folder, fuel, route):
    for day in (1, 2, 3, 4):
        (folder / f"{day}.csv").write_text(readings(day))
    (folder / "named after the 9th.csv").write_text(readings(3, 9))
    assert column(fuel(may(1, 3), route), "solar") == [1, 2]
    for day in (1, 2, 4):
        corrupt_preserving_mtime(folder / f"{day}.csv")
    assert column(fuel(may(1, 4), route), "solar") == [1, 2, 3, 3]
    with pytest.raises(SchemaError, match="cannot read 4.csv"):
        fuel(may(1, 5), route)


def test_detects_new_changed_and_removed_files(folder, fuel):
    for name, day in {"kept": 1, "changed": 9, "removed": 2}.items():
        (folder / name).write_text(readings(day))
    assert column(fuel(may(1, 2)), "solar") == [1]
    (folder / "changed").write_text(readings(3, 9))
    (folder / "new").write_text(readings(4))
    (folder / "removed").unlink()
    assert column(fuel(may(1, 5)), "solar") == [1, 3, 4]


def test_schema_inference_includes_undeclared_columns_of_skipped_files(folder, fuel):
    (folder / "1.csv").write_text(readings(1, coal="7", unit="north"))
    (folder / "2.csv").write_text(readings(2, unit="5"))
    fuel(may(1, 2))
    assert collect_sorted(fuel(may(1, 3)), "solar", "coal", "unit") == [
        (1, 7, "north"),
        (2, None, "5"),
    ]


def test_prunes_splits_of_large_files_and_persists_rejections(spark, folder, target):
    def load(dates):
        return load_history(
            spark, str(folder), "fuel_mix", target, dates, split_bytes=300
        )

    (folder / "may.csv").write_text(readings(*range(1, 31)))
    (folder / "may.zip").write_bytes(
        make_zip({f"{d}.csv": readings(*[d] * 5) for d in (1, 29)})
    )
    (folder / "error.csv").write_text("<html>503</html>")
    assert load(may(1, 29)).count() == 28 + 5
    corrupt_preserving_mtime(folder / "may.csv", 100, 1_000)
    corrupt_preserving_mtime(folder / "may.zip", 0, 60)
    assert column(load(may(1, 30)).filter("solar > 27"), "solar") == [28] + [29] * 6
    assert column(CuratedStore(spark, target).rejected("fuel_mix"), "file_name") == [
        "error.csv"
    ]


def test_price_files_are_pruned_by_operating_date_even_if_incorrect(
    spark, tmp_path, target
):
    def read_prices(dates):
        store = CuratedStore(spark, target, tmp_path)
        return column(store.cleaned("energy_prices", None, Selection(dates)), "lmp")

    (tmp_path / "energy_prices").mkdir()
    misdated_row = price("2024-03-09", 2, run="RTM", opr_dt=date(2024, 5, 2))
    for name, row in {"a": price("2024-05-01", 1), "b": misdated_row}.items():
        pq.write_table(
            make_raw_table("energy_prices", [row]), tmp_path / "energy_prices" / name
        )
    assert read_prices(may(1, 2)) == [1]
    corrupt_preserving_mtime(tmp_path / "energy_prices/a")
    assert read_prices(may(1, 3)) == [1, 2]


def test_file_with_both_markets_is_decoded_once(spark, folder, target, monkeypatch):
    rows = [price("2024-05-01", 1), price("2024-05-01", 2, run="RTM")]
    pq.write_table(make_raw_table("energy_prices", rows), folder / "prices")
    calls, original_decode = [], ledger.decode_files
    monkeypatch.setattr(
        ledger,
        "decode_files",
        lambda *args: calls.append(args) or original_decode(*args),
    )
    loaded_df = load_history(spark, str(folder), "energy_prices", target)
    assert (
        collect_sorted(loaded_df, "market", "lmp") == [("da", 1), ("rt", 2)]
        and len(calls) == 1
    )


def test_binary_file_table_is_pruned_by_recorded_date_ranges(spark, market, target):
    def make_source(first_content: bytes):
        contents = {
            "1.csv": first_content,
            "2.csv": f"{HEADER}\n2024-05-03T05:00Z,N,Wind,DAM,2".encode(),
        }
        metadata = {
            "file_name": contents.keys(),
            "modified_at": [to_utc("2024-06-01")] * 2,
        }
        return market(
            renewable_files=pa.table({**metadata, "content": contents.values()})
        )

    valid_source = make_source(f"{HEADER}\n2024-05-01T12:00Z,N,Wind,DAM,1".encode())
    corrupt_source = make_source(b"\xff")
    expected = [
        (f"{day}.csv", "ok", 1, date(2024, 5, day), date(2024, 5, day))
        for day in (1, 2)
    ]
    assert collect_sorted(landed_file_calendar(spark, valid_source, target)) == expected
    second_day_df = CuratedStore(spark, target, corrupt_source).raw(
        "renewables", None, Selection(may(2, 3))
    )
    assert column(second_day_df, "mw") == [2]
    assert (
        collect_sorted(landed_file_calendar(spark, corrupt_source, target)) == expected
    )


def test_compressed_splits_are_recorded_once_and_reread_only_if_needed(
    spark, folder, target
):
    def load_counts(end_day: int) -> list[tuple]:
        df = load_history(
            spark, str(folder), "fuel_mix", target, may(1, end_day), split_bytes=1
        )
        return collect_sorted(df.groupBy("solar").count())

    (folder / "a.csv.gz").write_bytes(
        gzip.compress(readings(*[1, 2] * 1_500).encode(), 0)
    )
    (folder / "b.zip").write_bytes(make_zip({"only.csv": readings(*[1, 3] * 2_000)}))
    (folder / "c.zip").write_bytes(make_zip({"only.csv": readings(*[9] * 3_000)}))
    assert load_counts(2) == [(1, 3_500)]
    corrupt_preserving_mtime(folder / "c.zip")
    assert load_counts(4) == [(1, 3_500), (2, 1_500), (3, 2_000)]
    assert CuratedStore(spark, target).rejected("fuel_mix").isEmpty()
