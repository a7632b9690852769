"""Test the landed-file jobs against a row-by-row reference implementation."""

from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmarket.plans.curation import curate_renewables
from gridmarket.plans.demand import renewable_forecast_error
from gridmarket.plans.quality import landed_file_audit, landed_file_calendar
from gridmarket.plans.reads import read_renewables
from gridmarket.sources import schemas
from gridmarket.sources.decoding import SplitDecoder
from gridmarket.sources.files import read_files
from gridmarket.sources.formats import ROWS_PER_BATCH
from gridmarket.sources.renewables import DecodedRenewables
from gridmarket.sources.storage import StorageError
from gridmarket.sources.store import CuratedStore
from gridmarket.streaming.renewables import stream_file_ingest
from tests.compare import assert_same_rows
from tests.landed_files import (
    HEADER,
    make_edge_case_files,
    parquet,
    reference_read_file,
    make_zip,
)
from tests.rows import ZONE, column, to_utc, to_local_date, collect_sorted

SERIES_KEY = ("trading_hub", "renewable_type", "market_run_id")


@pytest.fixture(params=["messy", "sample", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(source):
    file_records = pq.read_table(f"{source}/renewable_files.parquet").to_pylist()
    return [
        {**file, "rows": reference_read_file(file["file_name"], file["content"])}
        for file in file_records
    ]


@pytest.fixture
def folder(tmp_path):
    landing_dir = tmp_path / "renewable_files"
    (landing_dir / "subfolder").mkdir(parents=True)
    for name, content in {
        **make_edge_case_files(),
        "subfolder/x.csv": make_edge_case_files()["plain.csv"],
    }.items():
        (landing_dir / name).write_bytes(content)
    return landing_dir


def complete_rows(files):
    rows = (row for file in files for row in file["rows"] or [])
    return [
        row
        for row in rows
        if all(row[name] is not None for name in (*SERIES_KEY, "ts_utc", "mw"))
    ]


def assert_close(df, n_keys, expected):
    actual = collect_sorted(df)
    assert [row[:n_keys] for row in actual] == sorted(expected)
    for row in actual:
        assert row[n_keys:] == pytest.approx(expected[row[:n_keys]])


def test_cleaned_table_contains_all_rows_from_accepted_files(
    spark, source, files, target
):
    assert Counter(collect_sorted(curate_renewables(spark, source, target))) == Counter(
        (
            file["file_name"],
            row["ts_utc"] and row["ts_utc"].astimezone(ZONE).replace(tzinfo=None),
            *(row[name] for name in ("ts_utc", *SERIES_KEY, "mw", "note")),
        )
        for file in files
        for row in file["rows"] or []
    )
    rejection_reasons = dict(
        collect_sorted(CuratedStore(spark, target).rejected("renewables"))
    )
    assert rejection_reasons.keys() == {
        file["file_name"] for file in files if file["rows"] is None
    }
    assert all(rejection_reasons.values())


def test_range_read_filters_by_operating_day(spark, source, files):
    rows = (
        row
        for file in files
        for row in file["rows"] or []
        if row["opr_dt"] or row["ts_utc"]
    )
    actual_df = read_renewables(spark, source, "2024-03-10", "2025-01-01")
    assert Counter(
        collect_sorted(actual_df, "intervalstarttime", *SERIES_KEY, "mw")
    ) == Counter(
        tuple(row[name] for name in ("ts_utc", *SERIES_KEY, "mw"))
        for row in rows
        if "2024-03-10"
        <= str(row["opr_dt"] or to_local_date(row["ts_utc"]))
        < "2025-01-01"
    )


def test_range_reads_decode_each_file_once_and_prune_month_partitions(
    spark, folder, target
):
    def read_range():
        return read_renewables(spark, folder.parent, "2024-12-31", "2025-01-01", target)

    first_df = read_range()
    decoded = DecodedRenewables(spark, target)
    assert first_df.count() == 12 and all(
        "month=2024-12-01" in file for file in first_df.inputFiles()
    )
    assert "error_page.csv" in column(decoded.rejected(), "file_name")
    assert read_range().inputFiles() == first_df.inputFiles()
    for name in ("error_page.csv", "new.parquet"):
        (folder / name).write_bytes(make_edge_case_files()["columnar.parquet"])
    assert read_range().count() == 20
    assert "error_page.csv" not in column(decoded.rejected(), "file_name")


def test_file_audit_matches_reference(spark, source, files):
    expected = {}
    for file in files:
        name, rows = file["file_name"], file["rows"]
        duplicates = [
            (f["modified_at"], f["file_name"])
            for f in files
            if f["content"] == file["content"]
        ]
        status = (
            "skipped" if name == ".DS_Store" else "rejected" if rows is None else "ok"
        )
        totals = (
            (len(rows), sum(row["mw"] or 0 for row in rows))
            if status == "ok"
            else (None, None)
        )
        original_name = min(duplicates)[1]
        expected[name,] = (
            status,
            len(file["content"]),
            *totals,
            None if original_name == name else original_name,
        )
    assert_close(landed_file_audit(spark, source), 1, expected)


def test_file_calendar_matches_reference(spark, source, files):
    def build_expected_row(name, rows):
        if rows is None or name == ".DS_Store":
            return name, "rejected" if rows is None else "skipped", None, None, None
        raw_dates = (
            row["opr_dt"] or row["ts_utc"] and to_local_date(row["ts_utc"])
            for row in rows
        )
        days = [date.fromisoformat(str(day)) for day in raw_dates if day]
        return name, "ok", len(rows), min(days, default=None), max(days, default=None)

    expected = sorted(
        build_expected_row(file["file_name"], file["rows"]) for file in files
    )
    assert collect_sorted(landed_file_calendar(spark, source)) == expected


def test_forecast_error_matches_reference(spark, source, files):
    mw_by_hour = defaultdict(lambda: defaultdict(list))
    errors = defaultdict(list)
    for row in complete_rows(files):
        hub, renewable_type, run = (row[name] for name in SERIES_KEY)
        mw_by_hour[hub, renewable_type, row["ts_utc"]][run].append(row["mw"])
    for (hub, renewable_type, ts), mw_by_run in mw_by_hour.items():
        if mw_by_run["DAM"] and mw_by_run["ACTUAL"]:
            month = to_local_date(ts).replace(day=1)
            errors[hub, renewable_type, month].append(
                fmean(mw_by_run["DAM"]) - fmean(mw_by_run["ACTUAL"])
            )
    expected = {
        key: (len(e), fmean(e), fmean(map(abs, e))) for key, e in errors.items()
    }
    assert_close(renewable_forecast_error(spark, source), 3, expected)


def test_streaming_daily_statistics_match_reference(spark, source, files):
    mw_by_day = defaultdict(list)
    for row in complete_rows(files):
        mw_by_day[
            *(row[name] for name in SERIES_KEY), to_local_date(row["ts_utc"])
        ].append(row["mw"])
    expected = {key: (len(mw), fmean(mw), max(mw)) for key, mw in mw_by_day.items()}
    assert_close(stream_file_ingest(spark, source), 4, expected)


def test_folder_and_file_table_sources_give_same_results(spark, messy, folder, target):
    folder_df = curate_renewables(spark, None, target, files=str(folder))
    assert_same_rows(folder_df, curate_renewables(spark, messy))
    assert "empty.csv" in column(
        CuratedStore(spark, target).rejected("renewables"), "file_name"
    )
    audit_dfs = (
        landed_file_audit(spark, s).drop("copy_of") for s in (folder.parent, messy)
    )
    assert_same_rows(*audit_dfs)


@pytest.mark.parametrize("name", ["_hidden.txt", "reordered [a+b] 100%.csv"])
def test_accepts_single_file_path(spark, folder, name):
    cleaned_df = curate_renewables(spark, None, files=str(folder / name))
    assert column(cleaned_df, "file_name") == [name] * 4


def make_reader_edge_case_files(n_rows):
    """Build valid files of ``n_rows`` rows, each with an edge case for CSV or Parquet readers."""
    line_template = '2024-05-01T07:00:00Z,NORTH,Wind,DAM,1,"{}"\r\n'
    fields = {
        "trading_hub": "NORTH",
        "renewable_type": "Wind",
        "market_run_id": "DAM",
        "mw": 1.0,
    }

    def make_parquet(timestamp_type):
        timestamps = pa.array([datetime(2024, 5, 1, 7)] * n_rows, timestamp_type)
        return parquet(
            intervalstarttime=timestamps,
            **{k: [value] * n_rows for k, value in fields.items()},
        )

    return {
        "zoneless.parquet": make_parquet(pa.timestamp("us")),
        "nanoseconds.parquet": make_parquet(pa.timestamp("ns", "UTC")),
        "replacement.csv": (
            f"{HEADER},note\r\n" + line_template.format("\ufffd\n" * 40) * n_rows
        ).encode(),
        "blank_line.xlsx": (
            f"{HEADER},note\r\n" + line_template.format("x") * n_rows + "\r\n"
        ).encode(),
    }


@pytest.mark.parametrize("n", [1, ROWS_PER_BATCH + 1])
def test_small_and_multi_batch_files_are_read_consistently(spark, tmp_path, n):
    valid_files = make_reader_edge_case_files(n)
    malformed_csv = valid_files["replacement.csv"] + b"\xff,too few fields\r\n"
    for name, content in {
        **valid_files,
        "all.zip": make_zip(valid_files),
        "bad.csv": malformed_csv,
    }.items():
        (tmp_path / name).write_bytes(content)
    result = read_files(spark, str(tmp_path), schemas.RENEWABLES)
    assert collect_sorted(
        result.rows.groupBy("file_name", "intervalstarttime").sum("mw")
    ) == [
        (name, to_utc("2024-05-01T07:00Z"), total)
        for name, total in sorted(
            {**dict.fromkeys(valid_files, n), "all.zip": 4 * n}.items()
        )
    ]
    assert column(result.rejected, "file_name") == ["bad.csv"]


def test_reads_file_with_many_columns(spark, tmp_path):
    extra_columns = "".join(f",c{n}" for n in range(1_500))
    (tmp_path / "wide.csv").write_text(
        f"{HEADER}{extra_columns}\n2024-05-01,NORTH,Wind,DAM,7{extra_columns}\n"
    )
    assert column(curate_renewables(spark, None, files=str(tmp_path)), "mw") == [7]


def test_storage_error_fails_task_instead_of_rejecting_file(tmp_path):
    missing_file_batch = pa.record_batch(
        {"file_name": ["a.csv"], "path": [f"file:{tmp_path}/a.csv"]}
    )
    with pytest.raises(StorageError):
        list(SplitDecoder(["mw"], ["mw"])([missing_file_batch]))
