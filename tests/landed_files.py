"""Synthetic landing files, some deliberately corrupt, and a slow but simple reference reader."""

from __future__ import annotations

import csv
import io
import math
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

REQUIRED_COLUMNS = (
    "intervalstarttime",
    "trading_hub",
    "renewable_type",
    "market_run_id",
    "mw",
)
HEADER = ",".join(REQUIRED_COLUMNS)


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def parquet(**columns: list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_edge_case_files() -> dict[str, bytes]:
    plain_csv = (
        f"{HEADER}\n"
        "2024-11-03T08:00:00-00:00,NORTH,Wind,DAM,10\n"
        "2024-11-03T08:00:00-00:00,NORTH,Wind,ACTUAL,7.5\n"
        "2024-11-03T09:00:00-00:00,NORTH,Wind,DAM,4\n"
        "2024-11-01T06:00:00-00:00,NORTH,Wind,ACTUAL,NaN\n"
    ).encode()
    reordered_csv = (
        "﻿mw,note,market_run_id,renewable_type,trading_hub,intervalstarttime\r\n"
        '6,"curtailed, ""by order""\r\nsee log",ACTUAL,Wind,NORTH,2024-11-03T01:00:00-08:00\r\n'
        "n/a, padded ,DAM,Solar,NA,2024-03-10T02:30:00-00:00\r\n"
        "3,,DAM,Solar,,2024-03-10T02:30:00-00:00\r\n"
        "-1e1,,DAM,Solar,Süd,yesterday"
    ).encode()
    parquet_bytes = parquet(
        trading_hub=["Süd", "Süd", "Süd", ""],
        renewable_type=["Solar"] * 4,
        market_run_id=["DAM", "ACTUAL", "ACTUAL", "DAM"],
        intervalstarttime=[datetime(2025, 1, 1, 7, tzinfo=timezone.utc)] * 4,
        mw=[0.1 + 0.2, 5.0, math.nan, None],
    )
    return {
        "plain.csv": plain_csv,
        "plain (1).csv": plain_csv,
        "_hidden.txt": plain_csv,
        "reordered [a+b] 100%.csv": reordered_csv,
        "columnar.parquet": parquet_bytes,
        "columnar_misnamed.csv": parquet_bytes,
        "mixed.zip": make_zip(
            {
                "d/": "",
                "d/a.csv": reordered_csv,
                "b": parquet_bytes,
                "d/.DS_Store": "\0",
            }
        ),
        "header_only.csv": HEADER.encode(),
        ".DS_Store": b"\0\0\0\1",
        "empty.csv": b"",
        "empty_too.csv": b"",
        "error_page.csv": b"<html><body>503, try later</body></html>",
        "latin1.csv": plain_csv
        + "2024-11-03T09:00:00-00:00,Süd,Wind,DAM,4\n".encode("latin-1"),
        "cut_off.zip": make_zip({"a.csv": plain_csv})[:60],
        "cut_off.parquet": parquet_bytes[:200],
        "one_bad_member.zip": make_zip(
            {"a.csv": plain_csv, "b.csv": "trading_hub,mw\nNORTH,1\n"}
        ),
    }


def reference_read_file(name: str, content: bytes) -> list[dict] | None:
    """Parse a file into typed rows, or return ``None`` if it must be rejected."""
    try:
        return [_cast_row(row) for row in _read_raw_rows(name, content)]
    except (ValueError, csv.Error, zipfile.BadZipFile):
        return None


def _read_raw_rows(name: str, content: bytes) -> list[dict]:
    if name.endswith((".DS_Store", "/")):
        return []
    if name.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            row
            for m in archive.namelist()
            for row in _read_raw_rows(m, archive.read(m))
        ]
    if content.startswith(b"PAR1"):
        table = pq.read_table(io.BytesIO(content))
        column_names = table.column_names
        rows = table.to_pylist()
    else:
        reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        column_names = reader.fieldnames or []
        rows = list(reader)
    if not set(REQUIRED_COLUMNS) <= set(column_names):
        raise ValueError(name)
    return rows


def _cast_row(row: dict) -> dict:
    def try_cast(converter, value):
        try:
            return converter(value) if isinstance(value, str) else value
        except ValueError:
            return None

    mw = try_cast(float, row["mw"])
    return {
        **{
            name: row.get(name) or None
            for name in (*REQUIRED_COLUMNS[1:4], "note", "opr_dt")
        },
        "ts_utc": try_cast(datetime.fromisoformat, row["intervalstarttime"]),
        "mw": None if mw is None or math.isnan(mw) else mw,
    }
