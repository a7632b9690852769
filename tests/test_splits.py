"""Test that large files are decoded once, in splits, and accepted or rejected atomically.

All test files are synthetic, and some are deliberately corrupted.
"""

import bz2
import csv
import gzip
import io
import lzma
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name, isnotnull, length

from gridmarket.plans.quality import landed_file_audit
from gridmarket.sources import csv_records, files, formats
from gridmarket.sources.decoding import SplitDecoder
from gridmarket.sources.files import list_files
from gridmarket.sources.formats import FormatReader
from gridmarket.sources.schemas import TableSchema
from gridmarket.sources.splits import decode_files
from tests.landed_files import HEADER, make_zip
from tests.rows import column, collect_sorted

NOTES_SCHEMA = TableSchema("notes", {"n": "bigint", "note": "string"}, is_feed=True)

# Edge cases for split boundary detection. Only a leading quote opens a quoted field.
FIELDS = (
    "plain",
    "",
    '5" pipe',
    'odd""',
    '"a,b"',
    '"""quoted"""',
    '"two\nlines"',
    '"\r\n1,looks like a row\n2,""and so does this"""',
    '",\n"',
    '"closed"and on"',
    '"' + '""' * 150 + '"',
    '"' + "a long field\n" * 60 + '"',
)

COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zst": lambda content: pa.compress(content, "zstd", asbytes=True),
}


def make_edge_case_csv(seed: int, n_rows: int) -> bytes:
    rng = random.Random(seed)
    line_endings = ("\n", "\r\n", "\r", "\n\n")
    lines = (
        f"{rng.choice(FIELDS)},{n}{rng.choice(line_endings)}" for n in range(n_rows)
    )
    return ('﻿\n"note",n\r\n' + "".join(lines)).rstrip().encode()


def reference_read_csv(content: bytes) -> list[tuple]:
    _, *rows = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    return [(int(n), note or None) for note, n in rows]


def make_parquet_with_row_groups(n_groups: int, rows_per_group: int = 100) -> bytes:
    numbers = range(n_groups * rows_per_group)
    table = pa.table({"n": numbers, "note": [f"row {n}" for n in numbers]})
    pq.write_table(table, buffer := io.BytesIO(), row_group_size=rows_per_group)
    return buffer.getvalue()


def corrupt_last_row_group(content: bytes) -> bytes:
    footer = pq.read_metadata(io.BytesIO(content))
    offset = footer.row_group(footer.num_row_groups - 1).column(1).data_page_offset
    return content[:offset] + b"\xff" * 16 + content[offset + 16 :]


def corrupt_checksum(archive: bytes) -> bytes:
    """Zero the last member's CRC-32 so that it decompresses fully but then fails validation."""
    offset = archive.rindex(b"PK\x01\x02") + 16
    return archive[:offset] + bytes(4) + archive[offset + 4 :]


def members(n_members: int) -> dict[str, str]:
    return {
        f"{n_members - m}.csv": "n,note\n"
        + "".join(f"{100 * m + n},x\n" for n in range(100))
        for m in range(n_members)
    }


@pytest.fixture(params=["folder", "table"])
def decode(request, spark, tmp_path):
    """Return a function that decodes files from either a directory or the rows of a table."""

    def run_decode(
        contents: dict[str, bytes], split_bytes: int = formats.SPLIT_BYTES, reader=None
    ):
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        table = pa.table({"file_name": contents.keys(), "content": contents.values()})
        in_folder = request.param == "folder"
        files_df = (
            list_files(spark, str(tmp_path))
            if in_folder
            else spark.createDataFrame(table)
        )
        return decode_files(files_df, NOTES_SCHEMA, reader, split_bytes)

    return run_decode


def verdicts(decoded) -> dict[str, str]:
    statuses = collect_sorted(decoded.splits.select("file_name", "status").distinct())
    assert len(statuses) == len(dict(statuses))
    return dict(statuses)


def count_rows_per_task(spark, decoded, file_name: str) -> list[int]:
    """Count the rows each task wrote for a file, before rejected files are filtered out."""
    written_df = spark.read.parquet(*decoded.rows.inputFiles())
    file_df = written_df.filter(
        (col("file_name") == file_name) & isnotnull("row_position")
    )
    return column(file_df.groupBy(input_file_name()).count(), "count")


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.integers(0, 12), st.integers(1, 200))
def test_csv_parsing_is_independent_of_block_size(seed, n_rows, block_bytes):
    content = make_edge_case_csv(seed, n_rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_records, "BLOCK_BYTES", block_bytes)
        rows = pa.Table.from_batches(
            csv_records.read_csv(io.BytesIO(content))
        ).to_pylist()
    assert [(int(row["n"]), row["note"] or None) for row in rows] == reference_read_csv(
        content
    )


@pytest.mark.parametrize("split_bytes", [formats.SPLIT_BYTES, 3_000_000])
def test_20_mb_field_is_not_truncated(decode, split_bytes):
    line = 'a "long" line,\n'
    repeats = 20_000_000 // len(line)
    escaped = line.replace('"', '""') * repeats
    contents = {
        "quoted.csv": f'n,note\n1,first\n2,"{escaped}"\n3,last\n'.encode(),
        "bare.csv": f"n,note\n4,{'7' * 20_000_000}x\n5,last".encode(),
    }
    decoded = decode({**contents, "both.zip": make_zip(contents)}, split_bytes)
    lengths = [(1, 5), (2, len(line) * repeats), (3, 4), (4, 20_000_001), (5, 4)]
    assert collect_sorted(
        decoded.rows.select("n", length("note").alias("size"))
    ) == sorted(lengths * 2)


def test_csv_is_split_on_record_boundaries_regardless_of_quoting(spark, decode):
    content = make_edge_case_csv(seed=1, n_rows=150)
    contents = {
        "good.csv": content,
        "short_row.csv": make_edge_case_csv(seed=2, n_rows=20) + b"\none field",
        "open_quote.csv": b'n,note\n1,"never closed\n' + b"2,x\n" * 200,
    }
    decoded = decode(contents, split_bytes=257)
    assert collect_sorted(decoded.rows, "n", "note") == reference_read_csv(content)
    assert column(decoded.rows, "row_position", "n") == list(range(150))
    assert verdicts(decoded) == {
        **dict.fromkeys(contents, "rejected"),
        "good.csv": "ok",
    }
    rows_per_task = count_rows_per_task(spark, decoded, "good.csv")
    assert sum(rows_per_task) == 150 and len(rows_per_task) > 10


def test_parquet_is_decoded_once_by_row_group_and_rejected_atomically(spark, decode):
    content = make_parquet_with_row_groups(12)
    decoded = decode(
        {"good": content, "bad": corrupt_last_row_group(content)}, split_bytes=1_000
    )
    assert collect_sorted(decoded.rows, "file_name", "n", "row_position", "note") == [
        ("good", n, n, f"row {n}") for n in range(1_200)
    ]
    assert verdicts(decoded) == {"good": "ok", "bad": "rejected"}
    rows_per_task = count_rows_per_task(spark, decoded, "good")
    assert sum(rows_per_task) == 1_200 and max(rows_per_task) <= 200
    assert sum(count_rows_per_task(spark, decoded, "bad")) == 1_100


def test_archive_is_split_by_member_and_rejected_if_any_member_is_invalid(
    spark, decode
):
    contents = {
        "good.zip": make_zip({**members(12), "d/": "", ".DS_Store": "\0"}),
        "bad.zip": make_zip(
            {**members(6), "x.csv": "n\n1\n", "y.csv": b"n,note\n1,\xff\n"}
        ),
    }
    decoded = decode(contents, split_bytes=1)
    assert collect_sorted(decoded.rows, "file_name", "n", "row_position") == [
        ("good.zip", n, n) for n in range(1_200)
    ]
    reasons_df = (
        decoded.splits.filter("status = 'rejected'")
        .select("file_name", "reason")
        .distinct()
    )
    assert collect_sorted(reasons_df) == [
        ("bad.zip", "ValueError: missing column(s) note")
    ]
    rows_per_task = count_rows_per_task(spark, decoded, "good.zip")
    assert sum(rows_per_task) == 1_200 and max(rows_per_task) <= 200


@pytest.mark.parametrize("held_bytes", [formats.HELD_MEMBER_BYTES, 0])
def test_members_are_read_by_byte_range_and_decompressed_once_if_buffered(
    monkeypatch, held_bytes
):
    inner_zip = make_zip(members(2))
    content = make_zip(
        {
            **members(5),
            "wide.parquet": make_parquet_with_row_groups(50),
            "inner.zip": inner_zip,
        }
    )
    archives = (
        zipfile.ZipFile(io.BytesIO(zip_bytes)) for zip_bytes in (content, inner_zip)
    )
    uncompressed_size = sum(
        member.file_size for archive in archives for member in archive.infolist()
    )
    decompressed_chunks = []
    original_read = zipfile.ZipExtFile._read1

    def spy_read(*args) -> bytes:
        decompressed_chunks.append(original_read(*args))
        return decompressed_chunks[-1]

    monkeypatch.setattr(zipfile.ZipExtFile, "_read1", spy_read)
    monkeypatch.setattr(formats, "HELD_MEMBER_BYTES", held_bytes)
    splits = FormatReader().cut("a.zip", io.BytesIO(content), 1)
    reads = (
        FormatReader().read("a.zip", split.open(split.excerpt(content)), split)
        for split in splits
    )
    assert [sum(map(len, batches)) for batches in reads] == [100] * 5 + [5_000, 200]
    assert sum(split.end - split.start for split in splits) < len(content)
    assert (sum(map(len, decompressed_chunks)) == uncompressed_size) == bool(held_bytes)


def test_large_member_is_decoded_in_parallel_and_rejected_atomically(spark, decode):
    csv_bytes = make_edge_case_csv(seed=3, n_rows=5_000)
    parquet_bytes = make_parquet_with_row_groups(12, 5_000)
    contents = {
        "csv.zip": make_zip(
            {"a.csv": "n,note\n-1,a", "b.csv": csv_bytes, "c.csv": "n,note\n-2,c"}
        ),
        "parquet.zip": make_zip({"only": parquet_bytes}),
        "short_row.zip": make_zip({"only.csv": csv_bytes + b"\none field"}),
        "checksum.zip": corrupt_checksum(make_zip({"only.csv": csv_bytes})),
        "footer.zip": corrupt_checksum(make_zip({"only": parquet_bytes})),
        "last_group.zip": make_zip({"only": corrupt_last_row_group(parquet_bytes)}),
    }
    decoded = decode(contents, split_bytes=1)
    row_counts = {"csv.zip": 5_002, "parquet.zip": 60_000}
    assert verdicts(decoded) == {
        name: "ok" if name in row_counts else "rejected" for name in contents
    }
    expected_csv_rows = enumerate(
        [(-1, "a"), *reference_read_csv(csv_bytes), (-2, "c")]
    )
    assert collect_sorted(decoded.rows, "file_name", "row_position", "n", "note") == [
        *(("csv.zip", position, *row) for position, row in expected_csv_rows),
        *(("parquet.zip", n, n, f"row {n}") for n in range(60_000)),
    ]
    assert column(
        decoded.splits.filter("file_name = 'csv.zip'"), "n_rows", "split_number"
    ) == [
        1,
        5_000,
        1,
    ]
    (reason,) = column(decoded.splits.filter("file_name = 'checksum.zip'"), "reason")
    assert reason.startswith("BadZipFile: Bad CRC-32")
    for name, n in row_counts.items():
        rows_per_task = count_rows_per_task(spark, decoded, name)
        assert sum(rows_per_task) == n and max(rows_per_task) < n / 5


def test_compressed_csv_is_read_at_any_size_and_rejected_if_truncated(spark, decode):
    large_csv = make_edge_case_csv(seed=4, n_rows=10_000)
    small_csv = make_edge_case_csv(seed=5, n_rows=10)
    uncompressed, contents = {}, {}
    for suffix, compress in COMPRESSORS.items():
        uncompressed |= {
            f"large.{suffix}": large_csv,
            f"{suffix} under another name": small_csv,
        }
        # Parallel compressors concatenate multiple streams, split at arbitrary offsets.
        contents[f"large.{suffix}"] = compress(large_csv[:1_001]) + compress(
            large_csv[1_001:]
        )
        contents[f"{suffix} under another name"] = compress(small_csv)
        contents[f"cut_off.{suffix}"] = contents[f"large.{suffix}"][:-3]
    decoded = decode(contents, 1, FormatReader(compressed=True))
    assert verdicts(decoded) == {
        name: "ok" if name in uncompressed else "rejected" for name in contents
    }
    assert collect_sorted(decoded.rows, "file_name", "row_position", "n", "note") == [
        (name, n, n, note)
        for name in sorted(uncompressed)
        for n, note in reference_read_csv(uncompressed[name])
    ]
    assert len(count_rows_per_task(spark, decoded, "large.gz")) > 5


@pytest.mark.parametrize("name", ["a.zip", "a" * 250 + ".zip"], ids=["short", "long"])
def test_decoded_batch_size_is_bounded_including_per_row_metadata(name):
    numbers = list(map(str, range(100_000)))
    csv_text = "n,note,more\n" + "".join(f"{n},x,{n}\n" for n in numbers)
    input_batch = pa.record_batch(
        {"file_name": [name], "content": [make_zip({"a.csv": csv_text})]}
    )
    *batches, outcome_batch = SplitDecoder(["n", "note"], ["n"], keep_extra=True)(
        [input_batch]
    )
    assert max(batch.get_total_buffer_size() for batch in batches) < 3_000_000
    rows = [row for batch in batches for row in batch["record"].to_pylist()]
    assert [(row["_position"], row["n"], row["_extra"]) for row in rows] == [
        (position, n, [("more", n)]) for position, n in enumerate(numbers)
    ]
    assert outcome_batch["outcome"].field("n_rows").to_pylist() == [len(numbers)]


def test_large_member_is_distributed_across_tasks_in_small_chunks(spark, decode):
    csv_text = "n,note\n" + "".join(f"{n},{'x' * 10_000}\n" for n in range(4_000))
    content = make_zip({"only.csv": csv_text})
    (split,) = FormatReader().cut("a.zip", io.BytesIO(content), formats.SPLIT_BYTES)
    chunks = FormatReader().unpack(
        "a.zip", io.BytesIO(content), split, formats.SPLIT_BYTES
    )
    assert max(len(chunk.content) for chunk in chunks) < 5_000_000

    decoded = decode({"a.zip": content, "checksum.zip": corrupt_checksum(content)})
    assert verdicts(decoded) == {"a.zip": "ok", "checksum.zip": "rejected"}
    assert collect_sorted(decoded.rows, "row_position", "n") == [
        (n, n) for n in range(4_000)
    ]
    # Each archive adds two tasks, and its ten chunks are distributed across all four.
    assert len(count_rows_per_task(spark, decoded, "a.zip")) == 4


def test_feed_rejects_compressed_files(decode):
    assert verdicts(decode({"a.csv.gz": gzip.compress(b"n,note\n1,a")})) == {
        "a.csv.gz": "rejected"
    }


@pytest.mark.parametrize("is_held", [True, False])
@pytest.mark.parametrize("name", ["a.csv", "a.parquet", "a.zip", "like_parquet.csv"])
def test_chunking_preserves_rows_and_decompresses_member_at_most_twice(
    monkeypatch, name, is_held
):
    member = {
        "a.csv": lambda: make_edge_case_csv(seed=6, n_rows=5_000),
        "a.parquet": lambda: make_parquet_with_row_groups(40, 1_000),
        "a.zip": lambda: make_zip(members(1_000)),
        "like_parquet.csv": lambda: b"PAR1,n\n" + b"x,1\n" * 100_000,
    }[name]()
    content = make_zip({name: member})
    expected = pa.Table.from_batches(
        FormatReader().read("all.zip", io.BytesIO(content))
    )
    decompressed_sizes = []
    original_read = zipfile.ZipExtFile._read1

    def spy_read(*args) -> bytes:
        decompressed_sizes.append(len(data := original_read(*args)))
        return data

    monkeypatch.setattr(zipfile.ZipExtFile, "_read1", spy_read)
    monkeypatch.setattr(
        formats, "HELD_MEMBER_BYTES", len(member) if is_held else 100_000
    )
    monkeypatch.setattr(formats, "FOOTER_BYTES", 80_000)
    (split,) = FormatReader().cut("all.zip", io.BytesIO(content), 1)
    chunks = list(FormatReader().unpack("all.zip", io.BytesIO(content), split, 1))
    assert sum(decompressed_sizes) <= len(member) * (
        1 if is_held or name == "a.csv" else 2
    )
    assert (
        len(chunks) > 5
        and max(len(chunk.content) for chunk in chunks) < len(member) / 3
    )
    batches = (batch for chunk in chunks for batch in FormatReader().read_piece(chunk))
    assert pa.Table.from_batches(batches).equals(expected)


@pytest.mark.parametrize(
    "limits", [(1_000, 80_000), (100_000, 100)], ids=["group", "footer"]
)
def test_member_with_oversized_row_group_or_footer_is_still_read(
    decode, monkeypatch, limits
):
    for name, limit in zip(("HELD_MEMBER_BYTES", "FOOTER_BYTES"), limits):
        monkeypatch.setattr(formats, name, limit)
    decoded = decode(
        {"a.zip": make_zip({"only": make_parquet_with_row_groups(4, 4_000)})},
        split_bytes=1,
    )
    assert column(decoded.rows, "row_position", "n") == list(range(16_000))


def test_report_chunks_have_lowercase_column_names():
    content = make_zip({"a.csv": "N,NOTE\n" + "1,x\n" * 50_000})
    reader = FormatReader(reports=True)
    (split,) = reader.cut("a.zip", io.BytesIO(content), 1)
    *_, last_chunk = reader.unpack("a.zip", io.BytesIO(content), split, 1)
    assert next(reader.read_piece(last_chunk)).column_names == ["n", "note"]


def test_detects_duplicate_files_spanning_multiple_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "SPLIT_BYTES", 64)
    (folder := tmp_path / "renewable_files").mkdir()
    csv_text = f"{HEADER}\n" + "2024-05-01,NORTH,Wind,DAM,1\n" * 20
    for name, text in {
        "a.csv": csv_text,
        "b.csv": csv_text,
        "c.csv": csv_text[:-2] + "2\n",
    }.items():
        (folder / name).write_text(text)
    assert collect_sorted(
        landed_file_audit(spark, tmp_path), "file_name", "total_mw", "copy_of"
    ) == [
        ("a.csv", 20, None),
        ("b.csv", 20, "a.csv"),
        ("c.csv", 21, None),
    ]
