"""Find CSV record boundaries so that a file can be parsed in blocks and splits of any size.

Arrow does the parsing. It only ever receives the header and complete records, so the result does
not depend on record length or on where the file is split.
"""

from __future__ import annotations

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.csv as arrow_csv

BLOCK_BYTES = 4 * 1024 * 1024

# Arrow and Spark limit a row's size in bytes to 31 bits, and blocks grow by doubling.
MAX_RECORD_BYTES = 2**30

_LINE_BREAKS = b"\r\n"
_PROBE_BYTES = 64 * 1024

# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal.
_REST_OF_QUOTED = re.compile(rb'(?:[^"]++|"")*+"')
_QUOTE = rb'(?<![^,\r\n])"%s|(?<=[^,\r\n])"' % _REST_OF_QUOTED.pattern
_UP_TO_UNCLOSED_QUOTE = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE)
_REST_OF_RECORD = re.compile(rb'(?:[^"\r\n]++|%s)*+[\r\n]' % _QUOTE)
_COMPLETE_RECORDS = re.compile(rb"(?:%s)*+" % _REST_OF_RECORD.pattern)


class RangeScanResult(NamedTuple):
    """A byte range's first record offset and final quote state, for one initial quote state."""

    record_start: int | None
    ends_quoted: bool


def read_csv(
    stream: BinaryIO, header_end: int = 0, start: int = 0, end: int = sys.maxsize
) -> Iterator[pa.RecordBatch]:
    """Read UTF-8 CSV with a header as string columns. Quoted fields may hold commas and newlines.

    If ``header_end`` is given, only the records from byte ``start`` up to ``end`` are read.
    """
    return map(
        _parse_block,
        iter_blocks_with_header(stream, BLOCK_BYTES, header_end, start, end),
    )


def iter_blocks_with_header(
    stream: BinaryIO,
    block_bytes: int,
    header_end: int = 0,
    start: int = 0,
    end: int = sys.maxsize,
) -> Iterator[bytes]:
    """Yield blocks of complete records, each prefixed with the header to form a standalone CSV.

    Without ``header_end`` the stream is read sequentially, as decompressors require.
    """
    header = stream.read(header_end).removeprefix(BOM_UTF8).lstrip(_LINE_BREAKS)
    if header:
        stream.seek(start)
    prefix = b"" if header else stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
    for block in iter_record_blocks(stream, block_bytes, end - start, prefix):
        if text := (header + block).lstrip(_LINE_BREAKS):
            header = header or _REST_OF_RECORD.match(text)[0]
            yield text
    if not header:
        raise ValueError("the file is empty")


def iter_record_blocks(
    stream: BinaryIO, block_bytes: int, limit: int = sys.maxsize, prefix: bytes = b""
) -> Iterator[bytes]:
    """Yield ``prefix`` and the next ``limit`` bytes in blocks that grow to fit complete records."""
    buffer = prefix
    while chunk := stream.read(min(max(block_bytes, len(buffer)), limit)):
        buffer, limit = buffer + chunk, limit - len(chunk)
        # Release the chunk so that only one copy of a block is held here during processing.
        del chunk
        if end := _find_last_record_end(buffer):
            block, buffer = buffer[:end], buffer[end:]
            yield block
        if len(buffer) >= MAX_RECORD_BYTES:
            raise ValueError("a record is longer than a Spark row can be")
    if buffer:
        if not _find_last_record_end(buffer + b"\n"):
            raise ValueError("the file ends inside a quoted field")
        yield buffer + b"\n"


def find_header_end(stream: BinaryIO) -> int | None:
    """Return the offset just past the first non-blank record, or None if there is none."""
    _skip_byte_order_mark(stream)
    offset = stream.tell()
    for block in iter_record_blocks(stream, _PROBE_BYTES):
        n_blank = len(block) - len(block.lstrip(_LINE_BREAKS))
        if n_blank < len(block):
            return offset + _REST_OF_RECORD.match(block, n_blank).end()
        offset += len(block)
    return None


def passages(
    stream: BinaryIO, start: int, end: int
) -> tuple[RangeScanResult, RangeScanResult]:
    """Scan a byte range after the header, assuming it starts outside, then inside, a quoted field.

    The actual state depends on all preceding bytes, but can be derived from earlier ranges' scans.
    """
    start, end = _skip_quotes(stream, start), _skip_quotes(stream, end)
    stream.seek(start - 1)
    data = stream.read(end - start + 1)

    def scan_unquoted(pos: int) -> RangeScanResult:
        record = _REST_OF_RECORD.match(data, pos)
        ends_quoted = _UP_TO_UNCLOSED_QUOTE.match(data, pos).end() < len(data)
        return RangeScanResult(record and start - 1 + record.end(), ends_quoted)

    closed = _REST_OF_QUOTED.match(data, 1)
    return scan_unquoted(1), (
        scan_unquoted(closed.end()) if closed else RangeScanResult(None, True)
    )


def _skip_byte_order_mark(stream: BinaryIO) -> None:
    if stream.read(len(BOM_UTF8)) != BOM_UTF8:
        stream.seek(0)


def _find_last_record_end(data: bytes) -> int:
    if b'"' in data:
        return _COMPLETE_RECORDS.match(data).end()
    return max(data.rfind(b"\n"), data.rfind(b"\r")) + 1


def _skip_quotes(stream: BinaryIO, offset: int) -> int:
    """Return the next offset not preceded by a quote, so that escaped quotes are never split."""
    stream.seek(offset - 1)
    while data := stream.read(_PROBE_BYTES):
        if rest := data.lstrip(b'"'):
            return stream.tell() - len(rest) + 1
    return stream.tell()


def _parse_block(text: bytes) -> pa.RecordBatch:
    """Parse a block, reading the header as a row so columns can be typed as strings up front."""
    header = _REST_OF_RECORD.match(text)[0]
    string_types = {f"f{i}": pa.string() for i in range(header.count(b",") + 1)}
    (batch,) = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(text) + 1, autogenerate_column_names=True
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=string_types),
    ).to_batches()
    return batch.slice(1).rename_columns(
        [column[0].as_py() for column in batch.columns]
    )
