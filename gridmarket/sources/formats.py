"""Split planning for each landed file format, and readers that load a split as text columns.

A split is a contiguous range of Parquet row groups, archive members or CSV records. A small file is
a single split, so the same reader handles files of any size.

Compressed streams are not splittable, so a large archive member or compressed file becomes a single
"packed" split. It is decompressed into chunks, which other tasks then decode.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import BinaryIO, NamedTuple
from zipfile import ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as arrow_parquet

from gridmarket.sources.compression import (
    TYPICAL_COMPRESSION_RATIO,
    detect_decompressor,
)
from gridmarket.sources.csv_records import (
    BLOCK_BYTES,
    find_header_end,
    iter_blocks_with_header,
    read_csv,
    iter_record_blocks,
)
from gridmarket.sources.workbook import read_first_sheet

# Target number of uncompressed bytes decoded per task.
SPLIT_BYTES = 32 * 1024 * 1024

ROWS_PER_BATCH = 50_000
PARQUET_MAGIC = b"PAR1"

# Members that need random access are buffered in memory up to this size. Larger ones are re-read.
HELD_MEMBER_BYTES = 256 * 1024 * 1024

# Trailing bytes buffered from a larger member, to plan splits from its footer or central directory.
FOOTER_BYTES = 64 * 1024 * 1024

# Each chunk repeats its file's header or footer, so very small chunks would be mostly overhead.
MIN_CHUNK_BYTES = 64 * 1024

# Minimum estimated size of a Parquet value, regardless of how compactly it is encoded.
_CELL_BYTES = 8


class Split(NamedTuple):
    """The part of a file of ``size`` bytes that one task reads. Defaults to the whole file.

    It covers the row groups or members in ``[first, stop)``, stored at bytes ``[start, end)``.
    Reading it also requires the file header, which ends at ``head``, and the footer, which starts
    at ``tail``. For CSV, ``is_rough`` means the offsets are not yet aligned to record boundaries.
    ``n_pieces`` is the estimated number of decode tasks for a packed split, and 0 otherwise.
    """

    number: int = 0
    first: int = 0
    stop: int | None = None
    head: int = 0
    start: int = 0
    end: int = sys.maxsize
    tail: int = 0
    size: int = 0
    is_rough: bool = False
    n_pieces: int = 0

    def excerpt(self, content: bytes) -> bytes:
        """Return only the bytes needed to read this split: header, byte range and footer."""
        return (
            content[: self.head] + content[self.start : self.end] + content[self.tail :]
        )

    def open(self, content: bytes) -> BinaryIO:
        """Open the full content or an ``excerpt`` as a stream. Omitted ranges use no memory."""
        if len(content) >= self.size:
            return io.BytesIO(content)
        boundaries = self.head, self.head + self.end - self.start
        parts = np.split(np.frombuffer(content, np.uint8), boundaries)
        buffer = np.zeros(self.size, np.uint8)
        buffer[: self.head], buffer[self.start : self.end], buffer[self.tail :] = parts
        return pa.BufferReader(buffer)


WHOLE_FILE = Split()
SPLIT_TYPE = pa.struct(
    [(name, pa.bool_() if name == "is_rough" else pa.int64()) for name in Split._fields]
)


class InflatedChunk(NamedTuple):
    """A decompressed chunk of a packed split: a ``split`` of the inner file and its excerpt."""

    content: bytes
    name: str = ""
    split: Split = WHOLE_FILE


class _FileSegment(NamedTuple):
    """The byte range and uncompressed size of a row group or archive member."""

    start: int
    end: int
    n_bytes: int


@dataclass(frozen=True)
class FormatReader:
    """Reads *.zip files as archives, and other files as Parquet or CSV based on their content.

    ``workbooks`` enables reading the first sheet of *.xlsx files. ``reports`` requires archives to
    contain .csv members, skips all other members and lowercases column names. ``compressed`` allows
    CSV files compressed with gzip, bzip2, xz or Zstandard.
    """

    workbooks: bool = False
    reports: bool = False
    compressed: bool = False

    def cut(self, name: str, stream: BinaryIO, split_bytes: int) -> list[Split]:
        """Plan a file's splits. For a stored file, only the header, footer or directory is read."""
        size = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        if name.endswith(".zip"):
            splits = list(self._archive_splits(name, stream, size, split_bytes))
        elif self._is_workbook(name):
            splits = []
        elif _is_parquet(stream):
            metadata = arrow_parquet.read_metadata(stream)
            tail = size - metadata.serialized_size - 2 * len(PARQUET_MAGIC)
            template = Split(head=len(PARQUET_MAGIC), tail=tail, size=size)
            splits = _runs(list(_row_group_segments(metadata)), template, split_bytes)
        elif self.compressed and detect_decompressor(stream):
            n_chunks = _count_chunks(size * TYPICAL_COMPRESSION_RATIO, split_bytes)
            splits = [Split(end=size, tail=size, size=size, n_pieces=n_chunks)]
        else:
            splits = _plan_csv_splits(stream, size, split_bytes)
        return splits if needs_multiple_tasks(splits) else [WHOLE_FILE]

    def read(
        self, name: str, stream: BinaryIO, split: Split = WHOLE_FILE
    ) -> Iterator[pa.RecordBatch]:
        """Yield a split's record batches, with at least one (possibly empty) batch per table."""
        segment_slice = slice(split.first, split.stop)
        if name.endswith(".zip"):
            with ZipFile(stream) as archive:
                for member in self._members(name, archive)[segment_slice]:
                    yield from self._read_member(archive, member)
        elif self._is_workbook(name):
            yield from read_first_sheet(stream)
        elif _is_parquet(stream):
            yield from _read_row_groups(stream, segment_slice)
        elif self.compressed and (decompressor := detect_decompressor(stream)):
            yield from read_csv(decompressor(stream))
        else:
            yield from read_csv(stream, split.head, split.start, split.end)

    def unpack(
        self, name: str, stream: BinaryIO, split: Split, split_bytes: int
    ) -> Iterator[InflatedChunk]:
        """Yield a packed split's chunks in order, or nothing if it must be ``read`` whole."""
        chunk_bytes = max(split_bytes, MIN_CHUNK_BYTES)
        if not name.endswith(".zip"):
            yield from self._csv_pieces(stream, chunk_bytes)
            return
        with ZipFile(stream) as archive:
            member = self._members(name, archive)[split.first]
            with archive.open(member) as member_stream:
                if self._is_read_from_the_end(member, member_stream):
                    yield from self._container_pieces(
                        member, member_stream, chunk_bytes
                    )
                else:
                    yield from self._csv_pieces(member_stream, chunk_bytes)

    def read_piece(self, chunk: InflatedChunk) -> Iterator[pa.RecordBatch]:
        """Read a chunk's rows exactly as ``read`` would return them for its packed split."""
        stream = chunk.split.open(chunk.content)
        return map(self._named, self.read(chunk.name, stream, chunk.split))

    def _archive_splits(
        self, name: str, stream: BinaryIO, size: int, split_bytes: int
    ) -> Iterator[Split]:
        """Group consecutive members into splits. An oversized member gets its own packed split."""
        with ZipFile(stream) as archive:
            members = self._members(name, archive)
            template = Split(tail=archive.start_dir, size=size)
            for split in _runs(
                _zip_member_segments(archive, members), template, split_bytes
            ):
                first_member = members[split.first]
                n_bytes = (
                    0
                    if self._is_workbook(first_member.filename)
                    else first_member.file_size
                )
                yield split._replace(n_pieces=_count_chunks(n_bytes, split_bytes))

    def _csv_pieces(
        self, stream: BinaryIO, chunk_bytes: int
    ) -> Iterator[InflatedChunk]:
        """Split a CSV stream into chunks of at most one block, so a task may receive several."""
        decompressor = self.compressed and detect_decompressor(stream)
        csv_stream = decompressor(stream) if decompressor else stream
        return map(
            InflatedChunk,
            iter_blocks_with_header(csv_stream, min(chunk_bytes, BLOCK_BYTES)),
        )

    def _container_pieces(
        self, member: ZipInfo, stream: BinaryIO, chunk_bytes: int
    ) -> Iterator[InflatedChunk]:
        """Chunk a zipped Parquet file by row group, or a nested archive by member.

        A member too large to buffer is decompressed twice: first to reach its footer, then to read
        each split.
        """
        name, size = member.filename, member.file_size
        if size <= HELD_MEMBER_BYTES:
            stream = metadata_stream = io.BytesIO(stream.read())
        else:
            metadata_stream = _read_head_and_tail(stream, size)
        if not (name.endswith(".zip") or _is_parquet(metadata_stream)):
            stream.seek(0)
            yield from self._csv_pieces(stream, chunk_bytes)
            return
        splits = self.cut(name, metadata_stream, chunk_bytes)
        if splits == [WHOLE_FILE]:
            splits = [Split(end=size, tail=size, size=size)]
        if any(split.end - split.start > HELD_MEMBER_BYTES for split in splits):
            return
        head = _read_byte_range(metadata_stream, 0, splits[0].head)
        tail = _read_byte_range(metadata_stream, splits[0].tail, size)
        for split in splits:
            yield InflatedChunk(
                head + _read_byte_range(stream, split.start, split.end) + tail,
                name,
                split,
            )

    def _is_read_from_the_end(self, member: ZipInfo, stream: BinaryIO) -> bool:
        is_container = member.filename.endswith(".zip") or self._is_workbook(
            member.filename
        )
        return is_container or stream.peek(len(PARQUET_MAGIC)).startswith(PARQUET_MAGIC)

    def _named(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        lowercase_names = [column.lower() for column in batch.column_names]
        return batch.rename_columns(lowercase_names) if self.reports else batch

    def _is_workbook(self, name: str) -> bool:
        return self.workbooks and name.endswith(".xlsx")

    def _members(self, name: str, archive: ZipFile) -> list[ZipInfo]:
        members = [
            member for member in archive.infolist() if not is_ignored(member.filename)
        ]
        if not self.reports:
            return members
        if csv_members := [
            member for member in members if member.filename.endswith(".csv")
        ]:
            return csv_members
        raise ValueError(f"{name} holds no .csv member")

    def _read_member(
        self, archive: ZipFile, member: ZipInfo
    ) -> Iterator[pa.RecordBatch]:
        """Read an archive member. CSV is streamed, while other formats are read footer first."""
        with archive.open(member) as stream:
            fits_in_memory = member.file_size <= HELD_MEMBER_BYTES
            should_buffer = fits_in_memory and self._is_read_from_the_end(
                member, stream
            )
            content = io.BytesIO(stream.read()) if should_buffer else stream
            yield from map(self._named, self.read(member.filename, content))


def needs_multiple_tasks(splits: Sequence[Split]) -> bool:
    """Return whether a file's splits are distributed across tasks rather than read by one."""
    return len(splits) > 1 or any(split.n_pieces for split in splits)


def is_ignored(name: str) -> bool:
    """Return whether the name is a directory entry or a macOS ``.DS_Store`` file."""
    return name.rpartition("/")[2] in ("", ".DS_Store")


def _count_chunks(uncompressed_bytes: int, split_bytes: int) -> int:
    chunk_bytes = max(split_bytes, MIN_CHUNK_BYTES)
    return (
        math.ceil(uncompressed_bytes / chunk_bytes)
        if uncompressed_bytes > chunk_bytes
        else 0
    )


def _read_byte_range(stream: BinaryIO, start: int, end: int) -> bytes:
    stream.seek(start)
    return stream.read(end - start)


def _read_head_and_tail(stream: BinaryIO, size: int) -> BinaryIO:
    """Return a sparse copy of a member's head and tail. The rest is read only for its checksum."""
    head = stream.read(len(PARQUET_MAGIC))
    tail_offset = max(len(head), size - FOOTER_BYTES)
    for start in range(len(head), tail_offset, SPLIT_BYTES):
        stream.read(min(SPLIT_BYTES, tail_offset - start))
    return Split(head=len(head), end=0, tail=tail_offset, size=size).open(
        head + stream.read()
    )


def _is_parquet(stream: BinaryIO) -> bool:
    magic = stream.read(len(PARQUET_MAGIC))
    if magic == PARQUET_MAGIC:
        stream.seek(-len(PARQUET_MAGIC), io.SEEK_END)
        magic = stream.read()
    stream.seek(0)
    return magic == PARQUET_MAGIC


def _read_row_groups(
    stream: BinaryIO, row_group_slice: slice
) -> Iterator[pa.RecordBatch]:
    file = arrow_parquet.ParquetFile(
        stream, pre_buffer=False, page_checksum_verification=True
    )
    if not file.metadata.num_rows:
        yield pa.RecordBatch.from_pylist([], file.schema_arrow)
    for group in range(file.num_row_groups)[row_group_slice]:
        n_missing = file.metadata.row_group(group).num_rows
        for batch in file.iter_batches(ROWS_PER_BATCH, [group], use_threads=False):
            n_missing -= len(batch)
            yield batch
        if n_missing:
            raise ValueError(f"row group {group} lacks {n_missing} of its rows")


def _row_group_segments(metadata: arrow_parquet.FileMetaData) -> Iterator[_FileSegment]:
    for group in map(metadata.row_group, range(metadata.num_row_groups)):
        chunks = list(map(group.column, range(group.num_columns)))
        starts = [
            chunk.dictionary_page_offset or chunk.data_page_offset for chunk in chunks
        ]
        ends = [
            start + chunk.total_compressed_size for start, chunk in zip(starts, chunks)
        ]
        n_bytes = max(group.total_byte_size, _CELL_BYTES * group.num_rows * len(chunks))
        yield _FileSegment(min(starts, default=0), max(ends, default=0), n_bytes)


def _zip_member_segments(
    archive: ZipFile, members: Iterable[ZipInfo]
) -> list[_FileSegment]:
    offsets = sorted(member.header_offset for member in archive.infolist())
    next_offset = dict(pairwise([*offsets, archive.start_dir]))
    return [
        _FileSegment(m.header_offset, next_offset[m.header_offset], m.file_size)
        for m in members
    ]


def _runs(
    segments: Sequence[_FileSegment], template: Split, split_bytes: int
) -> list[Split]:
    """Group consecutive segments into splits of up to ``split_bytes``, or one oversized segment."""
    first_indices, remaining_bytes = [], -1
    for index, segment in enumerate(segments):
        if segment.n_bytes > remaining_bytes:
            first_indices.append(index)
            remaining_bytes = split_bytes
        remaining_bytes -= segment.n_bytes
    splits = []
    for first, stop in pairwise([*first_indices, len(segments)]):
        offsets = [
            offset
            for segment in segments[first:stop]
            for offset in (segment.start, segment.end)
        ]
        start, end = (
            min(max(offset, template.head), template.tail)
            for offset in (min(offsets), max(offsets))
        )
        split = template._replace(number=len(splits), first=first, stop=stop)
        splits.append(split._replace(start=start, end=end))
    return splits


def _plan_csv_splits(stream: BinaryIO, size: int, split_bytes: int) -> list[Split]:
    """Split in-memory CSV at record boundaries, and a stored file at approximate byte offsets."""
    header_end = find_header_end(stream) if size > split_bytes else None
    if header_end is None or header_end >= size:
        return []
    is_unaligned = not isinstance(stream, io.BytesIO)
    stream.seek(header_end)
    record_starts = accumulate(
        map(len, iter_record_blocks(stream, split_bytes)), initial=header_end
    )
    starts = (
        range(header_end, size, split_bytes)
        if is_unaligned
        else list(record_starts)[:-1]
    )
    return [
        Split(
            number,
            head=header_end,
            start=start,
            end=end,
            tail=size,
            size=size,
            is_rough=is_unaligned,
        )
        for number, (start, end) in enumerate(pairwise([*starts, size]))
    ]
