"""Executor-side file ingestion: decode raw bytes into string columns.

Spark's built-in readers match columns across CSV files by position, cannot read inside archives
and cannot reject an individual bad file. This module only decodes one file split into named string
columns and reports its status. Type casting, file-level validation and the rest happen in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa

from gridmarket.sources.formats import (
    SPLIT_BYTES,
    SPLIT_TYPE,
    WHOLE_FILE,
    FormatReader,
    InflatedChunk,
    Split,
    is_ignored,
    needs_multiple_tasks,
)
from gridmarket.sources.storage import StorageError, open_stored

OK = "ok"
REJECTED = "rejected"
SKIPPED = "skipped"
DEFERRED = "deferred"

# Columns that locate a file and specify which splits, or which chunk of a split, to read.
INPUT_COLUMNS = ("content", "path", "splits", "piece")

# An ``InflatedChunk``, or in ``damage`` the error that stopped decompression.
CHUNK_TYPE = pa.struct(
    {
        "content": pa.binary(),
        "name": pa.string(),
        "split": SPLIT_TYPE,
        "damage": pa.string(),
    }
)

# Target size of each batch returned to Spark, including the values repeated on every row.
_BATCH_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class SplitDecoder:
    """A ``mapInArrow`` function over rows with a ``file_name`` and its ``content`` or ``path``.

    Each row represents its ``splits``, or all splits of the file if none are given. A single split
    is decoded in place: it yields one ``record`` per data row, up to any error, followed by an
    ``outcome``. Multiple splits, or a compressed one, are deferred instead, each with its path or
    its own bytes, to be redistributed to a decoder with ``defers=False``. A row with a ``piece``
    represents only that chunk of its split. Other input columns are copied to every output row.
    """

    columns: Sequence[str]
    required: Sequence[str]
    formats: FormatReader = FormatReader()
    keep_extra: bool = False
    split_bytes: int = SPLIT_BYTES
    defers: bool = True

    @cached_property
    def added(self) -> pa.Schema:
        """Schema of the two columns that replace ``INPUT_COLUMNS``. Each row sets exactly one."""
        outcome = {"status": pa.string(), "reason": pa.string(), "n_rows": pa.int64()}
        source = {"split": SPLIT_TYPE, "path": pa.string(), "content": pa.binary()}
        data = dict.fromkeys(self.columns, pa.string())
        location = {"_split": pa.int64(), "_position": pa.int64()}
        extra = {"_extra": pa.map_(pa.string(), pa.string())}
        return pa.schema(
            {
                "outcome": pa.struct(outcome | source),
                "record": pa.struct(data | location | extra),
            }
        )

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_cols = [name for name in INPUT_COLUMNS if name in batch.column_names]
            inputs = batch.select(["file_name", *input_cols])
            output = _OutputBuffer(batch.drop_columns(input_cols), self.added)
            for i in range(len(batch)):
                for result in self._work_on(inputs.slice(i, 1).to_pylist()[0]):
                    if output.add(i, result):
                        yield from output.flush()
            yield from output.flush()

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decompress each row's split into one row per chunk, for use with ``mapInArrow``.

        Adds ``piece_number`` and ``piece``, and holds one chunk in memory at a time. A split that
        yields no chunks is passed through unchanged for the decoder to read or reject.
        """
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(len(batch))):
                (file,), chunk_number = row.to_pylist(), None
                metadata_row = _clear_content(row)
                for chunk_number, chunk in enumerate(self._pieces(file)):
                    yield _with_chunk(metadata_row, chunk_number, chunk)
                if chunk_number is None:
                    yield _with_chunk(row, 0, None)

    def _pieces(self, file: dict[str, Any]) -> Iterator[dict[str, Any]]:
        split = Split(**file["splits"][0])
        has_yielded = False
        try:
            with _open(file, split) as stream:
                for chunk in self.formats.unpack(
                    file["file_name"], stream, split, self.split_bytes
                ):
                    has_yielded = True
                    yield chunk._asdict()
        except (MemoryError, StorageError):
            raise
        except Exception as error:
            if has_yielded:
                yield {"damage": _format_error(error)}

    def _work_on(
        self, file: dict[str, Any]
    ) -> Iterator[pa.StructArray | dict[str, Any]]:
        """Yield the records and outcomes for one input row."""
        name = file["file_name"]
        split = WHOLE_FILE
        n_rows = 0
        if is_ignored(name):
            yield {"status": SKIPPED, "split": split, "n_rows": 0}
            return
        if chunk_error := (file.get("piece") or {}).get("damage"):
            split = Split(**file["splits"][0])
            yield {
                "status": REJECTED,
                "reason": chunk_error,
                "split": split,
                "n_rows": 0,
            }
            return
        # Corrupt input raises many different exception types in zlib, Arrow and the XML parser.
        try:
            splits = [
                Split(**fields) for fields in file.get("splits") or ()
            ] or self._cut(file)
            if self.defers and needs_multiple_tasks(splits):
                yield from (_deferred_result(file, s) for s in splits)
                return
            (split,) = splits
            for batch in self._read(file, split):
                yield self._records(batch, split.number, n_rows)
                n_rows += len(batch)
        except (MemoryError, StorageError):
            raise
        except Exception as error:
            yield {
                "status": REJECTED,
                "reason": _format_error(error),
                "split": split,
                "n_rows": n_rows,
            }
        else:
            yield {"status": OK, "split": split, "n_rows": n_rows}

    def _read(self, file: dict[str, Any], split: Split) -> Iterator[pa.RecordBatch]:
        if chunk := file.get("piece"):
            inner_split = Split(**chunk["split"])
            yield from self.formats.read_piece(
                InflatedChunk(chunk["content"], chunk["name"], inner_split)
            )
            return
        with _open(file, split) as stream:
            yield from self.formats.read(file["file_name"], stream, split)

    def _cut(self, file: dict[str, Any]) -> list[Split]:
        with _open(file, WHOLE_FILE) as stream:
            return self.formats.cut(file["file_name"], stream, self.split_bytes)

    def _records(
        self, batch: pa.RecordBatch, split_number: int, offset: int
    ) -> pa.StructArray:
        arrays = dict(reversed(list(zip(batch.column_names, batch.columns))))
        n = len(batch)
        if missing := [column for column in self.required if column not in arrays]:
            raise ValueError(f"missing column(s) {', '.join(missing)}")
        data = [
            (
                _cast_to_string(arrays.pop(column))
                if column in arrays
                else pa.nulls(n, pa.string())
            )
            for column in self.columns
        ]
        location = pa.array(np.full(n, split_number)), pa.array(
            np.arange(offset, offset + n)
        )
        extra = _to_map_array(arrays if self.keep_extra else {}, n)
        fields = list(self.added.field("record").type)
        return pa.StructArray.from_arrays([*data, *location, extra], fields=fields)


class _OutputBuffer:
    """Buffers results into size-bounded batches, combining small files and slicing large ones."""

    def __init__(self, files: pa.RecordBatch, added_schema: pa.Schema) -> None:
        self._files, self._added = files, added_schema
        self._null_outcome_bytes = pa.nulls(
            1, added_schema.field("outcome").type
        ).nbytes
        self._clear()

    def add(self, file_index: int, result: pa.StructArray | dict[str, Any]) -> bool:
        """Buffer records or an outcome, and return whether the buffer should be flushed."""
        if isinstance(result, dict):
            self._outcomes.append((file_index, result))
            self._n_bytes += len(result.get("content") or b"")
        else:
            self._records.append((file_index, result))
            self._n_rows += len(result)
            row_overhead = (
                self._files.slice(file_index, 1).nbytes + self._null_outcome_bytes
            )
            self._n_bytes += result.get_total_buffer_size() + len(result) * row_overhead
        return self._n_bytes >= _BATCH_BYTES

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self._n_rows:
            indices, arrays = zip(*self._records)
            indices = np.repeat(indices, list(map(len, arrays)))
            records = pa.chunked_array(arrays)
            step = 1 + self._n_rows * _BATCH_BYTES // self._n_bytes
            for row_slice in (
                slice(start, start + step) for start in range(0, self._n_rows, step)
            ):
                yield self._batch(
                    indices[row_slice], pa.concat_arrays(records[row_slice].chunks)
                )
        if self._outcomes:
            indices, outcomes = zip(*self._outcomes)
            yield self._batch(
                np.array(indices), pa.array(outcomes, self._added.types[0])
            )
        self._clear()

    def _clear(self) -> None:
        self._records, self._outcomes, self._n_rows, self._n_bytes = [], [], 0, 0

    def _batch(self, files: np.ndarray, values: pa.StructArray) -> pa.RecordBatch:
        added = (
            values if t == values.type else pa.nulls(len(files), t)
            for t in self._added.types
        )
        names = [*self._files.schema.names, *self._added.names]
        return pa.record_batch([*self._files.take(files).columns, *added], names=names)


def _open(file: dict[str, Any], split: Split) -> BinaryIO:
    return (
        split.open(file["content"] or b"")
        if "content" in file
        else open_stored(file["path"])
    )


def _deferred_result(file: dict[str, Any], split: Split) -> dict[str, Any]:
    content = split.excerpt(file["content"]) if "content" in file else None
    return {
        "status": DEFERRED,
        "split": split,
        "path": file.get("path"),
        "content": content,
    }


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _clear_content(row: pa.RecordBatch) -> pa.RecordBatch:
    i = row.schema.get_field_index("content")
    return (
        row
        if i < 0
        else row.set_column(i, row.field(i), pa.array([b""], row.field(i).type))
    )


def _with_chunk(
    row: pa.RecordBatch, number: int, chunk: dict[str, Any] | None
) -> pa.RecordBatch:
    numbered = row.append_column("piece_number", pa.array([number], pa.int32()))
    return numbered.append_column("piece", pa.array([chunk], CHUNK_TYPE))


def _cast_to_string(column: pa.Array) -> pa.Array:
    return column if column.type == pa.string() else column.cast(pa.string())


def _to_map_array(columns: dict[str, pa.Array], n_rows: int) -> pa.Array:
    """Build one map per row from the names of ``columns`` to their values as strings."""
    if not columns or not n_rows:
        return pa.nulls(n_rows, pa.map_(pa.string(), pa.string()))
    n_cols = len(columns)
    column_major = pa.concat_arrays(
        [_cast_to_string(column) for column in columns.values()]
    )
    values = column_major.take(
        np.arange(n_cols * n_rows).reshape(n_cols, n_rows).T.ravel()
    )
    keys = pa.array(list(columns)).take(np.tile(np.arange(n_cols), n_rows))
    return pa.MapArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), keys, values
    )
