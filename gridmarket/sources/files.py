"""Ingest landed CSV, Parquet, zip and .xlsx files, matching their columns by name.

A file that is unreadable or lacks a required column is rejected entirely, with a reason; it is
never partially loaded. Each job decides whether a rejected file is fatal.

Folders are listed and read on executors with PyArrow, because Spark's file sources skip empty files
and names that start with '_' or '.', and load binary files fully into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    explode,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
)

from gridmarket.sources.decoding import REJECTED
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.formats import ROWS_PER_BATCH, SPLIT_BYTES, is_ignored
from gridmarket.sources.schemas import SchemaError, TableSchema, parse_text
from gridmarket.sources.splits import decode_files
from gridmarket.sources.storage import file_info, folder_entries, open_stored

_LISTING_SCHEMA = "file_name string, modified_at timestamp, n_bytes long, path string"


class MissingSourceError(FileNotFoundError):
    """Raised when a required dataset has no source to read from."""


class DecodedFiles(NamedTuple):
    """The typed ``rows`` of the accepted files, and one status row per file in ``verdicts``."""

    rows: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(
        cls,
        schema: TableSchema,
        rows: DataFrame,
        status_df: DataFrame,
        undeclared_df: DataFrame,
    ) -> DecodedFiles:
        """Build from the outputs of ``decode_files`` and ``find_undeclared_columns``.

        The rows have the columns of ``schema``, then ``file_name``. Unless the table is a feed, any
        undeclared columns follow, cast to double if all their values are numeric.
        """
        types_df = undeclared_df.groupBy("name").agg(bool_and("is_numeric"))
        undeclared_cols = (
            parse_text(col("extra")[name], "double" if is_numeric else "string").alias(
                name
            )
            for name, is_numeric in (
                [] if schema.is_feed else sorted(types_df.collect())
            )
        )
        rows = rows.select(*schema.columns, "file_name", *undeclared_cols)
        return cls(rows, status_df.select("file_name", "status", "reason"))

    @property
    def rejected(self) -> DataFrame:
        """The ``file_name`` and ``reason`` of each rejected file."""
        return self.verdicts.filter(col("status") == REJECTED).select(
            "file_name", "reason"
        )

    def whole(self, location: str) -> DataFrame:
        """Return the rows without ``file_name``. Raises ``SchemaError`` if a file was rejected."""
        if rejection := self.rejected.orderBy("file_name").first():
            raise SchemaError(
                f"cannot read {rejection.file_name} at {location}: {rejection.reason}"
            )
        return self.rows.drop("file_name")


def deliver(
    files: DataFrame, schema: TableSchema, split_bytes: int = SPLIT_BYTES
) -> DecodedFiles:
    """Decode a DataFrame of ``file_name`` and ``content`` or ``path`` into one table of rows."""
    rows, splits = decode_files(
        files.drop("modified_at", "n_bytes"), schema, None, split_bytes
    )
    return DecodedFiles.of(
        schema, rows, splits.filter("split_number = 0"), find_undeclared_columns(rows)
    )


def read_files(
    spark: SparkSession, path: str, schema: TableSchema, split_bytes: int = SPLIT_BYTES
) -> DecodedFiles:
    """Read a file, or the files directly inside a folder, into one table."""
    return deliver(list_files(spark, path), schema, split_bytes)


def find_undeclared_columns(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each undeclared column's ``name`` and ``is_numeric`` flag, grouped by ``keys``."""
    text = col("text")
    is_missing = text.isNull() | lower(text).isin("", "nan")
    return (
        rows.select(*keys, explode("extra").alias("name", "text"))
        .filter(col("name") != "file_name")
        .groupBy(*keys, "name")
        .agg(
            bool_and(is_missing | parse_text(text, "double").isNotNull()).alias(
                "is_numeric"
            )
        )
    )


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file or a folder that directly contains one."""
    return not all(map(is_ignored, FileSystem(spark, path).file_names(path)))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name``, ``modified_at``, ``n_bytes`` and ``path`` for each file at ``path``."""
    if not has_files(spark, path):
        raise MissingSourceError(f"there are no raw files at {path}")
    fs = FileSystem(spark, path)
    location = fs.qualified(path)
    is_folder = fs.is_folder(path)
    folder = location if is_folder else location.rpartition("/")[0]

    def to_batch(entries: Sequence[arrow_fs.FileInfo]) -> pa.RecordBatch:
        names = [entry.base_name for entry in entries]
        mtimes = pa.array([entry.mtime for entry in entries], pa.timestamp("us", "UTC"))
        sizes = pa.array([entry.size for entry in entries], pa.int64())
        columns = [names, mtimes, sizes, [f"{folder}/{name}" for name in names]]
        return pa.record_batch(columns, ["file_name", "modified_at", "n_bytes", "path"])

    def list_entries(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = folder_entries(folder) if is_folder else [file_info(location)]
        return map(to_batch, batched(entries, ROWS_PER_BATCH))

    def fill_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            yield (
                to_batch(list(map(file_info, paths)))
                if batch["n_bytes"].null_count
                else batch
            )

    listing_df = spark.range(0, 1, numPartitions=1).mapInArrow(
        list_entries, _LISTING_SCHEMA
    )
    partitioned_df = listing_df.repartition(
        2 * spark.sparkContext.defaultParallelism, "file_name"
    )
    return partitioned_df.mapInArrow(fill_metadata, _LISTING_SCHEMA)


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return each file's ``file_name``, ``n_bytes`` and content hash ``digest``.

    Files given by path are hashed in parallel blocks, then the ordered block digests are hashed.
    """
    if "content" in files.columns:
        n_bytes = octet_length("content").cast("long").alias("n_bytes")
        return files.select("file_name", n_bytes, sha2("content", 256).alias("digest"))
    offsets = explode(sequence(lit(0), "n_bytes", lit(SPLIT_BYTES))).alias("start")
    ordered_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    return (
        files.select("file_name", "n_bytes", offsets, "path")
        .repartition(
            2 * files.sparkSession.sparkContext.defaultParallelism, "path", "start"
        )
        .mapInArrow(
            _hash_blocks, "file_name string, n_bytes long, start long, digest string"
        )
        .groupBy("file_name", "n_bytes")
        .agg(sha2(array_join(ordered_digests, ""), 256).alias("digest"))
    )


def _hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_block(path: str, offset: int) -> str:
        with open_stored(path) as file:
            file.seek(offset)
            return hashlib.sha256(file.read(SPLIT_BYTES)).hexdigest()

    for batch in batches:
        digests = map(hash_block, batch["path"].to_pylist(), batch["start"].to_pylist())
        yield batch.drop_columns(["path"]).append_column(
            "digest", pa.array(digests, pa.string())
        )
