"""Parquet tables with atomic commits, safe to rewrite from jobs that may be interrupted.

Overwriting a directory in place loses data if the job fails midway, and a merge cannot overwrite
the files it is reading. Each write therefore goes to a new directory under ``data/``, and a small
JSON manifest under ``commits/`` then lists the directories that make up the table. Readers never
see partial writes. Files are never deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from gridmarket.functions import clock
from gridmarket.sources.commits import CommitLog
from gridmarket.sources.filesystem import FileSystem, escape_glob
from gridmarket.sources.schemas import quoted

MAX_PARTITION_DAYS = 28

# The number of appends after which a partition is compacted.
MAX_FRAGMENTS = 64

# Spark's scan splits are 2x its target shuffle partition size, and Parquet expands ~2x when read.
RANGES_PER_SCAN_TASK = 4

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchId(NamedTuple):
    """Idempotency key for a batch: its sender and, for streams, an increasing sequence number."""

    sender: str
    number: int = 0


def choose_partition_days(history_df: DataFrame) -> int:
    """Choose the number of days per partition for a table about the size of ``history_df``.

    Daily partitions limit what a merge rewrites but give small tables many tiny files. This targets
    one scan task's worth of rows per partition, assuming ``history_df`` is a plain scan of about
    a year of data.
    """
    return min(
        max(365 // max(history_df.rdd.getNumPartitions(), 1), 1), MAX_PARTITION_DAYS
    )


class Table:
    """A Parquet table at ``path``, optionally partitioned by a single date column.

    ``partition_days`` is used by ``with_partition``. An existing table keeps its committed value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str | None = None,
        partition_days: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition = partition_col
        self._partitioning = [partition_col] if partition_col else []
        self._fs = FileSystem(spark, path)
        initial_state = {"folders": {}, "batches": {}, "properties": {}}
        self._commits = CommitLog(self._fs, f"{path}/commits", initial_state)
        self.partition_days = self._latest().get("partition_days", partition_days)

    def with_partition(self, df: DataFrame, timestamp_col: str = "ts_utc") -> DataFrame:
        """Add the partition column: the first UTC date of the bucket holding ``timestamp_col``."""
        utc_date = clock.utc_date(timestamp_col)
        offset_days = pmod(unix_date(utc_date), self.partition_days)
        return df.withColumn(self.partition, date_sub(utc_date, offset_days))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest()["version"] > 0

    def properties(self) -> Mapping[str, Any]:
        """Return the table properties recorded by writers."""
        return self._latest()["properties"]

    def last_applied(self, sender: str) -> int | None:
        """Return the sender's last committed batch number, or ``None`` if it has none."""
        return self._latest()["batches"].get(sender)

    def has_applied(self, batch: BatchId) -> bool:
        last_number = self.last_applied(batch.sender)
        return last_number is not None and last_number >= batch.number

    def read(self, partitions: Iterable[date | None] | None = None) -> DataFrame:
        """Read the table as of its latest commit, optionally limited to ``partitions``."""
        state = self._latest()
        if not state["version"]:
            raise FileNotFoundError(f"there is no finished table at {self.path}")
        partition_dirs = (
            state["folders"] if partitions is None else map(self._subfolder, partitions)
        )
        return self._scan(state, partition_dirs)

    def folders(self) -> list[str]:
        """Return the directories containing the table's Parquet files, for external readers."""
        state = self._latest()
        return self._folders(state, state["folders"])

    def partitions(self) -> list[date | None]:
        """Return the non-empty partitions."""
        values = (
            partition_dir.partition("=")[2]
            for partition_dir in self._latest()["folders"]
        )
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def partitions_of(self, df: DataFrame) -> list[date | None]:
        """Collect the distinct partition values in ``df`` (at most one per calendar day)."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that ``df`` affects. Empty before the first commit."""
        return self.read(self.partitions_of(df)) if self.exists() else df.limit(0)

    def replace(
        self,
        df: DataFrame,
        order: Sequence[Column | str] = (),
        properties: Mapping[str, Any] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite the entire table with ``df``."""
        state = {**self._latest(), "folders": {}, "properties": properties or {}}
        self._write(state, _repartition_for_write(df, self._partitioning, order), batch)

    def extend(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        properties: Mapping[str, Any],
    ) -> None:
        """Append ``df`` and set the table ``properties`` in a single commit."""
        state = {**self._latest(), "properties": properties}
        if state["version"]:
            df = self._scan(state, ()).unionByName(df, allowMissingColumns=True)
        self._write(state, _repartition_for_write(df, self._partitioning, order), None)

    @staticmethod
    def replace_each(
        tables: Mapping[str, Table],
        df: DataFrame,
        key_col: Column,
        order: Sequence[Column | str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite identically partitioned tables in one pass, routing rows by ``key_col``.

        The tables share one sort, which uses at most as many tasks as separate sorts would total.
        """
        first_table = next(iter(tables.values()))
        staging_dir = first_table._new_folder()
        partition_cols = ["table_key", *first_table._partitioning]
        # Use an integer key because Spark re-sorts rows when writing partitioned by a string.
        table_index = coalesce(
            *(when(key_col == key, i) for i, key in enumerate(tables))
        )
        n_ranges = _get_shared_range_count(df, len(tables)) if order else None
        output_df = _repartition_for_write(
            df.withColumn("table_key", table_index), partition_cols, order, n_ranges
        )
        output_df.write.partitionBy(*partition_cols).parquet(staging_dir)
        for index, table in enumerate(tables.values()):
            write_dir = table._new_folder()
            if first_table._fs.exists(f"{staging_dir}/table_key={index}"):
                first_table._fs.move(f"{staging_dir}/table_key={index}", write_dir)
            state = {**table._latest(), "folders": {}, "properties": properties or {}}
            table._commit(state, write_dir, df.schema, None)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[date | None],
        order: Sequence[Column | str] = (),
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        state = self._latest()
        for partition in partitions:
            state["folders"].pop(self._subfolder(partition), None)
        self._write(state, _repartition_for_write(df, self._partitioning, order), batch)

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append ``df`` idempotently, skipping a ``batch`` that is already committed.

        Partitions fragmented by many appends are compacted in the same write.
        """
        if self.has_applied(batch):
            return
        state = self._latest()
        fragmented = [
            p for p, writes in state["folders"].items() if len(writes) >= MAX_FRAGMENTS
        ]
        if fragmented:
            df = df.unionByName(self._scan(state, fragmented))
        state["folders"] = {
            p: w for p, w in state["folders"].items() if p not in fragmented
        }
        self._write(
            state,
            _repartition_for_write(df, self._partitioning or df.columns[:1], ()),
            batch,
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId | None,
    ) -> None:
        """Upsert ``changes``, rewriting affected partitions as ``combine(stored rows + changes)``.

        ``combine`` reduces rows with the table's schema to one per key. A ``batch`` that is already
        committed is skipped; pass ``None`` only if merging the same rows again is idempotent.
        """
        if batch and self.has_applied(batch):
            return
        if not self.exists():
            self.replace(combine(changes), batch=batch)
        elif self.partition:
            affected_partitions = self.partitions_of(changes)
            merged_df = combine(self.read(affected_partitions).unionByName(changes))
            self.replace_partitions(merged_df, affected_partitions, batch=batch)
        else:
            self.replace(combine(self.read().unionByName(changes)), batch=batch)

    def superseded_folders(self) -> list[str]:
        """Return directories the latest commit doesn't reference, for a retention job to delete."""
        referenced = {
            write for writes in self._latest()["folders"].values() for write in writes
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._fs.names(data_dir)
            if name not in referenced
        ]

    def _subfolder(self, partition: date | None) -> str:
        return f"{self.partition}={partition or _NULL_PARTITION}"

    def _folders(
        self, state: dict[str, Any], partition_dirs: Iterable[str]
    ) -> list[str]:
        return [
            f"{self.path}/data/{write}/{partition_dir}"
            for partition_dir in partition_dirs
            for write in state["folders"].get(partition_dir, ())
        ]

    def _scan(self, state: dict[str, Any], partition_dirs: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = self._folders(state, partition_dirs)
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *map(escape_glob, paths)
        )
        return df.select(*map(quoted, schema.names))

    def _latest(self) -> dict[str, Any]:
        return self._commits.latest()

    def _new_folder(self) -> str:
        return f"{self.path}/data/write={uuid.uuid4().hex}"

    def _write(
        self, state: dict[str, Any], df: DataFrame, batch: BatchId | None
    ) -> None:
        write_dir = self._new_folder()
        df.write.partitionBy(*self._partitioning).parquet(write_dir)
        self._commit(state, write_dir, df.schema, batch)

    def _commit(
        self,
        state: dict[str, Any],
        write_dir: str,
        schema: StructType,
        batch: BatchId | None,
    ) -> None:
        """Add the newly written directory to ``state`` and commit it."""
        partition_dirs = (
            [n for n in self._fs.names(write_dir) if "=" in n]
            if self.partition
            else [""]
        )
        for partition_dir in partition_dirs:
            state["folders"].setdefault(partition_dir, []).append(
                write_dir.rpartition("/")[2]
            )
        if batch:
            state["batches"][batch.sender] = batch.number
        state.update(schema=schema.jsonValue(), partition_days=self.partition_days)
        self._commits.add(state)


def _get_shared_range_count(df: DataFrame, n_tables: int) -> int | None:
    """Return the partition count for a multi-table sort, or ``None`` if the default is enough."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_required = RANGES_PER_SCAN_TASK * df.rdd.getNumPartitions()
    return (
        min(n_required, n_tables * shuffle_partitions)
        if n_required > shuffle_partitions
        else None
    )


def _repartition_for_write(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
    n_ranges: int | None = None,
) -> DataFrame:
    """Cluster rows into few files per partition, splitting large partitions and optionally sorting.

    A sort uses ``n_ranges`` range partitions if given; otherwise Spark chooses the number.
    """
    if not order:
        return df.hint("rebalance", *partition_cols) if partition_cols else df
    # Break ties by input partition ID so that heavily skewed sort keys span several ranges.
    salted_df = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*partition_cols, *order, "_origin"]
    if n_ranges:
        return (
            salted_df.repartitionByRange(n_ranges, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("_origin")
        )
    return salted_df.orderBy(*sort_keys).drop("_origin")
