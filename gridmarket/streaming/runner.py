"""Read raw tables as streams and apply their micro-batches to live views."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridmarket.operators.frames import union_by_name
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.schemas import TableSchema
from gridmarket.sources.table import BatchId, Table, choose_partition_days
from gridmarket.sources.warehouse import FolderWarehouse

DEFAULT_BATCHES = 3


class LiveView(ABC):
    """A materialized view stored in ``table`` and updated incrementally by each micro-batch."""

    table: Table

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Apply the stateless transformations, which run on the stream and prune its scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Apply a micro-batch of prepared rows to the table. Replaying a batch is a no-op."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current contents."""


def read_stream(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
    exclude_files: Collection[str] = (),
) -> DataFrame:
    """Read a folder of Parquet files as a stream with the declared schema.

    ``exclude_files`` lists the files to skip, in the format returned by ``DataFrame.inputFiles``.
    """
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path)
    for file in exclude_files:
        df = df.filter(~col("_metadata.file_path").endswith(urlparse(file).path))
    return schema.conform(df)


class Replay(NamedTuple):
    """A stored table as a streaming ``feed``, with the ``partition_days`` suited to its size."""

    feed: DataFrame
    partition_days: int


def replay(
    spark: SparkSession,
    source: str,
    schema: TableSchema,
    arrival_col: str,
    target: str,
    batches: int = DEFAULT_BATCHES,
) -> Replay:
    """Stream a table from the ``source`` folder in approximately ``batches`` micro-batches.

    A folder is streamed in place, so each run picks up the files added since the previous one.
    Spark cannot stream part of a file, so if the first run finds fewer files than ``batches``, it
    range-partitions only those files by ``arrival_col`` into a staging table under ``target`` and
    records their names.
    """
    df = FolderWarehouse(spark, str(source)).table(schema)
    location = f"{source}/{schema.name}.parquet"
    fs = FileSystem(spark, location)
    files = df.inputFiles()
    is_folder = fs.is_folder(location)
    staging = Table(spark, f"{target}/replay/{schema.name}")
    if not staging.exists() and is_folder and len(files) >= batches:
        staging.replace(df.limit(0))
    elif not staging.exists():
        repartitioned_df = df.repartitionByRange(
            batches * max(df.rdd.getNumPartitions(), 1), arrival_col
        )
        staging.replace(
            repartitioned_df,
            properties={file: fs.status(unquote(file)) for file in files},
        )

    feeds, staged_files = [], staging.properties()
    for file, status in staged_files.items():
        if fs.exists(unquote(file)) and list(fs.status(unquote(file))) != status:
            raise ValueError(
                f"{file} changed after it was streamed; deliver new rows as new files"
            )
    if staged_files:
        files_per_batch = math.ceil(len(staging.read().inputFiles()) / batches)
        feeds.append(read_stream(spark, staging.folders()[0], schema, files_per_batch))
    if is_folder:
        feeds.append(
            read_stream(
                spark, location, schema, math.ceil(len(files) / batches), staged_files
            )
        )
    return Replay(union_by_name(feeds), choose_partition_days(df))


def start(view: LiveView, *feeds: DataFrame, **trigger: object) -> StreamingQuery:
    """Start a query that applies raw streams to ``view``, checkpointing under its table's path.

    ``trigger`` takes the arguments of ``DataStreamWriter.trigger``. By default the query processes
    all available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        view.apply(batch_df, BatchId("stream", batch_id))

    return (
        view.prepare(*feeds)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{view.table.path}/progress")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_available_now(view: LiveView, *feeds: DataFrame) -> DataFrame:
    """Process all available data and return the view's contents."""
    start(view, *feeds).awaitTermination()
    if not view.table.exists():
        empty_df = view.table.spark.createDataFrame([], view.prepare(*feeds).schema)
        view.apply(empty_df, BatchId("empty feed"))
    return view.read()
