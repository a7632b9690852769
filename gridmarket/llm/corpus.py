"""Corpus table reader and native Spark expressions for document keys and fold assignment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from gridmarket.sources.filesystem import FileSystem

# Replaces a null doc_id in the document key so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SMALL_TABLE_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 512 * 1024


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, repartitioning a single small file for parallelism."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    fs = FileSystem(spark, path)
    n_bytes = 0 if fs.is_folder(path) else fs.status(path).size
    n_partitions = min(
        n_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes <= _SMALL_TABLE_BYTES
        else df
    )


def document_key() -> Column:
    """Return the ``doc`` struct used as a document's unique key and sort key.

    Documents sort by ``doc_id``, nulls last. Rows with the same id and text count as one document.
    Rows with the same id but different texts are distinguished and ordered by a hash of the text.
    """
    return struct(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(col("text").cast("string")).alias("variant"),
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc``, ``doc_id`` and ``text`` to avoid column name collisions downstream."""
    return docs.select(
        document_key(), "doc_id", col("text").cast("string").alias("text")
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and a ``row`` struct of all input columns. Select ``row.*`` to unpack them."""
    return docs.select(document_key(), struct("*").alias("row"))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for a null id."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst may inline an alias into a lambda, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
