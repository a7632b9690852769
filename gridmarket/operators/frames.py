"""Small helpers for building and deduplicating DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    inline,
    isnull,
    lit,
    xxhash64,
)

SKEW_THRESHOLD_ROWS = 1_000_000
_MAX_COLLECTED_KEYS = 1_000

ROWS_PER_TASK = 500_000

# Rows sampled per task. A key is skewed if it accounts for at least a tenth of one task's sample.
_SAMPLES_PER_TASK = 200
_SAMPLES_PER_SKEWED_KEY = 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of string and numeric literals without starting Python workers."""
    columns = [field.split()[0] for field in schema.split(",")]
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    records = from_json(lit(records_json), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(records))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``.

    Spark also applies the window group limit before the shuffle, so a group of any size shuffles
    at most one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and skewed rows (``None`` if there are none).

    A ``key`` value is skewed if it has more than ``max_rows`` rows. Detection costs one scan of
    that column, and lets other keys skip the extra shuffles needed to handle skew. If there are
    too many skewed keys to collect, or the null key is skewed, all rows are treated as skewed.
    """
    skewed_counts = df.groupBy(key).count().filter(col("count") > max_rows)
    skewed_keys = [row[0] for row in skewed_counts.take(_MAX_COLLECTED_KEYS + 1)]
    if not skewed_keys:
        return df, None
    if len(skewed_keys) > _MAX_COLLECTED_KEYS or None in skewed_keys:
        return df.limit(0), df
    is_skewed = col(key).isin(skewed_keys)
    return df.filter(~is_skewed | isnull(key)), df.filter(is_skewed)


def deduplicate_with_counts(
    df: DataFrame, arrival_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate rows ignoring ``arrival_col``, adding ``copies`` and ``first_<arrival_col>``.

    Most rows are unique, so partial aggregation would hold nearly all of a task's input in memory.
    Rows are therefore repartitioned first, to about ``rows_per_task`` per task. Only rows with
    enough duplicates to skew a task are aggregated before the shuffle. These are detected by
    sampling, which costs a scan and does not affect the result.
    """
    dedup_cols = [name for name in df.columns if name != arrival_col]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*dedup_cols).agg(
            count("*").alias("copies"), F.min(arrival_col).alias(f"first_{arrival_col}")
        )

    n_partitions = math.ceil(df.count() / rows_per_task)
    if n_partitions <= 1:
        return deduplicate(df)
    n_partitions = max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)

    # Spark can group by map columns but cannot hash them.
    row_hash = xxhash64(
        *(name for name, dtype in df.drop(arrival_col).dtypes if "map<" not in dtype)
    )
    sample_counts = (
        df.sample(min(_SAMPLES_PER_TASK / rows_per_task, 1.0), seed=0)
        .groupBy(row_hash)
        .count()
    )
    skewed_counts = sample_counts.filter(
        col("count") >= _SAMPLES_PER_SKEWED_KEY
    ).orderBy(desc("count"))
    skewed_hashes = [row[0] for row in skewed_counts.take(_MAX_COLLECTED_KEYS)]
    if not skewed_hashes:
        return deduplicate(df.repartition(n_partitions, *dedup_cols))
    non_skewed_df = df.filter(~row_hash.isin(skewed_hashes)).repartition(
        n_partitions, *dedup_cols
    )
    return union_by_name(
        map(deduplicate, (non_skewed_df, df.filter(row_hash.isin(skewed_hashes))))
    )
