"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gridmarket.session import checkpoint_with_aggregates

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 64
LOOKUP_SALT_BUCKETS = 4_096

# A key with roughly this many rows or more is joined in a SKEW_TILES x SKEW_TILES grid of tiles.
SKEWED_KEY_ROWS = 1_000
SKEW_TILES = 32

_SKEW_SAMPLE_FRACTION = 0.01
_MAX_SKEWED_KEYS = 1_000

# Per-entry memory overhead of a broadcast hash table.
_ENTRY_OVERHEAD_BYTES = 64


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame and its estimated size in bytes."""

    rows: DataFrame
    n_bytes: int


def union_keys(*key_sets: DataFrame) -> DataFrame:
    """Return the distinct keys present in any of the key sets."""
    return reduce(DataFrame.unionByName, key_sets).distinct()


def intersect_keys(*key_sets: DataFrame) -> DataFrame:
    """Return the distinct keys present in all of the key sets."""
    columns = key_sets[0].columns
    return reduce(
        DataFrame.intersect, (keys.select(*columns).distinct() for keys in key_sets)
    )


def measure(df: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame of scalar columns and estimate its size as a broadcast table."""
    string_cols = (col(name).cast("string") for name in df.columns)
    entry_bytes = octet_length(concat_ws("", *string_cols)) + _ENTRY_OVERHEAD_BYTES
    checkpointed, totals = checkpoint_with_aggregates(df, n_bytes=F.sum(entry_bytes))
    return SizedFrame(checkpointed, totals["n_bytes"] or 0)


def dimension_join(
    df: DataFrame,
    dimension: SizedFrame,
    on: Sequence[str],
    how: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a large table to a much smaller one. ``how`` is 'inner' or any kind of left join.

    A dimension within ``broadcast_limit`` is broadcast, so ``df`` is not shuffled.
    Otherwise the join is salted, spreading each key's rows over ``SALT_BUCKETS`` buckets.
    """
    if dimension.n_bytes <= broadcast_limit:
        return df.join(broadcast(dimension.rows), list(on), how)
    salted = df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    replicated = dimension.rows.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return fact_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Keep the rows of ``df`` that match a row of ``keys`` on all columns of ``keys``.

    Null keys never match, and duplicate keys never duplicate rows.
    """
    key_set = measure(keys.dropna().distinct())
    return dimension_join(
        df, key_set, keys.columns, "left_semi", broadcast_limit
    ).select(df["*"])


def fact_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data, never broadcasting either.

    Spark would decide by file size, but interval data can be a hundred times larger in memory.
    """
    return left.join(right.hint("merge"), list(on), how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner ``fact_join`` on tables that may both contain duplicate join keys.

    AQE detects skew from a partition's input size, which can be tiny compared with its output.
    Skewed keys are therefore found by sampling, then salted on both sides into tiles that are
    spread over all tasks. The sample only affects the plan: every matching pair is returned exactly
    once. The join key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*on)
    key_hashes = left.select(key_hash.alias("key")).union(right.select(key_hash))
    key_counts = key_hashes.sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    skewed_counts = key_counts.filter(
        col("count") >= SKEWED_KEY_ROWS * _SKEW_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    skewed_hashes = [row.key for row in skewed_counts.take(_MAX_SKEWED_KEYS)]
    if not skewed_hashes:
        return fact_join(left, right, on)

    n_salts = when(key_hash.isin(skewed_hashes), SKEW_TILES).otherwise(1).cast("long")
    salted_keys = [*on, "_down", "_across"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Sort first so that a retried task assigns the same salts to its rows.
        return (
            df.sortWithinPartitions(*df.columns)
            .withColumn(
                salt_col, pmod(xxhash64(monotonically_increasing_id()), n_salts)
            )
            .withColumn(replica_col, explode(sequence(lit(0), n_salts - 1)))
            .repartition(n_partitions, *salted_keys)
        )

    joined = fact_join(
        salt_and_replicate(left, "_down", "_across"),
        salt_and_replicate(right, "_across", "_down"),
        salted_keys,
    )
    return joined.drop("_down", "_across")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key and may be about as large as ``df``.

    Rows are salted with a hash of ``spread_by``, and each lookup row is replicated only to the
    salt buckets its key uses. This spreads out hot keys without replicating rare ones.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), LOOKUP_SALT_BUCKETS))
    salted_lookup = fact_join(salted.select(*on, "_salt").distinct(), lookup, on)
    return fact_join(salted, salted_lookup, [*on, "_salt"], "left").drop("_salt")


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Add to each row the attributes of the latest ``history`` row at or before its ``on`` value.

    The inputs are unioned and the attributes forward-filled, so there is no join fan-out.
    Aggregate both to one row per key and day first, which bounds each window partition by the
    number of days. Attributes come from a single history row, nulls included.
    """
    attributes = [name for name in history.columns if name not in (*keys, on)]
    changes = history.dropna(subset=list(keys)).select(
        *keys, on, struct(*attributes).alias("_change")
    )
    is_fact = col("_change").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(on, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("_known", last("_change", ignorenulls=True).over(fill_window))
        .filter(is_fact)
        .select(*df.columns, "_known.*")
    )
