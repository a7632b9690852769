"""Join helpers that choose a strategy by measured size and salt hot keys to reduce skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from gridmarket.operators.joins import measure

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
HASHED_PARTITION_BYTES = 128 * 1024 * 1024
MAX_HOT_KEYS = 1_000
HOT_ROWS = 1_000
SLICES = 256
FILTER_WORDS = 2**21


def checkpoint_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if its measured size is small enough."""
    rows, n_bytes = measure(df)
    return (
        broadcast(rows)
        if n_bytes <= BROADCAST_LIMIT_BYTES
        else hint_build_side(rows, n_bytes)
    )


def hint_build_side(df: DataFrame, n_bytes: float) -> DataFrame:
    """Add a hint to the smaller side of a shuffle join, given an upper size estimate ``n_bytes``.

    A shuffle hash join avoids sorting the other side, which often holds the document texts. A hash
    table cannot spill, so above ``HASHED_PARTITION_BYTES`` per partition, use a sort-merge join.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash" if n_bytes <= n_partitions * HASHED_PARTITION_BYTES else "merge"
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` without running a job. Unknown sizes count as huge."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def find_hot_keys(key_counts: DataFrame) -> list:
    """Return the top ``MAX_HOT_KEYS`` keys above ``HOT_ROWS`` rows, given (key, row count) pairs.

    Any other key has at most ``HOT_ROWS`` rows or at most ``1 / MAX_HOT_KEYS`` of all rows.
    """
    key, count_col = key_counts.columns
    top_rows = (
        key_counts.filter(col(count_col) > HOT_ROWS)
        .orderBy(desc(count_col))
        .take(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_rows]


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: list
) -> DataFrame:
    """Inner join on ``key``, salting each of ``hot_keys`` across ``SLICES`` partitions."""
    if not hot_keys:
        return rows.join(lookup, key)
    n_salts = when(col(key).isin(hot_keys), SLICES).otherwise(1)
    salted_rows = rows.withColumn("slice", pmod(F.hash(*rows.columns), n_salts))
    replicated_lookup = lookup.withColumn(
        "slice", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "slice"]).drop("slice")


def apply_bloom_filter(rows: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key``, a 64-bit hash, passes a Bloom filter built from ``known_keys``.

    There are no false negatives, and ``rows`` is not shuffled. Each key sets four bits in one of
    ``FILTER_WORDS`` words, which bounds the broadcast size regardless of the number of keys. With
    ten million keys, the false positive rate is about 1%.
    """
    word_index = col(key).bitwiseAND(FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"(1L << int(({key} >> {shift}) & 63))" for shift in (24, 30, 36, 42)
        )
    )
    bloom_filter = known_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
