"""Ranking and order statistics that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from gridmarket.session import checkpoint


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    dtype: str = "int",
) -> DataFrame:
    """Number the rows of each group from 1, for groups of any size. Keys must not be null.

    Rows are range-partitioned, numbered within each partition and offset by the group's row count
    in earlier partitions. The partitions are checkpointed because their bounds come from a sample.
    If ``order_by`` contains floating-point sums, checkpoint ``df`` too, so that rounding in a
    retried task cannot move a row to another partition. ``rank_col`` has the integer type ``dtype``.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_size"))
        .select(
            *keys,
            "_slice",
            (F.sum("_size").over(cumulative_window) - col("_size")).alias("_offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        partitioned.withColumn(rank_col, local_row_number)
        .join(offsets, [*keys, "_slice"])
        .select(
            *df.columns, (col(rank_col) + col("_offset")).cast(dtype).alias(rank_col)
        )
    )


def flag_median(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add ``is_median`` to a table of distinct values and their counts.

    It flags the one or two middle values of each group, so the mean of the flagged values is the
    exact median. Groups are range-partitioned as in ``number_rows``, so unlike ``F.median`` this
    avoids collecting a whole group in one task. Keys must not be null.
    """
    partitioned = checkpoint(
        histogram.repartitionByRange(*keys, value).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(count).alias("_size"))
        .withColumn(
            "_offset",
            F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    local_cum_count = F.sum(count).over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    cum_count = col("_through") + col("_offset")
    total = col("_total")
    is_median = (2 * (cum_count - col(count)) <= total) & (2 * cum_count >= total)
    return (
        partitioned.withColumn("_through", local_cum_count)
        .join(offsets, [*keys, "_slice"])
        .select(*histogram.columns, is_median.alias("is_median"))
    )
