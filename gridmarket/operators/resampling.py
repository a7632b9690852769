"""Resampling to local-time calendar bins, with gap filling between a series' first and last row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    hour,
    inline,
    last_day,
    lead,
    lit,
    make_date,
    max_by,
    month,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
    year,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import coalesce_zero
from gridmarket.periods import DateRange

# From finest to coarsest. A week runs from Monday to Sunday and may straddle coarser bins.
FREQUENCIES = ("hour", "day", "week", "month", "quarter", "year")
_MONTHS_PER_BIN = {"month": 1, "quarter": 3, "year": 12}

# Day 0 of the epoch is a Thursday: three days after a Monday and three before a Sunday.
_EPOCH_WEEKDAY = 3

# Chunk length in ``interpolate_gaps``, as a multiple of the longest gap that can be filled.
_CHUNK_SIZE_MULTIPLIER = 128


def check_frequencies(freqs: Sequence[str]) -> None:
    if not freqs or any(freq not in FREQUENCIES for freq in freqs):
        raise ValueError(
            f"unknown frequency in {list(freqs)}: expected some of {FREQUENCIES}"
        )


def bin_number(time: Column, freq: str) -> Column:
    """Return the bin number of a local timestamp or date. Consecutive bins differ by one."""
    day = time.cast("date")
    if freq == "hour":
        return unix_date(day) * 24 + hour(time.cast("timestamp_ntz"))
    if freq == "day":
        return unix_date(day)
    if freq == "week":
        return floor((unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")
    months = year(day) * 12 + month(day) - 1
    return floor(months / _MONTHS_PER_BIN[freq]).cast("int")


def bin_label(number: Column, freq: str) -> Column:
    """Return the start of an hourly or daily bin, or the start of the last day of a longer bin."""
    if freq == "hour":
        return clock.local_time_from_micros(number.cast("long") * clock.MICROS_PER_HOUR)
    if freq == "day":
        return date_from_unix_date(number).cast("timestamp_ntz")
    if freq == "week":
        return bin_label(number * 7 + 6 - _EPOCH_WEEKDAY, "day")
    last_month = (number + 1) * _MONTHS_PER_BIN[freq] - 1
    first_day = make_date(floor(last_month / 12), last_month % 12 + 1, lit(1))
    return last_day(first_day).cast("timestamp_ntz")


def date_spine(spark: SparkSession, dates: DateRange, freq: str = "day") -> DataFrame:
    """Return one ``local_date`` row for every day in the range that ends a bin of ``freq``."""
    check_frequencies([freq])
    n_days = max((dates.final - dates.first).days, 0)
    day = date_add(lit(dates.first), col("id").cast("int"))
    return (
        spark.range(0, n_days, numPartitions=1)
        .filter(bin_label(bin_number(day, freq), freq).cast("date") == day)
        .select(day.alias("local_date"))
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    empty: Mapping[str, object] | None = None,
) -> DataFrame:
    """Insert rows for the missing values of ``step``, a date or bin number, within each series.

    ``df`` must have one row per series and step. New rows take their fill values from ``empty`` and
    are null elsewhere. Each row is exploded over the gap after it, which avoids a calendar join.
    """
    next_step = lead(step).over(Window.partitionBy(*keys).orderBy(step))
    slots = sequence(col(step), coalesce(col("_following") - 1, col(step)))
    is_observed = col("_slot") == col(step)
    values = [
        when(is_observed, col(name)).otherwise((empty or {}).get(name)).alias(name)
        for name in df.columns
        if name not in (*keys, step)
    ]
    return (
        df.withColumn("_following", next_step)
        .withColumn("_slot", explode(slots))
        .select(*keys, col("_slot").alias(step), *values)
    )


def interpolate_gaps(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    step_minutes: Column,
    max_steps: int,
) -> DataFrame:
    """Linearly interpolate short gaps in each series, adding one ``is_filled`` row per whole step.

    ``series`` must have one row per ``keys`` and ``ts_utc``. A gap is filled only if the rows around
    it are at most ``max_steps`` apart. Each series is processed in chunks that overlap the start of
    the next chunk, so gaps across a chunk boundary are filled too.
    """
    step = step_minutes.cast("long") * clock.MICROS_PER_MINUTE
    ts_micros = unix_micros("ts_utc")
    max_gap = max_steps * step
    chunk_id, overlap_chunk_id = (
        floor(micros / (max_gap * _CHUNK_SIZE_MULTIPLIER))
        for micros in (ts_micros, ts_micros - max_gap)
    )
    next_row = lead(struct(ts_micros.alias("at"), value)).over(
        Window.partitionBy(*keys, "_stretch").orderBy("ts_utc")
    )
    gap = col("_next.at") - ts_micros
    elapsed = col("_elapsed")
    last_offset = when(gap <= max_gap, gap - 1).otherwise(0)
    delta = (col(f"_next.{value}") - col(value)) * elapsed / gap
    return (
        series.withColumn("_stretch", explode(sequence(overlap_chunk_id, chunk_id)))
        .withColumn("_next", next_row)
        .filter(col("_stretch") == chunk_id)
        .withColumn("_elapsed", explode(sequence(lit(0), last_offset, step)))
        .select(
            *keys,
            timestamp_micros(ts_micros + elapsed).alias("ts_utc"),
            when(elapsed > 0, col(value) + delta).otherwise(col(value)).alias(value),
            (elapsed > 0).alias("is_filled"),
        )
    )


def resample(
    df: DataFrame,
    values: Sequence[str],
    freqs: Sequence[str],
    keys: Sequence[str] = (),
    time: str = "local_time",
) -> DataFrame:
    """Aggregate each series by calendar bin, at one or several frequencies in a single scan.

    Returns ``keys``, ``freq``, ``bin_number``, ``bin_label`` and, for each value ``v``, the
    columns ``v_count``, ``v_sum``, ``v_mean``, ``v_min``, ``v_max`` and ``v_last`` (the latest
    non-null value). An empty bin has a count and a sum of 0, and nulls otherwise. Statistics
    that the caller does not select are pruned from the plan.
    """
    check_frequencies(freqs)
    freqs = sorted(set(freqs), key=FREQUENCIES.index)
    base_freq = "day" if freqs[0] == "week" and len(freqs) > 1 else freqs[0]
    bins = (
        df.filter(col(time).isNotNull())
        .groupBy(*keys, bin_number(col(time), base_freq).alias("bin_number"))
        .agg(*(statistic for value in values for statistic in _summarise(value, time)))
    )
    base_label = bin_label(col("bin_number"), base_freq)
    target_bins = [
        struct(
            lit(freq).alias("freq"), bin_number(base_label, freq).alias("bin_number")
        )
        for freq in freqs
    ]
    bins = bins.select(*bins.drop("bin_number").columns, inline(array(*target_bins)))
    if len(freqs) > 1:
        bins = bins.groupBy(*keys, "freq", "bin_number").agg(
            *(statistic for value in values for statistic in _merge_aggregates(value))
        )
    labels = (
        when(col("freq") == freq, bin_label(col("bin_number"), freq)) for freq in freqs
    )
    return fill_gaps(bins, [*keys, "freq"], "bin_number").select(
        *keys,
        "freq",
        "bin_number",
        coalesce(*labels).alias("bin_label"),
        *(statistic for value in values for statistic in _finalize_aggregates(value)),
    )


def _summarise(value: str, time: str) -> list[Column]:
    time_if_not_null = when(col(value).isNotNull(), col(time))
    return [
        count(value).alias(f"{value}_count"),
        F.sum(value).alias(f"{value}_sum"),
        F.min(value).alias(f"{value}_min"),
        F.max(value).alias(f"{value}_max"),
        max_by(value, time_if_not_null).alias(f"{value}_last"),
        F.max(time_if_not_null).alias(f"{value}_last_at"),
    ]


def _merge_aggregates(value: str) -> list[Column]:
    return [
        F.sum(f"{value}_count").alias(f"{value}_count"),
        F.sum(f"{value}_sum").alias(f"{value}_sum"),
        F.min(f"{value}_min").alias(f"{value}_min"),
        F.max(f"{value}_max").alias(f"{value}_max"),
        max_by(f"{value}_last", f"{value}_last_at").alias(f"{value}_last"),
    ]


def _finalize_aggregates(value: str) -> list[Column]:
    return [
        coalesce(f"{value}_count", lit(0)).alias(f"{value}_count"),
        coalesce_zero(f"{value}_sum").alias(f"{value}_sum"),
        try_divide(f"{value}_sum", f"{value}_count").alias(f"{value}_mean"),
        col(f"{value}_min"),
        col(f"{value}_max"),
        col(f"{value}_last"),
    ]


def block_average(
    bins: DataFrame, value: Column, block_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``average`` to resampled rows: the mean of ``value`` over each block of bins.

    Blocks of ``block_size`` bins start at the series' first bin, and the last may be partial.
    Blocks do not overlap, so the result is a step function rather than a rolling mean.
    """
    if block_size < 1:
        raise ValueError(f"block size must be at least 1, got {block_size}")
    first_bin = F.min("bin_number").over(Window.partitionBy(*keys, "freq"))
    return (
        bins.withColumn("_block", floor((col("bin_number") - first_bin) / block_size))
        .withColumn(
            "average", avg(value).over(Window.partitionBy(*keys, "freq", "_block"))
        )
        .drop("_block")
    )
