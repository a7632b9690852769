"""Gaps-and-islands operators: negative price runs, span merging and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    from_utc_timestamp,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gridmarket.functions import clock
from gridmarket.market import MARKET_ZONE, REAL_TIME

# A day's 288 five-minute slots are stored as a bitmask split across several integer words.
_WORDS, _SLOTS_PER_WORD = 5, 60

# A run continues while the number of set bits before each timestamp stays the same.
_LONGEST_RUN_SQL = """
aggregate(
  transform(_instants, i -> struct({breaks} AS breaks, i.n_negative AS n, i.n_rows AS n_rows)),
  struct(0 AS breaks, 0L AS run, 0L AS longest),
  (s, i) -> struct(
    i.breaks AS breaks,
    IF(i.n = i.n_rows, IF(i.breaks = s.breaks, s.run, 0) + i.n, 0) AS run,
    greatest(s.longest, IF(i.breaks = s.breaks, s.run, 0) + i.n) AS longest
  )
).longest
"""


def daily_negative_runs(
    prices: DataFrame, keys: Sequence[str], value: str = "lmp"
) -> DataFrame:
    """Compute each local day's ``n_rows``, ``n_negative`` and ``longest_run`` of negative prices.

    A run counts consecutive rows ordered by local time, UTC timestamp and price. A zero price, a
    null price or midnight breaks it; an interval with no rows does not.

    Most rows only break runs, so those on the 5-minute grid are packed into a daily bitmask before
    the shuffle. The remaining rows are shuffled as counts per timestamp, and a single fold over them
    finds the runs. Within a timestamp, negative prices sort first, so they extend the current run
    before any other price ends it.
    """
    day_keys = [*keys, "local_date"]
    slot = col("_slot")
    is_negative = coalesce(col(value) < 0, lit(False))
    is_on_grid_break = col("_on_grid") & ~is_negative
    slot_bit = call_function("shiftleft", lit(1).cast("long"), slot % _SLOTS_PER_WORD)
    word_cols = [f"_word{i}" for i in range(_WORDS)]
    partial_aggs = (
        _with_wall_clock_slots(prices)
        .withColumn("local_date", clock.utc_date(timestamp_micros("_reading")))
        .withColumn("_word", when(is_on_grid_break, floor(slot / _SLOTS_PER_WORD)))
        .withColumn("ts_utc", when(~is_on_grid_break, col("ts_utc")))
        .groupBy(*day_keys, "ts_utc")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_negative).alias("n_negative"),
            *(
                bit_or(when(col("_word") == i, slot_bit)).alias(word)
                for i, word in enumerate(word_cols)
            ),
        )
    )
    # An off-grid timestamp sorts after its own slot's bit; an on-grid timestamp sorts before it.
    slots_before = (slot + (~col("_on_grid")).cast("int")).alias("slots")
    timestamp_counts = struct(
        "_reading", "ts_utc", slots_before, "n_rows", "n_negative"
    )
    with_slots = _with_wall_clock_slots(partial_aggs)
    daily_aggs = with_slots.groupBy(*day_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_negative").alias("n_negative"),
        sort_array(collect_list(when(isnotnull("ts_utc"), timestamp_counts))).alias(
            "_instants"
        ),
        *(coalesce(bit_or(word), lit(0)).alias(word) for word in word_cols),
    )
    break_count_sql = " + ".join(
        f"bit_count({word} & (shiftleft(1L, "
        f"least(greatest(i.slots - {i * _SLOTS_PER_WORD}, 0), {_SLOTS_PER_WORD})) - 1))"
        for i, word in enumerate(word_cols)
    )
    longest_run = expr(_LONGEST_RUN_SQL.format(breaks=break_count_sql))
    return daily_aggs.select(
        *day_keys, "n_rows", "n_negative", longest_run.alias("longest_run")
    )


def _with_wall_clock_slots(df: DataFrame) -> DataFrame:
    """Add ``_reading`` (local time in microseconds), its ``_slot`` and an ``_on_grid`` flag.

    When DST ends, the repeated hour maps to slots already in use, so it is treated as off-grid.
    """

    def to_local_micros(timestamp: Column | str) -> Column:
        return unix_micros(from_utc_timestamp(timestamp, MARKET_ZONE))

    local_micros = col("_reading")
    step = REAL_TIME.minutes * clock.MICROS_PER_MINUTE
    is_repeated_hour = local_micros == to_local_micros(clock.add_minutes("ts_utc", -60))
    return df.withColumn("_reading", to_local_micros("ts_utc")).withColumns(
        {
            "_slot": (pmod(local_micros, 24 * clock.MICROS_PER_HOUR) / step).cast(
                "int"
            ),
            "_on_grid": (local_micros % step == 0) & ~is_repeated_hour,
        }
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, *aggregates: Column
) -> DataFrame:
    """Merge each series' overlapping or adjacent spans, computing ``aggregates`` per merged span."""
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", col(start) > max_previous_end)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_span")
    )


def find_gaps(df: DataFrame, keys: Sequence[str], step_minutes: Column) -> DataFrame:
    """Find the gaps where a series' consecutive ``ts_utc`` values are more than one step apart.

    ``step_minutes`` is an expression over ``keys``. Returns ``keys``, ``gap_start``, ``gap_end``
    and ``missing_intervals``.

    Each day is first reduced to the start and end of its contiguous islands, so the window over
    a whole series processes a few rows per day instead of every interval.
    """
    step = step_minutes.cast("long") * clock.MICROS_PER_MINUTE
    timestamps = col("_instants")
    island_starts = F.filter(
        timestamps,
        lambda ts, i: coalesce(ts - get(timestamps, i - 1) > step, lit(True)),
    )
    island_ends = F.filter(
        timestamps,
        lambda ts, i: coalesce(get(timestamps, i + 1) - ts > step, lit(True)),
    )
    islands = (
        df.groupBy(*keys, clock.utc_date("ts_utc"))
        .agg(sort_array(collect_set(unix_micros("ts_utc"))).alias("_instants"))
        .select(
            *keys,
            inline(
                arrays_zip(island_starts.alias("_first"), island_ends.alias("_last"))
            ),
        )
    )
    next_island_start = lead("_first").over(Window.partitionBy(*keys).orderBy("_first"))
    gap_start = col("_last") + step
    return (
        islands.withColumn("_resumes", next_island_start)
        .filter(col("_resumes") > gap_start)
        .select(
            *keys,
            timestamp_micros(gap_start).alias("gap_start"),
            timestamp_micros("_resumes").alias("gap_end"),
            ceil((col("_resumes") - gap_start) / step).alias("missing_intervals"),
        )
    )
