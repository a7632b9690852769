"""Battery fleet capacity and history from the plant registry and master list snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    get,
    getbit,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    months_between,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    trunc,
    when,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import coalesce_zero
from gridmarket.market import BATTERY
from gridmarket.operators.resampling import date_spine
from gridmarket.periods import DateRange

CAPACITY_COLUMN = "net_dependable_capacity"
REGISTRY_DATE_COLUMNS = ("cod", "valid_from", "valid_to")


def parse_registry_dates(registry: DataFrame) -> DataFrame:
    """Parse the commissioning date and validity bounds as dates."""
    return registry.withColumns(
        {name: clock.parse_leading_date(name) for name in REGISTRY_DATE_COLUMNS}
    )


def battery_versions(registry: DataFrame) -> DataFrame:
    """Return all battery versions in the registry that have a commissioning date."""
    batteries = registry.filter(col("energy_source") == BATTERY)
    return parse_registry_dates(batteries).filter(col("cod").isNotNull())


def battery_nodes(batteries: DataFrame, resource_nodes: DataFrame) -> DataFrame:
    """Return the distinct pairs of battery ``resource_id`` and pricing ``node``."""
    node_mapping = (
        resource_nodes.select("resource_id", col("node_id").alias("node"))
        .dropna()
        .distinct()
    )
    return node_mapping.join(batteries, "resource_id", "left_semi")


def mask_contains_day(day_mask: Column | str, day_of_month: Column) -> Column:
    """Return whether a bitmask from ``effective_capacity`` includes ``day_of_month``."""
    return getbit(day_mask, day_of_month - 1) == 1


def _day_mask_through(day_of_month: Column) -> Column:
    """Return a bitmask of days 1 through ``day_of_month``."""
    return call_function("shiftleft", lit(1).cast("long"), day_of_month) - 1


def effective_capacity(versions: DataFrame, dates: DateRange) -> DataFrame:
    """Resolve each resource's effective capacity on each day of ``dates``.

    A version is active from the later of ``cod`` and ``valid_from`` to ``valid_to`` (exclusive).
    Overlapping versions are ranked by earliest ``valid_from``, then lowest capacity.

    Returns ``resource_id``, ``month_start``, ``capacity`` and ``days``, a bitmask of the days in
    that month on which the capacity applies (see ``mask_contains_day``). Bitmasks need about 1/30
    of the rows of a daily grain. They also bound the window partition size: a month has at most
    496 distinct day ranges, and only the top-ranked version of each is kept, however many versions
    a resource has.
    """
    first_date = greatest("cod", "valid_from", lit(dates.first))
    last_date = date_sub(least("valid_to", lit(dates.final)), 1)
    active_versions = (
        versions.filter(col("valid_from").isNotNull())
        .withColumns({"_first": first_date, "_last": last_date})
        .filter(col("_first") <= col("_last"))
    )
    months_spanned = months_between(trunc("_last", "month"), trunc("_first", "month"))
    month_start = col("month_start")
    start_day = dayofmonth(greatest("_first", month_start))
    end_day = dayofmonth(least("_last", last_day(month_start)))
    day_mask = _day_mask_through(end_day) - _day_mask_through(start_day - 1)
    precedence = struct(
        "valid_from",
        col(CAPACITY_COLUMN).isNull(),
        col(CAPACITY_COLUMN).alias("capacity"),
    )
    candidates = (
        active_versions.withColumn(
            "_n", explode(sequence(lit(0), months_spanned.cast("int")))
        )
        .withColumn("month_start", add_months(trunc("_first", "month"), "_n"))
        .groupBy("resource_id", "month_start", day_mask.alias("days"))
        .agg(F.min(precedence).alias("_best"))
    )
    higher_precedence_window = (
        Window.partitionBy("resource_id", "month_start")
        .orderBy("_best", "days")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_mask = coalesce(bit_or("days").over(higher_precedence_window), lit(0))
    return (
        candidates.withColumn("days", col("days").bitwiseAND(bitwise_not(covered_mask)))
        .filter(col("days") != 0)
        .select("resource_id", "month_start", "_best.capacity", "days")
    )


def fleet_capacity(versions: DataFrame, dates: DateRange) -> DataFrame:
    """Return the fleet's ``n_batteries`` and ``capacity`` for each ``local_date`` in ``dates``."""
    day_of_month = col("_day")
    daily_totals = (
        effective_capacity(versions, dates)
        .groupBy("month_start", "days")
        .agg(count("*").alias("n_batteries"), F.sum("capacity").alias("capacity"))
        .withColumn("_day", explode(sequence(lit(1), lit(31))))
        .filter(mask_contains_day("days", day_of_month))
        .groupBy(date_add("month_start", day_of_month - 1).alias("local_date"))
        .agg(
            F.sum("n_batteries").alias("n_batteries"),
            F.sum("capacity").alias("capacity"),
        )
    )
    return (
        date_spine(versions.sparkSession, dates)
        .join(daily_totals, "local_date", "left")
        .select(
            "local_date",
            coalesce("n_batteries", lit(0)).alias("n_batteries"),
            coalesce_zero("capacity").alias("capacity"),
        )
    )


def capacity_changes(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each ``period_end``'s ``capacity`` into ``existing_capacity`` and ``new_capacity``.

    Existing capacity is the previous period's total, even if null; only the first period uses
    its own total. New capacity is the difference, which is negative when the fleet shrinks.
    """
    window = Window.partitionBy(*keys).orderBy("period_end")
    previous_capacity = lag("capacity").over(window)
    is_first = row_number().over(window) == 1
    return totals.select(
        *keys,
        "period_end",
        when(is_first, col("capacity"))
        .otherwise(previous_capacity)
        .alias("existing_capacity"),
        (col("capacity") - previous_capacity).alias("new_capacity"),
    )


def version_conflicts(registry: DataFrame) -> DataFrame:
    """Count ``n_spans``, ``overlapping_pairs`` and ``gap_days`` in each resource's validity spans.

    A sweep line over start and end dates counts overlaps without materialising the pairs: it
    tracks the number of open spans, and each new span overlaps exactly those.
    """
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_valid_span = valid_from.isNotNull() & (
        valid_to.isNull() | (valid_to > valid_from)
    )
    # Invalid spans become events with a null day, so their resource still appears in the result.
    events = array(
        struct(when(is_valid_span, valid_from).alias("day"), lit(True).alias("opens")),
        struct(when(is_valid_span, valid_to).alias("day"), lit(False).alias("opens")),
    )
    has_date = col("day").isNotNull()
    daily_events = (
        parse_registry_dates(registry)
        .select("resource_id", valid_from, valid_to)
        .distinct()
        .select("resource_id", inline(events))
        .groupBy("resource_id", "day")
        .agg(
            count_if(has_date & col("opens")).alias("opened"),
            count_if(has_date & ~col("opens")).alias("closed"),
        )
    )
    window = Window.partitionBy("resource_id").orderBy("day")
    opened = col("opened")
    still_open = col("still_open")
    running_counts = daily_events.withColumns(
        {
            "still_open": F.sum(opened - col("closed")).over(window),
            "days_to_next": datediff(lead("day").over(window), "day"),
        }
    )
    new_pairs = opened * (still_open - opened) + shiftright(opened * (opened - 1), 1)
    gap_days = when(still_open == 0, col("days_to_next"))
    return running_counts.groupBy("resource_id").agg(
        F.sum(opened).alias("n_spans"),
        F.sum(new_pairs).alias("overlapping_pairs"),
        coalesce(F.sum(gap_days), lit(0)).alias("gap_days"),
    )


def build_scd2_history(
    snapshots: DataFrame, snapshot_dates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from one row per ``key`` and ``snapshot_date``.

    ``snapshot_dates`` is any DataFrame containing every ``snapshot_date``. A version covers
    consecutive snapshots with equal ``attributes``, and is closed if the key is missing from a
    snapshot. Returns ``key``, ``valid_from``, ``valid_to`` (the next snapshot date after the
    version, null if it is current), the attributes and ``n_snapshots``.
    """
    # Collect all snapshot dates into one array, which has at most one entry per calendar day.
    dates = snapshot_dates.agg(sort_array(collect_set("snapshot_date")).alias("dates"))
    calendar = dates.select(
        "dates", posexplode("dates").alias("_ordinal", "snapshot_date")
    )
    calendar = calendar.withColumn("_next", get("dates", col("_ordinal") + 1)).drop(
        "dates"
    )
    window = Window.partitionBy(key, *attributes).orderBy("_ordinal")
    return (
        snapshots.join(calendar, "snapshot_date")
        .withColumn("_run", col("_ordinal") - row_number().over(window))
        .groupBy(key, *attributes, "_run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("_next", "_ordinal").alias("valid_to"),
            count("*").alias("n_snapshots"),
        )
        .select(key, "valid_from", "valid_to", *attributes, "n_snapshots")
    )
