"""The battery revenue index: fleet revenue per unit of capacity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from gridmarket.functions import clock
from gridmarket.functions.labels import (
    ANCILLARY,
    BY_MARKET,
    BY_SERVICE,
    DISPLAY_NAMES,
    ServiceGrouping,
    display_label,
)
from gridmarket.functions.numeric import total
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.ranking import number_rows
from gridmarket.periods import Period
from gridmarket.session import checkpoint

# Maximum number of services that the long index collects and inlines in its plan as literals.
MAX_COLLECTED_SERVICES = 1_000

# Above that limit, times and services are cross-joined on a grid with this many buckets per side.
GRID_SIDE = 32

# Residual unit commitment pays for standing by rather than for energy, so the waterfall omits it.
STANDBY_SERVICE = "ruc_energy"


def check_norm(capacity: DataFrame, norm: str) -> None:
    """Raise ``ValueError`` unless the capacity table has the column ``<norm>_capacity``."""
    valid_norms = [
        name.removesuffix("_capacity")
        for name in capacity.columns
        if "_capacity" in name
    ]
    if norm not in valid_norms:
        raise ValueError(
            f"unknown normalisation {norm!r}: expected one of {valid_norms}"
        )


def normalize_by_capacity(
    df: DataFrame, capacity: DataFrame, columns: Sequence[str], norm: str = "mw"
) -> DataFrame:
    """Divide ``columns`` by the capacity on each row's ``local_date``.

    The result is null where the capacity is missing, null or zero. The capacity table has one row
    per day, so Spark broadcasts it automatically.
    """
    daily_capacity = capacity.select(
        "local_date", col(f"{norm}_capacity").alias("capacity")
    )
    return (
        df.join(daily_capacity, "local_date", "left")
        .withColumns({name: try_divide(name, "capacity") for name in columns})
        .drop("capacity")
    )


def service_revenue(
    revenue: DataFrame, grouping: ServiceGrouping = BY_MARKET
) -> DataFrame:
    """Aggregate fleet ``revenue`` and ``n_rows`` by ``ts_utc`` and label, and add the ``service``.

    This is the only scan of the settlement rows. It groups on stored columns, so labels are
    parsed and times converted once per group, and the output size is independent of fleet size.
    """
    return (
        revenue.groupBy("ts_utc", "market")
        .agg(count("*").alias("n_rows"), total("revenue").alias("revenue"))
        .select(
            "ts_utc", grouping.classify("market").alias("service"), "n_rows", "revenue"
        )
    )


def service_revenue_per_mw(
    revenue: DataFrame, capacity: DataFrame, grouping: ServiceGrouping = BY_MARKET
) -> DataFrame:
    """Return ``service_revenue`` in dollars per MW of the local day's capacity, as ``worth``."""
    with_date = service_revenue(revenue, grouping).withColumn(
        "local_date", clock.local_date("ts_utc")
    )
    return normalize_by_capacity(with_date, capacity, ["revenue"]).withColumnRenamed(
        "revenue", "worth"
    )


def wide_index(
    revenue: DataFrame,
    capacity: DataFrame,
    norm: str = "mw",
    grouping: ServiceGrouping = BY_MARKET,
    on: str = "local_time",
    services: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the index per 'local_time' or 'ts_utc', pivoted to one column per service group.

    A group without revenue is 0, and all values are null on a day without capacity. The group
    ``as`` is a SQL keyword, so its column is named ``ancillary``; labels without a service part go
    to ``unlabelled``. Unless ``services`` lists the columns, finer groupings run the query eagerly
    to discover them.
    """
    check_norm(capacity, norm)
    time_key = clock.time_join_key(on)
    aggregated, services = (
        service_revenue(revenue, grouping),
        services or grouping.services,
    )
    if services is None:
        aggregated = checkpoint(aggregated)
        services = sorted(
            row.service for row in aggregated.select("service").distinct().collect()
        )

    # Services may differ only in case, which Spark ignores, so use positional aliases until the end.
    sums = {
        f"_{i}": total(when(col("service") == service, col("revenue")))
        for i, service in enumerate(services)
    }
    wide = aggregated.groupBy(time_key).agg(
        clock.local_date(F.min("ts_utc")).alias("local_date"),
        *(expr.alias(alias) for alias, expr in sums.items()),
    )
    names = (
        {ANCILLARY: "ancillary", "": "unlabelled"}.get(name, name) for name in services
    )
    return (
        normalize_by_capacity(wide, capacity, list(sums), norm)
        .drop("local_date")
        .toDF(on, *names)
    )


def long_index(
    revenue: DataFrame,
    capacity: DataFrame,
    norm: str = "mw",
    grouping: ServiceGrouping = BY_SERVICE,
    max_listed: int = MAX_COLLECTED_SERVICES,
) -> DataFrame:
    """Compute the index in long format: ``local_time``, ``service`` and ``revenue_per_<norm>``.

    Every observed service has a row at every observed time, with 0 where it has no revenue.
    """
    check_norm(capacity, norm)
    aggregated = service_revenue(revenue, grouping)
    aggregated = checkpoint(
        aggregated.select(clock.time_join_key("local_time"), "service", "revenue")
    )
    metric_col = f"revenue_per_{norm}"
    dense = (
        union_by_name([aggregated, _time_service_grid(aggregated, max_listed)])
        .groupBy("local_time", "service")
        .agg(total("revenue").alias(metric_col))
        .withColumn("local_date", col("local_time").cast("date"))
    )
    return normalize_by_capacity(dense, capacity, [metric_col], norm).drop("local_date")


def _time_service_grid(df: DataFrame, max_listed: int) -> DataFrame:
    """Cross-join the distinct ``local_time`` and ``service`` values to get the long index's keys."""
    times, services = (df.select(name).distinct() for name in ("local_time", "service"))
    service_names = [row.service for row in services.take(max_listed + 1)]
    if len(service_names) <= max_listed:
        return times.withColumn(
            "service", explode(lit(service_names).cast("array<string>"))
        )
    all_buckets = explode(sequence(lit(0), lit(GRID_SIDE - 1)))
    bucketed_times = times.withColumn("_row", pmod(F.hash("local_time"), GRID_SIDE))
    bucketed_services = services.withColumn(
        "_column", pmod(F.hash("service"), GRID_SIDE)
    )
    return (
        bucketed_times.withColumn("_column", all_buckets)
        .join(bucketed_services.withColumn("_row", all_buckets), ["_row", "_column"])
        .select("local_time", "service")
    )


def waterfall(
    revenue: DataFrame,
    capacity: DataFrame,
    earlier: Period,
    later: Period,
    display_names: Mapping[str, str] = DISPLAY_NAMES,
) -> DataFrame:
    """Break down the index's change between two periods as ``position``, ``label``, ``revenues``.

    The first bar is the earlier period's total. One bar per service follows, ordered by service
    code, with its change; a service seen only outside both periods shows 0. The closing bar is
    null because charting tools draw it as the running total. Values are not annualised.
    """
    revenue_per_mw = service_revenue_per_mw(revenue, capacity, BY_SERVICE).filter(
        col("service") != STANDBY_SERVICE
    )
    service_totals = revenue_per_mw.groupBy("service").agg(
        *(
            total(when(period.has_instant(col("ts_utc")), col("worth"))).alias(name)
            for name, period in (("earlier", earlier), ("later", later))
        )
    )
    service_totals = number_rows(service_totals, [], ["service"], "place")
    changes = service_totals.select(
        (col("place") + 1).alias("position"),
        display_label("service", display_names).alias("label"),
        (col("later") - col("earlier")).alias("revenues"),
    )
    opening = struct(lit(1), lit(earlier.label(" to ")), total("earlier"))
    closing = struct(count("*") + 2, lit(later.label(" to ")), lit(None))
    bars = (bar.cast(changes.schema.simpleString()) for bar in (opening, closing))
    total_bars = service_totals.agg(array(*bars).alias("bars")).select(inline("bars"))
    return changes.unionByName(total_bars)
