"""Chart datasets for the market review. Jobs that take a ``target`` export them as CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    when,
)

from gridmarket.edition import (
    CURRENT_PERIOD,
    FLEET_HISTORY,
    REFERENCE_PERIOD,
    YEAR_TO_DATE,
)
from gridmarket.functions import clock
from gridmarket.functions.numeric import MW_PER_GW, row_sum, total
from gridmarket.market import MAIN_AREA, SYSTEM_HUB
from gridmarket.operators.fleet import (
    CAPACITY_COLUMN,
    battery_versions,
    capacity_changes,
    fleet_capacity,
)
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.resampling import (
    bin_label,
    bin_number,
    block_average,
    check_frequencies,
    date_spine,
    fill_gaps,
    resample,
)
from gridmarket.operators.revenue import service_revenue_per_mw, waterfall, wide_index
from gridmarket.periods import (
    DateLike,
    DateRange,
    Period,
    TimeLike,
    as_date,
    as_wall_clock,
)
from gridmarket.session import checkpoint, resolve_output_dir
from gridmarket.sources.datasets import Selection
from gridmarket.sources.export import chart_layout, publish_csv_parts, write_csv
from gridmarket.sources.warehouse import Source, open_source

# Signature of the writer functions in ``sources.export``.
Writer = Callable[[DataFrame, str, Sequence[str], Sequence[Column]], None]

REVIEW_PERIOD = Period("review", REFERENCE_PERIOD.start, CURRENT_PERIOD.end)

BUILDOUT_HEADINGS = {
    "existing_capacity": "Existing Capacity",
    "new_capacity": "New Capacity",
}
EXTREMES_HEADINGS = {"daily_minimum": "Daily Minimum", "daily_maximum": "Daily Maximum"}
MARKET_REPORT_COLUMNS = (
    "revenue_per_mw",
    "fleet_mw",
    "new_mw",
    "mean_lmp",
    "min_lmp",
    "max_lmp",
    "negative_hours",
    "load_gw",
)


def _export_chart(
    chart: DataFrame,
    path: str,
    axis: Sequence[str],
    headings: Mapping[str, str] | None = None,
    write: Writer = write_csv,
) -> DataFrame:
    """Checkpoint ``chart``, write it sorted by ``axis`` and return it."""
    chart = checkpoint(chart)
    write(chart, path, axis, chart_layout(chart, axis, headings))
    return chart


def _frequency_label(freq: str) -> str:
    return "daily" if freq == "day" else f"{freq}ly"


def _axis_column(freq: str) -> tuple[str, Column]:
    """Return the name and expression of the time axis column for rows resampled to ``freq``."""
    name = {"hour": "hour_start", "day": "local_date"}.get(freq, f"{freq}_end")
    label = col("bin_label") if freq == "hour" else col("bin_label").cast("date")
    return name, label.alias(name)


def weekly_market_report(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    start: TimeLike = REFERENCE_PERIOD.start,
    freq: str = "week",
    node: str = SYSTEM_HUB,
    area: str = MAIN_AREA,
) -> DataFrame:
    """Report the revenue index, fleet growth, day-ahead hub prices and load per time bin.

    Covers the first through the last bin with settlements on or after ``start``, including empty
    bins in between. The report is written as a CSV file to ``path``.
    """
    check_frequencies([freq])
    market_source = open_source(spark, source)
    lmp = col("lmp")
    capacity = market_source.cleaned("index_capacity")
    interval_dfs = (
        service_revenue_per_mw(market_source.cleaned("index_revenue"), capacity).select(
            "ts_utc", "worth", "n_rows"
        ),
        market_source.cleaned("energy_prices", "da", Selection.of(None, node)).select(
            "ts_utc", "lmp"
        ),
        market_source.cleaned("area_load")
        .filter(col("baa_id") == area)
        .select("ts_utc", "load_mw"),
    )
    start_filter = clock.local_time_at_or_after(col("ts_utc"), as_wall_clock(start))
    intervals = (
        union_by_name(interval_dfs)
        .filter(start_filter)
        .withColumn("time", clock.local_time("ts_utc"))
    )
    daily_capacity = capacity.filter(
        isnotnull("mw_capacity") & (col("local_date") >= as_date(start))
    )
    bins = (
        union_by_name(
            [
                intervals,
                daily_capacity.withColumn(
                    "time", col("local_date").cast("timestamp_ntz")
                ),
            ]
        )
        .groupBy(
            lit(freq).alias("freq"), bin_number(col("time"), freq).alias("bin_number")
        )
        .agg(
            count("n_rows").alias("n_settled"),
            total("worth").alias("revenue_per_mw"),
            max_by("mw_capacity", "local_date").alias("fleet_mw"),
            avg(lmp).alias("mean_lmp"),
            F.min(lmp).alias("min_lmp"),
            F.max(lmp).alias("max_lmp"),
            count_if(lmp < 0).alias("negative_hours"),
            (avg("load_mw") / MW_PER_GW).alias("load_gw"),
        )
    )
    bin_col = col("bin_number")
    window = Window.partitionBy("freq")
    settled_bin = when(col("n_settled") > 0, bin_col)
    first_bin = F.min(settled_bin).over(window)
    last_bin = F.max(settled_bin).over(window)
    axis, label = _axis_column(freq)
    report = (
        fill_gaps(
            bins, ["freq"], "bin_number", {"revenue_per_mw": 0.0, "negative_hours": 0}
        )
        .withColumn("shown", bin_col.between(first_bin, last_bin))
        .filter("shown")
        .withColumn("bin_label", bin_label(bin_col, freq))
        .withColumn(
            "new_mw", col("fleet_mw") - lag("fleet_mw").over(window.orderBy(bin_col))
        )
        .select(label, *MARKET_REPORT_COLUMNS)
    )
    path = (
        path
        or f"{resolve_output_dir(spark, None, 'charts')}/report/{_frequency_label(freq)}_market.csv"
    )
    return _export_chart(report, str(path), [axis]).orderBy(axis)


def index_lookback(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: TimeLike = REFERENCE_PERIOD.start,
    freq: str = "month",
    block_size: int = 6,
) -> DataFrame:
    """The index per calendar bin and service group, exported as index/monthly_lookback.csv.

    ``average`` is the mean total over consecutive blocks of ``block_size`` bins; a size of 0
    leaves it out. Other frequencies change the file's name and the first column's.
    """
    market_source = open_source(spark, source)
    revenue = market_source.cleaned("index_revenue")
    revenue = revenue.filter(
        clock.local_time_at_or_after(col("ts_utc"), as_wall_clock(start))
    )
    index = wide_index(revenue, market_source.cleaned("index_capacity"))
    group_cols = index.drop("local_time").columns
    bins = resample(index, group_cols, [freq]).withColumnsRenamed(
        {f"{g}_sum": g for g in group_cols}
    )
    if block_size:
        bins = block_average(bins, row_sum(group_cols), block_size)

    axis, label = _axis_column(freq)
    chart = bins.select(label, *group_cols, *(["average"] if block_size else []))
    path = f"{resolve_output_dir(spark, target, 'charts')}/index/{_frequency_label(freq)}_lookback.csv"
    return _export_chart(chart, path, [axis], {"average": "Average"}).orderBy(axis)


def revenue_waterfall(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    reference: Period = REFERENCE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """How each service moved the index between two periods, exported as index/waterfall.csv."""
    market_source = open_source(spark, source)
    revenue = market_source.cleaned("index_revenue")
    capacity = market_source.cleaned("index_capacity")
    bars = checkpoint(waterfall(revenue, capacity, reference, current))
    path = f"{resolve_output_dir(spark, target, 'charts')}/index/waterfall.csv"
    write_csv(bars, path, ["position"], ["label", col("revenues").alias("Revenues")])
    return bars.orderBy("position")


def buildout(
    spark: SparkSession,
    source: Source,
    capacity: str,
    freqs: Sequence[str] = ("month", "quarter"),
    dates: DateRange = FLEET_HISTORY,
) -> DataFrame:
    """Compute existing and new battery capacity per ``freq`` and ``period_end``.

    If ``capacity`` is 'net_dependable_capacity', totals come from the registry at each period end
    in ``dates``. If it is 'mw_capacity', they are each period's latest index capacity, from the
    start of ``dates`` through the end of the available data.
    """
    market_source = open_source(spark, source)
    if capacity == CAPACITY_COLUMN:
        daily = fleet_capacity(
            battery_versions(market_source.raw("unit_capabilities")), dates
        )
        period_ends = union_by_name(
            date_spine(spark, dates, f).withColumn("freq", lit(f)) for f in freqs
        )
        totals = daily.join(period_ends, "local_date").withColumnRenamed(
            "local_date", "period_end"
        )
    elif capacity == "mw_capacity":
        daily = market_source.cleaned("index_capacity").filter(
            col("local_date") >= dates.first
        )
        totals = resample(daily, [capacity], freqs, time="local_date").select(
            "freq",
            col("bin_label").cast("date").alias("period_end"),
            col(f"{capacity}_last").alias("capacity"),
        )
    else:
        raise ValueError(
            f"unknown capacity source {capacity!r}: use {CAPACITY_COLUMN} or mw_capacity"
        )
    return capacity_changes(totals, ["freq"])


def fleet_buildout(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    freqs: Sequence[str] = ("month", "quarter"),
    dates: DateRange = FLEET_HISTORY,
) -> DataFrame:
    """Export the registry-based ``buildout`` as one CSV per frequency under buildout/."""
    chart = checkpoint(buildout(spark, source, CAPACITY_COLUMN, freqs, dates))
    output_dir = resolve_output_dir(spark, target, "charts")
    for freq in freqs:
        freq_df = chart.filter(col("freq") == freq).drop("freq")
        path = f"{output_dir}/buildout/fleet_{_frequency_label(freq)}.csv"
        write_csv(
            freq_df,
            path,
            ["period_end"],
            chart_layout(freq_df, ["period_end"], BUILDOUT_HEADINGS),
        )
    return chart


def index_buildout(
    spark: SparkSession,
    source: Source,
    capacity: str = "mw_capacity",
    freqs: Sequence[str] = ("month", "quarter"),
) -> DataFrame:
    """Compute the ``buildout`` from the daily capacity used by the revenue index."""
    return buildout(spark, source, capacity, freqs)


def new_operational_assets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: DateLike = YEAR_TO_DATE.first,
    write: Writer = publish_csv_parts,
) -> DataFrame:
    """Export all registry versions of batteries commissioned on or after ``since``.

    Planned future dates are included. The output grows with the fleet, so it is written as CSV
    part files, sorted by commissioning date, to the ``Publication`` buildout/new_since_<date>.
    """
    versions = battery_versions(open_source(spark, source).raw("unit_capabilities"))
    chart = versions.filter(col("cod") >= as_date(since)).select(
        "resource_id", CAPACITY_COLUMN, "cod", "valid_from", "valid_to", "baa_id"
    )
    path = f"{resolve_output_dir(spark, target, 'charts')}/buildout/new_since_{as_date(since)}"
    return _export_chart(chart, path, ["cod", "resource_id"], write=write)


def price_extremes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period | None = None,
    write: Writer = publish_csv_parts,
) -> DataFrame:
    """Export the minimum and maximum day-ahead price per node and local date.

    Missing days within a node's history get null prices, so charts show them as gaps. The output
    grows with the node count, so it is written as CSV part files to the ``Publication``
    markets/price_extremes.
    """
    prices = open_source(spark, source).cleaned("energy_prices", "da")
    if period:
        prices = prices.filter(period.has_instant(col("ts_utc")))
    daily_extremes = prices.groupBy(
        "node", clock.local_date("ts_utc").alias("local_date")
    ).agg(F.min("lmp").alias("daily_minimum"), F.max("lmp").alias("daily_maximum"))
    path = f"{resolve_output_dir(spark, target, 'charts')}/markets/price_extremes"
    chart = fill_gaps(daily_extremes, ["node"], "local_date")
    return _export_chart(chart, path, ["node", "local_date"], EXTREMES_HEADINGS, write)


def congestion_prices(
    spark: SparkSession, source: Source, period: Period = REVIEW_PERIOD
) -> DataFrame:
    """Return the congestion component of every day-ahead price record in a closed period."""
    prices = open_source(spark, source).cleaned("energy_prices", "da")
    period_prices = prices.filter(period.has_instant(col("ts_utc")))
    return period_prices.select("node", "local_time", "ts_utc", "congestion_price")
