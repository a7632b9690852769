"""Data quality checks for duplicates, invalid rows, gaps, coverage and unreadable files."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    nullif,
    struct,
    trunc,
    when,
    xxhash64,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import total
from gridmarket.market import PRICE_CAP, PRICE_FLOOR, interval_minutes, market_name
from gridmarket.operators.frames import (
    deduplicate_with_counts,
    first_per_group,
    union_by_name,
)
from gridmarket.operators.joins import salted_lookup_join
from gridmarket.operators.resampling import interpolate_gaps
from gridmarket.operators.streaks import find_gaps
from gridmarket.session import checkpoint, resolve_output_dir
from gridmarket.sources import schemas
from gridmarket.sources.decoding import OK
from gridmarket.sources.files import compute_file_digests
from gridmarket.sources.ledger import FileLedger
from gridmarket.sources.splits import decode_files
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import Source, open_source

log = logging.getLogger(__name__)

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def distinct_price_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate raw prices, returning each row's ``copies`` count and first ingestion time.

    Duplicates come from overlapping extracts. Rows with a corrected price or a different spelling
    of the node are treated as distinct.
    """
    prices = open_source(spark, source).raw("energy_prices")
    return deduplicate_with_counts(prices, "ingested_at")


def first_failed_price_rule() -> Column:
    """Return the first validation rule that a raw price row fails, or null if it passes all."""
    minutes = interval_minutes(market_name())
    expected_end = clock.add_minutes("intervalstarttime", minutes)
    return (
        when(minutes.isNull(), "unknown_market")
        .when(~col("intervalendtime").eqNullSafe(expected_end), "bad_interval")
        .when(col("opr_dt") != clock.local_date("intervalstarttime"), "wrong_date")
        .when(col("lmp").isNull(), "missing_price")
        .when(~col("lmp").between(PRICE_FLOOR, PRICE_CAP), "out_of_range")
    )


def price_quality_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split raw prices into the ``passed`` and ``quarantine`` tables, and return the latter.

    Quarantined rows are stored with all their columns plus a ``reason``. Counts per reason are
    logged and written to the ``reason_counts`` table.
    """
    output_dir = resolve_output_dir(spark, target, "price_quality")
    tables = {
        name: Table(spark, f"{output_dir}/{name}", "month")
        for name in ("passed", "quarantine")
    }
    checked_prices = (
        open_source(spark, source)
        .raw("energy_prices")
        .withColumns(
            {"reason": first_failed_price_rule(), "month": trunc("opr_dt", "month")}
        )
    )
    destination = when(col("reason").isNull(), "passed").otherwise("quarantine")
    Table.replace_each(tables, checked_prices, destination)

    quarantined = tables["quarantine"].read()
    counts_table = Table(spark, f"{output_dir}/reason_counts")
    counts_table.replace(quarantined.groupBy("reason").agg(count("*").alias("n_rows")))
    log.info("quarantined rows by reason: %s", dict(counts_table.read().collect()))
    return quarantined.select(
        "node",
        "market_run_id",
        col("intervalstarttime").alias("ts_utc"),
        "opr_dt",
        "lmp",
        "ingested_at",
        "reason",
    )


def price_gap_report(
    spark: SparkSession, source: Source, market: str | None = None
) -> DataFrame:
    """List the gaps within each node's price history that need to be backfilled."""
    prices = open_source(spark, source).cleaned("energy_prices", market)
    non_null_prices = prices.filter(col("lmp").isNotNull())
    gaps = find_gaps(
        non_null_prices, ["node", "market"], interval_minutes(col("market"))
    )
    return gaps.select("market", "node", "gap_start", "gap_end", "missing_intervals")


def price_series_repair(
    spark: SparkSession, source: Source, target: str | None = None, max_steps: int = 12
) -> DataFrame:
    """Write the ``repaired_prices`` table with one valid price per market, node and interval.

    Prices between the bid floor and cap are deduplicated by latest ingestion time, then highest
    price. Gaps between prices at most ``max_steps`` intervals apart are interpolated and flagged
    with ``is_filled``. Longer gaps are left unfilled, and series are never extrapolated.
    """
    prices = open_source(spark, source).cleaned("energy_prices")
    valid_prices = prices.filter(col("lmp").between(PRICE_FLOOR, PRICE_CAP))
    order_by = [desc("ingested_at"), desc("lmp")]
    latest_prices = first_per_group(
        valid_prices, ["ts_utc", "node", "market"], order_by
    )
    step_minutes = interval_minutes(col("market"))
    repaired = interpolate_gaps(
        latest_prices, ["market", "node"], "lmp", step_minutes, max_steps
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, target, 'price_repair')}/repaired_prices"
    )
    table.replace(repaired)
    return table.read()


def approx_price_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly row counts with approximate distinct counts of nodes and node intervals.

    The difference between rows and distinct node intervals indicates the volume of duplicates.
    HyperLogLog sketches are mergeable, so only a few kilobytes per month and task are shuffled.
    """

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    return (
        open_source(spark, source)
        .raw("energy_prices")
        .groupBy("market_run_id", trunc("opr_dt", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("node").alias("approx_nodes"),
            approx_distinct("node", "intervalstarttime").alias("approx_intervals"),
        )
    )


def landed_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the read status, size and totals of landed wind and solar files, flagging duplicates.

    For a duplicate, ``copy_of`` names the earliest file with the same SHA-256 digest.
    """
    files = open_source(spark, source).renewable_files()
    required_schema = schemas.RENEWABLES.without(*schemas.RENEWABLES.optional)
    rows, splits = decode_files(files.drop("n_bytes"), required_schema)
    file_totals = rows.groupBy("file_name").agg(F.sum("mw").alias("mw"))
    is_ok = F.max("status") == OK
    file_stats = checkpoint(
        union_by_name([file_totals, splits, compute_file_digests(files)])
        .groupBy("file_name")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("modified_at", "n_bytes", "digest", "status")
            ),
            when(is_ok, F.sum("n_rows")).alias("n_rows"),
            when(is_ok, total("mw")).alias("total_mw"),
        )
    )
    earliest_file = F.min(struct("modified_at", "file_name"))["file_name"]
    originals = file_stats.groupBy("digest").agg(earliest_file.alias("original"))
    return salted_lookup_join(
        file_stats, originals, ["digest"], spread_by=["file_name"]
    ).select(
        "file_name",
        "status",
        "n_bytes",
        "n_rows",
        "total_mw",
        nullif("original", "file_name").alias("copy_of"),
    )


def landed_file_calendar(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report the operating days in each landed wind and solar file, regardless of its name.

    Each file has a ``status`` and, if readable, ``n_rows``, ``first_day`` and ``last_day``. The
    file ledger is persisted at ``target``, so later runs decode only new or modified files.
    """
    ledger_path = f"{resolve_output_dir(spark, target, 'file_calendar')}/ledgers/source/renewables"
    files = open_source(spark, source).renewable_files()
    return FileLedger(spark, ledger_path, schemas.RENEWABLES).calendar(files)
