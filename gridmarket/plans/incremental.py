"""Incremental table updates that handle late-arriving and corrected rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, time, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lit,
    timestamp_micros,
    unix_micros,
)

from gridmarket.functions import clock
from gridmarket.functions.numeric import total
from gridmarket.operators.frames import first_per_group, union_by_name
from gridmarket.operators.revenue import normalize_by_capacity, service_revenue
from gridmarket.periods import DateLike, as_date
from gridmarket.session import resolve_output_dir
from gridmarket.sources.cleaning import clean_index_revenue
from gridmarket.sources.intake import IncrementalFileSource, IncrementalSource
from gridmarket.sources.table import BatchId, Table, choose_partition_days
from gridmarket.sources.warehouse import Source, open_source

# Batches from the settlement table are numbered by their max ingested_at, in epoch microseconds.
_SETTLEMENT_TABLE = "settlement table"

# Floating-point tolerance for comparing revenue sums, relative to the sum of absolute revenue.
_ROUNDING_TOLERANCE = 1e-9


def split_by_ingestion_time(
    rows: DataFrame, cutoffs: Sequence[DateLike]
) -> Iterator[DataFrame]:
    """Split rows into batches by ``ingested_at``, at midnight UTC of each date in ``cutoffs``."""
    cutoff_dates = sorted(set(map(as_date, cutoffs)))
    boundaries = {
        day: clock.timestamp_literal(datetime.combine(day, time.min, timezone.utc))
        for day in cutoff_dates
    }
    for start, end in pairwise([None, *cutoff_dates, None]):
        batch_df = (
            rows.filter(col("ingested_at") >= boundaries[start]) if start else rows
        )
        yield batch_df.filter(col("ingested_at") < boundaries[end]) if end else batch_df


def current_prices_table(
    spark: SparkSession, target: str, partition_days: int = 1
) -> Table:
    return Table(spark, f"{target}/current_prices", "stretch", partition_days)


def _deduplicate_prices(rows: DataFrame) -> DataFrame:
    order_by = [
        desc_nulls_last(name) for name in ("ingested_at", "lmp", "congestion_price")
    ]
    return first_per_group(rows, ["ts_utc", "node", "market_run_id"], order_by)


def upsert_prices(table: Table, raw_prices: DataFrame) -> None:
    """Upsert raw prices into a table with one current price per market run, node and interval.

    The most recently ingested row is kept even if its price is null, and ties go to the higher
    price. The merge is idempotent and order-independent, so batches may be replayed or reordered.
    """
    updates = raw_prices.select(
        "market_run_id",
        "node",
        col("intervalstarttime").alias("ts_utc"),
        "lmp",
        "congestion_price",
        "ingested_at",
    )
    table.merge(table.with_partition(updates), _deduplicate_prices, batch=None)


def price_corrections_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[DateLike] = ("2024-07-01", "2025-01-01"),
) -> DataFrame:
    """Upsert the price history into the current-price table, batched by ingestion time."""
    history = open_source(spark, source).raw("energy_prices")
    target = resolve_output_dir(spark, target, "current_prices")
    table = current_prices_table(spark, target, choose_partition_days(history))
    for batch_df in split_by_ingestion_time(history, cutoffs):
        upsert_prices(table, batch_df)
    return table.read().drop(table.partition)


def daily_index_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/daily_index", "local_date")


def add_to_index(
    table: Table, revenue: DataFrame, capacity: DataFrame, batch_id: BatchId
) -> None:
    """Add ``n_rows`` and ``revenue`` to a stored index and recompute the affected partitions.

    The remaining input columns, which must include ``local_date``, form the index key.
    """
    updates = revenue.withColumn("revenue_per_mw", lit(None).cast("double"))
    table.merge(updates, lambda rows: _aggregate_index_rows(rows, capacity), batch_id)


def _aggregate_index_rows(revenue: DataFrame, capacity: DataFrame) -> DataFrame:
    key_columns = revenue.drop("n_rows", "revenue", "revenue_per_mw").columns
    totals = revenue.groupBy(*key_columns).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("revenue").alias("revenue_per_mw"),
    )
    return normalize_by_capacity(totals, capacity, ["revenue_per_mw"])


def _aggregate_settlements(settlements: DataFrame) -> DataFrame:
    revenue = service_revenue(clean_index_revenue(settlements))
    return revenue.withColumn("local_date", clock.local_date("ts_utc")).drop("ts_utc")


def add_settlements(
    table: Table, settlements: DataFrame, capacity: DataFrame, batch_id: BatchId
) -> None:
    """Add a batch of raw revenue rows to the daily index. Idempotent per ``batch_id``."""
    add_to_index(table, _aggregate_settlements(settlements), capacity, batch_id)


def revenue_index_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[DateLike] = ("2024-04-01", "2025-05-01"),
) -> DataFrame:
    """Incrementally update the daily index from the settlement table, batched by ingestion time.

    Each commit records its max ``ingested_at`` as a watermark and only later rows are added, so
    the job is safe to rerun at any time with any ``cutoffs``. A rerun also restates days with
    backdated, revised or deleted rows, and days whose capacity has changed, so the result matches
    a full refresh. For a Parquet source, only new files and files containing a day to be restated
    are scanned.
    """
    market_source = open_source(spark, source)
    table = daily_index_table(spark, resolve_output_dir(spark, target, "daily_index"))
    history = market_source.raw("index_revenue")
    capacity = market_source.cleaned("index_capacity")
    if location := market_source.parquet_location("index_revenue"):
        reader = IncrementalFileSource(
            history, _daily_totals, location, Table(spark, f"{table.path}/intake")
        )
    else:
        reader = IncrementalSource(history, _daily_totals)

    settlements = reader.unseen
    watermark = table.last_applied(_SETTLEMENT_TABLE)
    is_rerun = table.exists()
    if watermark is not None:
        settlements = settlements.filter(
            col("ingested_at") > timestamp_micros(lit(watermark))
        )
    for batch_df in split_by_ingestion_time(settlements, cutoffs):
        (batch_end,) = batch_df.agg(unix_micros(F.max("ingested_at"))).first()
        if batch_end is not None:
            batch_df = batch_df.filter(
                col("ingested_at") <= timestamp_micros(lit(batch_end))
            )
            add_settlements(
                table, batch_df, capacity, BatchId(_SETTLEMENT_TABLE, batch_end)
            )
    if not table.exists():
        add_settlements(table, settlements.limit(0), capacity, BatchId("empty table"))
    if is_rerun:
        _restate_mismatched_days(table, reader, capacity)
        restate_stale_capacity(table, capacity)
    reader.commit()
    return table.read().select(
        "local_date", "service", "n_rows", "revenue", "revenue_per_mw"
    )


def restate_stale_capacity(table: Table, capacity: DataFrame) -> None:
    """Recompute ``revenue_per_mw`` in partitions made stale by late or revised capacity data."""
    recomputed = normalize_by_capacity(
        table.read().withColumn("due", col("revenue")), capacity, ["due"]
    )
    stale_rows = recomputed.filter(~col("due").eqNullSafe(col("revenue_per_mw")))
    if partitions := table.partitions_of(stale_rows):
        table.replace_partitions(
            _aggregate_index_rows(table.read(partitions), capacity), partitions
        )


def _daily_totals(settlements: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return settlements.groupBy(
        *keys, clock.local_date("timestamp").alias("local_date")
    ).agg(
        count("*").alias("n_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.abs("revenue")).alias("turnover"),
    )


def _restate_mismatched_days(
    table: Table, reader: IncrementalSource, capacity: DataFrame
) -> None:
    """Recompute the days whose index totals do not reconcile with the settlement table."""
    negated_index = table.read().selectExpr(
        "local_date", "-n_rows AS n_rows", "-revenue AS revenue"
    )
    is_mismatch = (F.sum("n_rows") != 0) | (
        F.abs(F.sum("revenue")) > _ROUNDING_TOLERANCE * total("turnover")
    )
    reconciliation = (
        union_by_name([reader.daily_totals(), negated_index])
        .groupBy("local_date")
        .agg(is_mismatch.alias("off"))
    )
    if days := table.partitions_of(reconciliation.filter("off")):
        rows = reader.holding(days).filter(clock.local_date("timestamp").isin(days))
        if (watermark := table.last_applied(_SETTLEMENT_TABLE)) is not None:
            rows = rows.filter(col("ingested_at") <= timestamp_micros(lit(watermark)))
        table.replace_partitions(
            _aggregate_index_rows(_aggregate_settlements(rows), capacity), days
        )
