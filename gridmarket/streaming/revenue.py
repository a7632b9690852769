"""Streaming hourly revenue index computed from the settlement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmarket.functions import clock
from gridmarket.operators.revenue import service_revenue
from gridmarket.plans.incremental import add_to_index, restate_stale_capacity
from gridmarket.session import resolve_output_dir
from gridmarket.sources import schemas
from gridmarket.sources.cleaning import clean_index_revenue
from gridmarket.sources.table import BatchId, Table
from gridmarket.sources.warehouse import open_source
from gridmarket.streaming.runner import (
    DEFAULT_BATCHES,
    LiveView,
    run_available_now,
    replay,
)


class HourlyIndex(LiveView):
    """Maintains revenue per MW by service group and UTC hour, including late-arriving rows."""

    def __init__(self, spark: SparkSession, target: str, capacity: DataFrame) -> None:
        self.table = Table(spark, f"{target}/hourly_index", "month")
        self.capacity = capacity

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        hour = clock.utc_hour("ts_utc").alias("ts_utc")
        return clean_index_revenue(raw_df).select(hour, "market", "revenue")

    def apply(self, settlements: DataFrame, batch: BatchId) -> None:
        revenue_df = service_revenue(settlements).withColumnRenamed(
            "ts_utc", "hour_start"
        )
        revenue_df = revenue_df.withColumns(
            {
                "local_date": clock.local_date("hour_start"),
                "month": clock.local_month("hour_start"),
            }
        )
        add_to_index(self.table, revenue_df, self.capacity, batch)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "hour_start", "service", "n_rows", "revenue_per_mw"
        )


def stream_revenue_index(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the settlement table into ``HourlyIndex`` and return the index.

    Subsequent runs first recompute revenue per MW for months in which any day's capacity changed.
    """
    target = resolve_output_dir(spark, target, "revenue_stream")
    view = HourlyIndex(
        spark, target, open_source(spark, source).cleaned("index_capacity")
    )
    if view.table.exists():
        restate_stale_capacity(view.table, view.capacity)
    settlements = replay(
        spark, source, schemas.INDEX_REVENUE, "ingested_at", target, batches
    )
    return run_available_now(view, settlements.feed)
