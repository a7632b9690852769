"""Streaming daily wind and solar statistics computed from incoming files."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from gridmarket.functions import clock
from gridmarket.session import resolve_output_dir, run_concurrently
from gridmarket.sources import schemas
from gridmarket.sources.cleaning import clean_renewables
from gridmarket.sources.files import deliver
from gridmarket.sources.table import BatchId, Table
from gridmarket.streaming.runner import (
    DEFAULT_BATCHES,
    LiveView,
    run_available_now,
    replay,
)

DAILY_KEY = ["trading_hub", "renewable_type", "market_run_id", "local_date"]


class DailyRenewables(LiveView):
    """Maintains daily mean and peak output per hub, plus the ``cleaned`` and ``rejected`` tables.

    Rows with a null key or ``mw`` are kept in the cleaned table but excluded from the statistics.
    """

    def __init__(
        self, spark: SparkSession, target: str, partition_days: int = 1
    ) -> None:
        self.table = Table(spark, f"{target}/daily_renewables", "month")
        self.cleaned = Table(spark, f"{target}/renewables", "stretch", partition_days)
        self.rejected = Table(spark, f"{target}/rejected_files")

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.select("file_name", "content")

    def apply(self, files: DataFrame, batch: BatchId) -> None:
        decoded = deliver(files, schemas.RENEWABLES)
        cleaned_df = clean_renewables(decoded.rows)
        readings = (
            cleaned_df.withColumn("local_date", clock.local_date("ts_utc"))
            .dropna(subset=[*DAILY_KEY, "mw"])
            .select(
                *DAILY_KEY,
                trunc("local_date", "month").alias("month"),
                lit(1).cast("long").alias("n_rows"),
                col("mw").alias("total_mw"),
                col("mw").alias("peak_mw"),
            )
        )
        writes = (
            lambda: self.cleaned.append(self.cleaned.with_partition(cleaned_df), batch),
            lambda: self.rejected.append(decoded.rejected, batch),
            lambda: self.table.merge(readings, self._add_up, batch),
        )
        run_concurrently(self.table.spark, call, writes)

    @staticmethod
    def _add_up(readings: DataFrame) -> DataFrame:
        return readings.groupBy(*DAILY_KEY, "month").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_mw").alias("total_mw"),
            F.max("peak_mw").alias("peak_mw"),
        )

    def read(self) -> DataFrame:
        mean = col("total_mw") / col("n_rows")
        return self.table.read().select(
            *DAILY_KEY, "n_rows", mean.alias("mean_mw"), "peak_mw"
        )


def stream_file_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the raw wind and solar files into ``DailyRenewables`` and return its statistics."""
    target = resolve_output_dir(spark, target, "renewables_stream")
    files = replay(
        spark, source, schemas.RENEWABLE_FILES, "modified_at", target, batches
    )
    return run_available_now(
        DailyRenewables(spark, target, files.partition_days), files.feed
    )
