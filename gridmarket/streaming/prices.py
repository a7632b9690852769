"""Live views of the price feed: distinct prices, latest prices, hourly bars, negative episodes."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct

from gridmarket.functions import clock
from gridmarket.market import REAL_TIME
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.streaks import merge_spans
from gridmarket.session import checkpoint, resolve_output_dir
from gridmarket.sources import schemas
from gridmarket.sources.cleaning import clean_energy_prices
from gridmarket.sources.table import BatchId, Table
from gridmarket.streaming.runner import (
    DEFAULT_BATCHES,
    LiveView,
    Replay,
    run_available_now,
    replay,
)


def _select_real_time_prices(raw_df: DataFrame) -> DataFrame:
    prices = raw_df.filter(
        (col("market_run_id") == REAL_TIME.run_id) & col("lmp").isNotNull()
    )
    return prices.select(
        "node", col("intervalstarttime").alias("ts_utc"), "lmp", "ingested_at"
    )


class DistinctPrices(LiveView):
    """Appends cleaned prices, deduplicated across batches. A corrected price adds a new row."""

    def __init__(
        self, spark: SparkSession, target: str, partition_days: int = 1
    ) -> None:
        self.table = Table(
            spark, f"{target}/distinct_prices", "stretch", partition_days
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        prices = clean_energy_prices(raw_df)
        return prices.select("market", "node", "ts_utc", "lmp", "congestion_price")

    def apply(self, prices: DataFrame, batch: BatchId) -> None:
        incoming_df = self.table.with_partition(prices)
        stored_df = self.table.read_alongside(incoming_df).withColumn(
            "is_stored", lit(True)
        )
        new_df = (
            union_by_name([incoming_df, stored_df])
            .groupBy(*incoming_df.columns)
            .agg(count("is_stored").alias("n_stored"))
            .filter(col("n_stored") == 0)
            .select(
                *incoming_df.columns, clock.local_time("ts_utc").alias("local_time")
            )
        )
        self.table.append(new_df, batch)

    def read(self) -> DataFrame:
        columns = "market", "node", "ts_utc", "local_time", "lmp", "congestion_price"
        return self.table.read().select(*columns)


class LatestPrices(LiveView):
    """Upserts the latest price per node and market run.

    A late-arriving row for an older interval never overwrites a newer price.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = Table(spark, f"{target}/latest_prices")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(col("lmp").isNotNull()).select(
            "market_run_id",
            "node",
            col("intervalstarttime").alias("ts_utc"),
            "lmp",
            "ingested_at",
            lit(1).cast("long").alias("n_seen"),
        )

    def apply(self, prices: DataFrame, batch: BatchId) -> None:
        self.table.merge(prices, self._newest, batch)

    @staticmethod
    def _newest(prices: DataFrame) -> DataFrame:
        latest_df = prices.groupBy("market_run_id", "node").agg(
            F.max(struct("ts_utc", "ingested_at", "lmp")).alias("newest"),
            F.sum("n_seen").alias("n_seen"),
        )
        return latest_df.select("*", "newest.*").select(*prices.columns)

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyBars(LiveView):
    """Maintains the open, high, low, close and mean real-time price per node and UTC hour.

    Each bar stores the event time and ingestion time of its first and last price, so that
    late-arriving rows are ordered correctly against them.
    """

    def __init__(
        self, spark: SparkSession, target: str, partition_days: int = 1
    ) -> None:
        self.table = Table(spark, f"{target}/hourly_bars", "stretch", partition_days)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return _select_real_time_prices(raw_df)

    def apply(self, prices: DataFrame, batch: BatchId) -> None:
        tick = struct("ts_utc", "ingested_at", "lmp")
        partial_bars = prices.select(
            "node",
            clock.utc_hour("ts_utc").alias("hour_start"),
            lit(1).cast("long").alias("n_prices"),
            *(col("lmp").alias(name) for name in ("total", "high_lmp", "low_lmp")),
            *(tick.alias(name) for name in ("first", "last")),
        )
        self.table.merge(
            self.table.with_partition(partial_bars, "hour_start"), self._fuse, batch
        )

    @staticmethod
    def _fuse(bars: DataFrame) -> DataFrame:
        return bars.groupBy("hour_start", "node", "stretch").agg(
            F.sum("n_prices").alias("n_prices"),
            F.sum("total").alias("total"),
            F.max("high_lmp").alias("high_lmp"),
            F.min("low_lmp").alias("low_lmp"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "node",
            "hour_start",
            "n_prices",
            col("first.lmp").alias("open_lmp"),
            "high_lmp",
            "low_lmp",
            col("last.lmp").alias("close_lmp"),
            (col("total") / col("n_prices")).alias("mean_lmp"),
        )


class NegativeEpisodes(LiveView):
    """Maintains each node's episodes of consecutive negative real-time prices, including open ones.

    Each negative interval is a five-minute episode that is merged with adjacent or overlapping
    stored episodes, so a late-arriving row can bridge two episodes. A second table tracks the
    intervals already counted. Episodes are partitioned by end time, and a batch rewrites only the
    partitions that contain, or will contain, an episode that its intervals could affect.
    """

    def __init__(
        self, spark: SparkSession, target: str, partition_days: int = 1
    ) -> None:
        self.table = Table(
            spark, f"{target}/negative_episodes", "stretch", partition_days
        )
        self._counted = Table(
            spark, f"{target}/negative_intervals", "stretch", self.table.partition_days
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            _select_real_time_prices(raw_df).filter(col("lmp") < 0).drop("ingested_at")
        )

    def apply(self, prices: DataFrame, batch: BatchId) -> None:
        interval_keys = ["node", "ts_utc", "stretch"]
        prices = self._counted.with_partition(prices)
        counted_df = self._counted.read_alongside(prices)
        incoming_df = checkpoint(
            union_by_name([prices, counted_df.withColumn("counted", lit(True))])
            .groupBy(*interval_keys)
            .agg(F.min("lmp").alias("min_lmp"), (count("counted") == 0).alias("is_new"))
            .filter(col("min_lmp").isNotNull())
        )
        # Write episodes first, so a retry after a failure between the writes sees the intervals as new.
        if not self.table.has_applied(batch):
            self._extend_episodes(incoming_df, batch)
        self._counted.append(incoming_df.filter("is_new").select(*interval_keys), batch)

    def _extend_episodes(self, incoming_df: DataFrame, batch: BatchId) -> None:
        intervals = incoming_df.select(
            "node",
            "stretch",
            col("ts_utc").alias("episode_start"),
            clock.add_minutes("ts_utc", REAL_TIME.minutes).alias("episode_end"),
            col("is_new").cast("long").alias("n_intervals"),
            "min_lmp",
        )
        # Merge within each partition first, so the per-node merge sees only a few rows from each.
        spans = self._fuse(intervals, ["node", "stretch"])
        affected_partitions = (
            self._partitions_touched_by(intervals) if self.table.exists() else []
        )
        if affected_partitions:
            spans = spans.unionByName(self.table.read(affected_partitions))
        episodes = self.table.with_partition(self._fuse(spans, ["node"]), "episode_end")
        self.table.replace_partitions(episodes, affected_partitions, batch=batch)

    @staticmethod
    def _fuse(spans: DataFrame, keys: list[str]) -> DataFrame:
        aggregates = F.sum("n_intervals").alias("n_intervals"), F.min("min_lmp").alias(
            "min_lmp"
        )
        return merge_spans(spans, keys, "episode_start", "episode_end", *aggregates)

    def _partitions_touched_by(self, intervals: DataFrame) -> list[date]:
        """Return the intervals' partitions, plus later ones with episodes that overlap those.

        Such episodes start before their own partition, so Parquet statistics can prune the scan.
        """
        by_end_df = self.table.with_partition(intervals, "episode_end")
        keys_df = checkpoint(
            intervals.unionByName(by_end_df).select("node", "stretch").distinct()
        )
        batch_partitions = self.table.partitions_of(keys_df)
        later_partitions = [
            day
            for day in set(self.table.partitions()) - set(batch_partitions)
            if batch_partitions and day > min(batch_partitions)
        ]
        if not later_partitions:
            return batch_partitions
        cutoff_date = max(
            day for day in batch_partitions if day < max(later_partitions)
        ) + timedelta(self.table.partition_days)
        cutoff_ts = clock.timestamp_literal(
            datetime.combine(cutoff_date, time.min, timezone.utc)
        )
        candidates_df = self.table.read(later_partitions).filter(
            col("episode_start") < cutoff_ts
        )
        overlapping_df = (
            self.table.with_partition(
                candidates_df.withColumnRenamed("stretch", "home"), "episode_start"
            )
            .filter(col("stretch") < col("home"))
            .select(
                "node", "home", explode(sequence("stretch", "home")).alias("stretch")
            )
            .join(keys_df, ["node", "stretch"], "left_semi")
        )
        return batch_partitions + self.table.partitions_of(
            overlapping_df.select(col("home").alias("stretch"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("stretch")


def _replay_prices(
    spark: SparkSession, source: str, target: str, batches: int
) -> Replay:
    return replay(spark, source, schemas.ENERGY_PRICES, "ingested_at", target, batches)


def stream_price_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the price table into ``DistinctPrices`` and return the cleaned table."""
    target = resolve_output_dir(spark, target, "price_stream")
    feed, partition_days = _replay_prices(spark, source, target, batches)
    return run_available_now(DistinctPrices(spark, target, partition_days), feed)


def stream_latest_prices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the price table into ``LatestPrices`` and return the latest prices."""
    target = resolve_output_dir(spark, target, "price_stream")
    return run_available_now(
        LatestPrices(spark, target), _replay_prices(spark, source, target, batches).feed
    )


def stream_hourly_price_bars(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the price table into ``HourlyBars`` and return the bars."""
    target = resolve_output_dir(spark, target, "price_stream")
    feed, partition_days = _replay_prices(spark, source, target, batches)
    return run_available_now(HourlyBars(spark, target, partition_days), feed)


def stream_negative_episodes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the price table into ``NegativeEpisodes`` and return the episodes."""
    target = resolve_output_dir(spark, target, "price_stream")
    feed, partition_days = _replay_prices(spark, source, target, batches)
    return run_available_now(NegativeEpisodes(spark, target, partition_days), feed)
