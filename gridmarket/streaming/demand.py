"""Streaming net load computed from the load and fuel-mix feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from gridmarket.functions import clock
from gridmarket.operators.demand import net_load
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.joins import filter_by_keys
from gridmarket.session import (
    checkpoint_with_aggregates,
    resolve_output_dir,
    run_concurrently,
)
from gridmarket.sources import schemas
from gridmarket.sources.cleaning import clean_area_load, clean_fuel_mix
from gridmarket.sources.table import BatchId, Table
from gridmarket.streaming.runner import (
    DEFAULT_BATCHES,
    LiveView,
    run_available_now,
    replay,
)


class LiveNetLoad(LiveView):
    """Joins load and fuel-mix readings on area and timestamp, appending one row per match.

    Readings are buffered in a state table with no expiry. Each match is emitted exactly once, by
    the batch in which the later of its two readings arrives. A batch is joined only with stored
    readings from the same hours, so its cost does not grow with the size of the history.
    """

    def __init__(
        self, spark: SparkSession, target: str, partition_days: int = 1
    ) -> None:
        self.table = Table(spark, f"{target}/net_load", "stretch", partition_days)
        self._received = Table(
            spark, f"{target}/received_readings", "stretch", partition_days
        )

    def prepare(self, raw_load: DataFrame, raw_fuel_mix: DataFrame) -> DataFrame:
        load = clean_area_load(raw_load).select("baa_id", "ts_utc", "load_mw")
        fuel_mix = clean_fuel_mix(raw_fuel_mix).select(
            "baa_id", "ts_utc", "solar", "wind"
        )
        readings = union_by_name(
            [
                load.withColumn("is_load", lit(True)),
                fuel_mix.withColumn("is_load", lit(False)),
            ]
        )
        return self._received.with_partition(readings)

    def apply(self, new_df: DataFrame, batch: BatchId) -> None:
        is_load = col("is_load")
        if self._received.exists():
            stored_df = self._stored_partners(new_df)
            late_fuel_mix = _filter_by_hours(
                new_df.filter(~is_load), _get_join_hours(stored_df.filter(is_load))
            )
            joined_df = union_by_name(
                [
                    net_load(
                        new_df.filter(is_load),
                        union_by_name([new_df, stored_df]).filter(~is_load),
                        on="ts_utc",
                    ),
                    net_load(stored_df.filter(is_load), late_fuel_mix, on="ts_utc"),
                ]
            )
        else:
            joined_df = net_load(
                new_df.filter(is_load), new_df.filter(~is_load), on="ts_utc"
            )
        # Write the output first: if the readings were stored first, a retry would join them twice.
        self.table.append(self.table.with_partition(joined_df), batch)
        self._received.append(new_df, batch)

    def read(self) -> DataFrame:
        return self.table.read().drop("stretch")

    def _stored_partners(self, new_df: DataFrame) -> DataFrame:
        """Return stored readings for hours in which ``new_df`` has a reading from the other feed."""
        hours, bounds = checkpoint_with_aggregates(
            _get_join_hours(new_df),
            start=unix_micros(F.min("hour")),
            end=unix_micros(F.max("hour")) + clock.MICROS_PER_HOUR,
        )
        # Literal bounds are pushed down, so the scan skips earlier batches' files by their statistics.
        start, end = (timestamp_micros(lit(bounds[key])) for key in ("start", "end"))
        stored_df = self._received.read_alongside(hours)
        return _filter_by_hours(
            stored_df.filter((stored_df.ts_utc >= start) & (stored_df.ts_utc < end)),
            hours,
        )


def _get_join_hours(readings: DataFrame) -> DataFrame:
    """Return the keys that may match ``readings``, with at most one row per feed and UTC hour."""
    other_feed = (~col("is_load")).alias("is_load")
    return readings.select(
        other_feed, "stretch", clock.utc_hour("ts_utc").alias("hour")
    ).distinct()


def _filter_by_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    with_hour = readings.withColumn("hour", clock.utc_hour("ts_utc"))
    return filter_by_keys(with_hour, hours.select("is_load", "hour")).drop("hour")


def stream_net_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the load and fuel-mix tables into ``LiveNetLoad`` and return the joined rows."""
    target = resolve_output_dir(spark, target, "net_load_stream")
    load, fuel_mix = run_concurrently(
        spark,
        lambda schema: replay(
            spark, source, schema, "interval_start_utc", target, batches
        ),
        (schemas.AREA_LOAD, schemas.FUEL_MIX),
    )
    return run_available_now(
        LiveNetLoad(spark, target, load.partition_days), load.feed, fuel_mix.feed
    )
