"""Landing tables for raw archive reports, by report and snapshot date, with a request log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    current_timestamp,
    desc,
    lit,
    shiftleft,
    unix_date,
    when,
)

from gridmarket.operators.frames import first_per_group, union_by_name
from gridmarket.session import checkpoint, run_concurrently
from gridmarket.sources.archive import (
    DEFAULT_CONCURRENCY,
    REPORTS,
    DEFAULT_TIMEOUT_SECONDS,
    Fetch,
    fetch_responses,
)
from gridmarket.sources.decoding import OK
from gridmarket.sources.formats import FormatReader
from gridmarket.sources.splits import decode_files
from gridmarket.sources.table import Table

FAILED = "failed"
REQUEST_KEYS = ["report", "request_date"]


class LandedReports:
    """Landed report tables. ``log`` stores each request's latest outcome and ``error``, if any."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.log = Table(spark, f"{root}/request_log")

    def table(self, report: str) -> Table:
        """Return the table for a report, partitioned by snapshot date."""
        return Table(self.spark, f"{self.root}/reports/{report}", "snapshot_date")

    def pending(self, requests: DataFrame) -> DataFrame:
        """Return the requests from ``archive.build_report_requests`` that have not yet succeeded."""
        if not self.log.exists():
            return requests
        return requests.join(
            self.log.read().filter(col("status") == OK), REQUEST_KEYS, "left_anti"
        )

    def fetch(
        self,
        requests: DataFrame,
        reports: Sequence[str],
        fetch_fn: Fetch,
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
        concurrency: int = DEFAULT_CONCURRENCY,
        parameters: Mapping[str, str] | None = None,
    ) -> None:
        """Send the pending requests, store the readable responses and log every outcome."""
        pending = self.pending(requests)
        if not pending.isEmpty():
            responses = fetch_responses(
                pending, fetch_fn, timeout, concurrency, parameters
            )
            # Checkpoint so that each request is sent once, however often its response is read.
            self.log.merge(
                self._land(checkpoint(responses), reports), _latest_attempts, batch=None
            )

    def _land(self, responses: DataFrame, reports: Sequence[str]) -> DataFrame:
        """Store the rows of the readable responses and return one outcome per request."""
        successful = responses.filter(col("error").isNull())

        def land_report(report: str) -> DataFrame:
            file_name = concat(concat_ws("_", *REQUEST_KEYS), lit(".zip")).alias(
                "file_name"
            )
            files = successful.filter(col("report") == report).select(
                *REQUEST_KEYS, file_name, "content"
            )
            schema = REPORTS[report].schema
            source_schema = schema.without("row_no", "snapshot_date")
            decoded = decode_files(files, source_schema, FormatReader(reports=True))
            # Number rows in source order, with the date in the upper 32 bits for uniqueness.
            day_offset = shiftleft(unix_date("request_date").cast("long"), 32)
            rows = (
                decoded.rows.withColumn("snapshot_date", col("request_date"))
                .withColumn("row_no", day_offset + col("row_position"))
                .select(*schema.columns)
            )
            table = self.table(report)
            table.replace_partitions(rows, table.partitions_of(rows))
            errors = decoded.splits.selectExpr(*REQUEST_KEYS, "reason AS error")
            return union_by_name(
                [
                    decoded.rows.select(*REQUEST_KEYS, "row_position", "resource_id"),
                    errors,
                ]
            )

        report_results = run_concurrently(
            self.spark, land_report, dict.fromkeys(reports)
        )
        is_data_row = col("row_position").isNotNull()
        resource_id = when(is_data_row, coalesce("resource_id", lit("")))
        return (
            union_by_name([responses.select(*REQUEST_KEYS, "error"), *report_results])
            .groupBy(*REQUEST_KEYS)
            .agg(
                when(F.max("error").isNull(), OK).otherwise(FAILED).alias("status"),
                count_if(is_data_row).alias("n_rows"),
                count_distinct(resource_id).alias("n_resources"),
                F.max("error").alias("error"),
                current_timestamp().alias("attempted_at"),
            )
        )


def _latest_attempts(outcomes: DataFrame) -> DataFrame:
    return first_per_group(
        outcomes, REQUEST_KEYS, [col("status") != OK, desc("attempted_at")]
    )
