"""Decodes wind and solar files once into a table that supports partition pruning by date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, trunc

from gridmarket.operators.frames import first_per_group, union_by_name
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.periods import DateRange
from gridmarket.sources.cleaning import with_operating_day
from gridmarket.sources.decoding import REJECTED
from gridmarket.sources.schemas import RENEWABLES
from gridmarket.sources.splits import decode_files
from gridmarket.sources.table import BatchId, Table

log = logging.getLogger(__name__)

_SOURCE_NAME = "landing folder"
_FILE_KEYS = ("file_name", "modified_at")


class DecodedRenewables:
    """Decoded rows partitioned by month of operating day, plus a status row for each file.

    Both are stored in the same table, so one commit records a file's ingestion and its data.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, f"{root}/decoded/renewables", "month")

    def take_in(self, files: DataFrame) -> None:
        """Ingest new files, and retry rejected files that have since been modified."""
        if self.table.exists():
            statuses = self._verdicts().withColumnRenamed("modified_at", "judged")
            is_pending = isnull("status") | (
                (col("status") == REJECTED) & (col("modified_at") > col("judged"))
            )
            pending = (
                files.drop("content")
                .join(statuses, "file_name", "left")
                .filter(is_pending)
            )
            pending_names = measure(pending.select("file_name"))
            if not pending_names.n_bytes:
                return
            files = dimension_join(files, pending_names, ["file_name"], "left_semi")
        rows, splits = decode_files(files.drop("n_bytes"), RENEWABLES)
        statuses = splits.filter("split_number = 0").select(
            *_FILE_KEYS, "status", "reason"
        )
        decoded = union_by_name(
            [
                statuses,
                with_operating_day(rows).select(*_FILE_KEYS, *RENEWABLES.columns),
            ]
        )
        batch_id = BatchId(
            _SOURCE_NAME, (self.table.last_applied(_SOURCE_NAME) or 0) + 1
        )
        self.table.append(
            decoded.withColumn("month", trunc("opr_dt", "month")), batch_id
        )
        if n_rejected := self.rejected().count():
            log.warning(
                "%d file(s) rejected; see DecodedRenewables.rejected", n_rejected
            )

    def rows(self, dates: DateRange) -> DataFrame:
        """Return the raw rows for a range of operating days, reading only matching partitions."""
        months = DateRange(dates.first.replace(day=1), dates.final)
        partitions = [
            m for m in self.table.partitions() if m and months.covers(DateRange.day(m))
        ]
        df = self.table.read(partitions).filter(dates.has_date(col("opr_dt")))
        return df.select(*RENEWABLES.columns, "file_name")

    def rejected(self) -> DataFrame:
        """Return the ``file_name`` and ``reason`` of each file whose latest status is rejected."""
        return (
            self._verdicts()
            .filter(col("status") == REJECTED)
            .select("file_name", "reason")
        )

    def _verdicts(self) -> DataFrame:
        status_history = self.table.read([None]).filter(isnotnull("status"))
        latest = first_per_group(status_history, ["file_name"], [desc("modified_at")])
        return latest.select(*_FILE_KEYS, "status", "reason")
