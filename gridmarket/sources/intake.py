"""Tracks which files of a Parquet table a job has processed, so reruns read only new files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from gridmarket.operators.frames import union_by_name
from gridmarket.session import checkpoint
from gridmarket.sources.filesystem import escape_glob
from gridmarket.sources.table import Table

# Aggregates rows into additive totals, grouped by ``local_date`` and the given columns.
SummaryFn = Callable[[DataFrame, Sequence[Column]], DataFrame]


class IncrementalSource:
    """A single run's view of a source table that has no change tracking.

    ``unseen`` contains at least the rows that no previous run has processed.
    """

    def __init__(self, rows: DataFrame, summary_fn: SummaryFn) -> None:
        self.rows = self.unseen = rows
        self._summarise = summary_fn

    def daily_totals(self) -> DataFrame:
        """Return daily totals for the whole table, possibly with several rows per day."""
        return self._summarise(self.rows, ())

    def holding(self, days: Sequence[date]) -> DataFrame:
        """Return a superset of the rows for the given days."""
        return self.rows

    def commit(self) -> None:
        """Mark all input as processed."""


class IncrementalFileSource(IncrementalSource):
    """Tracks a plain scan of the Parquet files at ``location``, storing daily totals in ``record``.

    A file is unprocessed if its path, size or modification time is new. Paths are collected to the
    driver because only literal predicates prune a scan. Spark already holds the same list there.
    """

    def __init__(
        self, rows: DataFrame, summary_fn: SummaryFn, location: str, record: Table
    ) -> None:
        super().__init__(rows, summary_fn)
        self._record, existing_totals = record, []
        if record.exists():
            listing = rows.sparkSession.read.format("binaryFile").load(
                escape_glob(location)
            )
            files = listing.select(_file_identity(listing))
            existing_totals = [record.read().join(files, "file", "left_semi")]
            self.unseen = self._from(files.join(record.read(), "file", "left_anti"))
        self._totals = checkpoint(
            union_by_name(
                [*existing_totals, summary_fn(self.unseen, [_file_identity(rows)])]
            )
        )

    def daily_totals(self) -> DataFrame:
        return self._totals.drop("file")

    def holding(self, days: Sequence[date]) -> DataFrame:
        return self._from(self._totals.filter(col("local_date").isin(days)))

    def commit(self) -> None:
        self._record.replace(self._totals)

    def _from(self, files: DataFrame) -> DataFrame:
        paths = [
            row.file_path for row in files.select("file.file_path").distinct().collect()
        ]
        return self.rows.filter(
            self.rows.metadataColumn("_metadata")["file_path"].isin(paths)
        )


def _file_identity(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    fields = ("path", "size", "modification_time")
    return struct(
        *(metadata[f"file_{name}"].alias(f"file_{name}") for name in fields)
    ).alias("file")
