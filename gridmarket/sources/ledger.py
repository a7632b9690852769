"""An index of the dates in each landed file, used to skip files during date-range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    inline,
    isnull,
    struct,
    unix_micros,
    when,
)

from gridmarket.functions import clock
from gridmarket.operators.frames import union_by_name
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.session import checkpoint
from gridmarket.sources import schemas
from gridmarket.sources.cleaning import with_operating_day
from gridmarket.sources.coverage import Coverage
from gridmarket.sources.datasets import DATASETS
from gridmarket.sources.decoding import OK
from gridmarket.sources.files import DecodedFiles, find_undeclared_columns
from gridmarket.sources.formats import SPLIT_BYTES
from gridmarket.sources.schemas import TableSchema
from gridmarket.sources.splits import SPLIT_KEY, DecodeResult, decode_files
from gridmarket.sources.table import Table

# A file is treated as new whenever its modification time or size changes.
FILE_KEYS = ["file_name", "version"]


class FileLedger:
    """A metadata table with one entry per split of each decoded file.

    An entry stores the file's status, the split's ``first_day`` and ``last_day``, and its
    undeclared columns. Dates come from the columns that range filters use, not from file names, so
    misdated rows are still found. A read therefore returns the same rows, column types and statuses
    as decoding every file. Like any table, a ledger supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        self.table = Table(spark, path)
        self.schema = schema
        self.split_bytes = split_bytes

    def read(self, files: DataFrame, coverage: Coverage) -> DecodedFiles:
        """Return at least the rows within ``coverage``, along with the status of every file.

        ``files`` is a listing or a table of files. New files are fully decoded and added to the
        ledger. For known files, only the splits that overlap ``coverage`` are opened.
        """
        rows, entries = self._decode(files, coverage)
        statuses = entries.select("file_name", "status", "reason").distinct()
        return DecodedFiles.of(
            self.schema, rows, statuses, entries.select(inline("extra"))
        )

    def calendar(self, files: DataFrame) -> DataFrame:
        """Index new files and summarise each file. Only accepted files have row counts and dates."""
        _, entries = self._decode(files, Coverage())
        return entries.groupBy("file_name", "status").agg(
            F.sum(when(col("status") == OK, col("n_rows"))).alias("n_rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )

    def _decode(
        self, files: DataFrame, coverage: Coverage
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of new files and matching splits, and the entries for all ``files``."""
        size_columns = [name for name in files.columns if name == "n_bytes"]
        version = concat_ws(" ", unix_micros("modified_at"), *size_columns)
        files = files.withColumn("version", version).drop("modified_at", "n_bytes")
        if "path" in files.columns:
            # New files can land at any time, so checkpoint to give every step the same listing.
            files = checkpoint(files)
        if not self.table.exists():
            decoded = decode_files(files, self.schema, None, self.split_bytes)
            self.table.replace(self._entries(decoded))
            return decoded.rows, self.table.read()

        entries = self.table.read().join(
            files.select(*FILE_KEYS), FILE_KEYS, "left_semi"
        )
        decoded = decode_files(
            _pending_files(files, entries, coverage),
            self.schema,
            None,
            self.split_bytes,
        )
        # Also update known files that are no longer readable, so rows are never dropped silently.
        needs_update = col("is_new") | (col("status") != OK)
        updates = DecodeResult(
            decoded.rows.filter("is_new"), decoded.splits.filter(needs_update)
        )
        if updates.splits.isEmpty():
            return decoded.rows, entries
        unchanged = entries.join(
            updates.splits.select(*FILE_KEYS), FILE_KEYS, "left_anti"
        )
        self.table.replace(union_by_name([unchanged, self._entries(updates)]))
        return decoded.rows, self.table.read()

    def _entries(self, decoded: DecodeResult) -> DataFrame:
        undeclared = collect_list(struct("name", "is_numeric")).alias("extra")
        extra_columns = (
            find_undeclared_columns(decoded.rows, SPLIT_KEY)
            .groupBy(*SPLIT_KEY)
            .agg(undeclared)
        )
        return (
            decoded.splits.select(
                *SPLIT_KEY, *FILE_KEYS, "split", "status", "reason", "n_rows"
            )
            .join(_date_ranges_per_split(decoded.rows, self.schema), SPLIT_KEY, "left")
            .join(extra_columns, SPLIT_KEY, "left")
            .drop(*SPLIT_KEY)
        )


def _pending_files(
    files: DataFrame, entries: DataFrame, coverage: Coverage
) -> DataFrame:
    """Return new files (``is_new``) and known files with ``splits`` that overlap ``coverage``."""
    should_read = (col("status") == OK) & coverage.overlaps(
        col("first_day"), col("last_day")
    )
    matching_splits = entries.groupBy(*FILE_KEYS).agg(
        collect_set(when(should_read, col("split"))).alias("splits")
    )
    pending = (
        files.select(*FILE_KEYS)
        .distinct()
        .join(matching_splits, FILE_KEYS, "left")
        .withColumn("is_new", isnull("splits"))
        .filter(col("is_new") | (array_size("splits") > 0))
    )
    return dimension_join(files, measure(pending), FILE_KEYS, "inner")


def _date_ranges_per_split(rows: DataFrame, schema: TableSchema) -> DataFrame:
    """Return each split's min and max date across the time columns of this table's datasets."""
    time_columns = {
        d.raw_time
        for d in DATASETS.values()
        if d.schema.name == schema.name and d.raw_time
    }
    days = (
        col(c) if schema.columns[c] == "date" else clock.utc_date(c)
        for c in sorted(time_columns)
    )
    dated_rows = (
        with_operating_day(rows) if schema.name == schemas.RENEWABLES.name else rows
    )
    return (
        dated_rows.select(
            *SPLIT_KEY, explode(array(*days).cast("array<date>")).alias("day")
        )
        .groupBy(*SPLIT_KEY)
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
