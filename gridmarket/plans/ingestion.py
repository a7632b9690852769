"""Ingest the market operator's daily reports, historical dumps and master-list workbooks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridmarket.edition import HISTORY
from gridmarket.periods import DateRange
from gridmarket.session import resolve_output_dir
from gridmarket.sources import schemas
from gridmarket.sources.archive import (
    DEFAULT_CONCURRENCY,
    REPORTS,
    DEFAULT_TIMEOUT_SECONDS,
    Fetch,
    build_report_requests,
)
from gridmarket.sources.datasets import Selection, get_dataset
from gridmarket.sources.files import read_files
from gridmarket.sources.formats import SPLIT_BYTES
from gridmarket.sources.reports import REQUEST_KEYS, LandedReports
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.table import Table

WORKBOOK_COLUMNS = (
    "row_no",
    "snapshot_date",
    "resource_id",
    "gen_unit_name",
    "energy_source",
    "net_dependable_capacity",
    "owner_or_qf",
    "cod",
)
WORKBOOK_SCHEMA = replace(
    schemas.MASTER_LIST,
    optional=tuple(
        name for name in schemas.MASTER_LIST.columns if name not in WORKBOOK_COLUMNS
    ),
)


def backfill_reports(
    spark: SparkSession,
    fetch: Fetch,
    target: str | None = None,
    dates: DateRange = HISTORY,
    reports: Sequence[str] = tuple(REPORTS),
    parameters: Mapping[str, str] | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    concurrency: int = DEFAULT_CONCURRENCY,
    days_per_commit: int = 366,
) -> DataFrame:
    """Fetch and land each report for each day, and return the status of every request.

    Requests that fail, time out or return no readable report are recorded without failing the
    job. Progress is committed every ``days_per_commit`` days, and a rerun with the same ``target``
    fetches only the missing reports. Read the landed data with ``LandedReports`` or a
    ``CuratedStore`` at ``target``.
    """
    if dates.final <= dates.first:
        raise ValueError("the range to backfill holds no day")
    requests = build_report_requests(spark, reports, dates)
    landed_reports = LandedReports(
        spark, resolve_output_dir(spark, target, "report_archive")
    )

    for offset in range(0, (dates.final - dates.first).days, days_per_commit):
        batch_start = dates.first + timedelta(offset)
        batch_dates = DateRange(batch_start, batch_start + timedelta(days_per_commit))
        batch_requests = requests.filter(batch_dates.has_date(col("request_date")))
        landed_reports.fetch(
            batch_requests, reports, fetch, timeout, concurrency, parameters
        )

    statuses = landed_reports.log.read().select(
        *REQUEST_KEYS, "status", "n_rows", "n_resources"
    )
    return requests.join(statuses, REQUEST_KEYS)


def load_history(
    spark: SparkSession,
    folder: str,
    dataset: str,
    target: str | None = None,
    dates: DateRange | None = None,
    market: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load a historical dump into a cleaned table, splitting large files for parallel decoding.

    CSV files are split by record range, Parquet files by row group and archives by member. A large
    member or compressed CSV file is decompressed in one task and then decoded in parallel.
    A file with any corruption is skipped entirely and listed in ``CuratedStore.rejected``. A later
    call with different ``dates`` decodes only the splits that may contain days not yet loaded.
    """
    dataset_spec = get_dataset(dataset)
    landing_dirs = {
        dataset_spec.table_name(m): folder for m in dataset_spec.markets(market)
    }
    root = resolve_output_dir(spark, target, dataset)
    store = CuratedStore(
        spark, root, None, landing_dirs, skip_unreadable=True, split_bytes=split_bytes
    )
    return store.cleaned(dataset, market, Selection(dates)).drop("operating_date")


def ingest_workbooks(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Union the first sheet of every master-list workbook in ``folder`` into one typed table.

    Columns are matched by name. All of them are stored, but only ``WORKBOOK_COLUMNS`` are returned.
    Unreadable workbooks are listed in ``CuratedStore.rejected("master_list_workbooks")``.
    """
    table_name = "master_list_workbooks"
    store = CuratedStore(spark, resolve_output_dir(spark, target, table_name))
    table = Table(spark, f"{store.root}/cleaned/{table_name}")
    table.replace(
        store.accept(table_name, read_files(spark, str(folder), WORKBOOK_SCHEMA))
    )
    return table.read().select(*WORKBOOK_COLUMNS)
