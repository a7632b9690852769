"""A store of cleaned tables that are materialized on first use and then reused.

Directory layout under the store's root:

    cleaned/<table>    the cleaned table, partitioned by local month
    landing/<table>    incoming raw files, in any supported format
    ledgers/...        index of the dates in each raw file, whether landed here or at the source
    pulled/<table>     raw Parquet extracts from the warehouse, if ``land_pulls`` is set
    rejected/<table>   rejected landing files and their rejection reasons
    reports/<report>   snapshots from the report archive, fetched on demand or by a backfill
"""

from __future__ import annotations

import logging
import zlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr, trunc

from gridmarket.functions import clock
from gridmarket.market import Market
from gridmarket.operators.frames import union_by_name
from gridmarket.periods import DateLike, DateRange
from gridmarket.session import run_concurrently
from gridmarket.sources.archive import REPORTS, Fetch, build_report_requests
from gridmarket.sources.coverage import Coverage
from gridmarket.sources.datasets import SELECT_ALL, Dataset, Selection, get_dataset
from gridmarket.sources.files import (
    DecodedFiles,
    MissingSourceError,
    has_files,
    list_files,
)
from gridmarket.sources.formats import SPLIT_BYTES
from gridmarket.sources.ledger import FileLedger
from gridmarket.sources.reports import REQUEST_KEYS, LandedReports
from gridmarket.sources.schemas import TableSchema
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import (
    FolderWarehouse,
    MarketSource,
    Source,
    select_raw,
)

log = logging.getLogger(__name__)

MONTH_COLUMN = "stored_month"

_REPORT_NAME_BY_TABLE = {report.schema.name: name for name, report in REPORTS.items()}


class CuratedStore(MarketSource):
    """Serves datasets from cleaned tables, falling back to landed files and then to a warehouse.

    Each table tracks the dates and nodes it covers. Loads are incremental: a request appends only
    missing data and never overwrites rows, and its filters apply regardless of the source. Only raw
    files that are new or may contain a missing date are decoded, in splits of ``split_bytes``. An
    unreadable file fails the whole load, unless the table is a feed or ``skip_unreadable`` is set,
    in which case unreadable landed files are listed in ``rejected``.

    ``landing`` maps a table name to a file or directory that overrides ``landing/<table>``. With
    ``land_pulls``, warehouse extracts are persisted before cleaning, so the remote system is
    queried only once. Snapshots that have not landed are fetched from ``archive``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        warehouse: Source | None = None,
        landing: Mapping[str, str] | None = None,
        land_pulls: bool = False,
        archive: Fetch | None = None,
        skip_unreadable: bool = False,
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        if not isinstance(warehouse, MarketSource | None):
            ledger_dir = f"{self.root}/ledgers/source"
            warehouse = FolderWarehouse(spark, str(warehouse), ledger_dir, split_bytes)
        self.warehouse = warehouse
        self.landing = landing or {}
        self.land_pulls = land_pulls
        self.archive = archive
        self.skip_unreadable = skip_unreadable
        self.split_bytes = split_bytes
        self._deliveries: dict[tuple, DecodedFiles] = {}
        self._decoding: dict[str, Lock] = defaultdict(Lock)

    def raw(
        self, name: str, market: str | None = None, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        dataset = get_dataset(name)
        markets = dataset.markets(market)
        requested = Coverage([selection])
        self._deliveries = {}
        if self._goes_to_warehouse(dataset, markets):
            # A single scan covers both markets and keeps rows from unknown runs for quality checks.
            return self.warehouse.raw(name, market, selection)
        return union_by_name(self._raw(dataset, mkt, requested) for mkt in markets)

    def renewable_files(self) -> DataFrame:
        if self.warehouse is None or self._expects_files("renewables"):
            return list_files(self.spark, self._landing_folder("renewables"))
        return self.warehouse.renewable_files()

    def cleaned(
        self,
        name: str,
        market: str | None = None,
        selection: Selection | Coverage = SELECT_ALL,
        rebuild: bool = False,
    ) -> DataFrame:
        """Return the selected rows of the cleaned table, materializing any missing rows first.

        ``rebuild`` recomputes the selection from fresh raw data and keeps the rest of the table.
        """
        dataset = get_dataset(name)
        markets = dataset.markets(market)
        requested = (
            selection if isinstance(selection, Coverage) else Coverage([selection])
        )
        self._deliveries = {}
        if (
            len(markets) > 1
            and not rebuild
            and self._goes_to_warehouse(dataset, markets)
        ):
            self._build_side_by_side(dataset, markets, requested)

        def materialize_market(market: Market | None) -> DataFrame:
            def load_raw(required: Coverage) -> DataFrame:
                return self._raw(dataset, market, required, fresh=rebuild)

            return self.materialize(
                dataset.table_name(market), dataset, requested, load_raw, rebuild
            )

        return union_by_name(run_concurrently(self.spark, materialize_market, markets))

    def materialize(
        self,
        table_name: str,
        dataset: Dataset,
        requested: Coverage,
        load_raw: Callable[[Coverage], DataFrame],
        rebuild: bool = False,
    ) -> DataFrame:
        """Read ``requested`` from a cleaned table. ``load_raw`` must supply all missing rows."""
        table = self.table(table_name, dataset)
        order = _sort_order(dataset)
        existing = _read_coverage(table)
        if required := requested if rebuild else existing.lacking(requested):
            df = _with_month(dataset.clean(load_raw(required)), dataset)
            is_required = required.selects(df, dataset.time)
            df = df.filter(is_required)
            properties = (existing | required).to_json()
            if rebuild:
                retained_dfs = (
                    [table.read().filter(~is_required)]
                    if requested.lacking(existing)
                    else []
                )
                table.replace(union_by_name([df, *retained_dfs]), order, properties)
            else:
                table.extend(
                    df.filter(~existing.selects(df, dataset.time)), order, properties
                )
        df, dates = table.read(), requested.hull().dates
        # An operating date can be arbitrarily wrong, so use Parquet stats, not partition pruning.
        if dataset.monthly and dates and dataset.time != "operating_date":
            first_month = (dates.first - timedelta(days=1)).replace(day=1)
            df = df.filter(
                DateRange(first_month, dates.final).has_date(col(MONTH_COLUMN))
            )
        return df.filter(requested.selects(df, dataset.time)).drop(MONTH_COLUMN)

    def refresh_month(
        self, name: str, month: DateLike, market: str | None = None
    ) -> None:
        """Rebuild a single local-month partition of a cleaned table from fresh raw data."""
        dataset = get_dataset(name)
        month_range = DateRange.month(month)
        if not dataset.monthly:
            raise ValueError(
                f"dataset {name} is not stored by month; rebuild it instead"
            )
        for mkt in dataset.markets(market):
            table = self.table(dataset.table_name(mkt), dataset)
            if not table.exists():
                raise MissingSourceError(
                    f"there is no cleaned table to refresh at {table.path}"
                )
            existing = _read_coverage(table)
            df = dataset.clean(self._raw(dataset, mkt, existing, fresh=True))
            df = df.filter(existing.selects(df, dataset.time))
            if "ts_utc" in df.columns:
                df = df.filter(month_range.on_wall_clock().has_instant(col("ts_utc")))
            else:
                df = df.filter(month_range.has_date(col(dataset.time)))
            table.replace_partitions(
                _with_month(df, dataset), [month_range.first], _sort_order(dataset)
            )

    def table(self, table_name: str, dataset: Dataset) -> Table:
        partition_col = MONTH_COLUMN if dataset.monthly else None
        return Table(self.spark, f"{self.root}/cleaned/{table_name}", partition_col)

    def rejected(self, table_name: str) -> DataFrame:
        """Return the ``file_name`` and ``reason`` of files rejected in the table's last build."""
        return self._rejections(table_name).read()

    def accept(self, table_name: str, decoded: DecodedFiles) -> DataFrame:
        """Record the rejected files and return the rows of the accepted files."""
        rejections = self._rejections(table_name)
        rejections.replace(decoded.rejected)
        if n_rejected := rejections.read().count():
            log.warning(
                "%d file(s) rejected; names and reasons are in %s",
                n_rejected,
                rejections.path,
            )
        return decoded.rows

    def _rejections(self, table_name: str) -> Table:
        return Table(self.spark, f"{self.root}/rejected/{table_name}")

    def _landing_folder(self, table_name: str) -> str:
        return str(self.landing.get(table_name) or f"{self.root}/landing/{table_name}")

    def _deliver(
        self, directory: str, schema: TableSchema, required: Coverage
    ) -> DecodedFiles:
        """Decode a directory via its ledger, cached per request for markets that share it."""
        ledger_path = f"{self.root}/ledgers/landing/{schema.name}-{zlib.crc32(directory.encode()):08x}"
        cache = self._deliveries
        cache_key = (ledger_path, *required.parts)
        with self._decoding[ledger_path]:
            if cache_key not in cache:
                ledger = FileLedger(self.spark, ledger_path, schema, self.split_bytes)
                cache[cache_key] = ledger.read(
                    list_files(self.spark, directory), required
                )
            return cache[cache_key]

    def _pulled(self, table_name: str) -> Table:
        return Table(self.spark, f"{self.root}/pulled/{table_name}")

    def _expects_files(self, table_name: str) -> bool:
        has_override = bool(self.landing.get(table_name))
        return has_override or has_files(self.spark, self._landing_folder(table_name))

    def _goes_to_warehouse(
        self, dataset: Dataset, markets: Sequence[Market | None]
    ) -> bool:
        """Return whether the warehouse is the only possible source of the dataset's raw rows."""
        table_names = [dataset.table_name(market) for market in markets]
        return (
            self.warehouse is not None
            and not self.land_pulls
            and dataset.name not in _REPORT_NAME_BY_TABLE
            and not any(
                self._expects_files(n) or self._pulled(n).exists() for n in table_names
            )
        )

    def _build_side_by_side(
        self, dataset: Dataset, markets: Sequence[Market], requested: Coverage
    ) -> None:
        """Build every market's table from the warehouse with a single sort, if none exists yet."""
        tables = {
            mkt.name: self.table(dataset.table_name(mkt), dataset) for mkt in markets
        }
        if not any(table.exists() for table in tables.values()):
            df = self.warehouse.cleaned(dataset.name, None, requested.hull())
            df = _with_month(df.filter(requested.selects(df, dataset.time)), dataset)
            order = _sort_order(dataset)
            Table.replace_each(tables, df, col("market"), order, requested.to_json())

    def _raw(
        self,
        dataset: Dataset,
        market: Market | None,
        required: Coverage,
        fresh: bool = False,
    ) -> DataFrame:
        """Load raw rows from landed files, reports or an extract. ``fresh`` re-runs the extract."""
        table_name = dataset.table_name(market)
        if self._expects_files(table_name):
            landing_dir = self._landing_folder(table_name)
            decoded = self._deliver(landing_dir, dataset.schema, required)
            if dataset.schema.is_feed:
                df = self.accept(table_name, decoded)
            elif self.skip_unreadable:
                df = self.accept(table_name, decoded).drop("file_name")
            else:
                df = decoded.whole(landing_dir)
        elif (df := self._from_reports(dataset, required)) is None:
            df = self._pull(dataset, market, required, fresh)
        return select_raw(df, dataset, market and market.name, required.hull())

    def _pull(
        self, dataset: Dataset, market: Market | None, required: Coverage, fresh: bool
    ) -> DataFrame:
        table_name = dataset.table_name(market)
        market_name = market and market.name
        extract_table = self._pulled(table_name)
        existing = Coverage() if fresh else _read_coverage(extract_table)
        if missing := existing.lacking(required):
            if self.warehouse is None:
                raise MissingSourceError(
                    f"no source for {table_name}: no stored table covers the request, there are no "
                    f"raw files in {self._landing_folder(table_name)}, and no warehouse was given"
                )
            if fresh or not self.land_pulls:
                return self.warehouse.raw(dataset.name, market_name, required.hull())
            df = self.warehouse.raw(dataset.name, market_name, missing.hull())
            is_new = missing.selects(df, dataset.raw_time) & ~existing.selects(
                df, dataset.raw_time
            )
            extract_table.extend(df.filter(is_new), (), (existing | missing).to_json())
        return extract_table.read()

    def _from_reports(self, dataset: Dataset, required: Coverage) -> DataFrame | None:
        """Return a report's rows once all required dates have landed, or ``None`` if they can't."""
        report = _REPORT_NAME_BY_TABLE.get(dataset.name)
        dates = required.hull().dates
        if report is None or dates is None:
            return None
        landed = LandedReports(self.spark, self.root)
        if self.archive is None and not landed.table(report).exists():
            return None
        requests = build_report_requests(self.spark, [report], dates)
        requests = requests.filter(required.selects(requests, "request_date"))
        if self.archive is not None:
            landed.fetch(requests, [report], self.archive)
        if landed.pending(requests).isEmpty():
            return landed.table(report).read()
        if self.archive is None:
            return None
        failed = (
            landed.pending(requests)
            .join(landed.log.read(), REQUEST_KEYS)
            .orderBy(*REQUEST_KEYS)
            .first()
        )
        raise MissingSourceError(
            f"cannot fetch {report} of {failed.request_date}: {failed.error}"
        )


def _read_coverage(table: Table) -> Coverage:
    return Coverage.from_json(table.properties())


def _with_month(df: DataFrame, dataset: Dataset) -> DataFrame:
    if not dataset.monthly:
        return df
    date_col = (
        clock.local_date("ts_utc") if "ts_utc" in df.columns else col(dataset.time)
    )
    return df.withColumn(MONTH_COLUMN, trunc(date_col, "month"))


def _sort_order(dataset: Dataset) -> list[Column]:
    direction = desc_nulls_last if dataset.descending else asc_nulls_last
    return [direction(expr(key)) for key in dataset.order]
