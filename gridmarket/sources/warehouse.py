"""Raw market table sources backed by a folder, the Spark catalog, a database or DataFrames.

Reads are lazy, validated against the declared schema, and filtered on stored columns so that date,
market and node predicates are pushed down. The caller supplies locations and credentials.
"""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from gridmarket.edition import FLEET_HISTORY
from gridmarket.market import Market
from gridmarket.operators.frames import union_by_name
from gridmarket.periods import DateRange
from gridmarket.sources import schemas
from gridmarket.sources.cleaning import with_operating_day
from gridmarket.sources.coverage import Coverage
from gridmarket.sources.datasets import (
    DATASETS,
    SELECT_ALL,
    Dataset,
    Selection,
    get_dataset,
)
from gridmarket.sources.files import (
    DecodedFiles,
    MissingSourceError,
    deliver,
    has_files,
    list_files,
)
from gridmarket.sources.filesystem import FileSystem, escape_glob
from gridmarket.sources.formats import SPLIT_BYTES
from gridmarket.sources.ledger import FileLedger
from gridmarket.sources.schemas import TableSchema

TableNames = Mapping[str, str | Sequence[str]]


class MarketSource(ABC):
    """Base class for the sources that jobs read datasets from."""

    @abstractmethod
    def raw(
        self, name: str, market: str | None = None, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        """Return the selected raw rows of a dataset, with NaN converted to null."""

    @abstractmethod
    def renewable_files(self) -> DataFrame:
        """List wind and solar files: ``file_name``, ``modified_at``, and ``content`` or ``path``."""

    def cleaned(
        self, name: str, market: str | None = None, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        """Return the selected rows of a dataset after applying its cleaning step."""
        return get_dataset(name).clean(self.raw(name, market, selection))

    def parquet_location(self, name: str) -> str | None:
        """Return the path of a raw table if it is stored as plain Parquet files, else ``None``."""
        return None


Source = MarketSource | str | PathLike


def open_source(spark: SparkSession, source: Source) -> MarketSource:
    """Return a ``MarketSource`` unchanged, or wrap a path in a ``FolderWarehouse``."""
    return (
        source
        if isinstance(source, MarketSource)
        else FolderWarehouse(spark, str(source))
    )


def select_raw(
    raw_df: DataFrame, dataset: Dataset, market: str | None, selection: Selection
) -> DataFrame:
    """Filter a dataset's raw rows by ``selection`` and, if given, by ``market``."""
    if market is not None:
        (selected_market,) = dataset.markets(market)
        raw_df = raw_df.filter(col("market_run_id") == selected_market.run_id)
    if dataset.schema is schemas.RENEWABLES:
        raw_df = with_operating_day(raw_df)
    return selection.apply(raw_df, dataset.raw_time)


class Warehouse(MarketSource):
    """A source backed by complete raw tables."""

    @abstractmethod
    def find(self, schema: TableSchema, dates: DateRange | None) -> DataFrame | None:
        """Return the unvalidated table, or ``None``. Rows outside ``dates`` may be pruned."""

    def raw(
        self, name: str, market: str | None = None, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        dataset = get_dataset(name)
        dataset.markets(market)
        return select_raw(
            self.table(dataset.schema, selection.dates), dataset, market, selection
        )

    def renewable_files(self) -> DataFrame:
        return self.table(schemas.RENEWABLE_FILES).select(
            *schemas.RENEWABLE_FILES.columns
        )

    def table(self, schema: TableSchema, dates: DateRange | None = None) -> DataFrame:
        """Return a schema-validated raw table containing at least the rows in ``dates``."""
        df = self.find(schema, dates)
        if df is not None:
            return schema.conform(df)
        if schema is schemas.RENEWABLES:
            return self._deliver(self.renewable_files(), schema, dates).rows
        raise MissingSourceError(f"{self} has no table or raw files for {schema.name}")

    def _deliver(
        self, files: DataFrame, schema: TableSchema, dates: DateRange | None
    ) -> DecodedFiles:
        return deliver(files, schema)


class FolderWarehouse(Warehouse):
    """A folder in which each table is ``<name>.parquet`` or a subfolder ``<name>`` of raw files.

    If a ``ledgers`` folder is given, only raw files that may cover the requested dates are decoded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledgers: str | None = None,
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledgers = ledgers
        self.split_bytes = split_bytes
        self._stored: dict[str, DataFrame] = {}
        self._delivered: dict[tuple[str, DateRange | None], DecodedFiles] = {}
        self._decoding: dict[str, Lock] = defaultdict(Lock)

    def __str__(self) -> str:
        return f"folder {self.path}"

    def parquet_location(self, name: str) -> str | None:
        location = f"{self.path}/{name}.parquet"
        return location if FileSystem(self.spark, location).exists(location) else None

    def find(self, schema: TableSchema, dates: DateRange | None) -> DataFrame | None:
        name = schema.name
        folder = f"{self.path}/{schema.name}"
        if name not in self._stored and (location := self.parquet_location(name)):
            self._stored[name] = self.spark.read.parquet(escape_glob(location))
        if name in self._stored or not has_files(self.spark, folder):
            return self._stored.get(name)
        return self._deliver(list_files(self.spark, folder), schema, dates).whole(
            folder
        )

    def renewable_files(self) -> DataFrame:
        name = schemas.RENEWABLE_FILES.name
        if not self.parquet_location(name) and has_files(
            self.spark, f"{self.path}/{name}"
        ):
            return list_files(self.spark, f"{self.path}/{name}")
        return super().renewable_files()

    def _deliver(
        self, files: DataFrame, schema: TableSchema, dates: DateRange | None
    ) -> DecodedFiles:
        """Decode raw files, caching the result for repeated requests such as one per market."""
        cache_key = schema.name, dates if self.ledgers else None
        with self._decoding[schema.name]:
            if cache_key not in self._delivered and self.ledgers:
                path = f"{self.ledgers}/{schema.name}"
                ledger = FileLedger(self.spark, path, schema, self.split_bytes)
                self._delivered[cache_key] = ledger.read(
                    files, Coverage([Selection(dates)])
                )
            elif cache_key not in self._delivered:
                self._delivered[cache_key] = deliver(files, schema, self.split_bytes)
            return self._delivered[cache_key]


class FrameWarehouse(Warehouse):
    """A warehouse backed by caller-supplied DataFrames, keyed by raw table name."""

    def __init__(self, **tables: DataFrame) -> None:
        self.tables = tables

    def __str__(self) -> str:
        return "the set of DataFrames"

    def find(self, schema: TableSchema, dates: DateRange | None) -> DataFrame | None:
        return self.tables.get(schema.name)


class SqlWarehouse(Warehouse):
    """A warehouse queried with SQL, using the table name mapping in ``tables``."""

    tables: TableNames

    def extract(
        self, dataset: Dataset, market: Market | None, dates: DateRange
    ) -> DataFrame:
        """Extract a date range, filtered at the source and validated but not transformed."""
        if not self._names(dataset.schema):
            raise MissingSourceError(f"{self} has no table for {dataset.schema.name}")
        df = self._select(dataset, market, dates)
        dataset.schema.conform(df)
        return df

    @abstractmethod
    def _select(
        self, dataset: Dataset, market: Market | None, dates: DateRange
    ) -> DataFrame: ...

    def _names(self, schema: TableSchema) -> Sequence[str]:
        names = self.tables.get(schema.name, ())
        return [names] if isinstance(names, str) else names


class CatalogWarehouse(SqlWarehouse):
    """A warehouse backed by tables or views in the Spark catalog.

    ``tables`` maps raw table names to catalog names. A list of names, such as one table per market,
    is unioned.
    """

    def __init__(self, spark: SparkSession, tables: TableNames) -> None:
        self.spark = spark
        self.tables = tables

    @classmethod
    def over_folder(
        cls, spark: SparkSession, path: str, tables: Iterable[str]
    ) -> CatalogWarehouse:
        """Register a folder's ``<table>.parquet`` files as temporary views."""
        views = {table: f"{table}_{zlib.crc32(path.encode()):08x}" for table in tables}
        for table, view in views.items():
            spark.read.parquet(
                escape_glob(f"{path}/{table}.parquet")
            ).createOrReplaceTempView(view)
        return cls(spark, views)

    def __str__(self) -> str:
        return "the catalog mapping"

    def find(self, schema: TableSchema, dates: DateRange | None) -> DataFrame | None:
        names = self._names(schema)
        return union_by_name(map(self.spark.table, names)) if names else None

    def _select(
        self, dataset: Dataset, market: Market | None, dates: DateRange
    ) -> DataFrame:
        time_col = dataset.raw_time
        is_date = dataset.schema.columns[time_col] == "date"
        literal_template = "DATE '{}'" if is_date else "TIMESTAMP '{} 00:00:00Z'"
        start, end = map(literal_template.format, (dates.first, dates.final))
        predicate = f"`{time_col}` >= {start} AND `{time_col}` < {end}"
        query = f"SELECT * FROM IDENTIFIER(:name) WHERE {predicate}"
        if market:
            query += f" AND market_run_id = '{market.run_id}'"
        return union_by_name(
            self.spark.sql(query, {"name": n}) for n in self._names(dataset.schema)
        )


class JdbcWarehouse(SqlWarehouse):
    """A warehouse backed by a SQL database, with ``tables`` mapped as in ``CatalogWarehouse``.

    A table with a time column is read in ``connections`` parallel partitions, split over the
    requested date range. ``options``, including credentials, are passed to Spark's JDBC source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: TableNames,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        self.spark = spark
        self.tables = tables
        self.connections = connections
        self._options = {"url": url, "fetchsize": "10000", **(options or {})}

    def __str__(self) -> str:
        return "the database mapping"

    def sql(self, query: str) -> DataFrame:
        """Run a query in the database and return the result."""
        return self._reader().load(query=query)

    def find(self, schema: TableSchema, dates: DateRange | None) -> DataFrame | None:
        names = self._names(schema)
        options = self._split(schema, dates or FLEET_HISTORY)
        return (
            union_by_name(self._reader().load(dbtable=n, **options) for n in names)
            if names
            else None
        )

    def _select(
        self, dataset: Dataset, market: Market | None, dates: DateRange
    ) -> DataFrame:
        """Filter the table. Spark pushes the predicates down to each query in the JDBC dialect."""
        df = self.find(dataset.schema, dates)
        return select_raw(df, dataset, market and market.name, Selection(dates))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _split(self, schema: TableSchema, dates: DateRange) -> dict[str, str | int]:
        """Return JDBC partitioning options. The bounds do not filter out rows outside ``dates``."""
        partition_col = (
            DATASETS[schema.name].raw_time if schema.name in DATASETS else None
        )
        if partition_col is None or dates.final <= dates.first:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": str(dates.first),
            "upperBound": str(dates.final),
            "numPartitions": self.connections,
        }
