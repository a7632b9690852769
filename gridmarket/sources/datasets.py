"""Dataset registry: each dataset's raw source table and how it is filtered and cleaned."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from gridmarket.market import MARKETS, Market, select_markets
from gridmarket.periods import DateLike, DateRange
from gridmarket.sources import cleaning, schemas
from gridmarket.sources.schemas import TableSchema


@dataclass(frozen=True)
class Selection:
    """A date and node filter on a dataset. ``None`` leaves the dates or the nodes unrestricted."""

    dates: DateRange | None = None
    nodes: frozenset[str] | None = None

    @classmethod
    def of(
        cls, dates: DateRange | None, nodes: str | Iterable[str] | None = None
    ) -> Selection:
        """Build a selection from a single node or any iterable of nodes."""
        nodes = [nodes] if isinstance(nodes, str) else nodes
        return cls(dates, None if nodes is None else frozenset(nodes))

    @classmethod
    def snapshot(cls, day: DateLike) -> Selection:
        return cls(DateRange.day(day))

    def covers(self, other: Selection) -> bool:
        """Return whether this selection includes every row that ``other`` selects."""
        has_dates = (
            self.dates is None
            or other.dates is not None
            and self.dates.covers(other.dates)
        )
        has_nodes = (
            self.nodes is None or other.nodes is not None and self.nodes >= other.nodes
        )
        return has_dates and has_nodes

    def apply(self, df: DataFrame, time_col: str | None) -> DataFrame:
        """Filter ``df``. ``time_col`` holds dates, or timestamps with bounds at UTC midnight."""
        return df if self == SELECT_ALL else df.filter(self.selects(df, time_col))

    def selects(self, df: DataFrame, time_col: str | None) -> Column:
        """Return the predicate used by ``apply``. It is never null, so it is safe to negate."""
        predicate = lit(True)
        if self.dates is not None:
            if time_col is None:
                raise ValueError("this dataset has no time column to bound")
            is_date = any(
                name.lower() == time_col and dtype == "date"
                for name, dtype in df.dtypes
            )
            in_range = self.dates.has_date if is_date else self.dates.has_instant
            predicate &= in_range(col(time_col)) & isnotnull(time_col)
        if self.nodes is not None:
            predicate &= col("node").isin(sorted(self.nodes)) & isnotnull("node")
        return predicate

    def to_json(self) -> dict[str, Any]:
        return {
            "dates": self.dates and [str(self.dates.first), str(self.dates.final)],
            "nodes": None if self.nodes is None else sorted(self.nodes),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Selection:
        return cls.of(data["dates"] and DateRange.of(*data["dates"]), data["nodes"])


SELECT_ALL = Selection()


@dataclass(frozen=True)
class Dataset:
    """A cleaned view of a raw table.

    Date ranges filter the raw table on ``raw_time``, which becomes ``time`` after cleaning. The
    stored table is sorted by the expressions in ``order`` and, if ``monthly``, partitioned by local
    month. If ``by_market`` is set, the dataset is stored as one table per market.
    """

    name: str
    schema: TableSchema
    clean: Callable[[DataFrame], DataFrame]
    raw_time: str | None = None
    time: str | None = None
    order: tuple[str, ...] = ()
    descending: bool = False
    monthly: bool = True
    by_market: bool = False

    def markets(self, market: str | None) -> tuple[Market | None, ...]:
        """Resolve ``market`` to one or both markets, or ``(None,)`` if not split by market."""
        if self.by_market:
            return select_markets(market)
        if market is not None:
            raise ValueError(f"dataset {self.name} is not split by market")
        return (None,)

    def table_name(self, market: Market | None) -> str:
        return f"{self.name}_{market.name}" if market else self.name


def _price_dataset(
    name: str, schema: TableSchema, clean: Callable, location_col: str
) -> Dataset:
    order = ("local_time", "ts_utc", location_col)
    return Dataset(
        name, schema, clean, "opr_dt", "operating_date", order, by_market=True
    )


_TIME_AND_LABEL_ORDER = ("local_time", "market", "ts_utc")

DATASETS = {
    dataset.name: dataset
    for dataset in (
        _price_dataset(
            "energy_prices", schemas.ENERGY_PRICES, cleaning.clean_energy_prices, "node"
        ),
        _price_dataset(
            "as_prices", schemas.AS_PRICES, cleaning.clean_as_prices, "anc_region"
        ),
        *(
            Dataset(
                schema.name, schema, clean, "timestamp", "ts_utc", _TIME_AND_LABEL_ORDER
            )
            for schema, clean in (
                (schemas.INDEX_REVENUE, cleaning.clean_index_revenue),
                (schemas.INDEX_PRICE, cleaning.clean_index_price),
                (schemas.INDEX_VOLUME, cleaning.clean_index_volume),
            )
        ),
        Dataset(
            "contracted_volumes",
            schemas.INDEX_VOLUME,
            cleaning.clean_contracted_volumes,
            raw_time="date",
            time="operating_date",
            order=_TIME_AND_LABEL_ORDER,
        ),
        *(
            Dataset(schema.name, schema, clean, "interval_start_utc", "ts_utc")
            for schema, clean in (
                (schemas.AREA_LOAD, cleaning.clean_area_load),
                (schemas.FUEL_MIX, cleaning.clean_fuel_mix),
            )
        ),
        Dataset(
            "renewables",
            schemas.RENEWABLES,
            cleaning.clean_renewables,
            raw_time="opr_dt",
            time="operating_date",
            order=("local_time", "ts_utc"),
        ),
        Dataset(
            "index_capacity",
            schemas.INDEX_CAPACITY,
            cleaning.clean_index_capacity,
            raw_time="date",
            time="local_date",
            order=("local_date",),
            monthly=False,
        ),
        Dataset(
            "unit_capabilities",
            schemas.UNIT_CAPABILITIES,
            cleaning.clean_unit_capabilities,
            monthly=False,
        ),
        Dataset(
            "master_list",
            schemas.MASTER_LIST,
            cleaning.clean_master_list,
            raw_time="snapshot_date",
            time="snapshot_date",
            order=("try_cast(cod AS DATE)",),
            descending=True,
        ),
        Dataset(
            "resource_nodes",
            schemas.RESOURCE_NODES,
            cleaning.clean_resource_nodes,
            raw_time="snapshot_date",
            time="snapshot_date",
        ),
    )
}

# Maps each stored table name, such as 'energy_prices_da', to its dataset and market.
STORED_TABLES = {
    dataset.table_name(market): (dataset, market)
    for dataset in DATASETS.values()
    for market in (MARKETS if dataset.by_market else (None,))
}


def get_dataset(name: str) -> Dataset:
    if name not in DATASETS:
        raise ValueError(
            f"unknown dataset {name!r}: expected one of {sorted(DATASETS)}"
        )
    return DATASETS[name]
