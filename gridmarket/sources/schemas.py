"""Schemas of the raw market tables, and the schema validation applied to every read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, trim, when

from gridmarket.functions import clock

_NUMBER_PATTERN = (
    r"(?i)^\s*+[+-]?((\d++\.?+\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\s*+\z"
)
_INTEGERS = ("tinyint", "smallint", "int", "bigint")

# Source types that can be cast to each declared type. Any other mismatch is an error.
_CONVERTIBLE = {
    "int": _INTEGERS,
    "bigint": _INTEGERS,
    "double": (*_INTEGERS, "float", "decimal"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col(_quote_identifier(name))


def parse_text(text: Column, kind: str) -> Column:
    """Parse a string column as type ``kind``. Empty, unparseable and NaN values become null."""
    if kind == "string":
        return when(text != "", text)
    if kind == "timestamp":
        return clock.parse_instant(text)
    if kind == "date":
        return clock.parse_leading_date(trim(text))
    if kind == "double":
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return regexp_replace(text, r"\.0*\z", "").try_cast(kind)


def _nan_to_null(expr: str, kind: str) -> str:
    """Convert NaN to null. Sources use NaN for missing values, but Spark skips only nulls and sorts NaN highest."""
    return f"nanvl({expr}, NULL)" if kind in ("double", "float") else expr


@dataclass(frozen=True)
class TableSchema:
    """A raw table's name and its columns with their Spark types.

    ``is_feed`` marks a table that arrives continuously as arbitrarily named CSV and Parquet files.
    Corrupt files are expected, so they are reported and skipped. Undeclared columns are dropped.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    is_feed: bool = False

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def without(self, *names: str) -> TableSchema:
        return replace(
            self, columns={k: v for k, v in self.columns.items() if k not in names}
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and return the declared columns, followed by any extra columns.

        Names match case-insensitively, missing optional columns are null, and NaN becomes null.
        """
        source_columns = {
            name.lower(): (name, dtype.partition("(")[0]) for name, dtype in df.dtypes
        }
        select_exprs, errors = {}, []
        for name, dtype in self.columns.items():
            source_name, source_dtype = source_columns.pop(name, (None, dtype))
            if source_name is None and name not in self.optional:
                errors.append(f"column {name} is missing")
            elif source_dtype != dtype and source_dtype not in _CONVERTIBLE.get(
                dtype, ()
            ):
                errors.append(f"column {name} is {source_dtype}, expected {dtype}")
            cast_expr = f"CAST({_quote_identifier(source_name) if source_name else 'NULL'} AS {dtype})"
            select_exprs[name] = _nan_to_null(cast_expr, dtype)
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        select_exprs |= {
            name: _nan_to_null(_quote_identifier(name), dtype)
            for name, dtype in source_columns.values()
        }
        return df.selectExpr(
            *(
                f"{sql} AS {_quote_identifier(name)}"
                for name, sql in select_exprs.items()
            )
        )


_PRICE_INTERVAL_COLUMNS = {
    "market_run_id": "string",
    "intervalstarttime": "timestamp",
    "intervalendtime": "timestamp",
    "opr_dt": "date",
    "opr_hr": "int",
    "opr_interval": "int",
}
_AWARD_COLUMNS = {
    "timestamp": "timestamp",
    "date": "date",
    "resource_id": "string",
    "market": "string",
}
_AREA_INTERVAL_COLUMNS = {
    "baa_id": "string",
    "interval_start_local": "string",
    "interval_start_utc": "timestamp",
    "interval_end_local": "string",
    "interval_end_utc": "timestamp",
}

ENERGY_PRICES = TableSchema(
    "energy_prices",
    {
        "node": "string",
        **_PRICE_INTERVAL_COLUMNS,
        "lmp": "double",
        "congestion_price": "double",
        "price_unit": "string",
        "ingested_at": "timestamp",
    },
    optional=("opr_hr", "opr_interval", "price_unit"),
)
AS_PRICES = TableSchema(
    "as_prices",
    {
        "anc_region": "string",
        **_PRICE_INTERVAL_COLUMNS,
        "opr_type": "string",
        "reg_up": "double",
        "reg_down": "double",
        "price_unit": "string",
    },
    optional=("intervalendtime", "opr_hr", "opr_interval", "opr_type", "price_unit"),
)
INDEX_REVENUE = TableSchema(
    "index_revenue", {**_AWARD_COLUMNS, "revenue": "double", "ingested_at": "timestamp"}
)
INDEX_VOLUME = TableSchema(
    "index_volume", {**_AWARD_COLUMNS, "volume_mw": "double", "period_length": "int"}
)
INDEX_PRICE = TableSchema(
    "index_price", {**_AWARD_COLUMNS, "price": "double", "price_unit": "string"}
)
INDEX_CAPACITY = TableSchema(
    "index_capacity",
    {"date": "date", "mw_capacity": "double", "mwh_capacity": "double"},
)
AREA_LOAD = TableSchema(
    "area_load",
    {**_AREA_INTERVAL_COLUMNS, "load": "double"},
    optional=("interval_end_local", "interval_end_utc"),
)
FUEL_MIX = TableSchema(
    "fuel_mix",
    {
        **_AREA_INTERVAL_COLUMNS,
        "solar": "double",
        "wind": "double",
        "natural_gas": "double",
    },
    optional=("interval_end_local", "interval_end_utc", "natural_gas"),
)
RENEWABLE_FILES = TableSchema(
    "renewable_files",
    {"file_name": "string", "modified_at": "timestamp", "content": "binary"},
)
RENEWABLES = TableSchema(
    "renewables",
    {
        "intervalstarttime": "timestamp",
        "opr_dt": "date",
        "trading_hub": "string",
        "renewable_type": "string",
        "market_run_id": "string",
        "mw": "double",
        "note": "string",
    },
    optional=("opr_dt", "note"),
    is_feed=True,
)
UNIT_CAPABILITIES = TableSchema(
    "unit_capabilities",
    {
        "resource_id": "string",
        "energy_source": "string",
        "net_dependable_capacity": "double",
        "cod": "string",
        "valid_from": "string",
        "valid_to": "string",
        "baa_id": "string",
    },
)
MASTER_LIST = TableSchema(
    "master_list",
    {
        "row_no": "bigint",
        "snapshot_date": "date",
        "resource_id": "string",
        "gen_unit_name": "string",
        "resource_agg_type": "string",
        "energy_source": "string",
        "net_dependable_capacity": "double",
        "nameplate_capacity": "double",
        "owner_or_qf": "string",
        "zone": "string",
        "pto_area": "string",
        "cod": "string",
        "baa_id": "string",
        "udc": "string",
    },
)
RESOURCE_NODES = TableSchema(
    "resource_nodes",
    {"resource_id": "string", "node_id": "string", "snapshot_date": "date"},
)
