"""Builders for raw test rows. Timestamps are ISO strings, in market time unless they have an offset."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridmarket.sources import schemas

ZONE = ZoneInfo("America/Los_Angeles")
NAN = float("nan")

SCHEMAS = {
    s.name: s for s in vars(schemas).values() if isinstance(s, schemas.TableSchema)
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_utc(ts: str | datetime) -> datetime:
    parsed = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    return parsed.replace(tzinfo=parsed.tzinfo or ZONE).astimezone(timezone.utc)


def to_local_date(ts: str | datetime) -> date:
    return to_utc(ts).astimezone(ZONE).date()


def make_raw_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [
        (col_name, ARROW_TYPES[dtype])
        for col_name, dtype in SCHEMAS[name].columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_raw_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return SCHEMAS[name].conform(spark.createDataFrame(make_raw_table(name, rows)))


def write_tables(folder: Path, **tables: list[dict] | pa.Table) -> str:
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else make_raw_table(name, rows)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first. Timestamps are UTC."""
    selected_df = df.select(*(columns or ["*"]))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Return one column's values, sorted by the `order_by` columns and then by value."""
    return [row[-1] for row in collect_sorted(df, *order_by, name)]


def price(ts, lmp, node="N1", run="DAM", **overrides) -> dict:
    start = to_utc(ts)
    return {
        "node": node,
        "market_run_id": run,
        "intervalstarttime": start,
        "intervalendtime": start + timedelta(minutes=60 if run == "DAM" else 5),
        "opr_dt": to_local_date(start),
        "lmp": lmp,
        "congestion_price": 0.0,
        "ingested_at": start,
        **overrides,
    }


def hourly_prices(day: str, values, **overrides) -> list[dict]:
    """Build day-ahead price rows for consecutive hours, starting at midnight on `day`."""
    return [
        price(to_utc(day) + timedelta(hours=n), v, **overrides)
        for n, v in enumerate(values)
    ]


def ancillary(ts, reg_up, reg_down, region="AS_SYSTEM_EXP", run="DAM") -> dict:
    return {
        **price(ts, None, run=run),
        "anc_region": region,
        "reg_up": reg_up,
        "reg_down": reg_down,
    }


def award(ts, label, resource="B1", **measures) -> dict:
    start = to_utc(ts)
    return {
        "timestamp": start,
        "date": to_local_date(start),
        "resource_id": resource,
        "market": label,
        "period_length": 60,
        "ingested_at": start,
        **measures,
    }


def capacity(day: str, mw, mwh=None) -> dict:
    return {"date": date.fromisoformat(day), "mw_capacity": mw, "mwh_capacity": mwh}


def area_reading(ts, area="MAIN", **measures) -> dict:
    start = to_utc(ts)
    return {
        "baa_id": area,
        "interval_start_local": start.astimezone(ZONE).isoformat(),
        "interval_start_utc": start,
        **measures,
    }


def version(
    resource, mw, cod, valid_from, valid_to=None, source="LESR", area="MAIN"
) -> dict:
    return {
        "resource_id": resource,
        "energy_source": source,
        "net_dependable_capacity": mw,
        "cod": cod,
        "valid_from": valid_from,
        "valid_to": valid_to,
        "baa_id": area,
    }


def master_list_row(row_no, resource, day="2025-06-30", **overrides) -> dict:
    return {
        "row_no": row_no,
        "snapshot_date": date.fromisoformat(day),
        "resource_id": resource,
        "resource_agg_type": "N",
        "energy_source": "LESR",
        "cod": "2023-01-01",
        **overrides,
    }


def resource_node_row(resource, node, day="2025-06-30") -> dict:
    return {
        "resource_id": resource,
        "node_id": node,
        "snapshot_date": date.fromisoformat(day),
    }
