"""Compare results regardless of row order, with a tolerance for floating-point sums."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query with each table in ``folder`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        # Parquet min/max statistics exclude NaN, so DuckDB would wrongly infer that there are none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table_path in Path(folder).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort rows, using float columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    exact_cols = {n: c for n, c in columns.items() if not pa.types.is_floating(c.type)}
    # A non-round scale factor keeps nearly equal floats away from rounding boundaries.
    rounded_cols = {
        n: pc.round(pc.multiply(c, 1_234_567.89))
        for n, c in columns.items()
        if n not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, including duplicates."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                1e-9,
                1e-8,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
