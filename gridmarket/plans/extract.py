"""Extract a date range of raw datasets from a SQL warehouse, with control totals for validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from gridmarket.edition import YEAR_TO_DATE
from gridmarket.functions import clock
from gridmarket.operators.frames import union_by_name
from gridmarket.periods import DateRange
from gridmarket.plans.reads import get_time_column
from gridmarket.session import resolve_output_dir, run_concurrently
from gridmarket.sources.datasets import STORED_TABLES
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import CatalogWarehouse, SqlWarehouse

# Maps each extractable dataset to the measure column used for its control totals.
MEASURE_COLUMNS = {
    "energy_prices_da": "lmp",
    "energy_prices_rt": "lmp",
    "as_prices_da": "reg_up",
    "as_prices_rt": "reg_up",
    "index_capacity": "mw_capacity",
    "contracted_volumes": "volume_mw",
    "index_price": "price",
    "index_revenue": "revenue",
    "index_volume": "volume_mw",
}


def warehouse_sql_extract(
    spark: SparkSession,
    source: SqlWarehouse | str,
    target: str | None = None,
    datasets: Sequence[str] = tuple(MEASURE_COLUMNS),
    dates: DateRange = YEAR_TO_DATE,
) -> DataFrame:
    """Land each dataset unchanged and sorted by time, and return its daily control totals.

    Each range is read with a SQL query. If ``source`` is a directory, its tables are first
    registered in the catalog. Each run overwrites ``extract/<dataset>`` at ``target``, so reruns
    are idempotent. The totals are computed from the written files and treat NaN as missing.
    """
    if not datasets or any(name not in MEASURE_COLUMNS for name in datasets):
        raise ValueError(
            f"unknown dataset in {list(datasets)}: expected some of {list(MEASURE_COLUMNS)}"
        )
    if not isinstance(source, SqlWarehouse):
        table_names = {STORED_TABLES[name][0].schema.name for name in datasets}
        source = CatalogWarehouse.over_folder(spark, str(source), table_names)
    output_dir = resolve_output_dir(spark, target, "extract")

    def extract_dataset(name: str) -> DataFrame:
        dataset, market = STORED_TABLES[name]
        raw_df = source.extract(dataset, market, dates)
        table = Table(spark, f"{output_dir}/extract/{name}")
        table.replace(raw_df, [get_time_column(raw_df)])
        time_col = dataset.raw_time
        return dataset.schema.conform(table.read()).select(
            lit(name).alias("dataset"),
            (
                col(time_col)
                if dataset.schema.columns[time_col] == "date"
                else clock.utc_date(time_col)
            ),
            MEASURE_COLUMNS[name],
        )

    extracted_dfs = run_concurrently(spark, extract_dataset, dict.fromkeys(datasets))
    return (
        union_by_name(
            df.toDF("dataset", "data_date", "measure") for df in extracted_dfs
        )
        .groupBy("dataset", "data_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("measure")).alias("n_missing"),
            F.min("measure").alias("measure_min"),
            F.max("measure").alias("measure_max"),
            F.sum("measure").alias("measure_sum"),
        )
    )
