"""Publish a review's key-drivers report and chart datasets together as a single release."""

from __future__ import annotations

from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from gridmarket.edition import CURRENT_PERIOD, REFERENCE_PERIOD, YEAR_TO_DATE
from gridmarket.operators.frames import union_by_name
from gridmarket.periods import Period
from gridmarket.plans import charts, report
from gridmarket.session import checkpoint, resolve_output_dir, run_concurrently
from gridmarket.sources.datasets import STORED_TABLES
from gridmarket.sources.export import read_csv, write_csv, write_csv_parts
from gridmarket.sources.publication import Publication
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.warehouse import Source


class ExportSpec(NamedTuple):
    """A dataset's relative path within a release and its DDL schema, in CSV column order."""

    path: str
    columns: str


_BUILDOUT_SCHEMA = "period_end date, existing_capacity double, new_capacity double"

DATASETS = {
    "driver_table": ExportSpec(
        "report/key_drivers.csv",
        "variable string, units string, ref_value double, curr_value double, pct_change double",
    ),
    "index_lookback": ExportSpec(
        "index/monthly_lookback.csv",
        "month_end date, da_energy double, rt_energy double, ancillary double, average double",
    ),
    "revenue_waterfall": ExportSpec(
        "index/waterfall.csv", "label string, revenues double"
    ),
    "price_extremes": ExportSpec(
        "markets/price_extremes",
        "node string, local_date date, daily_minimum double, daily_maximum double",
    ),
    "new_operational_assets": ExportSpec(
        f"buildout/new_since_{YEAR_TO_DATE.first}",
        "cod date, resource_id string, net_dependable_capacity double, valid_from date, "
        "valid_to date, baa_id string",
    ),
    "fleet_buildout_month": ExportSpec("buildout/fleet_monthly.csv", _BUILDOUT_SCHEMA),
    "fleet_buildout_quarter": ExportSpec(
        "buildout/fleet_quarterly.csv", _BUILDOUT_SCHEMA
    ),
}
MANIFEST = ExportSpec(
    "manifest.csv",
    "dataset string, measure string, n_rows bigint, n_values bigint, value_min double, "
    "value_max double, value_sum double",
)

# The cleaned tables from which the datasets are computed.
SHARED_TABLES = (
    "energy_prices_da",
    "as_prices_da",
    "index_revenue",
    "contracted_volumes",
    "index_capacity",
    "area_load",
    "fuel_mix",
)


def article_release(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    target: str | None = None,
    reference: Period = REFERENCE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Build the report and chart CSV files from the raw tables and publish them as a release.

    The cleaned tables are materialized once in ``store`` for all dates, so a restarted run reuses
    any that were completed. The release is written as the next version of the ``Publication`` at
    ``target``; readers see the previous version until the last file is written. ``reference`` and
    ``current`` are the periods compared by the report and the waterfall.

    Returns the manifest, which is computed from the written files and stored with them. It holds
    the row count, non-null count, min, max and sum for each dataset and numeric column.
    """
    tables = CuratedStore(
        spark, resolve_output_dir(spark, store, "release_store"), source
    )

    def materialize_table(name: str) -> None:
        dataset, market = STORED_TABLES[name]
        tables.cleaned(dataset.name, market and market.name)

    run_concurrently(spark, materialize_table, SHARED_TABLES)
    with Publication(
        spark, resolve_output_dir(spark, target, "release")
    ).new_version() as version_dir:
        common_args = spark, tables, version_dir
        export_jobs = (
            lambda: report.driver_table(*common_args, reference, current),
            lambda: charts.revenue_waterfall(*common_args, reference, current),
            lambda: charts.index_lookback(*common_args),
            lambda: charts.fleet_buildout(*common_args),
            lambda: charts.new_operational_assets(*common_args, write=write_csv_parts),
            lambda: charts.price_extremes(*common_args, write=write_csv_parts),
        )
        run_concurrently(spark, call, export_jobs)
        manifest = checkpoint(
            union_by_name(
                _control_totals(spark, version_dir, name) for name in DATASETS
            )
        )
        write_csv(manifest, f"{version_dir}/{MANIFEST.path}", ["dataset", "measure"])
    return _read(spark, version_dir, MANIFEST)


def read_release(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """Read one of ``DATASETS``, or the 'manifest', from the current release at ``target``."""
    specs = {**DATASETS, "manifest": MANIFEST}
    if dataset not in specs:
        raise ValueError(
            f"unknown dataset {dataset!r}: expected one of {sorted(specs)}"
        )
    return _read(spark, Publication(spark, target).current(), specs[dataset])


def _read(spark: SparkSession, version_dir: str, spec: ExportSpec) -> DataFrame:
    return read_csv(spark, f"{version_dir}/{spec.path}", spec.columns)


def _control_totals(spark: SparkSession, version_dir: str, dataset: str) -> DataFrame:
    """Compute a dataset's manifest rows with one global aggregate, so empty datasets appear too."""
    df = _read(spark, version_dir, DATASETS[dataset])
    measures = (
        struct(
            lit(dataset).alias("dataset"),
            lit(name).alias("measure"),
            count("*").alias("n_rows"),
            count(name).alias("n_values"),
            F.min(name).alias("value_min"),
            F.max(name).alias("value_max"),
            F.sum(name).alias("value_sum"),
        )
        for name, dtype in df.dtypes
        if dtype == "double"
    )
    return df.agg(array(*measures).alias("measures")).select(inline("measures"))
