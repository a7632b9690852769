"""Command-line interface. Run with ``python -m gridmarket COMMAND`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession

from gridmarket.edition import CURRENT_PERIOD, FLEET_HISTORY, REFERENCE_PERIOD
from gridmarket.jobs import discover_jobs
from gridmarket.periods import DateRange, Period
from gridmarket.plans import charts, curation, ingestion, release, report
from gridmarket.session import build_session, run_concurrently
from gridmarket.sources.archive import REPORTS, HttpArchive
from gridmarket.sources.datasets import DATASETS, STORED_TABLES
from gridmarket.sources.store import CuratedStore

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        jobs = sorted(discover_jobs().items())
        print(
            "\n".join(
                f"{name:<35}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridmarket").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    arguments.action(spark, arguments).show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridmarket")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs that 'run' knows")

    run = subparsers.add_parser("run", help="run one job with its default arguments")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("source", help="the folder of raw tables")
    run.add_argument(
        "--target", help="where the job keeps its tables, exports or models"
    )
    run.add_argument("--save", help="a new folder to write the result to, as Parquet")
    run.set_defaults(action=_run)

    refresh = subparsers.add_parser("refresh", help="build the cleaned interval tables")
    refresh.add_argument("source", help="the folder of raw tables")
    refresh.add_argument("target", help="the store of cleaned tables")
    refresh.add_argument(
        "--datasets",
        nargs="+",
        choices=curation.INTERVAL_TABLES,
        default=curation.INTERVAL_TABLES,
    )
    refresh_mode = refresh.add_mutually_exclusive_group()
    refresh_mode.add_argument(
        "--rebuild", action="store_true", help="also redo finished tables"
    )
    refresh_mode.add_argument(
        "--month", metavar="YYYY-MM", help="restate one month of finished tables"
    )
    refresh.set_defaults(action=_run_refresh)

    review = subparsers.add_parser(
        "review", help="export the key-drivers report and all charts"
    )
    review.add_argument("source", help="the folder of raw tables")
    review.add_argument("target", help="the folder for the CSV files")
    _add_period_arguments(review)
    review.set_defaults(action=_run_review)

    publish = subparsers.add_parser(
        "release", help="publish the report and charts as one release"
    )
    publish.add_argument("source", help="the folder of raw tables")
    publish.add_argument("store", help="the store of cleaned tables")
    publish.add_argument("target", help="the folder of releases")
    _add_period_arguments(publish)
    publish.set_defaults(action=_run_release)

    load = subparsers.add_parser(
        "load", help="load a dump of large raw files into a cleaned table"
    )
    load.add_argument("dataset", choices=sorted(DATASETS), metavar="dataset")
    load.add_argument("files", help="a CSV, Parquet or zip file, or a folder of them")
    load.add_argument("target", help="the store of cleaned tables")
    load.add_argument(
        "--dates", nargs=2, metavar=("FIRST", "FINAL"), help="FINAL is left out"
    )
    load.set_defaults(action=_run_load)

    backfill = subparsers.add_parser(
        "backfill", help="fetch the operator's daily reports"
    )
    backfill.add_argument("url", help="the address of the report archive")
    backfill.add_argument("target", help="the folder to land the reports in")
    backfill.add_argument("first", help="the first day to request")
    backfill.add_argument(
        "final", nargs="?", help="the day after the last; today by default"
    )
    backfill.add_argument(
        "--reports", nargs="+", choices=sorted(REPORTS), default=sorted(REPORTS)
    )
    backfill.add_argument("--concurrency", type=int, default=2)
    backfill.set_defaults(action=_run_backfill)
    return parser


def _add_period_arguments(parser: argparse.ArgumentParser) -> None:
    for period in (REFERENCE_PERIOD, CURRENT_PERIOD):
        bounds = period.start, period.end
        parser.add_argument(
            f"--{period.name}", nargs=2, metavar=("START", "END"), default=bounds
        )


def _parse_periods(arguments: argparse.Namespace) -> tuple[Period, Period]:
    return Period.of("reference", *arguments.reference), Period.of(
        "current", *arguments.current
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    if arguments.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.job} writes nothing itself; use --save to keep its result"
        )
    options = {"target": arguments.target} if arguments.target else {}
    result_df = job(spark, arguments.source, **options)
    if not arguments.save:
        return result_df
    result_df.write.parquet(arguments.save)
    return spark.read.parquet(arguments.save)


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.month:
        store = CuratedStore(spark, arguments.target, arguments.source)
        for dataset, market in map(STORED_TABLES.get, arguments.datasets):
            store.refresh_month(
                dataset.name, f"{arguments.month}-01", market and market.name
            )
    return curation.refresh_all_datasets(
        spark, arguments.source, arguments.target, arguments.datasets, arguments.rebuild
    )


def _run_review(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    common_args = spark, arguments.source, arguments.target
    reference, current = _parse_periods(arguments)
    fleet_history = DateRange(FLEET_HISTORY.first, DateRange.day(current.end).final)
    exports = (
        lambda: report.driver_table(*common_args, reference, current),
        lambda: charts.revenue_waterfall(*common_args, reference, current),
        lambda: charts.index_lookback(*common_args, start=reference.start),
        lambda: charts.fleet_buildout(*common_args, dates=fleet_history),
        lambda: charts.new_operational_assets(*common_args, since=current.start),
        lambda: charts.price_extremes(*common_args),
    )
    return run_concurrently(spark, call, exports)[0]


def _run_release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = arguments.source, arguments.store, arguments.target
    return release.article_release(spark, *paths, *_parse_periods(arguments))


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    load_args = arguments.files, arguments.dataset, arguments.target
    dates = arguments.dates and DateRange.of(*arguments.dates)
    return ingestion.load_history(spark, *load_args, dates).groupBy().count()


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    status_df = ingestion.backfill_reports(
        spark,
        HttpArchive(arguments.url),
        arguments.target,
        DateRange.of(arguments.first, arguments.final),
        arguments.reports,
        concurrency=arguments.concurrency,
    )
    return status_df.groupBy("report", "status").count().orderBy("report", "status")
