"""Export results as CSV files for charting."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gridmarket.session import resolve_output_dir
from gridmarket.sources.filesystem import FileSystem, escape_glob
from gridmarket.sources.publication import Publication
from gridmarket.sources.schemas import quoted

log = logging.getLogger(__name__)

# Chart headings for the index's service groups, in stacking order.
SERVICE_HEADINGS = {
    "da_energy": "Day-Ahead Energy",
    "rt_energy": "Real-Time Energy",
    "ancillary": "Ancillary Services",
}

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Empty fields are null with any ``nullValue``, but the default also nulls quoted empty strings.
_CSV_READ_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\0",
    "mode": "FAILFAST",
}

# Each task commits its own part file. By default the driver would rename them sequentially.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def chart_layout(
    df: DataFrame, axis_cols: Sequence[str], headings: Mapping[str, str] | None = None
) -> list[Column]:
    """Return the columns of ``df`` aliased and ordered for a chart, with ``axis_cols`` first.

    If there are service groups they come next, in stacking order, and the rest follow sorted by
    heading. Otherwise the columns keep their order.
    """
    aliases = (
        {name: name for name in df.columns} | SERVICE_HEADINGS | dict(headings or {})
    )
    service_cols = [name for name in SERVICE_HEADINGS if name in df.columns]
    other_cols = [
        name for name in df.columns if name not in (*axis_cols, *service_cols)
    ]
    if service_cols:
        other_cols.sort(key=aliases.get)
    return [
        quoted(name).alias(aliases[name])
        for name in (*axis_cols, *service_cols, *other_cols)
    ]


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Write ``columns`` sorted by ``order`` to the single file ``path``, creating parent folders.

    The write runs in one task, so use it for reports whose size grows only with the date range.
    Checkpoint ``df`` first, or ``coalesce(1)`` also collapses its last stage into that task.
    """
    spark = df.sparkSession
    tmp_dir = resolve_output_dir(spark, None, "csv")
    single_partition_df = df.coalesce(1).sortWithinPartitions(*order)
    single_partition_df.select(*columns).write.options(**CSV_OPTIONS).csv(tmp_dir)
    (part,) = (
        name
        for name in FileSystem(spark, tmp_dir).names(tmp_dir)
        if name.endswith(".csv")
    )
    FileSystem(spark, path).copy(f"{tmp_dir}/{part}", path)
    log.info("wrote %s", path)


def write_csv_parts(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Write a result of any size to the new folder ``path`` as part files numbered in sort order.

    Part files become visible as their tasks finish, so the folder should belong to a
    ``Publication``. ``df`` is evaluated twice, so checkpoint it first if it is expensive.
    """
    sorted_df = df.orderBy(*order).select(*columns)
    sorted_df.write.options(**CSV_OPTIONS, **_COMMITTER_V2_OPTIONS).csv(path)


def publish_csv_parts(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Write CSV part files as the next version of the ``Publication`` at ``path``.

    All parts are published atomically, so an interrupted write leaves the previous export intact.
    """
    with Publication(df.sparkSession, path).new_version() as folder:
        write_csv_parts(df, folder, order, columns)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported file or folder of part files, matching columns to ``schema`` by position."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **_CSV_READ_OPTIONS)
        .csv(escape_glob(path))
    )
