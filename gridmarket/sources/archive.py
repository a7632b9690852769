"""Client for the grid operator's report archive, which serves daily reports as zipped CSV."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    inline,
    lit,
    replace,
    struct,
)
from pyspark.sql.types import StructType

from gridmarket.operators.resampling import date_spine
from gridmarket.periods import DateRange
from gridmarket.sources import schemas
from gridmarket.sources.schemas import TableSchema

# Takes request parameters and a timeout in seconds, and returns the zip archive's bytes.
Fetch = Callable[[Mapping[str, str], float], bytes]


class ReportSpec(NamedTuple):
    queryname: str
    version: int
    schema: TableSchema


# The archive's query name and version for each report.
REPORTS = {
    "resource_node": ReportSpec("ATL_RESOURCE", 1, schemas.RESOURCE_NODES),
    "master_list": ReportSpec("ATL_GEN_CAP_LST", 4, schemas.MASTER_LIST),
}

# Request parameters that select CSV output (result format 6) and all resources.
DEFAULT_PARAMETERS = {
    "resultformat": "6",
    "resource_id": "ALL",
    "agge_type": "ALL",
    "resource_type": "ALL",
}

# The archive's days start at this UTC time, regardless of daylight saving time.
DAY_START_SUFFIX = "T07:00-0000"

# Per-request timeout and maximum number of concurrent requests.
DEFAULT_TIMEOUT_SECONDS = 120.0
DEFAULT_CONCURRENCY = 8


@dataclass(frozen=True)
class HttpArchive:
    """A ``Fetch`` implementation that sends GET requests to the archive at ``url``.

    The timeout applies to the entire response, so a slowly streaming download is aborted.
    """

    url: str

    def address(self, parameters: Mapping[str, str]) -> str:
        return f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(parameters, safe=':')}"

    def __call__(self, parameters: Mapping[str, str], timeout: float) -> bytes:
        deadline = time.monotonic() + timeout
        content = bytearray()
        with urlopen(self.address(parameters), timeout=timeout) as response:
            while time.monotonic() < deadline:
                if not (chunk := response.read1()):
                    return bytes(content)
                content += chunk
        raise TimeoutError(f"no whole answer within {timeout} seconds")


def _format_day_start(day: Column) -> Column:
    return concat(replace(day.cast("string"), lit("-")), lit(DAY_START_SUFFIX))


def build_report_requests(
    spark: SparkSession, reports: Sequence[str], dates: DateRange
) -> DataFrame:
    """Build one row of request parameters per ``report`` and ``request_date``."""
    if not reports or any(report not in REPORTS for report in reports):
        raise KeyError(
            f"unknown report in {list(reports)}: expected some of {sorted(REPORTS)}"
        )
    report_structs = (
        struct(
            lit(report), lit(REPORTS[report].queryname), lit(REPORTS[report].version)
        )
        for report in dict.fromkeys(reports)
    )
    day = col("local_date")
    return (
        date_spine(spark, dates)
        .select(
            day, inline(array(*report_structs)).alias("report", "queryname", "version")
        )
        .select(
            "report",
            day.alias("request_date"),
            "queryname",
            "version",
            _format_day_start(day).alias("startdatetime"),
            _format_day_start(date_add(day, 1)).alias("enddatetime"),
        )
    )


def fetch_responses(
    requests: DataFrame,
    fetch: Fetch,
    timeout: float,
    concurrency: int,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Send the requests from ``concurrency`` tasks and append ``error`` and ``content`` columns.

    Each task sends its requests sequentially, timing each out after ``timeout`` seconds.
    ``parameters`` are added to every request.
    """
    param_cols = ("queryname", "version", "startdatetime", "enddatetime")
    common_params = {**DEFAULT_PARAMETERS, **(parameters or {})}

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, request in enumerate(batch.to_pylist()):
                request_params = {name: str(request[name]) for name in param_cols}
                content, error = _fetch_with_timeout(
                    fetch, {**request_params, **common_params}, timeout
                )
                result = batch.slice(i, 1).append_column(
                    "error", pa.array([error], pa.string())
                )
                yield result.append_column("content", pa.array([content], pa.binary()))

    output_schema = (
        StructType(list(requests.schema))
        .add("error", "string")
        .add("content", "binary")
    )
    return requests.repartition(concurrency, "report", "request_date").mapInArrow(
        fetch_partition, output_schema
    )


def _fetch_with_timeout(
    fetch: Fetch, parameters: Mapping[str, str], timeout: float
) -> tuple[bytes | None, str | None]:
    """Call ``fetch`` on a daemon thread, so that the timeout is enforced even if it hangs.

    A timed-out call gets a grace period of another ``timeout`` seconds to close its connection
    before the next request can be sent.
    """
    future: Future[bytes] = Future()

    def run_fetch() -> None:
        try:
            future.set_result(bytes(fetch(parameters, timeout)))
        except Exception as error:
            future.set_exception(error)

    worker = threading.Thread(target=run_fetch, daemon=True)
    worker.start()
    worker.join(timeout)
    if not future.done():
        worker.join(timeout)
        return None, f"TimeoutError: no answer within {timeout} seconds"
    if error := future.exception():
        return None, f"{type(error).__name__}: {error}"
    return future.result(), None
