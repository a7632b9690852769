"""Decode file splits in parallel and derive each file's status from all of its splits.

1. Each file is inspected once. Small files are decoded immediately and large files are split.
2. Approximate split offsets in stored CSV files are aligned to record boundaries, and each packed
   (compressed) split is decompressed into chunks.
3. Splits and chunks are repartitioned to about one split's worth of data per task and decoded.
4. A window over each file's outcomes determines its status, and a join filters out any rows
   already decoded from rejected files.

Rows are staged in shared storage as they are decoded, so no split is held in memory or reread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    last,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from gridmarket.operators.frames import union_by_name
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.session import stage
from gridmarket.sources.csv_records import passages
from gridmarket.sources.decoding import (
    DEFERRED,
    INPUT_COLUMNS,
    OK,
    CHUNK_TYPE,
    REJECTED,
    SplitDecoder,
)
from gridmarket.sources.formats import SPLIT_BYTES, FormatReader
from gridmarket.sources.schemas import TableSchema, parse_text
from gridmarket.sources.storage import open_stored

# Columns that uniquely identify a split within a single ``decode_files`` result.
SPLIT_KEY = ["file_id", "split_number"]

MAX_TASKS = 100_000

_SCAN_RESULT_TYPE = pa.struct({"record_start": pa.int64(), "ends_quoted": pa.bool_()})
_QUOTE_SCANS_TYPE = pa.struct(
    {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE}
)


class DecodeResult(NamedTuple):
    """Decoded rows and split metadata, both with ``SPLIT_KEY`` and the pass-through input columns.

    ``rows`` contains the records of accepted files: the typed schema columns, the
    ``row_position`` within the file, and any undeclared columns in the string map ``extra``.
    ``splits`` contains each ``split``, its ``n_rows``, and its file's ``status`` and ``reason``.
    """

    rows: DataFrame
    splits: DataFrame


def decode_files(
    files: DataFrame,
    schema: TableSchema,
    formats: FormatReader | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DecodeResult:
    """Decode files given by ``file_name`` and ``content`` or ``path``, in parallel across splits.

    If any split is rejected, the whole file is rejected with the first such split's reason. If an
    input row lists ``splits`` from an earlier result, only those splits are decoded.
    """
    if split_bytes < 1:
        raise ValueError(f"a split needs at least one byte, not {split_bytes}")
    formats = formats or FormatReader(
        workbooks=not schema.is_feed, compressed=not schema.is_feed
    )
    keep_extra = not (schema.is_feed or formats.reports)
    decoder = SplitDecoder(
        list(schema.columns), schema.required, formats, keep_extra, split_bytes
    )
    source_col = "content" if "content" in files.columns else "path"
    # The files compress so well that a normal-sized scan partition can take minutes to decode.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if source_col == "content" and files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_name")
    files = files.withColumn("file_id", monotonically_increasing_id())
    passthrough_cols = files.drop(*INPUT_COLUMNS).columns

    decoded = _run_decode_stage(files, decoder, schema)
    status = col("outcome.status")
    is_partial_failure = (status == REJECTED) & (col("outcome.n_rows") > 0)
    chunk_count = coalesce("outcome.split.n_pieces", lit(0))
    is_plain, is_packed = (
        (status == DEFERRED) & cond for cond in (chunk_count == 0, chunk_count > 0)
    )
    totals = decoded.agg(
        *map(count_if, (is_plain, is_packed, is_partial_failure)), F.sum(chunk_count)
    )
    n_plain, n_packed, n_partial_failures, n_chunks = totals.first()

    def select_deferred(condition: Column) -> DataFrame:
        return decoded.where(condition).select(
            *passthrough_cols, f"outcome.{source_col}", "outcome.split"
        )

    deferred_dfs = []
    if n_plain:
        plain_splits = (
            _align_to_record_boundaries(select_deferred(is_plain), n_plain)
            if source_col == "path"
            else select_deferred(is_plain)
        )
        deferred_dfs.append(
            _wrap_split_in_array(_repartition_splits(plain_splits, n_plain)).withColumn(
                "piece_number", lit(0)
            )
        )
    if n_packed:
        deferred_dfs.append(
            _explode_packed_splits(
                _wrap_split_in_array(
                    _repartition_splits(select_deferred(is_packed), n_packed)
                ),
                decoder,
                n_chunks,
            )
        )
    results = decoded.withColumn("piece_number", lit(0))
    if deferred_dfs:
        deferred_results = _run_decode_stage(
            union_by_name(deferred_dfs), replace(decoder, defers=False), schema
        )
        results = results.unionByName(deferred_results)

    rows = results.where(status.isNull()).drop("outcome")
    splits = (
        results.where(status != DEFERRED)
        .select(*passthrough_cols, "split_number", "piece_number", "outcome.*")
        .drop("content", "path")
    )
    if deferred_dfs or n_partial_failures:
        rows, splits = _apply_file_status(rows, splits)
    return DecodeResult(rows.drop("piece_number"), splits.drop("piece_number"))


def _repartition_splits(splits: DataFrame, n_splits: int) -> DataFrame:
    return splits.repartition(min(n_splits, MAX_TASKS))


def _wrap_split_in_array(splits: DataFrame) -> DataFrame:
    return splits.withColumn("splits", array("split")).drop("split")


def _explode_packed_splits(
    packed_splits: DataFrame, decoder: SplitDecoder, n_chunks: int
) -> DataFrame:
    """Decompress packed splits into chunks and stream them into a round-robin shuffle.

    The target partition is derived from the chunk number, so it is stable under recomputation.
    """
    output_schema = StructType(list(packed_splits.schema)).add(
        "piece_number", "integer"
    )
    chunks = packed_splits.mapInArrow(
        decoder.unpack, output_schema.add("piece", from_arrow_type(CHUNK_TYPE))
    )
    n_tasks = min(n_chunks, MAX_TASKS)
    partition_key = F.hash("file_name", "splits").cast("long") + col("piece_number")
    return chunks.repartitionById(
        n_tasks, pmod(partition_key, lit(n_tasks)).cast("int")
    )


def _run_decode_stage(
    files: DataFrame, decoder: SplitDecoder, schema: TableSchema
) -> DataFrame:
    passthrough_df = files.drop(*INPUT_COLUMNS)
    record = col("record")
    output_schema = StructType(
        [*passthrough_df.schema, *from_arrow_schema(decoder.added)]
    )
    typed_df = files.mapInArrow(decoder, output_schema).select(
        *passthrough_df.columns,
        "outcome",
        coalesce(record["_split"], "outcome.split.number").alias("split_number"),
        *(
            parse_text(record[name], dtype).alias(name)
            for name, dtype in schema.columns.items()
        ),
        record["_position"].alias("row_position"),
        record["_extra"].alias("extra"),
    )
    return stage(typed_df)


def _align_to_record_boundaries(splits: DataFrame, n_splits: int) -> DataFrame:
    """Align approximate split offsets to record boundaries without reading a file in one task.

    A line break ends a record only outside quotes, so each split is scanned for both initial quote
    states. A split either resets the state to a known value, toggles it or leaves it unchanged.
    The state at the start of a split is therefore the last reset value plus any toggles since.
    """
    unaligned_splits = splits.where("split.is_rough")
    if unaligned_splits.isEmpty():
        return splits
    output_schema = StructType(list(splits.schema)).add(
        "passages", from_arrow_type(_QUOTE_SCANS_TYPE)
    )
    unquoted_scan = col("passages.outside")
    quoted_scan = col("passages.inside")
    file_window = Window.partitionBy("file_id").orderBy("split.number")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle = (unquoted_scan.ends_quoted & ~quoted_scan.ends_quoted).cast("int")
    reset_state = when(
        unquoted_scan.ends_quoted == quoted_scan.ends_quoted,
        quoted_scan.ends_quoted.cast("int"),
    )
    last_reset = last(reset_state + col("n_flips"), ignorenulls=True).over(
        preceding_window
    )
    starts_quoted = (coalesce(last_reset, lit(0)) + col("n_flips") - toggle) % 2 == 1
    start = (
        when(col("split.number") == 0, col("split.start"))
        .when(starts_quoted, quoted_scan.record_start)
        .otherwise(unquoted_scan.record_start)
    )
    aligned_split = (
        col("split").withField("start", col("_start")).withField("end", col("_end"))
    )
    return (
        _repartition_splits(unaligned_splits, n_splits)
        .mapInArrow(_add_quote_scans, output_schema)
        .withColumn("n_flips", F.sum(toggle).over(file_window))
        .withColumn("_start", start)
        .where(isnotnull("_start"))
        .withColumn("_end", coalesce(lead("_start").over(file_window), "split.size"))
        .withColumn("split", aligned_split.withField("is_rough", lit(False)))
        .select(*splits.columns)
        .unionByName(splits.where("NOT split.is_rough"))
    )


def _add_quote_scans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scans = []
        for path, split in zip(batch["path"].to_pylist(), batch["split"].to_pylist()):
            with open_stored(path) as stream:
                scans.append(passages(stream, split["start"], split["end"]))
        yield batch.append_column("passages", pa.array(scans, _QUOTE_SCANS_TYPE))


def _apply_file_status(rows: DataFrame, outcomes: DataFrame) -> DecodeResult:
    """Propagate file status to splits, drop rows of rejected files and renumber the rest per file.

    A packed split has one outcome per chunk; these are aggregated into a single row.
    """
    join_keys = [*SPLIT_KEY, "piece_number"]
    file_window = Window.partitionBy("file_id")
    sort_key = struct("split_number", "piece_number")
    first_reason = min_by("reason", when(col("status") == REJECTED, sort_key)).over(
        file_window
    )
    outcomes = outcomes.withColumns(
        {
            "status": when(first_reason.isNotNull(), REJECTED).otherwise(col("status")),
            "reason": first_reason,
            "_before": F.sum("n_rows").over(file_window.orderBy(sort_key))
            - col("n_rows"),
        }
    )
    adjustments = outcomes.where(col("n_rows") > 0).select(
        *join_keys, "_before", (col("status") != OK).alias("_is_withdrawn")
    )
    adjustments = measure(adjustments.where("_is_withdrawn OR _before > 0"))
    accepted_rows = (
        dimension_join(rows, adjustments, join_keys, "left")
        .where(~col("_is_withdrawn").eqNullSafe(True))
        .withColumn("row_position", col("row_position") + coalesce("_before", lit(0)))
    )
    split_row_count = F.sum("n_rows").over(Window.partitionBy(*SPLIT_KEY))
    splits = outcomes.withColumn("n_rows", split_row_count).where("piece_number = 0")
    return DecodeResult(accepted_rows.select(*rows.columns), splits.drop("_before"))
