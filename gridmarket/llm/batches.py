"""Columns that are computed in Python, in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """A text as its bytes, with null as empty. Malformed UTF-8 then cannot break a transfer."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def map_arrow_slices(
    compute: Callable[..., Sequence | pa.Array], returns: str, *inputs: Column
) -> Column:
    """A column of the DDL type ``returns``: ``compute`` of one Arrow array per input.

    It gets ``SLICE_BYTES`` at a time, or one larger row, so its working memory does not depend on
    the session's batch size. Whatever state it keeps lasts for a task.
    """
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slices(batch):
                yield pa.array(compute(*rows.flatten()), arrow_type)
            # A worker outlives its task, and Arrow would hold on to its peak for good.
            pa.default_memory_pool().release_unused()

    run.__name__ = compute.__name__
    packed = struct(*(column.alias(f"_{place}") for place, column in enumerate(inputs)))
    return arrow_udf(run, result_type)(packed)


def map_values(compute: Callable[..., Any], returns: str, *inputs: Column) -> Column:
    """Like ``map_slices`` for a function of one row's values, such as a whole document."""

    def each(*arrays: pa.Array) -> list:
        return list(map(compute, *(array.to_pylist() for array in arrays)))

    each.__name__ = compute.__name__
    return map_arrow_slices(each, returns, *inputs)


def slices(rows: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Halve ``rows`` until each part is within ``SLICE_BYTES`` or a single row."""
    if len(rows) > 1 and rows.nbytes > SLICE_BYTES:
        yield from slices(rows.slice(0, len(rows) // 2))
        yield from slices(rows.slice(len(rows) // 2))
    elif len(rows):
        yield rows


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_bytes``, whatever the session's batch size."""
    held, n_held = [], 0
    for batch in batches:
        for rows in slices(batch):
            held.append(rows)
            if (n_held := n_held + rows.nbytes) >= n_bytes:
                yield pa.concat_batches(held)
                held, n_held = [], 0
    if held:
        yield pa.concat_batches(held)


def to_binary_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of values without nulls end to end, as a view, and the bounds between them."""
    _, offsets, data = (values := values.cast(pa.binary())).buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_binary_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The reverse of ``binary_parts``."""
    buffers = [None, pa.array(bounds).cast(pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def broadcast_model(spark: SparkSession, value: object) -> Broadcast:
    """Give each Python worker one copy of a model, so that what it caches outlasts a task."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


class _SelfContainedPickle:
    """Unpickles as the value itself, also on executors that lack this package."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
