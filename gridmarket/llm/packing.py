"""Pack documents into training sequences without splitting any that fit in a single sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Documents are tokenized and
split into pieces once. Only the histogram of piece lengths is collected to the driver, where
``bin_packing`` builds a plan for the whole corpus. Each piece is then assigned a position in the
plan by its rank among pieces of the same length. Pieces that fill a whole sequence are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridmarket.llm.batches import (
    to_binary_buffers,
    map_arrow_slices,
    broadcast_model,
    to_utf8_bytes,
)
from gridmarket.llm.bin_packing import (
    NUM_SIZE_GROUPS,
    SMALL_PIECE_RATIO,
    Placement,
    plan_packing,
)
from gridmarket.llm.encoding import ID_TYPE, Encoder
from gridmarket.session import stage

SEQUENCE_TOKENS = 1_024

# Pieces of the same length are ranked in slices, sized so that each task gets about this many.
_SLICES_PER_TASK = 8


def pack_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build training sequences: ``cut_documents``, ``place_pieces``, ``assemble_sequences``."""
    placed_pieces = place_pieces(
        cut_documents(docs, encoder, end_id, capacity), capacity
    )
    return assemble_sequences(placed_pieces, capacity)


def cut_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, the index ``piece``, ``start``, ``length`` and the
    packed token ``ids``. Each document is encoded in full and terminated with ``end_id``. One that
    exceeds ``capacity`` is split into pieces of exactly that many tokens, except for the first
    piece, which holds the remainder.

    A null or empty text yields one piece containing only ``end_id``. Runtime and memory are linear
    in text length. Every row is treated as a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError(
            f"a sequence needs room for at least one token, not {capacity}"
        )
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    bytes_per_id = ID_TYPE.itemsize
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_piece = capacity * bytes_per_id

    def split_ids(ids: bytes) -> list[bytes]:
        ends = reversed(range(len(ids), 0, -bytes_per_piece))
        return [ids[start:end] for start, end in pairwise([0, *ends])]

    def encode_and_split(contents: pa.BinaryArray) -> list[list[bytes]]:
        return [
            split_ids(ids + end_id_bytes)
            for ids in broadcast_encoder.value.encode(contents).to_pylist()
        ]

    piece_index = col("piece")
    start = when(
        piece_index > 0, col("n_first") + (piece_index.cast("long") - 1) * capacity
    ).otherwise(0)
    return (
        docs.select(
            "doc_id",
            map_arrow_slices(
                encode_and_split, "array<binary>", to_utf8_bytes("text")
            ).alias("pieces"),
        )
        .withColumn(
            "n_first", (octet_length(col("pieces")[0]) / bytes_per_id).cast("long")
        )
        .select("doc_id", "n_first", posexplode_outer("pieces").alias("piece", "ids"))
        .withColumn("length", (octet_length("ids") / bytes_per_id).cast("long"))
        .select("doc_id", "piece", start.alias("start"), "length", "ids")
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    n_size_groups: int = NUM_SIZE_GROUPS,
    small_piece_ratio: float = SMALL_PIECE_RATIO,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` at which its ``length`` tokens start.

    Sequences hold at most ``capacity`` tokens and have no gaps; ``plan_packing`` determines how
    many are needed. Sequence ids are not consecutive. Pieces of equal length are ordered by row
    hash, which mixes the corpus, and duplicate rows each get their own position. All other columns
    are preserved. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
        xxhash64(struct("*")).alias("draw"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = stage(rows)
    is_full = col("length") == capacity
    length_counts = dict(rows.filter(~is_full).groupBy("length").count().take(capacity))
    plan = plan_packing(length_counts, capacity, n_size_groups, small_piece_ratio)

    # Plan size is bounded by the capacity and the number of size groups, regardless of piece count.
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )
    relative_rank = col("rank") - col("first_rank")
    partial_pieces = (
        _rank_within_length(rows.filter(~is_full), length_counts)
        .join(broadcast(placements), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("n_pieces")))
        .select(
            "row",
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence")),
            col("offset") + relative_rank % col("per_sequence") * col("length"),
        )
    )
    full_pieces = rows.filter(is_full).select(
        "row", col("serial") + plan.n_sequences, lit(0)
    )
    placed_pieces = partial_pieces.union(full_pieces).toDF(
        "row", "sequence_id", "offset"
    )
    return placed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each ``sequence_id`` with its ``token_ids`` and its pieces' ``doc_ids``/``offsets``.

    The offsets mark the boundaries where attention must reset. Sequences are not padded.
    """

    def unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
        data, byte_offsets = to_binary_buffers(packed)
        return pa.ListArray.from_arrays(
            byte_offsets // ID_TYPE.itemsize, data.view("<i4")
        )

    piece = struct("offset", "doc_id", "ids")
    is_full = col("length") == capacity
    sorted_pieces = sort_array(collect_list(piece)).alias("pieces")
    pieces = col("pieces")
    grouped_pieces = (
        placed_pieces.filter(~is_full)
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    concatenated_ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped_pieces.union(
        placed_pieces.filter(is_full).select("sequence_id", array(piece))
    ).select(
        "sequence_id",
        map_arrow_slices(unpack_ids, "array<int>", concatenated_ids).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _rank_within_length(rows: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Add each row's zero-based ``rank`` among rows of the same length.

    Frequent lengths are salted into multiple slices to avoid skew. The total number of slices is at
    most the number of distinct lengths plus ``_SLICES_PER_TASK`` per task.
    """
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = 1 + sum(length_counts.values()) // (_SLICES_PER_TASK * n_tasks)
    lengths, counts = np.array(list(length_counts.items()), np.int64).reshape(-1, 2).T
    slices_per_length = pa.table(
        {"length": lengths, "n_slices": 1 + counts // rows_per_slice}
    )
    slice_key = ["length", "slice"]
    sliced = rows.join(
        broadcast(rows.sparkSession.createDataFrame(slices_per_length)), "length"
    )
    sliced = sliced.withColumn("slice", pmod("draw", "n_slices"))
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    slice_offsets = (
        sliced.groupBy(*slice_key)
        .count()
        .select(*slice_key, n_preceding.alias("before"))
    )
    return (
        sliced.withColumn(
            "within", row_number().over(Window.partitionBy(*slice_key).orderBy("draw"))
        )
        .join(broadcast(slice_offsets), slice_key)
        .select("row", "length", (col("before") + col("within") - 1).alias("rank"))
    )
