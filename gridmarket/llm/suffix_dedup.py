"""Remove long passages that occur earlier in the corpus, using a sparse suffix array.

1. Select the minimiser of every window of ``min_words`` words: the position whose leading n-gram,
   its head, has the lowest hash. Identical windows select the same relative position, and
   overlapping windows mostly share a minimiser, so about one suffix in eighteen is retained.
2. Drop suffixes whose head is unique, since they cannot match. Sort the rest across the cluster,
   each truncated to the words of the windows that selected it.
3. Compare adjacent suffixes to extend each match to the right, then use the words before the head
   to extend it to the left until it spans a window.

The array is partitioned by head, which needs no sampling pass. Hot heads are salted in proportion
to their count, so a passage in a third of all documents is spread over many tasks. Matches that may
cross block boundaries are resolved afterwards from one row per block, so no duplicate is missed.
Words are compared by their hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from gridmarket.llm.batches import map_values, slices, to_utf8_bytes
from gridmarket.llm.corpus import NULL_ID_SENTINEL, select_keyed_texts
from gridmarket.llm.skew import hint_build_side, estimate_source_bytes
from gridmarket.llm.words import hash_ngrams, mix_hashes, hash_words
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.session import stage

MIN_WORDS = 50

# A head with more occurrences than this is a hot key, salted into buckets of about this size.
SLICE_PLACES = 1_000

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_SUFFIXES_SCHEMA = "array<struct<head:long,position:int,before:binary,after:binary>>"
_MATCHES_SCHEMA = "doc struct<id:long,variant:long>, start int, end int, is_later boolean, head long, print long"
_RESULT_SCHEMA = (
    "n_repeated_words long, n_removed_words long, removed array<struct<start:int,end:int>>, "
    "text string"
)


class _WindowConfig(NamedTuple):
    """The lengths, in words, of a window and of its minimiser's head n-gram."""

    window: int
    head: int

    @property
    def reach(self) -> int:
        """The number of context words around a window's head, left and right combined."""
        return self.window - self.head


def dedup_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages from each document, keeping their first occurrence in the corpus.

    Return ``doc_id``, ``n_repeated_words``, ``n_removed_words``, ``removed`` and ``text`` per row.

    A word is repeated if it lies in ``min_words`` consecutive words that also occur elsewhere, and
    removed if they occur earlier: in a document with a lower id or earlier in the same one. Words
    are split on ASCII whitespace and compared exactly. ``removed`` lists the passages removed from
    ``text`` as half-open (start, end) ranges of code points.

    Null, empty and short texts are unchanged. Time and memory are linear in a text's length.
    Duplicate rows and null or duplicate ids follow ``corpus.document_key``. Other columns are
    ignored, and empty input gives empty output.
    """
    if min_words < 2:
        raise ValueError(f"a passage needs at least two words, not {min_words}")
    config = _WindowConfig(min_words, max(1, min_words // 3))
    # Both joins on the texts need exactly these columns, so Spark reuses one shuffle for the two.
    texts = select_keyed_texts(docs).drop("doc_id")
    doc_id = nullif("doc.id", lit(NULL_ID_SENTINEL)).cast(
        docs.schema["doc_id"].dataType
    )
    unique_minimisers, hot_heads = _count_heads(texts, config)
    suffixes = _build_suffixes(texts, unique_minimisers, config)
    ranges = (
        _resolve_cross_block_matches(
            _compare_adjacent_suffixes(suffixes, hot_heads, config)
        )
        .repartition("doc")
        .groupBy("doc")
        .agg(
            collect_list(array("start", "end", col("is_later").cast("int"))).alias(
                "ranges"
            )
        )
    )
    deduped = map_values(
        _cut,
        _RESULT_SCHEMA,
        when(isnotnull("ranges"), to_utf8_bytes("text")),
        col("ranges"),
    )
    return (
        texts.join(hint_build_side(ranges, estimate_source_bytes(texts)), "doc", "left")
        .select(doc_id.alias("doc_id"), "text", deduped.alias("cut"))
        .select(
            "doc_id",
            "cut.n_repeated_words",
            "cut.n_removed_words",
            "cut.removed",
            coalesce("cut.text", "text").alias("text"),
        )
    )


def _select_minimisers(
    hashes: np.ndarray, config: _WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimiser's position, its head hash and the first window that selects it.

    The third array has one extra element, the number of windows. Ties go to the leftmost position.
    """
    if len(hashes) < config.window:
        return np.empty(0, int), np.empty(0, np.int64), np.zeros(1, int)
    heads = hash_ngrams(hashes, config.head).view(np.int64)
    # Pack the position into the low 32 bits, so a sliding minimum by doubling also gives the argmin.
    minima = heads >> 32 << 32 | np.arange(len(heads))
    covered = 1
    while covered <= config.reach:
        step = min(covered, config.reach + 1 - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    is_boundary = np.ones(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    (bounds,) = is_boundary.nonzero()
    positions = minima[bounds[:-1]] & 0xFFFFFFFF
    return positions, heads[positions], bounds


def _count_heads(
    texts: DataFrame, config: _WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Find the unique heads and the hot heads from a single count of all heads.

    The first DataFrame has, per ``doc``, the ordinals of minimisers with a unique head (``lone``)
    and whether all of its heads are unique (``all_lone``). Joining these back instead of the shared
    heads avoids shuffling suffixes that cannot match. The second has each hot ``head`` and its
    number of salt buckets, ``n_slices``.
    """

    def extract_heads(content: bytes) -> np.ndarray:
        return _select_minimisers(hash_words(content), config)[1]

    doc_heads = texts.select(
        "doc",
        map_values(extract_heads, "array<long>", to_utf8_bytes("text")).alias("heads"),
    )
    fields = ("id", "variant", "n_heads", "ordinal")
    is_unique = col("n_places") == 1
    head_stats = stage(
        doc_heads.select(
            "doc.*",
            size("heads").alias("n_heads"),
            posexplode_outer("heads").alias("ordinal", "head"),
        )
        .groupBy("head")
        .agg(
            count("ordinal").alias("n_places"),
            *(F.max(name).alias(name) for name in fields),
        )
        .filter(is_unique | (col("n_places") > SLICE_PLACES))
        .select(
            when(is_unique, struct("id", "variant")).alias("doc"),
            when(~is_unique, struct("head", "n_places")).alias("crowd"),
            "n_heads",
            "ordinal",
        )
        .repartition("doc", "crowd")
        .groupBy("doc", "crowd")
        .agg(
            collect_list("ordinal").alias("lone"),
            (count("*") == F.max("n_heads")).alias("all_lone"),
        )
    )
    n_salts = ceil(col("crowd.n_places") / SLICE_PLACES).alias("n_slices")
    return (
        head_stats.filter(isnull("crowd")).drop("crowd"),
        head_stats.filter(isnotnull("crowd")).select("crowd.head", n_salts),
    )


def _build_suffixes(
    texts: DataFrame, unique_minimisers: DataFrame, config: _WindowConfig
) -> DataFrame:
    """Build the suffixes with a shared head, with the words ``after`` and (reversed) ``before``."""

    def extract_shared_suffixes(
        content: bytes, unique_ordinals: list[int] | None
    ) -> list[tuple]:
        hashes = hash_words(content)
        positions, heads, bounds = _select_minimisers(hashes, config)
        words = hashes.astype(np.uint32)
        minimisers = np.column_stack(
            [heads, positions, bounds[:-1], bounds[1:] - 1 + config.window]
        )
        return [
            (
                head,
                pos,
                words[start:pos][::-1].tobytes(),
                words[pos + config.head : end].tobytes(),
            )
            for head, pos, start, end in np.delete(
                minimisers, unique_ordinals or [], axis=0
            ).tolist()
        ]

    suffixes = map_values(
        extract_shared_suffixes, _SUFFIXES_SCHEMA, to_utf8_bytes("text"), col("lone")
    )
    return (
        texts.join(
            hint_build_side(unique_minimisers, estimate_source_bytes(texts)),
            "doc",
            "left",
        )
        .filter(~col("all_lone").eqNullSafe(True))
        .select("doc", suffixes.alias("suffixes"))
        .select("doc", inline_outer("suffixes"))
        .filter(isnotnull("head"))
    )


def _compare_adjacent_suffixes(
    suffixes: DataFrame, hot_heads: DataFrame, config: _WindowConfig
) -> DataFrame:
    def find_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                yield from _find_block_matches(block, config)

    return (
        dimension_join(suffixes, measure(hot_heads), ["head"], "left")
        .repartition("head", pmod(xxhash64("doc", "position"), "n_slices"))
        .sortWithinPartitions("head", "after", "doc", "position")
        .mapInArrow(find_partition_matches, _MATCHES_SCHEMA)
    )


def _find_block_matches(
    block: pa.RecordBatch, config: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the word ranges that are duplicated within one block of the sorted suffix array.

    Hot heads and the block's first and last heads may also occur in other blocks. The first
    occurrence of each of their windows is emitted as unresolved, with its ``head`` and its
    fingerprint (``print``).
    """
    heads = block["head"].to_numpy()
    positions = block["position"].to_numpy()
    (before, n_before), (after, n_after) = (
        _to_padded_matrix(block[side], config.reach) for side in ("before", "after")
    )
    lengths = np.arange(config.reach + 1)

    in_bounds = lengths[:-1] < np.minimum(n_after[1:], n_after[:-1])[:, None]
    is_equal = (after[1:] == after[:-1]) & in_bounds
    lcp = np.where(
        heads[1:] == heads[:-1], np.minimum.accumulate(is_equal, axis=1).sum(axis=1), -1
    )
    # Suffixes with a common prefix of a given length are adjacent and get the same LCP interval id.
    intervals = np.cumsum(np.append(-1, lcp)[:, None] < lengths, axis=0)

    row, n_right = np.nonzero(
        (lengths <= n_after[:, None]) & (lengths[::-1] <= n_before[:, None])
    )
    n_left = config.reach - n_right
    right_keys = intervals[row, n_right] * len(lengths) + n_right
    left_hashes = _compute_prefix_hashes(before)[row, n_left]
    doc_rank, doc_row = _ranks(block["doc"])
    locations = doc_rank[row] << 32 | positions[row] - n_left

    order = np.lexsort((locations, left_hashes, right_keys))
    row = row[order]
    n_right = n_right[order]
    locations = locations[order]
    left_hashes = left_hashes[order]
    same_window = (np.diff(right_keys[order]) == 0) & (np.diff(left_hashes) == 0)
    is_first = np.append(True, ~same_window)
    window_id = np.cumsum(is_first) - 1
    is_later = locations > locations[is_first][window_id]
    has_later = locations < locations[np.append(~same_window, True)][window_id]

    def build_match_batch(
        starts: np.ndarray, ends: np.ndarray, later: bool, *window_key: np.ndarray
    ):
        columns = [
            block["doc"].take(doc_row[starts >> 32]),
            starts.astype(np.int32),
            ends.astype(np.int32),
            np.full(len(starts), later),
            *(window_key or [pa.nulls(len(starts), pa.int64())] * 2),
        ]
        return pa.record_batch(
            columns, ["doc", "start", "end", "is_later", "head", "print"]
        )

    for later, mask in ((True, is_later), (False, is_first & has_later)):
        yield build_match_batch(
            *_merged(locations[mask], locations[mask] + config.window), later
        )
    is_hot = block["n_slices"].is_valid().to_numpy(zero_copy_only=False)
    is_unresolved = is_first & (is_hot | np.isin(heads, heads[[0, -1]]))[row]
    row = row[is_unresolved]
    n_right = n_right[is_unresolved]
    starts = locations[is_unresolved]
    fingerprints = (
        mix_hashes(left_hashes[is_unresolved])
        + _compute_prefix_hashes(after)[row, n_right]
    )
    yield build_match_batch(
        starts, starts + config.window, False, heads[row], fingerprints.view(np.int64)
    )


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Compare unresolved windows across blocks.

    Other rows pass through, partitioned by a hash of their location to avoid skew.
    """
    location = struct("doc", "start")
    same_window = Window.partitionBy("head", coalesce("print", xxhash64(location)))
    first = F.min(location).over(same_window)
    last = F.max(location).over(same_window)
    is_unresolved = isnotnull("print")
    return matches.select(
        "doc",
        "start",
        "end",
        (col("is_later") | (is_unresolved & (location > first))).alias("is_later"),
        (~is_unresolved | (first < last)).alias("is_repeated"),
    ).filter("is_repeated")


def _cut(content: bytes | None, ranges: list[list[int]] | None) -> tuple:
    """Count the words in (start, end, is_later) ranges and remove later occurrences from the text."""
    if not ranges:
        return 0, 0, [], None
    starts, ends, is_later = np.array(ranges).T
    n_repeated = -np.subtract(*_merged(starts, ends)).sum()
    starts, ends = _merged(starts[is_later == 1], ends[is_later == 1])
    if not len(starts):
        return n_repeated, 0, [], None
    text = content.decode(errors="replace")
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    removed = [
        (word_spans[start][0], word_spans[end - 1][1])
        for start, end in zip(starts, ends)
    ]
    bounds = [0, *(offset for passage in removed for offset in passage), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return n_repeated, (ends - starts).sum(), removed, remaining


def _to_padded_matrix(
    packed: pa.BinaryArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into a zero-padded matrix and return it with each row's length."""
    rows = packed.to_pylist()
    matrix = np.array(rows, f"S{4 * width}").view(np.uint32).reshape(len(rows), width)
    return matrix, np.fromiter(map(len, rows), int, len(rows)) // 4


def _compute_prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Return a matrix whose column ``n`` holds a hash of each row's first ``n`` words."""
    hashes = np.ones((words.shape[1] + 1, len(words)), np.uint64)
    for n, column in enumerate(words.T):
        hashes[n + 1] = mix_hashes(hashes[n] + column)
    return hashes.T


def _ranks(docs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each row's document and a representative row index per rank."""
    ids, variants = (field.to_numpy() for field in docs.flatten())
    order = np.lexsort((variants, ids))
    is_new = np.append(
        True, (np.diff(ids[order]) != 0) | (np.diff(variants[order]) != 0)
    )
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks, order[is_new]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )
