"""Measure vocabulary divergence between a language's sources and find their distinctive terms.

A broken scraper, a spam farm or a mislabelled language shows up as an outlier source. Distance is
the triangular discrimination between smoothed term shares (relative frequencies), computed in
fixed-point integers so that results are deterministic.

1. Texts are deduplicated within each language, keeping the number of copies per source.
2. Each distinct text is tokenized once. Term counts and document frequencies are weighted by the
   number of copies and pre-aggregated before the shuffle.
3. Pairwise distances are computed sparsely. All terms absent from a source have the same share,
   its ``floor``. A pair's distance starts from the two floors, is adjusted using a histogram of
   each source's shares, and is then corrected only for the terms they have in common. Corrections
   are summed in tiles, each pairing two bands of sources, so per-task memory does not grow with
   the number of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridmarket.llm.batches import (
    to_binary_buffers,
    from_binary_buffers,
    rebatch_by_size,
    to_utf8_bytes,
)
from gridmarket.operators.joins import dimension_join, measure, many_to_many_join
from gridmarket.operators.ranking import top_n
from gridmarket.session import stage

# Term shares are stored as integers scaled by this factor.
FIXED_POINT_SCALE = 1_000_000_000

# Bytes of text per block, and the approximate number of per-source counts expanded at a time.
BLOCK_BYTES = 12 * 1024 * 1024
BLOCK_COUNTS = 2_000_000

# Maximum number of sources per deduplicated text row, and per band (one side of a tile).
ROW_SOURCES = 16_384
BAND_SOURCES = 512

_SLICES_PER_TASK = 8

_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = "lang binary, term binary, source binary, n long, n_docs long"

# Byte lookup table: lowercases ASCII letters, maps other ASCII to 0 and keeps non-ASCII bytes.
_TERM_BYTE_TABLE = np.array(
    [byte if byte >= 128 else (byte | 32) * chr(byte).isalpha() for byte in range(256)],
    np.uint8,
)


def audit_sources(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source`` as ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the V terms that appear in at least ``min_documents`` of its documents. A term with n out of N
    occurrences has the share 1 + FIXED_POINT_SCALE * (n + smoothing) / (N + smoothing * V), and the
    divergence between two shares is (p - q)^2 / (p + q). Both are rounded down.

    Part 'pair' ranks the language's other sources by divergence summed over the vocabulary. Part
    'term' ranks by divergence the ``top_terms`` terms that occur in the source with a higher share
    than in the language overall. Ranking is by descending value, then by the item's byte order.

    A null text, language or source is treated as an empty string, and sources with no terms are
    still compared. Runtime is linear in text length. Duplicate rows are each counted. Other
    columns, including the id, are ignored. Empty input produces an empty result.
    """
    if smoothing < 1:
        raise ValueError(f"smoothing adds at least 1 to each count, not {smoothing}")

    def smoothed_share(n: Column, total_col: str) -> Column:
        """Compute the share as a decimal, since counts above nine billion would overflow a long."""
        numerator = (n + smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
        denominator = greatest(col(total_col) + smoothing * col("n_kept"), lit(1))
        return 1 + call_function("div", numerator, denominator)

    counts = stage(_filter_term_counts(compute_term_counts(docs), min_documents))
    groups = measure(
        _compute_group_sizes(docs, counts).withColumn(
            "floor", smoothed_share(lit(0), "n_terms")
        )
    )
    shares = dimension_join(counts, groups, _GROUP_KEYS, "inner").withColumns(
        {
            "p": smoothed_share(col("n"), "n_terms"),
            "q": smoothed_share(col("n_in_lang"), "n_lang_terms"),
        }
    )
    term_divergence = _chi_square_term(col("p"), col("q")).alias("value")
    overrepresented_terms = shares.filter("p > q").select(
        *_GROUP_KEYS, col("term").alias("item"), term_divergence
    )

    order_by = [desc("value"), col("item")]
    rank = row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order_by))
    ranked_pairs = _compute_pairwise_distances(shares, groups.rows).withColumns(
        {"rank": rank, "part": lit("pair")}
    )
    ranked_terms = top_n(
        overrepresented_terms, _GROUP_KEYS, order_by, top_terms, "rank"
    ).withColumn("part", lit("term"))
    return ranked_pairs.unionByName(ranked_terms).select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and documents (``n_docs``) per language, term and source."""
    partial_counts = collapsed_texts(docs).mapInArrow(_count_terms, _COUNTS_SCHEMA)
    keys = (col(name).cast("string") for name in ("lang", "term", "source"))
    # Document frequencies reuse this shuffle by term. Each block is already pre-aggregated.
    return (
        partial_counts.select(*keys, "n", "n_docs")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``content`` within each ``lang``, with the per-source counts in ``copies``.

    Texts are compared by SHA-256. Duplicates are combined map-side and counted separately from the
    content, so the content is shuffled only once. A text found in more than ``ROW_SOURCES`` sources
    gets additional rows for the remaining sources.
    """
    binary_docs = docs.select(
        *(to_utf8_bytes(name).alias(name) for name in _GROUP_KEYS),
        to_utf8_bytes("text").alias("content"),
    )
    hashed_docs = binary_docs.withColumn("digest", unhex(sha2("content", 256)))
    dedup_keys = ["lang", "digest"]
    copy_counts = (
        hashed_docs.groupBy(*dedup_keys, "source")
        .count()
        .withColumn("band", _assign_band(dedup_keys, ROW_SOURCES))
        .groupBy(*dedup_keys, "band")
        .agg(collect_list(struct("source", "count")).alias("copies"))
    )
    distinct_texts = hashed_docs.groupBy(*dedup_keys).agg(
        first("content").alias("content")
    )
    return distinct_texts.join(copy_counts.hint("merge"), dedup_keys).drop(
        "digest", "band"
    )


def _assign_band(keys: list[str], band_size: int) -> Column:
    """Return a zero-based band index that splits each ``keys`` group every ``band_size`` rows."""
    row_index = row_number().over(Window.partitionBy(*keys).orderBy("source")) - 1
    return floor(row_index / band_size)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield copy-weighted counts for each block of deduplicated texts, by term and then group."""
    for block in rebatch_by_size(batches, BLOCK_BYTES):
        vocab, *term_frequencies = _extract_term_frequencies(block["content"])
        parent_indices = block["copies"].value_parent_indices()
        sources, copy_counts = block["copies"].flatten().flatten()
        langs = block["lang"].take(parent_indices)
        key_codes = (
            column.dictionary_encode().indices.to_numpy() for column in (langs, sources)
        )
        _, group_ids = np.unique(
            np.column_stack(list(key_codes)), axis=0, return_inverse=True
        )

        for term_ids, source_indices, n in _expand_counts_by_source(
            *term_frequencies, np.bincount(parent_indices, minlength=len(block))
        ):
            composite_keys = term_ids * len(group_ids) + group_ids[source_indices]
            sort_order = np.argsort(composite_keys)
            run_starts = np.flatnonzero(np.diff(composite_keys[sort_order], prepend=-1))
            weights = copy_counts.to_numpy()[source_indices[sort_order]]
            first_indices = sort_order[run_starts]
            yield pa.record_batch(
                {
                    "lang": langs.take(source_indices[first_indices]),
                    "term": vocab.take(term_ids[first_indices]),
                    "source": sources.take(source_indices[first_indices]),
                    "n": np.add.reduceat(n[sort_order] * weights, run_starts),
                    "n_docs": np.add.reduceat(weights, run_starts),
                }
            )
        pa.default_memory_pool().release_unused()


def _expand_counts_by_source(
    term: np.ndarray, text: np.ndarray, n: np.ndarray, sources_per_text: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Repeat each text's term counts once per source containing it, yielding bounded chunks."""
    source_offsets = np.cumsum(sources_per_text) - sources_per_text
    cumulative_rows = np.cumsum(sources_per_text[text])
    split_points = 1 + np.flatnonzero(np.diff(cumulative_rows // BLOCK_COUNTS))
    for term_ids, text_indices, counts in zip(
        *(np.split(array, split_points) for array in (term, text, n))
    ):
        repeats = sources_per_text[text_indices]
        source_indices = np.repeat(
            source_offsets[text_indices] - np.cumsum(repeats) + repeats, repeats
        )
        source_indices += np.arange(len(source_indices))
        yield np.repeat(term_ids, repeats), source_indices, np.repeat(counts, repeats)


def _extract_term_frequencies(
    contents: pa.BinaryArray,
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return the vocabulary and parallel arrays of term id, text index and term frequency."""
    data, offsets = to_binary_buffers(contents)
    normalized = _TERM_BYTE_TABLE[data]
    is_term_byte = normalized != 0
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[offsets] = False
    is_start = is_term_byte & ~follows_term_byte[:-1]
    text_indices = np.searchsorted(offsets, np.flatnonzero(is_start), "right") - 1
    tokens = from_binary_buffers(
        normalized[is_term_byte],
        np.flatnonzero(np.append(is_start[is_term_byte], True)),
    )
    encoded = tokens.dictionary_encode()
    composite_keys = (
        encoded.indices.to_numpy().astype(np.int64) * len(contents) + text_indices
    )
    unique_keys, counts = np.unique(composite_keys, return_counts=True)
    return encoded.dictionary, *np.divmod(unique_keys, len(contents)), counts


def _filter_term_counts(counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter by document frequency, add ``n_in_lang`` and flag one row per term as ``is_first``."""
    ordered_window = Window.partitionBy("lang", "term").orderBy("source")
    term_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "n_in_lang": F.sum("n").over(term_window),
        "frequency": F.sum("n_docs").over(term_window),
        "is_first": row_number().over(ordered_window) == 1,
    }
    filtered_counts = counts.withColumns(window_columns).filter(
        col("frequency") >= min_documents
    )
    return filtered_counts.drop("frequency", "n_docs")


def _compute_group_sizes(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's token count ``n_terms`` and ``band``, plus its language's totals."""
    doc_groups = docs.select(
        *(to_utf8_bytes(name).cast("string").alias(name) for name in _GROUP_KEYS)
    )
    lang_window = Window.partitionBy("lang")
    return (
        counts.unionByName(doc_groups.withColumn("n", lit(0)), allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("n").alias("n_terms"), count_if("is_first").alias("n_first"))
        .withColumn("n_lang_terms", F.sum("n_terms").over(lang_window))
        .withColumn("n_kept", F.sum("n_first").over(lang_window))
        .withColumn("band", _assign_band(["lang"], BAND_SOURCES))
        .withColumn("n_bands", F.max("band").over(lang_window) + 1)
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), p + q)


def _compute_pairwise_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distance (``value``) from each source to every other (``item``) per language."""
    left, right = col("one"), col("other")
    symmetric_pairs = F.array(
        *(
            struct(a.alias("source"), b.alias("item"))
            for a, b in ((left, right), (right, left))
        )
    )
    return (
        _compute_baseline_distances(shares, groups)
        .unionByName(_compute_shared_term_corrections(shares))
        .groupBy(
            "lang",
            least(left, right).alias("one"),
            greatest(left, right).alias("other"),
        )
        .agg(F.sum("value").alias("value"))
        .select("lang", inline(symmetric_pairs), "value")
    )


def _compute_baseline_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each pair's distance as if the two sources had no terms in common.

    Each group adds one row with a null ``p``, representing the whole vocabulary at the floor share.
    """
    histogram = shares.groupBy(*_GROUP_KEYS, "floor", "p").count()
    share_bins = groups.select(*_GROUP_KEYS, "floor", col("n_kept").alias("count"))
    share_bins = stage(histogram.unionByName(share_bins, allowMissingColumns=True))
    right_sources = groups.selectExpr("lang", "source AS other", "floor AS other_floor")
    left = col("source")
    right = col("other")
    right_floor = col("other_floor")
    floor_distance = _chi_square_term(col("floor"), right_floor)
    per_term_distance = coalesce(
        _chi_square_term(col("p"), right_floor) - floor_distance, floor_distance
    )
    return (
        many_to_many_join(share_bins, right_sources, ["lang"])
        .filter(when(isnull("p"), left < right).otherwise(left != right))
        .select(
            "lang",
            left.alias("one"),
            "other",
            (col("count") * per_term_distance).alias("value"),
        )
    )


def _compute_shared_term_corrections(shares: DataFrame) -> DataFrame:
    """Return the correction to ``_compute_baseline_distances`` for each term two sources share."""
    left, right = col("one"), col("other")
    correction = (
        _chi_square_term(left.p, right.p)
        - _chi_square_term(left.p, right.floor)
        - _chi_square_term(left.floor, right.p)
        + _chi_square_term(left.floor, right.floor)
    )
    same_band_sources = when(
        col("low") == col("high"), F.slice("ones", 1, col("place"))
    )
    return (
        _users_by_tile(shares)
        .select("*", posexplode("ones").alias("place", "one"))
        .select(
            "lang",
            "one",
            explode(same_band_sources.otherwise(col("others"))).alias("other"),
        )
        .select("lang", left.source, right.source, correction)
        .toDF("lang", "one", "other", "value")
    )


def _users_by_tile(shares: DataFrame) -> DataFrame:
    """Collect each term's sources per tile: ``ones`` in the ``low`` band, the rest in ``others``.

    A tile's terms are colocated in one partition so that its pairs are summed before the next
    shuffle. Tiles are sliced by term hash only if a language has too few to keep all tasks busy.
    """
    n_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bands = col("n_bands")
    tile_keys = ["lang", "low", "high", "slice"]
    n_slices = ceil(_SLICES_PER_TASK * n_partitions / (n_bands * n_bands))
    source_share = struct("source", "p", "floor")
    is_low_band = col("band") == col("low")
    return (
        shares.withColumn("partner", explode(sequence(lit(0), n_bands - 1)))
        .withColumns(
            {"low": least("band", "partner"), "high": greatest("band", "partner")}
        )
        .withColumn("slice", pmod(xxhash64("term"), n_slices))
        .repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys, "term")
        .agg(
            collect_list(when(is_low_band, source_share)).alias("ones"),
            collect_list(when(~is_low_band, source_share)).alias("others"),
        )
    )
