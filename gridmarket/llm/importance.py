"""Select documents that match a target distribution using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Both
corpora are modelled as bags of hashed n-grams. A document's weight is its log-likelihood ratio, and
taking the top k after adding Gumbel noise gives a weighted sample without replacement. Log values
are stored as integer thousandths and the noise is derived from the id, so results are
deterministic.

Texts are read once. Each batch is concatenated with a sentinel, tokenized in a single regex pass,
and mapped back to its texts by offset. Later steps use the materialized hash buckets.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from gridmarket.llm.batches import (
    to_binary_buffers,
    from_binary_buffers,
    map_arrow_slices,
    slices,
    to_utf8_bytes,
)
from gridmarket.operators.ranking import number_rows
from gridmarket.session import stage

LOG_SCALE = 1_000

# Matches runs of digits, lowercase letters and non-ASCII bytes. It never matches the sentinel.
_WORD_PATTERN = re.compile(rb"([0-9a-z\x80-\xff]+)")
_SENTINEL = b"\0"


class NgramFeatures(NamedTuple):
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` by CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets)

    def extract(self, contents: Sequence[bytes]) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return each text's word count and the packed bucket ids of its n-grams."""
        text_ends = np.cumsum([len(content) + len(_SENTINEL) for content in contents])
        separators_and_words = _WORD_PATTERN.split(_SENTINEL.join(contents).lower())
        words = separators_and_words[1::2]
        word_starts = np.cumsum(np.fromiter(map(len, separators_and_words), np.int64))[
            :-1:2
        ]
        word_text_indices = np.searchsorted(text_ends, word_starts, "right")

        ngram_text_indices, buckets = [], []
        for n in range(1, self.longest + 1):
            ngrams = (
                map(b" ".join, zip(*(words[i:] for i in range(n)))) if n > 1 else words
            )
            hashes = np.fromiter(map(zlib.crc32, ngrams), np.uint32)
            is_same_text = (
                word_text_indices[: len(hashes)] == word_text_indices[n - 1 :]
            )
            ngram_text_indices.append(word_text_indices[: len(hashes)][is_same_text])
            buckets.append((hashes[is_same_text] % self.buckets).astype(self.dtype))
        ngram_text_indices = np.concatenate(ngram_text_indices)
        buckets_by_text = np.concatenate(buckets)[
            np.argsort(ngram_text_indices, kind="stable")
        ]
        n_words, n_features = (
            np.bincount(indices, minlength=len(contents))
            for indices in (word_text_indices, ngram_text_indices)
        )
        offsets = np.append(0, np.cumsum(n_features)) * self.dtype.itemsize
        return n_words, from_binary_buffers(buckets_by_text, offsets)


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    fraction: float = 0.1,
    features: NgramFeatures = NgramFeatures(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank`` per row.

    ``weight`` is the sum of ``compute_log_ratios`` over the text's features, and ``score`` adds
    Gumbel noise. Among documents with at least ``min_words`` words, the top ``fraction`` by score
    is sampled, with the count rounded down. Ranks start at 1, and ties are broken by ascending id.
    Words are runs of ASCII digits, lowercased ASCII letters and non-ASCII characters. ``target``
    only needs a ``text`` column.

    A null or empty text has no features and a weight of 0. Runtime and memory are linear in text
    length. Duplicate rows are each counted and get consecutive ranks. A null id gets the same noise
    as an empty string and sorts last in ties. Other columns are ignored. Empty ``docs`` produce an
    empty result, and an empty target is treated as a uniform distribution over the buckets.
    """
    if not 0 <= fraction <= 1 or min(features) < 1:
        raise ValueError(f"cannot draw a share of {fraction} by {features}")
    featurized_docs = stage(_extract_features(docs, features))
    corpus_counts = _count_features_by_bucket(featurized_docs, features)
    log_ratios = compute_log_ratios(
        _count_features_by_bucket(_extract_features(target, features), features),
        corpus_counts,
    )

    def compute_weights(packed_buckets: pa.BinaryArray) -> pa.StructArray:
        data, offsets = to_binary_buffers(packed_buckets)
        offsets = offsets // features.dtype.itemsize
        prefix_sums = np.append(0, np.cumsum(log_ratios[data.view(features.dtype)]))
        arrays = [np.diff(offsets), np.diff(prefix_sums[offsets])]
        return pa.StructArray.from_arrays(arrays, ["n_features", "weight"])

    weight_struct = map_arrow_slices(
        compute_weights, "n_features long, weight long", col("buckets")
    )
    scored = stage(
        featurized_docs.select("doc_id", "n_words", weight_struct.alias("weighed"))
        .select(
            "doc_id", "weighed.*", (col("n_words") >= min_words).alias("is_eligible")
        )
        .withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    eligible = scored.filter("is_eligible")
    sample_size = math.floor(eligible.count() * Fraction(str(fraction)))
    order_by = [desc("score"), asc_nulls_last("doc_id"), "n_features"]
    return (
        number_rows(eligible, [], order_by, "rank", "long")
        .withColumn("rank", when(col("rank") <= sample_size, col("rank")))
        .unionByName(scored.filter("NOT is_eligible"), allowMissingColumns=True)
        .drop("is_eligible")
    )


def compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, add-one smoothed."""
    smoothed_target = target_counts + 1.0
    smoothed_corpus = corpus_counts + 1.0
    ratios = (
        smoothed_target
        * smoothed_corpus.sum()
        / (smoothed_corpus * smoothed_target.sum())
    )
    return np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)


def _extract_features(docs: DataFrame, features: NgramFeatures) -> DataFrame:
    """Return ``n_words`` and packed ``buckets`` per row, plus ``doc_id`` if that column exists."""

    def featurize(contents: pa.BinaryArray) -> pa.StructArray:
        arrays = features.extract(contents.to_pylist())
        return pa.StructArray.from_arrays(arrays, ["n_words", "buckets"])

    id_cols = [name for name in docs.columns if name == "doc_id"]
    feature_struct = map_arrow_slices(
        featurize, "n_words long, buckets binary", to_utf8_bytes("text")
    )
    return docs.select(*id_cols, feature_struct.alias("found")).select(
        *id_cols, "found.*"
    )


def _count_features_by_bucket(
    featurized_docs: DataFrame, features: NgramFeatures
) -> np.ndarray:
    """Count the features in each bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for packed_buckets in slices(batch["buckets"]):
                buckets = to_binary_buffers(packed_buckets)[0].view(features.dtype)
                totals += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = featurized_docs.select("buckets").mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_ids, counts = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    totals = np.zeros(features.buckets, np.int64)
    totals[bucket_ids.to_numpy()] = counts.to_numpy()
    return totals


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of '<seed>:<doc_id>'."""
    digest = sha2(concat(lit(f"{seed}:".encode()), to_utf8_bytes("doc_id")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-LOG_SCALE * log(-log(uniform)))
