from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from gridmarket.llm import queries
from gridmarket.llm.importance import NgramFeatures, resample_documents
from tests.llm.texts import make_synthetic_text, documents, with_colliding_columns


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text: str | None, features: NgramFeatures) -> list[int]:
    words = split_words(text)
    widths = range(1, features.longest + 1)
    ngrams = (
        " ".join(words[i : i + n]) for n in widths for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def brute_force(
    rows, targets, percent: int, features: NgramFeatures, min_words: int, seed: int
):
    doc_buckets = [hash_ngrams(text, features) for _, text in rows]
    corpus_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, features)
    )
    n_corpus, n_target = (
        counts.total() + features.buckets for counts in (corpus_counts, target_counts)
    )
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[i] + 1) * n_corpus / ((corpus_counts[i] + 1) * n_target)
            )
        )
        for i in range(features.buckets)
    ]
    scored, eligible = [], []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(log_ratios[bucket] for bucket in buckets)
        scored.append(
            [doc_id, len(buckets), log_weight, log_weight + gumbel_noise, None]
        )
        eligible += scored[-1:] * (len(split_words(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[-1] = rank
    return Counter(map(tuple, scored))


def outcome(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@given(st.lists(st.text("aB1é\0 _.", max_size=12), min_size=1, max_size=8))
def test_ngrams_do_not_cross_document_boundaries_in_a_batch(texts):
    features = NgramFeatures(longest=3, buckets=70_000)
    n_words, packed_features = features.extract([text.encode() for text in texts])
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    actual = [
        np.frombuffer(buffer, features.dtype).tolist()
        for buffer in packed_features.to_pylist()
    ]
    assert actual == [hash_ngrams(text, features) for text in texts]


def test_sample_matches_brute_force(spark, sample, sample_texts):
    targets = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    result_df = queries.resampled_documents(spark, sample)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert outcome(result_df) == brute_force(
        sample_texts.items(), targets, 10, NgramFeatures(1), 20, 2024
    )


def test_edge_case_rows_match_brute_force_and_sampling_favors_target(
    spark, small_batches
):
    rng = random.Random(0)
    target_syllables = "ka lo mi"
    rows = [
        (n, make_synthetic_text(rng, target_syllables if n % 2 else "ka ne SU", 30))
        for n in range(100, 194)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "one two"),
        (5, make_synthetic_text(rng, "ne su", 200_000)),
    ]
    rows += [
        (None, make_synthetic_text(rng, target_syllables, 50)),
        *[(7, make_synthetic_text(rng, target_syllables, 60))] * 4,
    ]
    targets = [
        None,
        "",
        *(make_synthetic_text(rng, target_syllables, 100) for _ in range(50)),
    ]
    docs_df, target_df = (
        with_colliding_columns(documents(spark, data))
        for data in (rows, enumerate(targets))
    )
    actual = outcome(
        resample_documents(
            docs_df, target_df, 0.29, NgramFeatures(2, 256), min_words=3, seed=1
        )
    )
    assert actual == brute_force(rows, targets, 29, NgramFeatures(2, 256), 3, 1)
    sampled_ids = [doc_id for doc_id, *_, rank in actual if rank]
    assert len(sampled_ids) == 29 and all(
        doc_id is None or doc_id % 2 for doc_id in sampled_ids
    )


def test_empty_tables(spark):
    rows = [(1, "one two"), (2, "two")]
    empty_df = documents(spark, [])
    result_df = resample_documents(documents(spark, rows), empty_df, 0.5, min_words=0)
    assert outcome(result_df) == brute_force(rows, [], 50, NgramFeatures(), 0, 0)
    assert resample_documents(empty_df, documents(spark, rows)).collect() == []
