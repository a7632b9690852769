from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from gridmarket.llm import minhash, near_dedup, queries, skew
from gridmarket.llm.near_dedup import find_near_duplicates, without_near_duplicates
from tests.llm.texts import (
    by_id,
    documents,
    preserves_colliding_columns,
    make_text,
    with_colliding_columns,
    words,
)


def brute_force(texts: dict[int, str], width: int) -> dict[int, tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        offsets = range(max(len(tokens) - width + 1, 1)) if tokens else []
        shingle_sets[doc_id] = {" ".join(tokens[i : i + width]) for i in offsets}
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            n_common = len(left & right)
            if 100 * n_common >= 80 * (len(left) + len(right) - n_common):
                min_root, max_root = sorted((components[left_id], components[right_id]))
                components = {
                    key: min_root if root == max_root else root
                    for key, root in components.items()
                }
    return {
        key: (key, len(shingle_sets[key]), root, key == root)
        for key, root in components.items()
    }


def outcome(df) -> dict:
    return {doc_id: tuple(row) for doc_id, row in by_id(df).items()}


def edited(base_words: list[str], rng: random.Random, n_edits: int) -> list[str]:
    """Replace random words. Like typos, most replacements recur across copies; some are unique."""
    positions = rng.sample(range(len(base_words)), n_edits)
    replacements = {i: rng.choice(["x", "x", str(rng.random())]) for i in positions}
    return [replacements.get(i, word) for i, word in enumerate(base_words)]


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    monkeypatch.setattr(skew, "SLICES", 3)
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 4)
    monkeypatch.setattr(near_dedup, "LINKS_PER_TASK", 50)


def spy_on_row_counts(func_name: str, monkeypatch) -> list[int]:
    row_counts = []
    original = getattr(near_dedup, func_name)

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(near_dedup, func_name, spy)
    return row_counts


@pytest.fixture
def tried_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs sent for verification in each pass."""
    return spy_on_row_counts("_confirmed", monkeypatch)


@pytest.fixture
def compared_sketches(monkeypatch) -> list[int]:
    """Record the number of sketch pairs compared in each pass, counted once per shared bucket."""
    return spy_on_row_counts("_likely_pairs", monkeypatch)


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    base, other = words(1, 128), words(2, 103)
    texts = [
        base,
        base[:83],
        base[:103],
        other,
        other[:82],
        ["É", "A"],
        ["é", "a"],
        ["É", "a"],
    ]
    actual = by_id(
        find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))), 4)
    )
    assert [actual[n].n_shingles for n in range(8)] == [125, 80, 100, 100, 79, 1, 1, 1]
    assert [actual[n].component_id for n in range(8)] == [0, 0, 0, 3, 4, 5, 6, 5]


def test_clusters_near_threshold_match_brute_force(
    spark, small_groups_are_hot, tried_pairs
):
    rng = random.Random(0)
    variants = [words(1, 120)]
    for _ in range(500):
        variants.append(edited(rng.choice(variants[:30]), rng, rng.randint(0, 4)))
    shared_prefix_docs = [
        words(2, 60) + words(n + 3, rng.randint(1, 40)) for n in range(100)
    ]
    texts = dict(
        zip(rng.sample(range(999), 601), map(" ".join, variants + shared_prefix_docs))
    )
    assert outcome(
        find_near_duplicates(documents(spark, texts.items()))
    ) == brute_force(texts, 5)
    assert len(tried_pairs) == 2


def test_candidate_pairs_scale_linearly_for_large_cluster(spark, tried_pairs):
    rows = [(n, f"{make_text(1, 100)} page {n % 2_000}") for n in range(3_000)]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert len(actual) == 3_000 and {row.component_id for row in actual} == {0}
    assert sum(tried_pairs) < 5 * 2_000


def test_sketch_comparisons_scale_linearly_for_variants_below_threshold(
    spark, compared_sketches
):
    rng, base = random.Random(0), words(1, 150)
    texts = {0: " ".join(base[:130])}
    for n in range(1, 1_500):
        positions = rng.sample(range(len(base)), rng.randint(1, 6))
        texts[n] = " ".join(
            f"{n}.{i}" if i in positions else word for i, word in enumerate(base)
        )
    texts[1_500] = " ".join(base)
    assert outcome(
        find_near_duplicates(documents(spark, texts.items()))
    ) == brute_force(texts, 5)
    assert sum(compared_sketches) < 2 * len(texts) * minhash.Banding.catching(0.8).bands


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert outcome(queries.near_duplicate_groups(spark, sample)) == brute_force(
        sample_texts, 4
    )


def test_jaccard_estimates_are_corrected_for_hash_collisions(spark):
    banding = minhash.Banding.catching(0.8)

    def compute_sketch(tokens: list[str]) -> list[int]:
        return minhash.signature(" ".join(tokens).encode(), 1, banding)[2].tolist()

    rows = [
        (
            n_common / 100,
            compute_sketch(tokens[: 50 + n_common // 2]),
            compute_sketch(tokens[50 - n_common // 2 :]),
        )
        for n_common in (0, 40, 80, 100)
        for tokens in (words(seed, 100) for seed in range(100))
    ]
    pairs_df = spark.createDataFrame(
        rows, "truth double, one array<long>, other array<long>"
    )
    estimate = minhash.estimate_jaccard(col("one"), col("other"))
    stats_df = pairs_df.groupBy("truth").agg(avg(estimate), F.min(estimate))
    for true_jaccard, mean_estimate, min_estimate in stats_df.collect():
        assert mean_estimate == pytest.approx(true_jaccard, abs=0.015)
        assert min_estimate > minhash.estimate_lower_bound(true_jaccard)


def test_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "other"),
        (None, "alone"),
        (6, long_text),
    ]
    duplicate_rows = [(4, "a b"), (5, "A\tb"), (None, "a b"), (7, f"{long_text} more")]
    docs_df = with_colliding_columns(documents(spark, retained_rows + duplicate_rows))
    actual = Counter(
        (r.doc_id, r.component_id, r.kept)
        for r in find_near_duplicates(docs_df).collect()
    )
    expected_duplicates = [(4, 4, True), (5, 4, False), (None, 4, False), (7, 6, False)]
    assert actual == Counter(
        [(doc_id, doc_id, True) for doc_id, _ in retained_rows] + expected_duplicates
    )

    deduped_df = without_near_duplicates(docs_df)
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        retained_rows
    )
    assert deduped_df.columns == docs_df.columns and preserves_colliding_columns(
        deduped_df
    )
    assert find_near_duplicates(documents(spark, [])).collect() == []
