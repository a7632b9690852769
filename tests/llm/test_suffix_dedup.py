from __future__ import annotations

import random
from collections import Counter

import pytest

from gridmarket.llm import queries, suffix_dedup
from gridmarket.llm.suffix_dedup import dedup_passages
from tests.llm.texts import (
    by_id,
    documents,
    get_executed_plan,
    make_text,
    with_colliding_columns,
)


def brute_force(
    texts: dict[int, str], length: int
) -> dict[int, tuple[int, int, list[str]]]:
    """Return (repeated word count, removed word count, remaining words) for each document."""
    words_by_id = {doc_id: text.split() for doc_id, text in sorted(texts.items())}
    ngrams_by_id = {
        doc_id: [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    seen, expected = set(), {}
    for doc_id, ngrams in ngrams_by_id.items():
        repeated, removed = set(), set()
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeated.update(range(i, i + length))
            if ngram in seen:
                removed.update(range(i, i + length))
            seen.add(ngram)
        remaining = [
            word for i, word in enumerate(words_by_id[doc_id]) if i not in removed
        ]
        expected[doc_id] = (len(repeated), len(removed), remaining)
    return expected


def outcome(result) -> dict:
    return {
        doc_id: (row.n_repeated_words, row.n_removed_words, row.text.split())
        for doc_id, row in by_id(result).items()
    }


def test_removes_later_occurrence_using_code_point_offsets(spark):
    passage = make_text(1, 50)
    too_short = make_text(2, 49)
    texts = [
        f"{passage} {too_short}",
        f"Größe 😀 {passage}\nend",
        f"start {too_short} end",
    ]
    actual = by_id(dedup_passages(documents(spark, enumerate(texts))))
    assert tuple(actual[0]) == (0, 50, 0, [], texts[0])
    assert tuple(actual[1]) == (1, 50, 50, [(8, 8 + len(passage))], "Größe 😀 \nend")
    assert tuple(actual[2]) == (2, 0, 0, [], texts[2])


@pytest.mark.parametrize(
    ("alphabet", "length"), [("ab", 12), ("abc", 7), ("abcdefgh", 2)]
)
def test_overlapping_duplicates_across_blocks_match_brute_force(
    spark, small_batches, alphabet, length
):
    rng = random.Random(length)
    texts = {
        n: " ".join(rng.choices(alphabet, k=rng.randint(0, 70))) for n in range(60)
    }
    result = dedup_passages(documents(spark, texts.items()), length)
    assert outcome(result) == brute_force(texts, length)


def test_keeps_one_copy_of_frequent_passage(spark, small_batches):
    texts = {
        n: f"{make_text(n, n % 40)} {make_text(-1, 55)} {make_text(n + 999, 9)}"
        for n in range(2, 200)
    }
    assert outcome(dedup_passages(documents(spark, texts.items()))) == brute_force(
        texts, 50
    )


@pytest.mark.parametrize("slice_places", [1, 20])
def test_hot_prefixes_are_split_across_tasks_without_missing_duplicates(
    spark, every_partition, monkeypatch, slice_places
):
    monkeypatch.setattr(suffix_dedup, "SLICE_PLACES", slice_places)
    rng = random.Random(slice_places)
    texts = {n: " ".join(rng.choices("abcd", k=rng.randint(0, 90))) for n in range(300)}
    result = dedup_passages(documents(spark, texts.items()), 9)
    assert outcome(result) == brute_force(texts, 9)


def test_suffixes_are_built_once_and_texts_shuffled_once(spark, sample):
    result = dedup_passages(spark.read.parquet(f"{sample}/documents.parquet"))
    result.collect()
    final_plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert "rangepartitioning" not in final_plan and "ReusedExchange" in final_plan
    assert final_plan.count("shared_suffixes(") == 1


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert outcome(queries.repeated_passages(spark, sample)) == brute_force(
        sample_texts, 50
    )


def test_handles_edge_case_rows(spark):
    passage = make_text(1, 60)
    long_text = make_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (3, "other"),
        (None, passage),
        (4, f"{long_text} {passage}"),
    ]
    actual = dedup_passages(with_colliding_columns(documents(spark, rows))).collect()
    expected = [*rows[:5], (None, ""), (4, f"{long_text} ")]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert dedup_passages(documents(spark, [])).collect() == []
