from __future__ import annotations

import random
import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq

from gridmarket.llm import decontamination, queries
from gridmarket.llm.decontamination import (
    detect_contamination,
    remove_contaminated_documents,
)
from gridmarket.operators.joins import dimension_join
from tests.llm.texts import (
    by_id,
    documents,
    preserves_colliding_columns,
    get_executed_plan,
    make_text,
    with_colliding_columns,
    words,
)


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def brute_force(texts: dict[int, str], items: dict[int, str]) -> dict[int, tuple]:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def make_shingles(tokens: list[str], widths) -> set:
        return {
            tuple(tokens[i : i + n])
            for n in widths
            if n
            for i in range(len(tokens) - n + 1)
        }

    item_tokens = {key: tokenize(text) for key, text in sorted(items.items())}
    expected = {}
    item_shingles = {
        key: make_shingles(tokens, [min(len(tokens), 5)])
        for key, tokens in item_tokens.items()
    }
    for doc_id, text in texts.items():
        doc_shingles = make_shingles(tokenize(text), range(1, 6))
        overlaps = {
            key: len(shingles & doc_shingles) / len(shingles)
            for key, shingles in item_shingles.items()
            if shingles
        }
        matches = {key: overlap for key, overlap in overlaps.items() if overlap >= 0.8}
        expected[doc_id] = (
            doc_id,
            bool(matches),
            list(matches),
            max(matches.values(), default=0.0),
        )
    return expected


def outcome(df) -> dict:
    return {doc_id: tuple(row) for doc_id, row in by_id(df).items()}


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    item_words = words(1, 24)
    texts = [
        f"{make_text(2, 500)} «{', '.join(item_words).upper()}»!\n{make_text(3, 500)}",
        " ".join(item_words[:20]),
        " ".join(item_words[:19]),
        " ".join(item_words[:10] * 9),
    ]
    benchmark_df = benchmark(spark, [(7, " ".join(item_words))])
    assert outcome(
        detect_contamination(documents(spark, enumerate(texts)), benchmark_df)
    ) == {
        0: (0, True, [7], 1.0),
        1: (1, True, [7], 0.8),
        2: (2, False, [], 0.0),
        3: (3, False, [], 0.0),
    }


def test_detects_items_shorter_than_a_shingle_in_long_texts(spark):
    items = {
        1: "Ishmael",
        2: "white whale",
        3: "call me later",
        4: "Who wrote Moby Dick?",
    }
    texts = [
        f"{make_text(1, 300)} Quiz night. Who wrote Moby Dick? Answer below. {make_text(2, 300)}",
        f"ISHMAEL {make_text(3, 300)} white, whale",
        "call me later",
        "who wrote moby the dick whale white ishmaels call me",
    ]
    result_df = detect_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items.items())
    )
    assert [row.item_ids for row in result_df.orderBy("doc_id").collect()] == [
        [4],
        [1, 2],
        [3],
        [],
    ]


def test_partial_overlaps_match_brute_force_without_broadcast(spark, monkeypatch):
    non_broadcast_join = partial(dimension_join, broadcast_limit=0)
    monkeypatch.setattr(decontamination, "dimension_join", non_broadcast_join)
    rng = random.Random(0)
    template = words(-1, 8)
    items = {
        n: (template if n % 2 else []) + words(n + 2, int(1.13**n)) for n in range(45)
    }
    texts = {}
    for n in range(400):
        item = items[n % 45]
        n_trimmed = int(len(item) * rng.uniform(0, 0.3))
        excerpt = rng.choice([item[n_trimmed:], item[: -n_trimmed or None]])
        texts[n] = " ".join(words(n + 100, n % 3 * 20) + excerpt)
    items = {key: " ".join(tokens) for key, tokens in items.items()}
    result_df = detect_contamination(
        documents(spark, texts.items()), benchmark(spark, items.items())
    )
    assert outcome(result_df) == brute_force(texts, items)


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_texts):
    items = dict(
        zip(*pq.read_table(f"{sample}/benchmark.parquet").to_pydict().values())
    )
    result_df = queries.benchmark_leaks(spark, sample)
    assert outcome(result_df) == brute_force(sample_texts, items)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_edge_case_rows(spark):
    item = make_text(1, 12)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "fine"),
        (4, "fine"),
        (None, "fine"),
    ]
    contaminated_rows = [
        (4, item),
        (None, item),
        (5, f"{make_text(2, 200_000)} {item}"),
        (6, item),
        (6, item),
    ]
    docs_df = with_colliding_columns(documents(spark, clean_rows + contaminated_rows))
    actual = Counter(
        (r.doc_id, *r.item_ids)
        for r in detect_contamination(docs_df, benchmark_df).collect()
    )
    assert actual == Counter(
        [(n,) for n, _ in clean_rows] + [(n, 1, None) for n, _ in contaminated_rows]
    )

    clean_df = remove_contaminated_documents(docs_df, benchmark_df)
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        clean_rows
    )
    assert clean_df.columns == docs_df.columns and preserves_colliding_columns(clean_df)
    assert detect_contamination(documents(spark, []), benchmark_df).collect() == []
    assert (
        remove_contaminated_documents(docs_df, benchmark(spark, [])).count()
        == docs_df.count()
    )
