from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest

from gridmarket.llm import divergence
from gridmarket.llm.divergence import audit_sources, collapsed_texts
from tests.llm.texts import make_synthetic_text, with_colliding_columns


def make_docs_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "lang string, source string, text string")
    )


def brute_force(
    rows: list[tuple], min_documents: int = 10, copies: int = 1
) -> list[tuple]:
    """Compare all source pairs over the vocabulary, using dense vectors and no deduplication."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        tokens = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(
            {term: n * copies for term, n in Counter(tokens).items()}
        )
        doc_freqs[lang].update(dict.fromkeys(tokens, copies))

    def compute_distribution(counts: Counter, vocab: list[str]) -> list[int]:
        total = sum(counts[term] + 2 for term in vocab)
        return [1 + 10**9 * (counts[term] + 2) // total for term in vocab]

    def compute_divergences(left: list[int], right: list[int]) -> list[int]:
        return [(p - q) ** 2 // (p + q) for p, q in zip(left, right)]

    expected = []
    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        lang_dist = compute_distribution(sum(sources.values(), Counter()), vocab)
        source_dists = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        for source, dist in source_dists.items():
            other_sources = source_dists.keys() - {source}
            pairs = sorted(
                (-sum(compute_divergences(dist, source_dists[other])), other)
                for other in other_sources
            )
            scored, source_counts = (
                zip(vocab, dist, lang_dist, compute_divergences(dist, lang_dist)),
                sources[source],
            )
            terms = sorted(
                (-score, term)
                for term, p, q, score in scored
                if source_counts[term] and p > q
            )
            for part, items in (("pair", pairs), ("term", terms[:10])):
                ranked = enumerate(items, start=1)
                expected += [
                    (lang, source, part, item, -value, n) for n, (value, item) in ranked
                ]
    return sorted(expected)


def outcome(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build sources with distinct vocabularies, cross-source/language duplicates and edge cases."""
    rng = random.Random(0)
    syllables_by_source = {
        "a": "ka lo mi",
        "b": "ka lo É",
        "c": "ne SU 1",
        "é": "ka \U0001f600 ￠",
        None: "lo -",
    }
    rows = [
        (lang, source, make_synthetic_text(rng, syllables, 30))
        for lang in ("xx", "yy", None)
        for source, syllables in syllables_by_source.items()
        for _ in range(12)
    ]
    rows += [
        (rng.choice(["xx", ""]), rng.choice("abz"), rows[n % 3][2]) for n in range(200)
    ]
    rows += [("xx", "no terms", None), ("xx", "no terms", "12 ?"), ("xx", "tied", "")]
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", "twice twice"),
        ("alone", "a", "word"),
    ]
    return [*rows, ("yy", "long", make_synthetic_text(rng, "ka lo ne", 300_000))]


def test_edge_case_rows_match_brute_force(spark, rows, small_batches, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 2_000)
    assert outcome(audit_sources(make_docs_df(spark, rows))) == brute_force(rows)


def test_many_sources_are_compared_in_bounded_tiles(spark, rows, monkeypatch):
    def spy_users_by_tile(shares_df):
        tile_dfs.append(original_users_by_tile(shares_df))
        return tile_dfs[-1]

    tile_dfs = []
    original_users_by_tile = divergence._users_by_tile
    monkeypatch.setattr(divergence, "_users_by_tile", spy_users_by_tile)
    for name, limit in {
        "BAND_SOURCES": 7,
        "ROW_SOURCES": 16,
        "BLOCK_COUNTS": 50,
    }.items():
        monkeypatch.setattr(divergence, name, limit)
    rng = random.Random(1)
    mirror_rows = [("xx", f"mirror {n}", "the same notice ka") for n in range(40)]
    all_rows = (
        rows
        + mirror_rows
        + [(*row[:2], make_synthetic_text(rng, "ka lo mi", 20)) for row in mirror_rows]
    )

    assert outcome(audit_sources(make_docs_df(spark, all_rows))) == brute_force(
        all_rows
    )
    assert outcome(tile_dfs[0].selectExpr("max(size(ones))", "max(size(others))")) == [
        (7, 7)
    ]
    sizes_df = collapsed_texts(make_docs_df(spark, mirror_rows)).selectExpr(
        "size(copies)"
    )
    assert outcome(sizes_df) == [(8,), (16,), (16,)]


def test_long_text_with_many_sources_is_counted_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 1_000)
    words = [bytes(letters) for letters in product(b"abcdefgh", repeat=3)]
    copies = [{"source": b"%d" % n, "count": n + 1} for n in range(30)]
    copies_array = pa.array(
        [copies], pa.list_(pa.struct({"source": pa.binary(), "count": pa.int64()}))
    )
    input_batch = pa.record_batch(
        {"lang": [b"xx"], "content": [b" ".join(words * 2)], "copies": copies_array}
    )
    batches = list(divergence._count_terms([input_batch]))

    assert max(map(len, batches)) <= 1_000 + len(copies)
    assert sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ) == sorted(
        (b"xx", word, entry["source"], 2 * entry["count"], entry["count"])
        for word in words
        for entry in copies
    )


def test_duplicates_are_tokenized_once_and_included_in_frequencies(spark):
    rows = (
        [("xx", "a", "common")] * 7
        + [("xx", "b", "common")] * 3
        + [("xx", "b", "scarce")] * 9
    )
    deduped_rows = collapsed_texts(make_docs_df(spark, rows)).collect()
    assert {
        bytes(row.content): sorted(map(tuple, row.copies)) for row in deduped_rows
    } == {
        b"common": [(b"a", 7), (b"b", 3)],
        b"scarce": [(b"b", 9)],
    }
    assert outcome(divergence.compute_term_counts(make_docs_df(spark, rows))) == [
        ("xx", "common", "a", 7, 7),
        ("xx", "common", "b", 3, 3),
        ("xx", "scarce", "b", 9, 9),
    ]


def test_counts_in_the_trillions_stay_exact(spark, monkeypatch):
    def collapse_and_scale_counts(docs_df):
        copies_expr = "transform(copies, own -> struct(own.source, own.count * 1000000000000 AS count))"
        return collapsed_texts(docs_df).selectExpr(
            "lang", "content", f"{copies_expr} AS copies"
        )

    monkeypatch.setattr(divergence, "collapsed_texts", collapse_and_scale_counts)
    rows = [("xx", "a", "one two two"), ("xx", "b", "two three three three")]
    assert outcome(audit_sources(make_docs_df(spark, rows))) == brute_force(
        rows, copies=10**12
    )


@pytest.mark.parametrize("rows", [[], [(None, "a", None), (None, "b", "")]])
def test_empty_vocabulary(spark, rows):
    assert outcome(audit_sources(make_docs_df(spark, rows))) == brute_force(rows)
