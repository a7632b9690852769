from __future__ import annotations

import random
from collections import Counter

from gridmarket.llm import queries
from gridmarket.llm.line_dedup import dedup_lines, strip_repeated_lines
from tests.llm.texts import (
    by_id,
    documents,
    preserves_colliding_columns,
    get_executed_plan,
    with_colliding_columns,
)


def brute_force(texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    seen_windows, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip(" ") for line in lines[i : i + 3])
            if any(window) and window in seen_windows:
                removed_indices.update(range(i, i + 3))
            seen_windows.add(window)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected[doc_id] = ("\n".join(remaining_lines), len(removed_indices))
    return expected


def outcome(df) -> dict:
    return {
        doc_id: (row.text, row.n_removed_lines) for doc_id, row in by_id(df).items()
    }


def test_overlapping_windows_merge_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\na\r\n b\nc\nd\ny\nb\nc\nd", "a\nb\nz", "\n\n\n\n\n"]
    actual = by_id(dedup_lines(documents(spark, enumerate(texts))))
    assert tuple(actual[1]) == (1, "x\ny", 9, 7, [(1, 5), (6, 9)])
    assert [actual[n].text for n in (0, 2, 3)] == [texts[0], texts[2], texts[3]]


def test_random_overlapping_duplicates_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["", " ", *"abcdefghijk"]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randint(0, 30))) for n in range(150)}
    assert outcome(dedup_lines(documents(spark, texts.items()))) == brute_force(texts)


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_texts):
    result_df = queries.repeated_lines(spark, sample)
    assert outcome(result_df) == brute_force(sample_texts)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [(1, None), (2, ""), (3, "a\nb\nc"), (3, "a\nb\nc"), (3, "other")]
    docs_df = with_colliding_columns(
        documents(spark, [*rows, (None, "a\nb\nc"), (4, f"{long_text}\n{long_text}")])
    )
    actual = Counter((row.doc_id, row.text) for row in dedup_lines(docs_df).collect())
    assert actual == Counter([*rows, (None, ""), (4, long_text)])

    deduped_df = strip_repeated_lines(docs_df)
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        [*rows, (4, long_text)]
    )
    assert deduped_df.columns == docs_df.columns and preserves_colliding_columns(
        deduped_df
    )
    assert dedup_lines(documents(spark, [])).collect() == []
