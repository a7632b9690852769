from __future__ import annotations

import pytest

import corpus_pipeline
from gridmarket.llm.corpus import read_table
from tests.llm.texts import (
    by_id,
    documents,
    preserves_colliding_columns,
    make_text,
    with_colliding_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_documents(spark, sample, tmp_path, target):
    docs, labels, benchmark = (
        read_table(spark, sample, name) for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
    )
    # Reverse the word order of high-quality documents so they duplicate nothing in the sample.
    a, b, c, d = (
        " ".join(reversed(row.text.split())) for row in high_quality_df.take(4)
    )
    footer = "\nFirst line.\nSecond line.\nThird line."
    injected = {
        -7: a + footer,
        -6: b + footer,
        -5: c,
        -4: f"{c} indeed",
        -3: f"{d} {' '.join(benchmark.first().text.split())}",
        -2: " ".join(f"{word.upper()}!!" for word in d.split()),
    }
    rows = [
        (doc_id, text, "en", "src1", len(text)) for doc_id, text in injected.items()
    ]
    docs = docs.union(spark.createDataFrame(rows, DOCS_SCHEMA))
    for name, table in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    tokenized = by_id(corpus_pipeline.run(spark, str(tmp_path), target))
    stage_dfs = [
        read_table(spark, target, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    outputs = list(map(by_id, stage_dfs))
    assert [set(injected) - set(output) for output in outputs] == [
        {-2},
        {-2},
        {-2, -4},
        {-2, -3, -4},
    ]
    assert (outputs[-1][-7].text, outputs[-1][-6].text, outputs[-1][-6].n_chars) == (
        a + footer,
        b,
        len(b),
    )
    assert set(tokenized) == set(outputs[-1]) and len(tokenized) > 0.7 * docs.count()
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids)
        for row in tokenized.values()
    )


def test_line_dedup_drops_edited_copy_entirely(spark, tiny):
    original = [make_text(line, 12) for line in range(30)]
    edited_copy = [
        f"{line} edited" if i in (2, 5, 8) else line for i, line in enumerate(original)
    ]
    partial_copy = [*original[:10], *(make_text(line, 12) for line in range(100, 110))]
    docs = documents(
        spark, enumerate(map("\n".join, (original, edited_copy, partial_copy)))
    )
    actual = corpus_pipeline.remove_repeated_lines(spark, docs, tiny).collect()
    assert {row.doc_id: row.text.split("\n") for row in actual} == {
        0: original,
        2: partial_copy[10:],
    }


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows(spark, tiny, name, apply_stage):
    texts = [None, "", make_text(1, 50_000), "same", "same"]
    rows = [
        (None,) * 5,
        *((min(n, 3) - 9, text, None, None, None) for n, text in enumerate(texts)),
    ]
    docs = with_colliding_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    result = apply_stage(spark, docs, tiny)
    if name == "quality":
        assert sorted(row.text for row in result.collect()) == sorted(
            filter(None, texts)
        )
    else:
        assert result.count() == len(rows) - (name == "near_dedup")
    if name != "tokenization":
        assert result.dtypes == docs.dtypes and preserves_colliding_columns(result)
    assert apply_stage(spark, docs.limit(0), tiny).collect() == []
