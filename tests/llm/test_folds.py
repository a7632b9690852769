"""Check the held-out fold assignment and that held-out predictions depend only on the text."""

from __future__ import annotations

import zlib

import pandas as pd
import pytest

from gridmarket.llm import queries


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.document_languages, 2, 4), (queries.document_toxicity, 1, 3)],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tiny, tmp_path, query, fold, folds
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels")
    )
    docs_pdf.loc[docs_pdf.doc_id.map(is_held_out), "lang"] = "wrong"
    labels_pdf["toxic"] ^= labels_pdf.doc_id.map(is_held_out).astype(
        labels_pdf.toxic.dtype
    )
    docs_pdf.assign(source="elsewhere").to_parquet(tmp_path / "documents.parquet")
    labels_pdf.to_parquet(tmp_path / "labels.parquet")

    before, after = (
        sorted(query(spark, str(data_dir)).collect()) for data_dir in (tiny, tmp_path)
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in before)
    assert before == after and len(before) == len(docs_pdf)
