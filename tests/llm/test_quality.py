from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from gridmarket.llm import quality, queries
from gridmarket.llm.corpus import read_table
from gridmarket.llm.quality import (
    CoTrainingConfig,
    fit_quality_model,
    score_quality,
    remove_low_quality_documents,
)
from tests.llm.texts import (
    make_synthetic_text,
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
)

SYLLABLES = "ka lo mi ne su ta ri po"


def make_docs_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def farm(spark):
    """Return (documents, labels) for high-quality pages and a synthetic content farm.

    The farm has two types of spam, only one of which is labelled.
    """
    rng = random.Random(0)
    doc_types = [
        ("press", SYLLABLES),
        ("farm", SYLLABLES.upper()),
        ("farm", "ka lo mi ne su ta $$ 77"),
    ]
    rows = [
        (
            n,
            make_synthetic_text(rng, doc_types[n % 3][1], 150),
            doc_types[n % 3][0],
            "xx",
        )
        for n in range(1_500)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n in range(240) if n % 3 < 2]
    return make_docs_df(spark, rows), labels(spark, label_rows)


def test_held_out_accuracy_on_sample(spark, sample):
    docs, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels_df.where("doc_id % 3 > 0"))
    held_out = (
        score_quality(docs, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert held_out.kept[held_out.quality == 1].mean() >= 0.98
    assert held_out.kept[held_out.quality == 0].mean() <= 0.1
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
    assert min(model.n_pseudo_labels) > 0


def test_query_scores_every_document(spark, tiny):
    actual = queries.document_quality(spark, tiny).toPandas()
    assert len(actual) == spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert actual.score.between(0, 1).all() and 0.7 < actual.kept.mean() < 0.95


def test_content_view_learns_unlabelled_spam_from_metadata_view(farm):
    docs, labels_df = farm

    def mean_content_score(rounds: int) -> float:
        model = fit_quality_model(docs, labels_df, CoTrainingConfig(rounds=rounds))
        scores = score_quality(docs.where("doc_id % 3 = 2"), model)
        return scores.toPandas().content_score.mean()

    assert mean_content_score(rounds=0) > 0.5 > mean_content_score(rounds=3)


def test_co_training_matches_reference_implementation(spark, farm):
    docs = farm[0].where("doc_id < 360")
    rows = docs.collect()
    labels_by_id = dict(farm[1].collect())
    pages = (
        (row.text.encode(), [f"source={row.source}", f"lang={row.lang}"])
        for row in rows
    )
    features = quality._unpack_features(
        [quality.page_features(*page) for page in pages]
    )

    def predict_proba(model, vector: np.ndarray) -> list[float]:
        clipped = iter(
            min(max(value, low), high)
            for value, low, high in zip(vector, *model.bounds)
        )
        logits = [
            sum(weight * next(clipped) for weight in view[:-1]) + view[-1]
            for view in model.views
        ]
        return [
            1 / (1 + np.exp(-logit))
            for logit in (*logits, model.combination @ [*logits, 1])
        ]

    def fit_model(rounds: int):
        return fit_quality_model(
            docs, farm[1], CoTrainingConfig(rounds=rounds, per_round=10_000)
        )

    model, pseudo_labels = fit_model(0), [set(), set()]
    for rounds in (1, 2):
        for row, vector in zip(rows, features):
            confident = [
                round(p) if max(p, 1 - p) >= 0.95 else None
                for p in predict_proba(model, vector)[:2]
            ]
            for teacher, student in (
                ((0, 1), (1, 0)) if row.doc_id not in labels_by_id else ()
            ):
                if (
                    confident[teacher] is not None
                    and confident[student] != 1 - confident[teacher]
                ):
                    pseudo_labels[student].add((row.doc_id, confident[teacher]))
        model = fit_model(rounds)
        assert model.n_pseudo_labels == tuple(map(len, pseudo_labels)) and all(
            pseudo_labels
        )
    scores = [row[1:4] for row in score_quality(docs, model).collect()]
    assert np.array(scores) == pytest.approx(
        np.array([predict_proba(model, vector) for vector in features])
    )


def test_handles_edge_case_rows(spark, farm):
    rng = random.Random(1)
    good_text = make_synthetic_text(rng, SYLLABLES, 150)
    long_text = make_synthetic_text(rng, SYLLABLES, 300_000)
    good_rows = [
        (None, good_text, "press", None),
        *[(-1, good_text, None, None)] * 2,
        (-2, long_text, "press", "xx"),
    ]
    bad_rows = [
        (-3, None, None, None),
        (-4, "", "press", "xx"),
        (-1, good_text.upper(), "farm", "xx"),
    ]
    docs = with_colliding_columns(make_docs_df(spark, good_rows + bad_rows))
    labels_df = farm[1].union(
        labels(spark, [(None, 1), (-3, 1), (-2, None), (1, 1), (5, 7)])
    )
    model = fit_quality_model(
        with_colliding_columns(farm[0]).union(docs),
        labels_df,
        CoTrainingConfig(rounds=1),
    )
    filtered_df = remove_low_quality_documents(docs, model)
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(good_rows)
    assert filtered_df.columns == docs.columns and preserves_colliding_columns(
        filtered_df
    )
    assert [row.score for row in score_quality(docs, model).collect()[4:6]] == [0, 0]


@pytest.mark.parametrize("rows", [[], [(1, "one"), (2, "two")]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, rows):
    docs = documents(spark, rows)
    actual = score_quality(
        docs, fit_quality_model(docs, labels(spark, [(1, 0)]))
    ).collect()
    assert [(row.score, row.kept) for row in actual] == [(0.5, True)] * len(rows)
