from __future__ import annotations

import random

import numpy as np
import pytest

from gridmarket.llm import language_id, queries
from gridmarket.llm.language_id import fit_language_model, identify_languages
from tests.llm.texts import make_synthetic_text, documents, with_colliding_columns

# Synthetic languages that share some syllables, so that short texts are ambiguous.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi rü ge sch",
    "cc": "ka ne ge qui eau ço",
}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, make_synthetic_text(rng, syllables, 80), lang)
        for n in range(60)
        for lang, syllables in SYLLABLES.items()
    ]
    edge_case_rows = [(None, None, "aa"), (1, "123", "zz"), (2, "kalo", None)]
    return fit_language_model(
        with_colliding_columns(make_labelled_df(spark, rows + edge_case_rows))
    )


def test_held_out_accuracy_on_sample(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    result_pdf = (
        queries.document_languages(spark, sample).join(labelled_df, "doc_id").toPandas()
    )
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (
        len(result_pdf) == labelled_df.count()
        and 0.2 < len(held_out_pdf) / len(result_pdf) < 0.3
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.97
    assert held_out_pdf.rejected.mean() < 0.05 and result_pdf.score.between(0, 1).all()


def test_scores_are_calibrated_and_rejection_improves_precision(model):
    rng = random.Random(1)
    lengths = [1, 2, 3, 4, 5, 6] * 150
    cases = [
        (lang, make_synthetic_text(rng, syllables, n))
        for n in lengths
        for lang, syllables in SYLLABLES.items()
    ]
    predictions = [model.predict(text.encode()) for _, text in cases]
    is_correct = np.array(
        [lang == lang_pred for (lang, _), (lang_pred, _) in zip(cases, predictions)]
    )
    scores = np.array([score for _, score in predictions])
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[scores >= model.threshold].mean() > is_correct.mean()


def test_scores_match_naive_subword_averaging(model):
    rng = random.Random(3)
    for n_words in (1, 2, 5, 40, 12_000):
        text = make_synthetic_text(rng, "ka lo mi ne ge rü ço", n_words)
        padded_words = [f" {word} ".encode() for word in text.split()]
        ngrams = [
            w[i : i + n]
            for w in padded_words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        hashes = (int.from_bytes(ngram) * 0x9E3779B1 % 2**32 for ngram in ngrams)
        vectors = [
            model.embeddings[ngram_hash >> 32 - language_id.BUCKET_BITS]
            for ngram_hash in hashes
        ]
        logit_scale = model.sharpness * len(ngrams) / (len(ngrams) + model.half_trust)
        exp_logits = np.exp(
            logit_scale * np.mean(vectors, axis=0, dtype=float) @ model.output
        )
        expected = model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-4
        )
        assert model.predict(text.encode()) == expected
        assert model.logits(f" {text} ".encode())[1] == len(ngrams)


def test_ties_are_broken_alphabetically_by_language(model):
    untrained_model = model._replace(embeddings=np.zeros_like(model.embeddings))
    assert untrained_model.predict(b"quieau") == ("aa", pytest.approx(1 / 3))


@pytest.mark.parametrize("max_bytes", [32 * 1024 * 1024, 100_000])
def test_learns_language_from_single_very_long_text(spark, max_bytes):
    rng = random.Random(4)
    lengths = {"aa": 20, "bb": 140_000}
    rows = [
        (n, make_synthetic_text(rng, SYLLABLES[lang], n), lang)
        for lang, n in lengths.items()
    ]
    fitted_model = fit_language_model(
        make_labelled_df(spark, rows), max_bytes=max_bytes
    )
    assert [fitted_model.predict(text.encode())[0] for _, text, _ in rows] == [
        "aa",
        "bb",
    ]


def test_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = f"{make_synthetic_text(rng, SYLLABLES['aa'], 20_000)} {make_synthetic_text(rng, SYLLABLES['bb'], 300_000)}"
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "καλημέρα"), (None, long_text)]
    rows += [(5, "quieau ço")] * 2
    actual = identify_languages(
        with_colliding_columns(documents(spark, rows)), model
    ).collect()
    assert [tuple(row) for row in actual[:3]] == [
        (n, "und", 0.0, True) for n in (1, 2, 3)
    ]
    assert actual[3].rejected and actual[3].lang_pred in SYLLABLES
    assert [row.lang_pred for row in actual[4:]] == ["bb", "cc", "cc"]
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([(1, "a", "aa")], "aa")])
def test_empty_or_minimal_training_data(spark, rows, expected):
    model = fit_language_model(make_labelled_df(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == expected
    )
