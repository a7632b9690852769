from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from gridmarket.llm import gru, queries, toxicity
from gridmarket.llm.toxicity import Windows, fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    make_synthetic_text,
    documents,
    make_text,
    with_colliding_columns,
)

SYLLABLES = "ka lo mi ne su ta ri po"
# Nonsense words used as placeholders for real insults.
INSULTS = ["zorblax", "zorblaxes", "grumfwit", "snarglepuss"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        f"{make_synthetic_text(rng, SYLLABLES, 20)} {rng.choice(insults)}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    rows = [
        (
            n,
            (
                make_toxic_text(rng, INSULTS)
                if label
                else make_synthetic_text(rng, SYLLABLES, 70)
            ),
        )
        for n, label in label_rows
    ]
    docs = with_colliding_columns(
        documents(spark, [*rows, (900, None), (None, "kalo")])
    )
    return fit_toxicity_model(
        docs, labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (900, 1)])
    )


def score(model, text: str) -> float:
    return model.scores(pa.array([text.encode()]))[0]


def word_inputs(word: str) -> toxicity.WordFeatures:
    return Windows([word.encode()]).batch(slice(None))[0]


def brute_force_score(model, words: list[str]) -> float:
    """Compute a reference score by looping over windows, directions and words, without batching or padding."""
    input_weights, recurrent_weights, heads = (
        weights.astype(float) for weights in model.network
    )

    def embed(word: str) -> list[float]:
        (bucket,), ngrams, _ = word_inputs(word)
        return [
            *model.words[:, bucket],
            *sum(model.characters[:, ngram] for ngram in ngrams),
            1,
        ]

    def run_gru(embeddings: list, direction: int) -> list[np.ndarray]:
        state = np.zeros(toxicity.HIDDEN_UNITS)
        outputs = []
        for embedding in embeddings:
            input_proj = embedding @ input_weights[direction]
            state_proj = state @ recurrent_weights[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            outputs.append(state @ heads[direction])
        return outputs

    size = toxicity.WINDOW_WORDS
    stride = toxicity.STRIDE_WORDS
    window_scores = []
    for start in range(0, max(len(words) - size + stride, 1), stride):
        embeddings = list(map(embed, words[start : start + size]))
        attention_logits, word_logits = np.add(
            run_gru(embeddings, 0), run_gru(embeddings[::-1], 1)[::-1]
        ).T
        window_scores.append(
            math.log1p(
                math.exp(np.average(word_logits, weights=np.exp(attention_logits)))
            )
        )
    pooled = (
        sum(sorted(window_scores)[-toxicity.POOLED_WINDOWS :]) + toxicity.MIN_EVIDENCE
    )
    slope, intercept = model.calibration
    return model.floor + (1 - model.floor) / (
        1 + math.exp(-slope * math.log(pooled) - intercept)
    )


def test_batched_scores_match_brute_force(model):
    rng = random.Random(3)
    texts = [
        make_synthetic_text(rng, SYLLABLES, n).split()
        for n in (1, 31, 32, 33, 56, 57, 200)
    ]
    texts += [[*words, INSULTS[0]] for words in texts] + [
        make_toxic_text(rng, INSULTS).split() * 3
    ]
    batched = model.scores(pa.array([" ".join(words).encode() for words in texts]))
    assert batched == pytest.approx(
        [brute_force_score(model, words) for words in texts], rel=1e-4
    )


@pytest.mark.parametrize("word", ["a" * 70, "字" * 30])
def test_every_character_of_long_word_affects_word_and_ngram_features(word):
    original = word_inputs(word)
    for i in range(len(word)):
        changed = word_inputs(word[:i] + chr(ord(word[i]) + 1) + word[i + 1 :])
        assert (changed.buckets != original.buckets).any() and (
            changed.grams != original.grams
        ).any()


def held_out_accuracy(make_example) -> float:
    targets = np.arange(1_000) % 2
    texts = [make_example(label).encode() for label in targets]
    fitted_model = toxicity.train(texts[:800], targets[:800], np.ones(800), steps=450)
    return ((fitted_model.scores(pa.array(texts[800:])) >= 0.7) == targets[800:]).mean()


def test_learns_from_word_order_alone():
    rng = random.Random(4)

    def make_example(label: int) -> str:
        phrase = "you zorblax not me" if label else "me zorblax not you"
        return f" {phrase} ".join(
            make_synthetic_text(rng, SYLLABLES, rng.randrange(12)) for _ in range(2)
        )

    assert held_out_accuracy(make_example) >= 0.98


def test_detects_insult_in_script_without_spaces():
    rng = random.Random(5)

    def make_example(label: int) -> str:
        context = (
            "".join(rng.choices("山水日月木火土金", k=rng.randint(9, 40)))
            for _ in range(2)
        )
        return ("甲乙" if label else "丙丁").join(context)

    assert held_out_accuracy(make_example) >= 0.98


def test_detects_toxic_passage_surrounded_by_clean_text(model):
    rng = random.Random(6)
    for _ in range(100):
        passage = " ".join(
            f"{make_synthetic_text(rng, SYLLABLES, 9)} {rng.choice(INSULTS)}"
            for _ in range(3)
        )
        prefix, suffix = (
            make_synthetic_text(rng, SYLLABLES, rng.randrange(300)) for _ in range(2)
        )
        assert (
            min(score(model, passage), score(model, f"{prefix} {passage} {suffix}"))
            >= 0.7
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) * 3 for param in gru.Weights.initial(3, 4, rng))
    )
    mask = np.arange(6)[:, None] < np.array([6, 2])
    inputs = rng.standard_normal((6, 2, 3)) * mask[..., None]
    d_outputs = np.array([0.7, -1.3])
    d_weights, d_inputs = gru.forward(weights, inputs, mask)[1](d_outputs)
    for values, gradient in zip([*weights, inputs], [*d_weights, d_inputs]):
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask)[0] @ d_outputs)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [1, 31, 32, 33, 56, 57, 1_000])
def test_windows_overlap_and_cover_every_word(n_words):
    (buckets, _, _), indices = Windows(
        [b"", make_text(0, n_words).encode(), b"?"]
    ).batch(slice(None))
    expected_buckets = {
        word_inputs(word).buckets[0] for word in make_text(0, n_words).split()
    }
    assert set(buckets[indices[indices >= 0]]) == expected_buckets
    assert (
        buckets[indices[toxicity.STRIDE_WORDS, :-1]] == buckets[indices[0, 1:]]
    ).all()


def test_held_out_accuracy_on_largest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = queries.document_toxicity(spark, data_dir)
    held_out = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    # Exclude low-quality documents from recall: half of those labelled toxic contain no toxic word.
    assert (
        held_out.predicted[(held_out.toxic == 1) & (held_out.quality == 1)].mean()
        >= 0.9
    )
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95


def test_character_ngrams_generalize_to_unseen_word_forms(spark, model):
    text = make_toxic_text(random.Random(1), ["ZORBLAXING!", "grumfwitted"])
    assert score_toxicity(documents(spark, [(1, text)]), model).first().score > 0.7


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = make_synthetic_text(rng, SYLLABLES, 300_000)
    toxic_text = make_toxic_text(rng, INSULTS)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, f"{long_text} {toxic_text}"),
        *[(5, toxic_text)] * 2,
    ]
    docs = with_colliding_columns(documents(spark, rows))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] < 0.3 and min(scores[4:]) > 0.7
    assert scores[5] == pytest.approx(scores[6])
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_label_class_is_missing(
    spark, marks, expected
):
    docs = documents(spark, [(1, "one"), (2, "two")])
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, marks))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([expected] * 2)


def test_fit_handles_empty_table(spark):
    assert (
        score(fit_toxicity_model(documents(spark, []), labels(spark, [(1, 1)])), "word")
        == 0.5
    )
