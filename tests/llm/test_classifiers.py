import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from shoptide.llm import language, quality, queries, toxicity
from shoptide.llm.texts import Texts
from tests.llm.support import CLASHING_NAMES, make_documents, executed_plan, random_text
from tests.support import make_df, collect_sorted_rows

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "12 + 3"),
    (5, "語"),
    (5, "語"),
    (6, "x" * 10**6),
    (None, "a\x00b"),
]


def holdout_accuracy(df, is_correct):
    return df.where("held_out").agg(avg(is_correct.cast("int"))).first()[0]


def test_quality_holdout_accuracy(spark, corpus_dir, labels):
    scores = queries.quality_scores(spark, corpus_dir)
    assert "Exchange" not in executed_plan(scores)
    assert (
        holdout_accuracy(
            scores.join(labels, "doc_id"), col("predicted") == col("quality")
        )
        >= 0.97
    )


def test_quality_handles_edge_cases_and_spam_suffix(spark, corpus, labels):
    model = quality.train_quality_model(corpus, labels)
    scores = collect_sorted_rows(
        make_documents(spark, EDGE_CASE_ROWS).select(
            "doc_id", quality.quality_score(model)
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]

    good_text = (
        corpus.join(labels, "doc_id")
        .where("quality = 1 AND n_chars > 1000")
        .first()
        .text
    )
    df = make_documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (2, good_text + " BUY!! NOW!!" * len(good_text)),
        ],
    )
    assert (
        collect_sorted_rows(quality.keep_high_quality(df, model))
        == [(1, good_text, *CLASHING_NAMES)] * 2
    )
    single, batched = (
        Texts.of(texts)
        for texts in ([good_text.encode()], [b"x x", good_text.encode(), b""])
    )
    assert model.scores(single)[0] == model.scores(batched)[1]


def test_quality_without_labels_is_neutral_and_keeps_all_rows(spark, labels):
    df = make_documents(spark, EDGE_CASE_ROWS)
    model = quality.train_quality_model(df, labels.limit(0))
    assert set(collect_sorted_rows(df.select(quality.quality_score(model)))) == {(0.5,)}
    assert quality.keep_high_quality(df, model).count() == len(EDGE_CASE_ROWS)


def test_language_holdout_accuracy(spark, corpus_dir, corpus):
    predictions = queries.document_languages(spark, corpus_dir)
    assert "Exchange" not in executed_plan(predictions)
    assert (
        holdout_accuracy(
            predictions.join(corpus, "doc_id"), col("lang_pred") == col("lang")
        )
        >= 0.97
    )


def test_language_handles_edge_cases_and_misleading_prefix(spark):
    rng = random.Random(1)
    alphabets = {"latin": "abcdefg ", "greek": "αβγδεζη ", None: "xyz"}
    rows = [
        (i, "".join(rng.choices(alphabets[lang], k=200)), lang)
        for i, lang in enumerate(list(alphabets) * 20)
    ]
    model = language.train_language_model(
        make_df(spark, rows, "doc_id bigint, text string, lang string"), steps=60
    )
    df = make_documents(
        spark, [*EDGE_CASE_ROWS, (7, "abc def " * 500 + "αβγ δεζ " * 2000)]
    )
    predictions = collect_sorted_rows(
        df.select("doc_id", language.predict_language(model).alias("is")).select(
            "doc_id", "is.*"
        )
    )
    assert predictions[1:5] == [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, 4)]
    assert all(
        lang in ("latin", "greek") and 0.5 <= score <= 1
        for _, lang, score in predictions[:1] + predictions[5:]
    )
    assert predictions[-1][:2] == (7, "greek")


def test_language_is_undetermined_without_training_data(spark, corpus):
    prediction = language.predict_language(
        language.train_language_model(corpus.limit(0))
    )
    assert set(
        collect_sorted_rows(
            make_documents(spark, EDGE_CASE_ROWS).select(prediction["lang"])
        )
    ) == {("und",)}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {"embedding": (257, 3), "kernels": (9, 5), "output": (5, 2), "bias": (2,)}
    model = language.LanguageModel(
        ("a", "b"), *(0.3 * rng.standard_normal(shape) for shape in shapes.values())
    )
    spans = model.spans(
        rng.integers(256, size=300), np.array([0, 150]), np.array([150, 300])
    )

    def loss(network):
        logits = (
            network.activations(spans).max(axis=0).clip(0) @ network.output
            + network.bias
        )
        return np.mean(np.logaddexp(*logits.T) - np.diag(logits))

    for name, gradient in zip(
        shapes, language._compute_gradients(model, spans, np.array([0, 1])), strict=True
    ):
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        loss_delta = loss(
            replace(model, **{name: getattr(model, name) + perturbation})
        ) - loss(model)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_toxicity_holdout_recall_and_false_positives(corpus, labels):
    is_holdout = xxhash64(lit("held out"), "doc_id") % 3 == 0
    chain = toxicity.train_toxicity_chain(corpus, labels.where(~is_holdout))
    is_flagged = toxicity.predict_toxicity(chain)["toxic"] >= 0.5
    outcomes = collect_sorted_rows(
        corpus.join(labels.where(is_holdout), "doc_id").select("toxic", is_flagged)
    )
    assert outcomes.count((1, True)) >= 2 * outcomes.count((1, False))
    assert outcomes.count((0, True)) <= 0.02 * len(outcomes)


def test_toxicity_scores_every_document(spark, corpus_dir, corpus, labels):
    scores = queries.toxicity_scores(spark, corpus_dir)
    assert scores.count() == corpus.count()
    assert scores.where("p_insult > 0.5 AND toxic").count() > 20
    outcomes = collect_sorted_rows(
        scores.join(labels, "doc_id").select(scores["toxic"] == (labels["toxic"] == 1))
    )
    assert np.mean(outcomes) >= 0.97


def test_classifier_chain_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    # The two marker words are made up for the test.
    flags = [
        (i, int(i % 5 == 0), int(i % 7 == 0), int(i % 5 == 0 or i % 7 == 0))
        for i in range(300)
    ]
    rows = [
        (i, random_text(i, 30) + " grumblewort" * rude + " smashington" * violent)
        for i, rude, violent, _ in flags
    ]
    labels = make_df(spark, flags, "doc_id bigint, rude int, violent int, toxic int")
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(counts, previous_probs, target, train_mask):
        link = original_fit_link(counts, previous_probs, target, train_mask)
        fit_calls.append(
            (
                previous_probs.copy(),
                train_mask,
                link.probabilities(counts, previous_probs),
            )
        )
        return link

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    chain = toxicity.train_toxicity_chain(
        make_documents(spark, rows), labels, labels.columns[1:], seed_words={}, folds=3
    )
    last_inputs = fit_calls[-1][0]
    for _, train_mask, predicted in fit_calls[1:4]:
        assert (
            not train_mask.all()
            and (last_inputs[~train_mask, 0] == predicted[~train_mask]).all()
        )
    assert (chain.links[-1].weights[2:4] > 1).all()
    probs = chain.probabilities(
        Texts.of([b"a Grumblewort!", b"go smashington", b"all is well"])
    )
    assert (probs > 0.5).tolist() == [
        [True, False, True],
        [False, True, True],
        [False, False, False],
    ]


@pytest.mark.parametrize("n_labels", [0, 1000])
def test_edge_case_documents_are_not_toxic(spark, corpus, labels, n_labels):
    chain = toxicity.train_toxicity_chain(corpus, labels.limit(n_labels))
    scores = collect_sorted_rows(
        make_documents(spark, EDGE_CASE_ROWS).select(
            toxicity.predict_toxicity(chain)["toxic"]
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for (score,) in scores
    )
