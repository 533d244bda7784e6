"""Tests for language identification, using a reference Kneser-Ney model and held-out texts."""

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillsight.llm import language, queries

LABELLED_SCHEMA = {"text": "string", "lang": "string"}
TRAINED_LANGUAGES = ("east", "north", "south")


@pytest.fixture(scope="module")
def models(spark):
    records = [
        (generate_text(n, 5 + n, lang), lang)
        for n in range(150)
        for lang in TRAINED_LANGUAGES
    ]
    records += [(None, "void"), ("12 + 3", "void"), ("unlabelled", None), *records[:20]]
    return language.fit(
        with_conflicting_columns(create_df(spark, records, LABELLED_SCHEMA))
    )


def predict_languages(spark, models, texts):
    docs = create_df(spark, list(enumerate(texts)), TEXT_SCHEMA)
    return [
        pred
        for _, pred in sorted(
            docs.select("doc_id", models.identify(spark, "text")).collect()
        )
    ]


def extract_ngrams(text, order):
    padded = " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_probability(counts, ngram, alphabet_size):
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:], alphabet_size
    )
    context_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_reference_model(spark):
    training_texts = {lang: generate_text(1, 80, lang) for lang in TRAINED_LANGUAGES}
    fitted_models = language.fit(
        create_df(
            spark,
            [(text, lang) for lang, text in training_texts.items()],
            LABELLED_SCHEMA,
        )
    )
    alphabet_size = len(set("".join(training_texts.values()))) + 1
    texts = [
        generate_text(2, 9, lang).title() + ", 42!"
        for lang in (*TRAINED_LANGUAGES, "unseen")
    ] + ["... Ma"]
    for text, pred in zip(texts, predict_languages(spark, fitted_models, texts)):
        cross_entropies = {}
        for lang, sample in training_texts.items():
            counts = Counter(extract_ngrams(sample, language.ORDER))
            probabilities = [
                reference_probability(counts, g, alphabet_size)
                for g in extract_ngrams(text, language.ORDER)
            ]
            cross_entropies[lang] = -sum(map(math.log2, probabilities)) / len(
                probabilities
            )
        assert pred.lang == min(cross_entropies, key=cross_entropies.get)
        assert pred.bits == pytest.approx(cross_entropies[pred.lang], abs=1e-4)


def test_identifies_trained_languages_and_rejects_unknown_language(spark, models):
    assert models.languages == list(TRAINED_LANGUAGES)
    cases = [
        (lang, generate_text(1000 + n, 3 + n, lang))
        for n in range(60)
        for lang in TRAINED_LANGUAGES
    ]
    predictions = predict_languages(spark, models, [text for _, text in cases])
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.9 < pred.score <= 1 for pred in predictions)
    unseen_predictions = predict_languages(
        spark, models, [generate_text(n, 3 + n, "unseen") for n in range(30)]
    )
    assert all(
        pred.rejected and pred.lang in TRAINED_LANGUAGES for pred in unseen_predictions
    )


def test_texts_without_letters_are_undetermined(spark, models):
    predictions = predict_languages(spark, models, [None, "", " \n", "12 + 3 = 15 🙂"])
    assert {(pred.lang, pred.score, pred.rejected) for pred in predictions} == {
        ("und", 0.0, True)
    }


def test_long_text_is_scored_without_truncation(spark, models):
    south_text = generate_text(1, 20_000, "south")
    north_text = generate_text(2, 20_000)
    short_pred, long_pred = predict_languages(
        spark, models, [north_text, " ".join([south_text] * 15 + [north_text] * 30)]
    )
    assert (short_pred.lang, long_pred.lang) == ("north", "north")
    assert long_pred.length == 15 * (len(south_text) + 1) + 30 * short_pred.length


def test_filter_returns_accepted_rows_unchanged(spark, models):
    records = [(1, generate_text(7, 30))] * 2 + [
        (None, generate_text(8, 30)),
        (2, generate_text(7, 30, "unseen")),
        (3, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, records, TEXT_SCHEMA))
    filtered_df = language.filter_identified(docs, models)
    assert rows(filtered_df) == rows(docs.where("doc_id = 1 OR doc_id IS NULL"))


def test_sample_limit_bounds_model_size_but_not_calibration(spark):
    records = [
        (generate_text(n, 10, lang), lang)
        for n in range(300)
        for lang in TRAINED_LANGUAGES
    ]
    sampled_models = language.fit(
        create_df(spark, records, LABELLED_SCHEMA), sample_chars=600
    )
    assert all(
        len(hashes) <= 200 * language.ORDER for hashes, _ in sampled_models.weights
    )
    assert all(map(math.isfinite, sampled_models.limits))


def test_ties_are_broken_alphabetically(spark):
    tied_models = language.fit(
        create_df(spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_models, ["same"])[0][:2] == ("a", 0.5)


def test_untrained_models_accept_any_text_with_letters(spark):
    untrained_models = language.fit(create_df(spark, [], LABELLED_SCHEMA))
    predictions = predict_languages(spark, untrained_models, ["words", None])
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert predict_languages(spark, untrained_models, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labelled_df = queries.read_table(spark, small_dir, "documents")
    held_out_df = (
        queries.identified_languages(spark, small_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.02
