"""Tests for the two trained models and their training samples. Low-quality texts are deliberately corrupted."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lotflow.llm.classifier import TrainingConfig, fit_classifier, with_class_score
from lotflow.llm.language import fit_language_model, forward_backward, with_language
from lotflow.llm.sampling import sample_texts
from lotflow.llm.subwords import character_ngrams
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    collect_column,
    corpus,
    make_document,
    generate_text,
    table,
)

LANGUAGES = list(SYLLABLES)
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(12)),
]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        make_document(n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(90)
    ]
    rows += [
        make_document(100, generate_text(0, 50), None),
        make_document(101, None, "fr"),
        make_document(102, "12 34", "fr"),
    ]
    return fit_language_model(table(spark, "documents", rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    emissions = rng.uniform(0.1, 2, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_weights = emissions[np.arange(start, end), paths].prod(axis=1) * np.exp(
            transition_scores
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, lengths, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_character_ngrams_do_not_cross_word_boundaries():
    words = ["banana", "é", "an", "\U0001f642an"]
    for ngrams in character_ngrams(pa.array(words), 4):
        padded_words = words if ngrams.length == 1 else [f" {word} " for word in words]
        expected = [
            (n, gram)
            for n, word in enumerate(padded_words)
            for gram in by_hand.runs(list(word), ngrams.length)
        ]
        assert list(zip(ngrams.words, ngrams.is_affix)) == [
            (n, " " in gram) for n, gram in expected
        ]
        grams = [gram for _, gram in expected]
        assert (
            len(set(zip(grams, ngrams.hashes)))
            == len(set(grams))
            == len(set(ngrams.hashes))
        )


def test_predicts_language_of_unseen_texts(spark, language_model):
    texts = [generate_text(f"new{n}", 5 + n, LANGUAGES[n % 3]) for n in range(60)] + [
        generate_text("long", 40_000).upper()
    ]
    rows = collect_sorted_by_id(
        with_language(corpus(spark, texts).drop("lang", "source"), language_model)
    )
    assert [row["lang_pred"] for row in rows] == [LANGUAGES[n % 3] for n in range(61)]
    assert all(0.7 < row["score"] <= 1 for row in rows)
    assert language_model.languages == sorted(LANGUAGES)


def test_segments_code_switched_text_at_language_boundaries(language_model):
    # "er" is a word in two of the languages, so only its context can disambiguate it.
    segments = [
        "thing whly er shed handth ",
        "schung keitver er zupf lichber 42 ",
        "ciónado ñosja menteque rrez",
    ]
    [(_, score, spans)] = language_model.predict(pa.array(["".join(segments)]))
    assert [("".join(segments)[start:end], lang) for start, end, lang in spans] == list(
        zip(segments, LANGUAGES)
    )
    assert score < 0.5


def test_language_is_undetermined_for_text_without_letters_or_empty_model(
    spark, language_model
):
    docs = corpus(spark, [None, "", " \n", "12 _ ½ \U0001f642", "中文"])
    predicted = collect_column(with_language(docs, language_model), "lang_pred")
    assert predicted[:4] == ["und"] * 4 and predicted[4] in LANGUAGES
    assert (
        collect_column(
            with_language(docs, fit_language_model(docs.limit(0))), "lang_pred"
        )
        == ["und"] * 5
    )
    assert collect_column(with_language(docs, fit_language_model(docs)), "score") == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_classifier_separates_unseen_corrupted_and_clean_texts(spark):
    texts = [
        (
            TEXT_CORRUPTIONS[n // 4 % 3](generate_text(n, 70))
            if n % 4 == 0
            else generate_text(n, 70, LANGUAGES[n % 3])
        )
        for n in range(300)
    ]
    docs = corpus(spark, [*texts, *EDGE_CASE_TEXTS])
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)]
    label_rows += [(0, 0), (200, None), (300, 0), (302, 1), (999, 0), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    classifier = fit_classifier(docs, labels, TrainingConfig(min_steps=2000))
    scores = collect_column(with_class_score(docs, classifier), "score")
    assert [score >= 0.5 for score in scores[200:300]] == [
        n % 4 > 0 for n in range(200, 300)
    ]
    assert scores[300:303] == [0.5] * 3 and all(0 <= score <= 1 for score in scores)
    retrained = fit_classifier(
        docs.repartition(5), labels.repartition(3), TrainingConfig(min_steps=2000)
    )
    np.testing.assert_array_equal(retrained.embeddings, classifier.embeddings)


def test_single_class_classifier_scores_one_or_zero(spark):
    docs = corpus(spark, ["some text", None])
    classifier = fit_classifier(docs, docs.withColumn("label", lit(1)))
    assert [
        collect_column(with_class_score(docs, classifier, label), "score")
        for label in (1, 0)
    ] == [[1, 1], [0, 0]]


def test_samples_are_bounded_balanced_and_deduplicated(spark):
    rows = [("common", f"{n:0100}") for n in range(1000)] + [
        ("common", "c" * 100)
    ] * 500
    rows += [("rare", f"{n:0100}") for n in range(5)] + [
        ("huge", "h" * 50_000),
        (None, "unlabelled"),
        ("none", ""),
    ]
    sample = sample_texts(
        spark.createDataFrame(rows, "label string, text string"), max_bytes=9_000
    )
    assert [label for label, _ in sample] == ["common"] * 30 + ["huge"] + ["rare"] * 5
    assert len(set(sample)) == len(sample)
