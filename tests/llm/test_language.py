"""Tests for language identification. All languages outside the sample corpus are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationbook.llm.language import (
    codewords,
    fit_language_classifier,
    identify_languages,
    weighted_losses,
)
from stationbook.llm.queries import language_predictions
from stationbook.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import collect_records, collect_rows

LANGUAGES = [f"l{number}" for number in range(8)]


def make_text_in_language(lang, seed, num_words=60):
    rng = random.Random(lang)
    syllables = [rng.choice("bdfgklmnprst") + rng.choice("aeiouäéø") for _ in range(15)]
    return generate_text(seed, num_words, syllables)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text_in_language(LANGUAGES[n % 8], n), LANGUAGES[n % 8])
        for n in range(240)
    ]
    rows += [(-1, None, "unwritten"), (-2, generate_text(1), None)]
    return fit_language_classifier(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return make_documents_df(
        spark,
        [
            (n, make_text_in_language(lang, "unseen"))
            for n, lang in enumerate(LANGUAGES)
        ],
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (8, 7), (100, 9)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    code_matrix = codewords(languages)
    assert (code_matrix[:, None] != code_matrix).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.abs(code_matrix.sum(axis=0)) < languages).all()


def test_losses_apply_per_bit_weights():
    code_matrix = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert weighted_losses(margins, code_matrix, np.full((2, 2), 0.5)).argmin() == 1
    assert (
        weighted_losses(
            margins, code_matrix, np.array([[0.9, 0.1], [0.9, 0.1]])
        ).argmin()
        == 0
    )


def test_identifies_language_of_unseen_texts(model, unseen):
    predictions = collect_rows(identify_languages(unseen, model), "lang", "ambiguous")
    assert model.languages == tuple(LANGUAGES) and predictions == [
        (lang, False) for lang in LANGUAGES
    ]


def test_error_correction_tolerates_two_inverted_classifiers(model, unseen):
    signs = np.where(np.arange(len(model.biases)) < 2, -1, 1).astype(np.float32)
    corrupted_model = replace(
        model, weights=model.weights * signs, biases=model.biases * signs
    )
    assert collect_rows(identify_languages(unseen, corrupted_model), "lang") == [
        (lang,) for lang in LANGUAGES
    ]


def test_flags_mixed_language_text_as_ambiguous(spark, model):
    mixed_texts = [
        f"{make_text_in_language('l0', 1, n)} {make_text_in_language('l1', 2, 200 - n)}"
        for n in range(201)
    ]
    predictions = collect_records(
        identify_languages(make_documents_df(spark, enumerate(mixed_texts)), model)
    )
    ambiguous = [row for row in predictions if row["ambiguous"]]
    assert ambiguous and all(50 < row["doc_id"] < 150 for row in ambiguous)
    assert all({row["lang"], row["runner_up"]} == {"l0", "l1"} for row in ambiguous)


def test_accuracy_on_held_out_documents(spark, corpus_dir, corpus):
    rows = collect_records(
        language_predictions(spark, corpus_dir).join(corpus.drop("text"), "doc_id")
    )
    assert len(rows) == corpus.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_only_texts_without_letters_are_undetermined(model, odd_docs):
    predictions = collect_records(identify_languages(odd_docs, model))
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    undetermined = [
        tuple(row.values()) for row in predictions if row["lang"] not in LANGUAGES
    ]
    assert undetermined == [(doc_id, "und", 0.0, True, None) for doc_id in (1, 2, 3, 4)]


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("only", "only")])
def test_handles_fewer_than_two_training_languages(
    odd_docs, no_docs, unseen, lang, expected
):
    model = fit_language_classifier(
        odd_docs.withColumn("lang", F.lit(lang).cast("string"))
    )
    assert set(collect_rows(identify_languages(unseen, model), "lang")) == {(expected,)}
    assert identify_languages(no_docs, model).count() == 0
