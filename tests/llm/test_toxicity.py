"""Tests for toxic passage detection. The insults are nonsense words invented for these tests."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationbook.llm.queries import toxicity_scores
from stationbook.llm.segments import GumbelDistribution, find_maximal_segments
from stationbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from stationbook.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    collect_rows,
)

INSULTS = [
    "grumpf",
    "snork",
    *(f"blarg{suffix}" for suffix in "abcdefghijklmnopqrstuvwxy"),
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for insult in (rng.choice(INSULTS[:2]), INSULTS[2 + seed // 8 % 25]):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def create_training_set(spark, extra_toxic_texts=()):
    examples = [
        (generate_text(n), 0) if n % 8 else (make_toxic_text(n), 1) for n in range(200)
    ]
    examples += [(text, 1) for text in extra_toxic_texts]
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    return docs, create_small_dataframe(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*create_training_set(spark))


def best_segments(scores, offset=0):
    """Find maximal segments by brute force: take the highest-scoring (shortest if tied), recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    left = best_segments(scores[:start], offset)
    right = best_segments(scores[end:], offset + end)
    return [*left, best, *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == best_segments(scores)


def test_segment_scan_runs_in_linear_time_when_no_segments_merge():
    assert len(find_maximal_segments([1, -2] * 200_000)) == 200_000


def test_gumbel_distribution_predicts_segment_count_in_simulated_background():
    target = np.array([0.3, 0.25, 0.45])
    background = np.array([0.17, 0.2, 0.63])
    distribution = GumbelDistribution.of(target, background)
    length = 400_000
    sampled_scores = np.random.default_rng(1).choice(
        np.log(target / background), length, p=background
    )
    segment_count = sum(
        segment.score >= 5 for segment in find_maximal_segments(sampled_scores.tolist())
    )
    assert segment_count == pytest.approx(
        math.exp(-distribution.surprise(5, length)), rel=0.5
    )


def test_weak_segments_can_be_jointly_significant():
    distribution = GumbelDistribution(rate=0.01)
    surprisals = [
        distribution.joint_surprise([5.0] * count, length=100) for count in (0, 1, 2, 4)
    ]
    assert surprisals[:2] == [0, 5] and surprisals == sorted(set(surprisals))


def test_held_out_documents_are_classified_correctly(spark, corpus_dir, corpus, labels):
    scores_df = toxicity_scores(spark, corpus_dir)
    rows = collect_records(scores_df.join(labels, "doc_id", "left"))
    assert len(rows) == corpus.count()
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in rows
    )
    for label, min_recall in [(0, 0.97), (1, 0.8)]:
        held_out = [row for row in rows if row["held_out"] and row["toxic"] == label]
        assert np.mean([row["predicted"] == label for row in held_out]) >= min_recall


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"😀 GRUMPF,snork ba grumpf! {LONG_TEXT} snork (grumpf) snork"
    (result,) = collect_records(
        score_toxicity(make_documents_df(spark, [(1, text)]), model)
    )
    passages = [text[span["start"] : span["end"]] for span in result["passages"]]
    assert result["toxic"] and passages == [
        "GRUMPF,snork ba grumpf",
        "snork (grumpf) snork",
    ]


def test_detects_unseen_inflection_by_stem(spark, model):
    docs = make_documents_df(
        spark, [(1, f"{generate_text('a')} blargz"), (2, generate_text("a"))]
    )
    assert collect_rows(score_toxicity(docs, model), "doc_id", "toxic") == [
        (1, True),
        (2, False),
    ]


def test_benign_words_in_duplicate_toxic_texts_do_not_become_cues(spark):
    cues = fit_toxicity(
        *create_training_set(spark, [f"{make_toxic_text(0)} harmless bystander"] * 100)
    ).cues
    assert "grumpf " in cues and all(cue[:3] in ("gru", "sno", "bla") for cue in cues)


def test_edge_case_rows_are_non_toxic_and_preserve_columns(model, odd_docs):
    scored = collect_records(score_toxicity(odd_docs, model))
    assert [row["doc_id"] for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row["score"] < 0.01 and row["passages"] == [] for row in scored)
    filtered_df = drop_toxic(odd_docs, model)
    assert_same_rows(filtered_df, collect_rows(odd_docs))
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    "known", [[], [(5, 1), (5, 0), (1, 0), (2, 1), (6, None), (None, 1), (9, 0)]]
)
def test_keeps_all_documents_without_informative_labels(
    spark, odd_docs, no_docs, known
):
    model = fit_toxicity(odd_docs, create_small_dataframe(spark, known, LABELS_SCHEMA))
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(no_docs, model).count() == 0
