"""Tests for quality ranking and quantile-based filtering."""

import numpy as np
import pytest

from stationbook.llm import quality
from stationbook.llm.logistic import fit_logistic_regression, sigmoid
from stationbook.llm.queries import quality_scores
from stationbook.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows, collect_records, collect_rows

LABELS = "doc_id bigint, quality int"
PAIRS = "winner_id bigint, loser_id bigint"


def make_noisy_text(seed, noise_level):
    """Generate text with ``noise_level`` out of every ten words deliberately corrupted."""
    words = generate_text(seed, 100).split()
    return " ".join(
        f"{word}###" if n % 10 < noise_level else word for n, word in enumerate(words)
    )


def create_strengths_df(spark, strengths):
    return create_small_dataframe(
        spark, enumerate(map(float, strengths)), "doc_id bigint, strength double"
    )


@pytest.fixture(scope="module")
def ranker(spark):
    """Fit a ranker using only pairwise comparisons between adjacent noise levels."""
    docs = make_documents_df(
        spark, [(n, make_noisy_text(n, n % 5 * 2)) for n in range(200)]
    )
    pairs = [(n, n + 1) for n in range(200) if n % 5 < 4] + [(0, None), (0, 999)]
    return quality.fit_ranker(docs, create_small_dataframe(spark, pairs, PAIRS))


def test_logistic_regression_recovers_bradley_terry_weights():
    rng = np.random.default_rng(2)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ weights)
    fitted = fit_logistic_regression(
        np.where(first_wins[:, None], differences, -differences), penalty=0.1
    )
    assert fitted == pytest.approx(weights, abs=0.08)


def test_ranker_learns_total_order_from_pairwise_comparisons(spark, ranker):
    unseen_df = make_documents_df(
        spark, [(level, make_noisy_text("unseen", level)) for level in range(0, 10, 2)]
    )
    strengths = [
        value
        for _, value in sorted(collect_rows(quality.rank_documents(unseen_df, ranker)))
    ]
    assert strengths == sorted(set(strengths), reverse=True)


def test_trailing_noise_lowers_strength_of_long_text(spark, ranker):
    clean_text = generate_text("start", 30_000)
    docs = make_documents_df(
        spark,
        [(1, clean_text), (2, clean_text + f" {make_noisy_text('end', 8)}" * 300)],
    )
    (_, clean_strength), (_, noisy_strength) = sorted(
        collect_rows(quality.rank_documents(docs, ranker))
    )
    assert noisy_strength < clean_strength - 1


def test_held_out_documents_are_classified_correctly(spark, corpus_dir, corpus, labels):
    rows = collect_records(
        quality_scores(spark, corpus_dir).join(labels, "doc_id", "left")
    )
    assert len(rows) == corpus.count()
    assert all(
        row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1
        for row in rows
    )
    for label, min_recall in [(0, 0.9), (1, 0.97)]:
        held_out = [row for row in rows if row["held_out"] and row["quality"] == label]
        assert np.mean([row["predicted"] == label for row in held_out]) >= min_recall


def test_preference_pairs_rank_good_over_bad_and_respect_limit(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(1_000)] + [(-1, None), (None, 0)]
    pairs = collect_rows(
        quality.preferences_from_labels(
            create_small_dataframe(spark, label_rows, LABELS), pairs=100
        )
    )
    assert 50 < len(pairs) <= 100
    assert all(winner % 4 and loser % 4 == 0 for winner, loser in pairs)


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_quantile_threshold_rejects_fraction_without_splitting_ties(
    spark, share, rejected
):
    ranked_df = create_strengths_df(spark, [-900, 1, 2, 2, 2, 3, 4, 5, 6, 900])
    scored = collect_records(
        quality.score_quality(ranked_df, quality.quantile_strength(ranked_df, share))
    )
    assert [row["good"] for row in scored] == [False] * rejected + [True] * (
        10 - rejected
    )
    assert all(
        row["good"] == (row["score"] >= quality.GOOD_SCORE_THRESHOLD) for row in scored
    )


def test_best_reject_fraction_is_relative_to_all_documents(spark):
    labels_df = create_small_dataframe(
        spark, [(0, 0), (1, 0), (1, 1), (6, 1), (9, 1), (3, None)], LABELS
    )
    assert (
        quality.find_best_reject_fraction(
            create_strengths_df(spark, range(10)), labels_df
        )
        == 0.4
    )


def test_edge_case_rows_get_finite_strengths_and_preserve_columns(ranker, odd_docs):
    ranked = collect_rows(quality.rank_documents(odd_docs, ranker))
    strengths = dict(ranked)
    assert (
        len(ranked) == len(EDGE_CASE_ROWS)
        and np.isfinite(list(strengths.values())).all()
    )
    assert strengths[1] == strengths[2] and strengths[5] == strengths[6]
    filtered_df = quality.filter_by_strength(odd_docs, ranker, min(strengths.values()))
    assert_same_rows(filtered_df, collect_rows(odd_docs))


@pytest.mark.parametrize(
    "known", [[], [(5, 1), (6, 1)]], ids=["no labels", "only good ones"]
)
def test_keeps_all_documents_without_preference_pairs(spark, odd_docs, no_docs, known):
    labels_df = create_small_dataframe(spark, known, LABELS)
    for docs in (odd_docs, no_docs):
        threshold = quality.fit_quality_threshold(docs, labels_df)
        assert (
            quality.filter_by_strength(
                docs, threshold.ranker, threshold.least_strength
            ).count()
            == docs.count()
        )
