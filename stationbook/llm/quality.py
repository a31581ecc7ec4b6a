"""Document quality ranking with a Bradley-Terry model and a quantile threshold.

A document's *strength* is a weighted sum of its text features. One document is preferred to another
with probability ``sigmoid(difference in strength)``, so the weights are fitted by logistic
regression on the feature differences of preference pairs. Strengths have no natural zero, so the
cutoff is specified as a fraction of the corpus to reject and converted to a strength threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.llm.arrays import from_matrix, lengths_to_offsets, to_matrix
from stationbook.llm.logistic import fit_logistic_regression
from stationbook.llm.selection import bounded_sample
from stationbook.llm.text import apply_text_udf
from stationbook.llm.text_features import text_features
from stationbook.session import checkpoint_dataframe

MAX_PAIRS = 20_000
# Score of a document whose strength equals the strength threshold.
GOOD_SCORE_THRESHOLD = 0.3

# Hinge knots as fractions of each feature's range, allowing non-monotonic feature effects.
_KNOTS = np.array([0.0, 0.05, 0.1, 0.2, 0.4, 0.7])
_PENALTY_PER_PAIR = 1e-5
# Quantiles are accurate to this bin width, which bounds the size of the histogram.
_STRENGTH_BIN_WIDTH = 1 / 256


@dataclass(frozen=True)
class Ranker:
    """Fitted ranking model: each feature's training range and one weight per feature and knot."""

    lows: np.ndarray
    spans: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class QualityThreshold:
    """A fitted ranker, the ranked corpus, and the minimum strength for a document to pass."""

    ranker: Ranker
    ranked: DataFrame
    least_strength: float


def fit_quality_threshold(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> QualityThreshold:
    """Fit a ranker from labels and set the threshold at the ``reject_fraction`` quantile.

    The fraction defaults to the result of ``find_best_reject_fraction``.
    """
    ranker = fit_ranker(docs, preferences_from_labels(labels))
    ranked_df = rank_documents(docs, ranker)
    fraction = (
        find_best_reject_fraction(ranked_df, labels)
        if reject_fraction is None
        else reject_fraction
    )
    return QualityThreshold(ranker, ranked_df, quantile_strength(ranked_df, fraction))


def preferences_from_labels(labels: DataFrame, pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``pairs`` rows of ``winner_id`` (quality 1) and ``loser_id`` (quality 0).

    Documents are hashed into buckets over several rounds, and each bucket yields at most one pair.
    Nulls are ignored.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    num_buckets = min(max(valid_labels.count() // 4, 1), pairs)
    num_rounds = min(pairs // num_buckets, 32)
    exploded_df = valid_labels.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.lit(num_rounds)))
    )
    row_hash = F.xxhash64("deal", "doc_id")
    winner, loser = (
        F.min_by("doc_id", F.when(F.col("quality") == label, row_hash))
        for label in (1, 0)
    )
    return (
        exploded_df.groupBy("deal", F.pmod(row_hash, num_buckets))
        .agg(winner.alias("winner_id"), loser.alias("loser_id"))
        .select("winner_id", "loser_id")
        .dropna()
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` rows of ``winner_id`` and ``loser_id``.

    Pairs that reference a null or missing document are ignored. If no pairs remain, the ranker
    predicts a strength of 0 for every document.
    """
    id_cols = ("winner_id", "loser_id")
    pairs = bounded_sample(
        preferences.select(*id_cols).dropna(), max_pairs, *id_cols
    ).toArrow()
    pair_ids = np.array(
        [pairs[id_col].to_numpy() for id_col in id_cols], dtype=np.int64
    )
    doc_ids, features = _collect_features(docs, np.unique(pair_ids))
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if len(winners) == 0:
        return Ranker(lows=np.zeros(1), spans=np.ones(1), weights=np.zeros(1))
    mins = features.min(axis=0)
    ranges = np.maximum(np.ptp(features, axis=0), 0.1)
    basis = _expand_hinge_basis(features, mins, ranges)
    weights = fit_logistic_regression(
        basis[winners] - basis[losers], _PENALTY_PER_PAIR * len(winners)
    )
    return Ranker(mins, ranges, weights)


def predict_strength(text: Column, ranker: Ranker) -> Column:
    """Predict each text's strength. Nulls count as empty, and identical texts get equal values."""
    return apply_text_udf(text, "double", partial(_compute_strengths, ranker))


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Compute and checkpoint ``doc_id`` and ``strength`` for every row, including duplicates."""
    return checkpoint_dataframe(
        docs.select("doc_id", predict_strength(F.col("text"), ranker).alias("strength"))
    )


def find_best_reject_fraction(ranked_df: DataFrame, labels: DataFrame) -> float:
    """Return the corpus reject fraction that misclassifies the fewest labelled documents.

    Ties resolve to the midpoint of the best thresholds. Returns 0 if there are no negative labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality"))
    )
    labelled_df = ranked_df.join(valid_labels.toDF("doc_id", "quality"), "doc_id")
    bins, label_balance = _strength_histogram(
        labelled_df, F.sum(2 * F.col("quality") - 1)
    )
    errors = lengths_to_offsets(label_balance)
    best_splits = np.flatnonzero(errors == errors.min())
    if best_splits[0] == 0:
        return 0.0
    if best_splits[-1] == len(bins):
        return 1.0
    midpoint = (bins[best_splits[0] - 1] + bins[best_splits[-1]]) / 2
    return ranked_df.agg(F.avg((_strength_bin() < midpoint).cast("int"))).first()[0]


def quantile_strength(ranked_df: DataFrame, fraction: float) -> float:
    """Return the strength threshold that rejects up to ``fraction`` of the rows. Ties are kept."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, but this one is {fraction}")
    bins, counts = _strength_histogram(ranked_df, F.count("*"))
    if len(bins) == 0:
        return 0.0
    cutoff_idx = np.searchsorted(
        np.cumsum(counts) / counts.sum(), fraction, side="right"
    )
    return float(np.append(bins, bins[-1] + 1)[cutoff_idx] * _STRENGTH_BIN_WIDTH)


def score_quality(ranked_df: DataFrame, min_strength: float) -> DataFrame:
    """Return ``doc_id``, ``score``, ``good`` and ``strength`` for each document.

    The score converts the odds of being preferred to a document at ``min_strength`` into a
    probability, scaled so that even odds map to ``GOOD_SCORE_THRESHOLD``.
    """
    margin = F.col("strength") - min_strength
    score = GOOD_SCORE_THRESHOLD / (
        GOOD_SCORE_THRESHOLD + (1 - GOOD_SCORE_THRESHOLD) * F.exp(-margin)
    )
    score = F.when(margin >= 0, score).otherwise(
        F.least(score, F.lit(math.nextafter(GOOD_SCORE_THRESHOLD, 0)))
    )
    return ranked_df.select(
        "doc_id", score.alias("score"), (margin >= 0).alias("good"), "strength"
    )


def filter_by_strength(
    docs: DataFrame, ranker: Ranker, min_strength: float
) -> DataFrame:
    """Keep rows with at least ``min_strength``, preserving all columns and avoiding a shuffle."""
    return docs.filter(predict_strength(F.col("text"), ranker) >= min_strength)


def _collect_features(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted ids and features for a bounded set of ids, skipping missing documents."""
    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    features = apply_text_udf(
        "text", "array<double>", lambda texts: from_matrix(_build_feature_matrix(texts))
    )
    table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(ids_df), "doc_id", "semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), (
        to_matrix(table["features"]) if table else np.empty((0, 0))
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _expand_hinge_basis(
    features: np.ndarray, mins: np.ndarray, ranges: np.ndarray
) -> np.ndarray:
    scaled = np.clip((features - mins) / ranges, 0, 1)
    return np.maximum(scaled[:, :, None] - _KNOTS, 0).reshape(len(features), -1)


def _compute_strengths(ranker: Ranker, texts: pa.Array) -> pa.Array:
    # Unlike a matrix product, a row-wise sum does not depend on the row's position in the batch.
    basis = _expand_hinge_basis(_build_feature_matrix(texts), ranker.lows, ranker.spans)
    return pa.array((basis * ranker.weights).sum(axis=1))


def _strength_bin() -> Column:
    return F.floor(F.col("strength") / _STRENGTH_BIN_WIDTH)


def _strength_histogram(
    ranked_df: DataFrame, agg_expr: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty strength bins and the value of ``agg_expr`` for each."""
    table = (
        ranked_df.groupBy(_strength_bin().alias("step"))
        .agg(agg_expr)
        .toArrow()
        .sort_by("step")
    )
    return table[0].to_numpy(), table[1].to_numpy()
