"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword. For each bit, a naive Bayes classifier over character n-grams
separates the languages that have the bit set from the rest. Prediction uses *loss-weighted
decoding* (Escalera, Pujol and Radeva, 2008): it picks the codeword with the lowest loss, weighting
each bit by its classifier's accuracy on that language. Codewords are far apart in Hamming distance,
so some bit errors are tolerated.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.llm.arrays import from_matrix, mix64, offsets_to_run_ids, reduce_runs
from stationbook.llm.logistic import fit_logistic_regression
from stationbook.llm.text import Characters, Words, apply_text_udf, text_slices

UNDETERMINED = "und"
CALIBRATION_TEXTS = 1000
# A prediction is ambiguous unless its probability exceeds the runner-up's by at least this much.
AMBIGUITY_MARGIN = 0.5

_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 17
_SMOOTHING = 0.01
# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 5
# Pseudocount added to the word count when averaging scores, so short texts get lower confidence.
_NEUTRAL_WORDS = 1

_PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean, runner_up string"


@dataclass(frozen=True)
class LanguageClassifier:
    """ECOC model with a +1/-1 codeword per language and a linear classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    # Shape: (n-gram buckets, bits).
    weights: np.ndarray
    biases: np.ndarray
    # Loss weights of shape (languages, bits). Each row sums to 1.
    trust: np.ndarray


def fit_language_classifier(
    docs: DataFrame, samples_per_language: int = CALIBRATION_TEXTS
) -> LanguageClassifier:
    """Train a classifier on all rows with non-null ``text`` and ``lang``.

    N-grams are counted over all of these rows, including duplicates. Classifier scales and loss
    weights are calibrated on ``samples_per_language`` texts per language, sampled by ``doc_id``.
    """
    train_df = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    doc_counts = dict(sorted(train_df.groupBy("lang").count().collect()))
    code_matrix = codewords(len(doc_counts))
    weights = _fit_naive_bayes(_count_ngrams(train_df, tuple(doc_counts)), code_matrix)
    biases = np.zeros(code_matrix.shape[1])
    loss_weights = np.full(code_matrix.shape, 1 / code_matrix.shape[1])
    model = LanguageClassifier(
        tuple(doc_counts), code_matrix, weights, biases, loss_weights
    )
    return (
        _calibrate(model, train_df, doc_counts, samples_per_language)
        if len(doc_counts) > 1
        else model
    )


def predict_language(
    text: Column, model: LanguageClassifier, clear_lead: float = AMBIGUITY_MARGIN
) -> Column:
    """Return a struct of ``lang``, ``score`` (its probability), ``ambiguous`` and ``runner_up``.

    Ties are broken by language sort order. Null texts and texts without letters yield an ambiguous
    ``und`` with score 0, as does every text if the model has no languages.
    """
    return apply_text_udf(
        text, _PREDICTION_SCHEMA, partial(_predict_batch, model, clear_lead)
    )


def identify_languages(
    docs: DataFrame, model: LanguageClassifier, clear_lead: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for each row, without a shuffle."""
    predictions_df = docs.select(
        "doc_id", predict_language(F.col("text"), model, clear_lead).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*")


def codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 row per language: the exhaustive code, or the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    balanced_split = np.where(np.arange(num_languages) % 2, 1, -1)
    columns = np.tile(balanced_split[:, None], math.ceil(6 * math.log2(num_languages)))
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(columns, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def weighted_losses(
    margins: np.ndarray, code_matrix: np.ndarray, loss_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted logistic loss against each codeword, with shape (texts, languages)."""
    positive_loss = np.logaddexp(0, -margins)
    negative_loss = np.logaddexp(0, margins)
    sum_over_bits = partial(np.einsum, "tb,lb->tl")
    return sum_over_bits(
        positive_loss, loss_weights * (code_matrix > 0)
    ) + sum_over_bits(negative_loss, loss_weights * (code_matrix < 0))


def _extract_words(texts: pa.Array) -> Words:
    characters = Characters(texts.to_pylist())
    return characters.runs(lambda char: unicodedata.category(char)[0] in "LM")[0]


def _ngram_buckets(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the n-gram hash buckets and the per-word offsets into them.

    Words are lowercased and padded with a space on each side.
    """
    padded_words = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    characters = Characters(padded_words.to_pylist())
    code_points = characters.points
    offsets = characters.offsets
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = mix64(hashes + np.roll(code_points, -shift))
        buckets = (hashes[remaining_chars > shift] >> (64 - _BUCKET_BITS)).view(
            np.int64
        )
        yield buckets, offsets - shift * np.arange(len(offsets))


def _count_ngrams(train_df: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Count n-grams by language and bucket. The result size is independent of the corpus size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                lang_counts = counts[languages.index(lang.as_py())]
                for _, texts in text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    words = _extract_words(texts)
                    word_counts = np.bincount(words.codes)
                    for buckets, offsets in _ngram_buckets(words.vocabulary):
                        lang_counts += np.bincount(
                            buckets,
                            word_counts[offsets_to_run_ids(offsets)],
                            len(lang_counts),
                        )
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_idx, "ngrams": counts.flat[flat_idx].astype(np.int64)}
        )

    partial_counts_df = train_df.select("text", "lang").mapInArrow(
        count_partition, "cell bigint, ngrams bigint"
    )
    flat_idx, ngram_counts = (
        partial_counts_df.groupBy("cell").sum("ngrams").toArrow().columns
    )
    totals = np.zeros((len(languages), 1 << _BUCKET_BITS))
    totals.flat[flat_idx.to_numpy()] = ngram_counts.to_numpy()
    return totals


def _fit_naive_bayes(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Return the positive-class log-odds per bucket and bit, weighting all languages equally."""
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies = counts / totals
    smoothing = _SMOOTHING * frequencies.sum(axis=0) + 1 / totals.max(initial=1)

    def likelihood(class_mask: np.ndarray) -> np.ndarray:
        return (
            class_mask.T @ frequencies / np.maximum(class_mask.sum(axis=0), 1)[:, None]
            + smoothing
        )

    return np.ascontiguousarray(
        np.log(likelihood(code_matrix > 0) / likelihood(code_matrix < 0)).T, np.float32
    )


def _compute_margins(model: LanguageClassifier, texts: pa.Array) -> np.ndarray:
    """Return the log-odds that each bit is set, with shape (texts, bits)."""
    words = _extract_words(texts)
    word_scores = sum(
        reduce_runs(np.add, model.weights.take(buckets, axis=0), offsets)
        for buckets, offsets in _ngram_buckets(words.vocabulary)
    )
    text_scores = reduce_runs(
        np.add, word_scores.take(words.codes, axis=0), words.offsets
    )
    return (
        text_scores / (np.diff(words.offsets) + _NEUTRAL_WORDS)[:, None] + model.biases
    )


def _calibrate(
    model: LanguageClassifier,
    train_df: DataFrame,
    doc_counts: Mapping[str, int],
    samples_per_language: int,
) -> LanguageClassifier:
    """Return the model with Platt-scaled margins and loss weights based on per-bit accuracy."""
    labels, margins = _sample_margins(model, train_df, doc_counts, samples_per_language)
    bits = model.codewords[labels]
    scales, biases = np.transpose(
        [
            fit_logistic_regression(np.column_stack([margin * bit, bit]), penalty=0.1)
            for margin, bit in zip(margins.T, bits.T, strict=True)
        ]
    )
    num_correct = np.ones(model.codewords.shape)
    np.add.at(num_correct, labels, (margins * scales + biases) * bits > 0)
    weights = (model.weights * scales).astype(np.float32)
    return replace(
        model,
        weights=weights,
        biases=biases,
        trust=num_correct / num_correct.sum(1, keepdims=True),
    )


def _sample_margins(
    model: LanguageClassifier,
    train_df: DataFrame,
    doc_counts: Mapping[str, int],
    samples_per_language: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return language indices and margins for about ``samples_per_language`` texts per language."""
    lang_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    # Hash-based pseudorandom rank of each text within its language.
    sample_rank = F.pmod(
        F.xxhash64("doc_id"), F.get(F.lit(list(doc_counts.values())), lang_idx)
    )
    margins = apply_text_udf(
        "text",
        "array<double>",
        lambda texts: from_matrix(_compute_margins(model, texts)),
    )
    sample = (
        train_df.filter(sample_rank < samples_per_language)
        .select(
            sample_rank.alias("place"),
            lang_idx.alias("number"),
            margins.alias("margins"),
        )
        .orderBy("place", "number", "margins")
        .limit(samples_per_language * len(doc_counts))
        .toArrow()
    )
    values = pc.list_flatten(sample["margins"]).to_numpy()
    return sample["number"].to_numpy(), values.reshape(-1, len(model.biases))


def _predict_batch(
    model: LanguageClassifier, clear_lead: float, texts: pa.Array
) -> pa.StructArray:
    losses = weighted_losses(
        _compute_margins(model, texts), model.codewords, model.trust
    )
    min_loss = losses.min(axis=1, keepdims=True, initial=np.inf)
    # Pad with two zero-probability columns as placeholders for a missing top-1 or top-2 language.
    odds = np.pad(np.exp(len(model.biases) * (min_loss - losses)), ((0, 0), (0, 2)))
    probabilities = odds / np.maximum(odds.sum(axis=1, keepdims=True), 1)
    top_idx = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
    has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
    top_idx[~np.array(has_letter)] = len(model.languages)
    top_score, runner_up_score = np.take_along_axis(probabilities, top_idx, axis=1).T
    labels = pa.array([*model.languages, None, None], pa.string())
    columns = {
        "lang": labels.take(top_idx[:, 0]).fill_null(UNDETERMINED),
        "score": top_score,
        "ambiguous": top_score - runner_up_score < clear_lead,
        "runner_up": labels.take(top_idx[:, 1]),
    }
    return pa.record_batch(columns).to_struct_array()
