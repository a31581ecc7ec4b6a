"""Detect toxic passages as maximal scoring segments of word log-odds.

A word's score is the log-odds of its rates in toxic versus clean documents, both smoothed with
Dirichlet priors. Words and prefixes strongly associated with toxic text are *cues*; all other words
share one slightly negative score. A linear scan finds every maximal segment of a text, and the
extreme-value distribution of segment scores gives how often they would occur in clean text of the
same length. This detects short insults in long texts without penalizing clean texts for length.

A word is a lowercased run of letters, combining marks and digits.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.llm.arrays import mix64, offsets_to_run_ids
from stationbook.llm.logistic import sigmoid
from stationbook.llm.memory import releasing
from stationbook.llm.scratch import scratch_space
from stationbook.llm.segments import GumbelDistribution, find_maximal_segments
from stationbook.llm.selection import bounded_sample
from stationbook.llm.text import (
    Characters,
    Words,
    hash_strings,
    apply_text_udf,
    text_slices,
)

MAX_EXAMPLES = 50_000
# A text is toxic if its passages occur in equally long clean text with at most this probability.
SIGNIFICANCE = 0.002
TOXICITY_THRESHOLD = 0.5

# Dirichlet pseudo-count per cue, split between the two classes in proportion to their sizes.
_PRIOR = 0.1
# Prefix lengths used as stems for rare inflections, and the approximate number of forms per stem.
_STEM_LENGTHS, _FORMS_PER_STEM = range(3, 9), 20
# Minimum toxic-to-clean frequency ratio and minimum number of toxic texts for a cue.
_MIN_ODDS, _MIN_TEXTS = 20, 2
# Suffix that marks a cue as a whole word. This character never occurs within a word.
_WORD_END = " "

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_RESULT_SCHEMA = (
    "score double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Cue log-odds, a default for other words, and the segment score distribution in clean text."""

    cues: Mapping[str, float]
    otherwise: float = 0.0
    chance: GumbelDistribution = GumbelDistribution()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null and unmatched labels are ignored, and conflicting labels resolve to 1. Toxic occurrences
    are deduplicated by their adjacent words, so duplicate texts cannot turn words into cues.
    Without examples of both classes, the model has no cues and classifies every text as clean.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic"))
    )
    sample = bounded_sample(
        valid_labels.toDF("doc_id", "toxic"), max_examples, "doc_id"
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    totals = F.struct(
        F.sum("toxic"), F.sum("clean"), F.count_if(F.col("toxic") >= _MIN_TEXTS)
    )
    with scratch_space(docs.sparkSession, "toxicity") as scratch:
        counts, (toxic_total, clean_total, num_tests) = scratch.measured(
            _count_words_by_label(examples), totals
        )
        if not toxic_total or not clean_total:
            return ToxicityModel({})
        candidates = _find_candidate_cues(counts, clean_total / toxic_total).collect()
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    cues = _select_significant_cues(
        {cue: np.array(class_counts) for cue, *class_counts in candidates},
        toxic_fraction,
        num_tests,
    )
    return _build_model(cues, np.array([toxic_total, clean_total]))


def detect_toxicity(
    text: Column, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> Column:
    """Return a struct column with each text's toxicity ``score`` and significant ``passages``.

    The score ranges from 0 to 1 and reaches 0.5 when the segments are jointly significant. A
    passage covers the zero-based character range [``start``, ``end``), and its ``e_value`` is the
    expected number of equally strong passages in clean text of the same length. Null or empty text
    gets no passages and the minimum score.
    """
    return apply_text_udf(
        text, _RESULT_SCHEMA, partial(_score_texts, model, -math.log(significance))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``toxic`` and ``passages`` per row, including duplicates."""
    scored = docs.select(
        "doc_id", detect_toxicity(F.col("text"), model, significance).alias("finding")
    )
    is_toxic = (F.col("finding.score") >= TOXICITY_THRESHOLD).alias("toxic")
    return scored.select("doc_id", "finding.score", is_toxic, "finding.passages")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Filter out toxic rows without a shuffle, preserving all columns."""
    return docs.filter(
        detect_toxicity(F.col("text"), model, significance)["score"]
        < TOXICITY_THRESHOLD
    )


def _tokenize_words(characters: Characters) -> tuple[Words, np.ndarray, np.ndarray]:
    words, starts, ends = characters.runs(
        lambda char: unicodedata.category(char)[0] in "LMN"
    )
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary)), starts, ends


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return each word's ``toxic`` and ``clean`` counts and a bitmask of contributing toxic texts."""
    occurrences = examples.mapInArrow(
        _emit_word_occurrences, "word string, context bigint, text bigint, clean bigint"
    )
    by_context = occurrences.groupBy("word", "context").agg(
        F.min("text").alias("text"), F.sum("clean").alias("clean")
    )
    return by_context.groupBy("word").agg(
        F.count("context").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.bit_or("text").alias("texts"),
    )


@releasing
def _emit_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per word occurrence in toxic texts and one per distinct word in clean texts."""
    column_names = ["word", "context", "text", "clean"]
    for batch in batches:
        for _, texts in text_slices(batch["text"].filter(pc.equal(batch["toxic"], 0))):
            words, _, _ = _tokenize_words(Characters(texts.to_pylist()))
            nulls = pa.nulls(len(words.vocabulary), pa.int64())
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                [words.vocabulary, nulls, nulls, counts], column_names
            )
        for _, texts in text_slices(batch["text"].filter(pc.equal(batch["toxic"], 1))):
            words, _, _ = _tokenize_words(Characters(texts.to_pylist()))
            text_indices = offsets_to_run_ids(words.offsets)
            hashes = words.hashes()
            prev_hashes = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
            next_hashes = np.roll(hashes, -1) * (np.diff(text_indices, append=-1) == 0)
            context_hashes = (mix64(prev_hashes) + next_hashes).view(np.int64)
            text_bits = 1 << (hash_strings(texts) % 63).astype(np.int64)
            word_strings = words.vocabulary.take(words.codes)
            zeros = np.zeros_like(context_hashes)
            yield pa.record_batch(
                [word_strings, context_hashes, text_bits[text_indices], zeros],
                column_names,
            )


def _find_candidate_cues(counts: DataFrame, clean_to_toxic_ratio: float) -> DataFrame:
    """Return candidate cues (whole words and prefixes) with their toxic and clean counts."""
    word = F.col("word")
    stems = (F.when(F.length(word) >= n, word.substr(1, n)) for n in _STEM_LENGTHS)
    cue = F.explode(F.array_compact(F.array(F.concat(word, F.lit(_WORD_END)), *stems)))
    return (
        counts.withColumn("cue", cue)
        .groupBy("cue")
        .agg(F.sum("toxic"), F.sum("clean"), F.bit_count(F.bit_or("texts")))
        .toDF("cue", "toxic", "clean", "texts")
        .filter(F.col("texts") >= _MIN_TEXTS)
        .filter(F.col("toxic") * clean_to_toxic_ratio >= F.col("clean") * _MIN_ODDS)
        .drop("texts")
    )


def _select_significant_cues(
    counts: Mapping[str, np.ndarray], toxic_fraction: float, num_tests: int
) -> dict[str, np.ndarray]:
    """Return the statistically significant cues with their toxic and clean counts.

    A cue or one of its prefixes must be significant after correcting for ``num_tests`` comparisons.
    A word counts only towards its longest cue, so a prefix is tested on its residual counts.
    """
    expected_fractions = np.array([toxic_fraction, 1 - toxic_fraction])

    def is_significant(class_counts: np.ndarray, num_comparisons: int) -> bool:
        lifts = class_counts / (max(class_counts.sum(), 1) * expected_fractions)
        log_likelihood_ratio = class_counts[class_counts > 0] @ np.log(
            lifts[class_counts > 0]
        )
        return lifts[0] >= _MIN_ODDS * lifts[1] and log_likelihood_ratio > math.log1p(
            num_comparisons
        )

    significant = {
        cue
        for cue, class_counts in counts.items()
        if is_significant(class_counts, num_tests)
    }
    residual, selected = dict(counts), {}
    for cue in sorted(counts, key=len, reverse=True):
        prefixes = {cue, *(cue[:length] for length in _STEM_LENGTHS)}
        if prefixes & significant and is_significant(residual[cue], _FORMS_PER_STEM):
            selected[cue] = residual[cue]
            residual.update(
                {
                    stem: residual[stem] - selected[cue]
                    for stem in prefixes
                    if stem in residual
                }
            )
    return selected


def _build_model(
    cue_counts: Mapping[str, np.ndarray], totals: np.ndarray
) -> ToxicityModel:
    """Build a model from per-cue and total word counts for the toxic and clean classes."""
    if not cue_counts:
        return ToxicityModel({})
    cues = sorted(cue_counts)
    counts = np.array(
        [*(cue_counts[cue] for cue in cues), totals - sum(cue_counts.values())]
    )
    posterior = counts + _PRIOR * totals / totals.sum()
    toxic_probs, clean_probs = (posterior / posterior.sum(axis=0)).T
    *log_odds, default_log_odds = np.log(toxic_probs / clean_probs).tolist()
    log_odds_by_cue = dict(zip(cues, log_odds, strict=True))
    return ToxicityModel(
        log_odds_by_cue,
        default_log_odds,
        GumbelDistribution.of(toxic_probs, clean_probs),
    )


def _score_texts(
    model: ToxicityModel, least_surprise: float, texts: pa.Array
) -> pa.StructArray:
    characters = Characters(texts.to_pylist())
    words, starts, ends = _tokenize_words(characters)
    log_odds = _lookup_log_odds(model, words.vocabulary)[words.codes]
    surprisals = np.zeros(len(texts))
    passages = [[] for _ in range(len(texts))]
    for text_index in np.unique(offsets_to_run_ids(words.offsets)[log_odds > 0]):
        word_start, word_end = words.offsets[text_index : text_index + 2]
        num_words = word_end - word_start
        char_offset = characters.offsets[text_index]
        segments = _find_maximal_segments(log_odds[word_start:word_end])
        surprisals[text_index] = model.chance.joint_surprise(
            [score for *_, score in segments], num_words
        )
        for start, end, score in segments:
            if (surprisal := model.chance.surprise(score, num_words)) >= least_surprise:
                span = (
                    starts[word_start + start] - char_offset,
                    ends[word_start + end - 1] - char_offset,
                )
                passages[text_index].append((*span, score, math.exp(-surprisal)))
    columns = sigmoid(surprisals - least_surprise), pa.array(
        passages, pa.list_(_PASSAGE_TYPE)
    )
    return pa.StructArray.from_arrays(columns, ["score", "passages"])


def _lookup_log_odds(model: ToxicityModel, words: pa.Array) -> np.ndarray:
    """Return the log-odds of each word's longest matching cue, or the default if none matches."""
    cues = pa.array(list(model.cues), pa.string())
    lookup_keys = [pc.binary_join_element_wise(words, _WORD_END, "")]
    stem_lengths = {len(cue) for cue in model.cues if not cue.endswith(_WORD_END)}
    lookup_keys += [
        pc.utf8_slice_codeunits(words, 0, n) for n in sorted(stem_lengths, reverse=True)
    ]
    cue_indices = pc.coalesce(
        *(pc.index_in(keys, cues) for keys in lookup_keys)
    ).fill_null(len(cues))
    return np.array([*model.cues.values(), model.otherwise])[cue_indices.to_numpy()]


def _find_maximal_segments(log_odds: np.ndarray) -> list[tuple[int, int, float]]:
    """Find maximal segments. Same-sign runs are collapsed first, as no segment ends inside one."""
    sign_changes = np.flatnonzero(np.diff(log_odds > 0)) + 1
    boundaries = [0, *sign_changes.tolist(), len(log_odds)]
    run_scores = np.add.reduceat(log_odds, boundaries[:-1]).tolist()
    return [
        (boundaries[start], boundaries[end], score)
        for start, end, score in find_maximal_segments(run_scores)
    ]
