"""Language-independent text quality features for distinguishing prose from noise."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationbook.llm.arrays import mix64, offsets_to_run_ids, reduce_runs
from stationbook.llm.text import Characters, Words, ngram_hashes

_CHARACTER_KINDS = (
    "capital",
    "letter",
    "digit",
    "space",
    "stop",
    "mark",
    "symbol",
    "control",
)
_CATEGORY_TO_KIND = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "mark",
    "S": "symbol",
}
_SHORT_WORD, _LONG_WORD = 3, 20
_REPETITION_NGRAM_SIZES = (2, 5)


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text feature values, keyed by feature name. All are 0 for an empty text."""
    words = Words.between_spaces(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    return {
        **_character_ratios(Characters(texts.to_pylist())),
        **_word_shape_features(words),
        **_repetition_features(words),
        "words_per_line": np.log1p(
            _normalize_by_length(np.diff(words.offsets), lines.offsets)
        ),
        "repeated_lines": _duplicate_line_byte_ratio(lines),
    }


def _kind_of(character: str) -> int:
    if character.isupper():
        kind = "capital"
    elif character.isspace():
        kind = "space"
    elif character in ".,。、，":
        kind = "stop"
    else:
        kind = _CATEGORY_TO_KIND.get(unicodedata.category(character)[0], "control")
    return _CHARACTER_KINDS.index(kind)


def _character_ratios(characters: Characters) -> dict[str, np.ndarray]:
    num_kinds = len(_CHARACTER_KINDS)
    num_texts = len(characters.offsets) - 1
    flat_indices = offsets_to_run_ids(
        characters.offsets
    ) * num_kinds + characters.classified(_kind_of)
    counts = np.bincount(flat_indices, minlength=num_texts * num_kinds).reshape(
        num_texts, num_kinds
    )
    return {
        f"{kind}_characters": _normalize_by_length(count, characters.offsets)
        for kind, count in zip(_CHARACTER_KINDS, counts.T, strict=True)
    }


def _word_shape_features(words: Words) -> dict[str, np.ndarray]:
    def mean_per_text(vocabulary_values) -> np.ndarray:
        values = np.asarray(vocabulary_values, dtype=np.float64)[words.codes]
        return _normalize_by_length(
            reduce_runs(np.add, values, words.offsets), words.offsets
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_alpha = np.asarray(pc.utf8_is_alpha(words.vocabulary))
    return {
        "words": np.log1p(np.diff(words.offsets)),
        "word_length": np.log1p(mean_per_text(lengths)),
        "plain_words": mean_per_text(is_alpha),
        "short_plain_words": mean_per_text(is_alpha & (lengths <= _SHORT_WORD)),
        "overlong_words": mean_per_text(lengths > _LONG_WORD),
        "capitalised_words": mean_per_text(pc.utf8_is_title(words.vocabulary)),
    }


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    words_per_text = np.diff(words.offsets)
    text_indices, _, counts = words.frequencies()
    distinct_offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    features = {
        "repeated_words": _normalize_by_length(
            words_per_text - np.diff(distinct_offsets), words.offsets
        ),
        "commonest_word": _normalize_by_length(
            reduce_runs(np.maximum, counts - 1, distinct_offsets), words.offsets
        ),
    }
    # Pack the text index above the hash bits so sorting makes a text's duplicate n-grams adjacent.
    key_prefixes = offsets_to_run_ids(words.offsets).astype(np.uint64) << 48
    hashes = mix64(words.codes + 1)
    for size in _REPETITION_NGRAM_SIZES:
        keys = np.sort(key_prefixes | (ngram_hashes(hashes, words.offsets, size) >> 16))
        duplicate_text_indices = (keys[1:][keys[1:] == keys[:-1]] >> 48).astype(
            np.int64
        )
        duplicate_counts = np.bincount(
            duplicate_text_indices, minlength=len(words_per_text)
        )
        features[f"repeated_{size}_grams"] = _normalize_by_length(
            duplicate_counts, words.offsets
        )
    return features


def _duplicate_line_byte_ratio(lines: Words) -> np.ndarray:
    """Return the fraction of each text's bytes in lines that duplicate an earlier line."""
    lengths = pc.binary_length(lines.vocabulary).to_numpy()
    text_indices, codes, counts = lines.frequencies()
    duplicate_bytes = np.bincount(text_indices, lengths[codes] * (counts - 1))
    return duplicate_bytes / np.maximum(
        np.bincount(text_indices, lengths[codes] * counts), 1
    )


def _normalize_by_length(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return counts / np.maximum(np.diff(offsets), 1)
