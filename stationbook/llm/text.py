"""Vectorized tokenization of text batches within a task, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationbook.llm.arrays import mix64, lengths_to_offsets, offsets_to_run_ids
from stationbook.llm.memory import releasing

# Texts are processed in slices of about this size to bound task memory.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive row slices and their texts. Nulls become empty; texts are never split."""
    texts = texts.fill_null("")
    # Add a fixed per-row overhead, because even a short text allocates its own arrays.
    sizes = pc.binary_length(texts).to_numpy() + 256
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, return_index=True
    )
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end]


def apply_text_udf(
    text: Column | str, result_type: str, compute: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``compute`` to slices of a text column as an Arrow UDF, giving one value per text."""

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _map_text_slices(compute, batches)

    return text_udf(text)


@releasing
def _map_text_slices(
    compute: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for batch in batches:
        for _, texts in text_slices(batch):
            yield compute(texts)


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch, so expensive work runs once per distinct word."""

    vocabulary: pa.Array
    # Vocabulary index of each word, concatenated across texts.
    codes: np.ndarray
    # Start offset of each text in ``codes``.
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Build from a flat array of words and per-text offsets."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Words:
        """Build from one list of words per text."""
        return cls.of(
            word_lists.flatten(),
            lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts into words on the six ASCII whitespace characters."""
        trimmed = pc.ascii_trim_whitespace(texts)
        texts_or_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.of_lists(pc.ascii_split_whitespace(texts_or_null))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text. Hashes are stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word code, count) arrays, sorted by text."""
        pairs, counts = np.unique(
            (offsets_to_run_ids(self.offsets) << 32) | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


class Characters:
    """A batch of texts stored as one array of code points."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "".join(texts)
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets([len(text) for text in texts])

    def classified(
        self, classify_char: Callable[[str], int], dtype=np.uint8
    ) -> np.ndarray:
        """Return each character's class, calling ``classify_char`` once per distinct character."""
        present = np.zeros(int(self.points.max(initial=0)) + 1, bool)
        present[self.points] = True
        char_classes = np.zeros(len(present), dtype)
        char_classes[present] = [
            classify_char(chr(code_point)) for code_point in np.flatnonzero(present)
        ]
        return char_classes[self.points]

    def text_borders(self) -> np.ndarray:
        """Return a text boundary mask with an entry before each character and after the last."""
        is_boundary = np.zeros(len(self.points) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def cut(self, is_boundary: np.ndarray) -> Words:
        """Split the texts at the marked boundaries, which must include ``text_borders``."""
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            self._between(boundaries), np.searchsorted(boundaries, self.offsets)
        )

    def runs(
        self, is_word_char: Callable[[str], bool]
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the maximal runs of word characters with their start and end offsets."""
        in_word = self.classified(is_word_char, bool)
        is_boundary = self.text_borders()
        is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(in_word[boundaries[:-1]])
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]
        words = Words.of(
            self._between(boundaries).take(word_indices),
            np.searchsorted(starts, self.offsets),
        )
        return words, starts, ends

    def _between(self, boundaries: np.ndarray) -> pa.Array:
        data = np.frombuffer(f"{self.joined} ".encode(), np.uint8)
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        buffers = pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers).cast(
            pa.string()
        )


class WordEncoder:
    """Encodes words as token ids, using a bounded cache for the lifetime of a task."""

    MAX_WORDS, MAX_WORD_LENGTH = 600_000, 48

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        """``encode`` must return each word's token ids packed as native 32-bit integers."""
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        # Converting via NumPy is ten times faster than ``to_pylist``.
        encoded_vocab = self._look_up(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded_words = pa.array(encoded_vocab, pa.large_binary()).take(words.codes)
        _, offsets_buffer, data_buffer = encoded_words.buffers()
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(encoded_words) + 1) // 4
        )
        return (
            np.frombuffer(data_buffer, np.int32, token_offsets[-1]),
            token_offsets[words.offsets],
        )

    def _look_up(self, vocabulary: list[str]) -> list[bytes]:
        if len(self._known) > self.MAX_WORDS:
            self._known.clear()
        encoded = list(map(self._known.get, vocabulary))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_words = [vocabulary[i] for i in miss_indices]
        for i, word, ids in zip(
            miss_indices, uncached_words, self._encode(uncached_words), strict=True
        ):
            encoded[i] = ids
            if len(word) <= self.MAX_WORD_LENGTH:
                self._known[word] = ids
        return encoded


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each item, truncating it at the end of the item's sequence."""
    num_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    combined = hashes.astype(np.uint64)
    for step in range(1, ngram_size):
        combined = mix64(combined) + np.where(
            step < num_remaining, np.roll(hashes, -step), 0
        )
    return mix64(combined)
