"""Word shingle sets and their exact overlaps.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than
the shingle size yields one shingle, and a text without words yields none. Each shingle is
represented by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationbook.llm.arrays import concat_ranges
from stationbook.llm.text import Words, ngram_hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    shingles = ngram_hashes(words.hashes(), words.offsets, shingle_size)
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    ends = starts + np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


class OverlapIndex:
    """Computes a set's exact overlap with every set in a group without pairwise comparisons.

    Each set is stored as a delta: its symmetric difference from the shingles found in a majority of
    the sets. Deltas are small for near duplicates and preserve the symmetric difference between any
    two sets. An inverted index then counts the delta entries that a set shares with each other set.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        majority_shingles = shingles[2 * doc_freqs > len(sets)]
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._departures = [
            np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
            for shingle_set in sets
        ]
        self._counts = np.array([len(delta) for delta in self._departures])
        entries = np.concatenate(self._departures)
        order = np.argsort(entries)
        self._entries = entries[order]
        self._holders = np.repeat(np.arange(len(sets)), self._counts)[order]

    def of(self, set_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at ``set_idx`` with every set."""
        delta = self._departures[set_idx]
        posting_indices = concat_ranges(
            *(np.searchsorted(self._entries, delta, side) for side in ("left", "right"))
        )
        shared_counts = np.bincount(
            self._holders[posting_indices], minlength=len(self._sizes)
        )
        sym_diff_sizes = self._counts[set_idx] + self._counts - 2 * shared_counts
        intersection_sizes = (self._sizes[set_idx] + self._sizes - sym_diff_sizes) // 2
        return intersection_sizes, intersection_sizes + sym_diff_sizes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
