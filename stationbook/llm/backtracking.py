"""Exact left-to-right byte-pair encoding (BPE), using backtracking instead of merging.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of *its own* text. The encoder therefore tries the longest match at each position, checks
that it is compatible with the previous piece, and falls back to the next shorter match if not. When
no match is compatible, it backtracks. The encoding is unique, so a position where the search failed
once can never be a token boundary. A bitset records these positions, which keeps the running time
linear in the length of the text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from operator import add

import ahocorasick

_NO_PIECE = -1
_MAX_CACHED_PAIRS = 1_000_000


class BacktrackingEncoder:
    """BPE encoder equivalent to merging the highest-scoring pair first, leftmost on ties."""

    def __init__(self, pieces: Mapping[int, tuple[str, float]]):
        """``pieces`` maps the id of each mergeable piece to its text and score."""
        self._count = max(pieces) + 1
        self._texts = [
            pieces.get(piece_id, ("", 0))[0] for piece_id in range(self._count)
        ]
        self._lengths = list(map(len, self._texts))
        self._scores = dict(pieces.values())
        self._compatible: dict[int, bool] = {}

        vocab = {text: piece_id for piece_id, (text, _) in pieces.items()}
        self._shorter = [_longest_prefix(text, vocab) for text in self._texts]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, piece_id in vocab.items():
            self._matcher.add_word(text, piece_id)
        self._matcher.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as piece ids. Every character must be in the vocabulary."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._compatible
        longest_matches = self._longest_matches(text)
        failed_positions = bytearray(len(text) // 8 + 1)
        piece_ids = [_NO_PIECE]
        position = 0
        piece_id = longest_matches[0]
        while position < len(text):
            if piece_id == _NO_PIECE:
                if position == 0:
                    raise ValueError(f"{text!r} has a character that is no piece")
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= lengths[piece_ids[-1]]
                piece_id = prefix_ids[piece_ids.pop()]
                continue
            end = position + lengths[piece_id]
            is_valid = not failed_positions[end >> 3] >> (end & 7) & 1
            if is_valid:
                is_valid = pair_cache.get(piece_ids[-1] * self._count + piece_id)
            if is_valid or (is_valid is None and self._check(piece_ids[-1], piece_id)):
                piece_ids.append(piece_id)
                position, piece_id = end, longest_matches[end]
            else:
                piece_id = prefix_ids[piece_id]
        return piece_ids[1:]

    def _longest_matches(self, text: str) -> list[int]:
        """Return the longest piece starting at each position. Matches arrive in end-index order."""
        matches = [_NO_PIECE] * (len(text) + 1)
        lengths = self._lengths
        for end_index, piece_id in self._matcher.iter(text):
            matches[end_index + 1 - lengths[piece_id]] = piece_id
        return matches

    def _check(self, left_id: int, right_id: int) -> bool:
        """Check and cache whether a pair of pieces, or a lone first piece, re-encodes to itself."""
        expected = [
            self._texts[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != _NO_PIECE
        ]
        is_compatible = self._merged("".join(expected)) == expected
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        self._compatible[left_id * self._count + right_id] = is_compatible
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply standard BPE merges. Only called on the text of at most two pieces."""
        get_score = self._scores.get
        no_merge_score = -math.inf
        parts = list(text)
        scores = [get_score(pair, no_merge_score) for pair in map(add, text, text[1:])]
        while scores and (best_score := max(scores)) > no_merge_score:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], no_merge_score
                )
            if index < len(scores):
                scores[index] = get_score(
                    parts[index] + parts[index + 1], no_merge_score
                )
        return parts


def _longest_prefix(text: str, vocab: Mapping[str, int]) -> int:
    """Return the id of the longest piece that is a proper prefix of ``text``, or ``_NO_PIECE``."""
    for length in range(len(text) - 1, 0, -1):
        if text[:length] in vocab:
            return vocab[text[:length]]
    return _NO_PIECE
