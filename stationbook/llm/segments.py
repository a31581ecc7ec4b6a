"""Maximal scoring segments of a sequence and their statistical significance.

Segments are found with the Ruzzo-Tompa algorithm (1999). Significance is based on Karlin-Altschul
statistics (1990, 1993) for log-odds scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` of items and the sum of their scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    # Cumulative score before the first item and after the last.
    low: float
    high: float
    # Index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all disjoint maximal scoring segments, from left to right.

    Runs in linear time because the search for a merge candidate follows the ``lower`` pointers,
    skipping candidates that an earlier search already visited.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for i, score in enumerate(scores):
        start, low, total = i, total, total + score
        if score <= 0:
            continue
        prev_idx = len(candidates) - 1
        while prev_idx >= 0:
            candidate = candidates[prev_idx]
            if candidate.low < low:
                if candidate.high >= total:
                    break
                start, low = candidate.start, candidate.low
                del candidates[prev_idx:]
            prev_idx = candidate.lower
        candidates.append(_Candidate(start, i + 1, low, total, prev_idx))
    return [Segment(c.start, c.end, c.high - c.low) for c in candidates]


@dataclass(frozen=True)
class GumbelDistribution:
    """The Gumbel distribution of segment scores under the background (null) model.

    In a sequence of n items, ``rate * n * exp(-score)`` segments are expected to exceed a given
    score by chance.
    """

    rate: float = 1.0

    @classmethod
    def of(cls, target: np.ndarray, background: np.ndarray) -> GumbelDistribution:
        """Build the distribution for log-odds scores of ``target`` against ``background``.

        The cumulative score is a random walk with negative drift under the background and positive
        drift under the target. The rate is the walk's Cramer-Lundberg constant multiplied by the
        rate at which it reaches new minima.
        """
        log_odds = np.log(target / background)
        background_drift = background @ log_odds
        target_drift = target @ log_odds
        return (
            cls(float(background_drift**2 / target_drift))
            if target_drift > 0
            else cls()
        )

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log E-value of a segment score in a sequence of ``length`` items."""
        return score - math.log(self.rate * length)

    def joint_surprise(self, scores: Sequence[float], length: int) -> float:
        """Return the top segments' joint ``surprise`` from the tail of their sum, floored at 0."""
        best = total = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), start=1):
            total += self.surprise(score, length)
            if total <= count * (count - 1):
                break
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            best = max(best, total - (count - 1) * math.log(2 * total) + log_factorials)
        return best
