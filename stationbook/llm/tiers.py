"""Pack a shard's chunks into windows of tiered sizes and group the windows into training steps."""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Span(NamedTuple):
    """A slice of ``length`` tokens from a chunk, starting at offset ``skip``."""

    chunk: int
    skip: int
    length: int


class Window(NamedTuple):
    """A context window with its tier size and the spans packed into it."""

    size: int
    spans: list[Span]

    @property
    def attention_cost(self) -> int:
        """Total cost of attention within each span, which is quadratic in span length."""
        return sum(span.length**2 for span in self.spans)


def select_tier(length: int, tiers: Sequence[int]) -> int:
    """Return the smallest window size that fits ``length`` tokens. ``tiers`` must be ascending."""
    return tiers[bisect_left(tiers, length)]


def fill_windows(lengths: Sequence[int], tiers: Sequence[int]) -> Iterator[Window]:
    """Pack chunks into windows, largest tier first. Only the last window can be partially filled.

    The longest remaining span determines the next window's tier. The window is filled by best fit,
    first from that tier and then from smaller ones. If no span fits, the shortest is split and its
    remainder returns to the pool in the tier for its new length. When too few tokens remain to
    fill a window of one tier, they move to the tier below.
    """
    pool = _SpanPool(Span(chunk, 0, length) for chunk, length in enumerate(lengths))
    while pool.tokens:
        max_fillable_size = tiers[max(bisect_right(tiers, pool.tokens) - 1, 0)]
        remaining = size = min(select_tier(pool.longest, tiers), max_fillable_size)
        spans = []
        while remaining and pool.tokens:
            span = pool.take_best_fit(remaining)
            if span.length > remaining:
                pool.add(
                    Span(span.chunk, span.skip + remaining, span.length - remaining)
                )
                span = span._replace(length=remaining)
            spans.append(span)
            remaining -= span.length
        yield Window(size, spans)


def balance_steps(windows: Sequence[Window], step_tokens: int) -> list[list[Window]]:
    """Group same-size windows into steps of ``step_tokens`` tokens, balancing attention cost.

    Greedily assigns the highest-cost window to the lowest-cost step with spare capacity. Leftover
    windows of each size form a final partial step.
    """
    windows_by_size = defaultdict(list)
    for window in sorted(windows, key=lambda w: (-w.size, -w.attention_cost)):
        windows_by_size[window.size].append(window)
    steps = []
    for size, tier_windows in windows_by_size.items():
        windows_per_step = max(step_tokens // size, 1)
        full_steps = [[] for _ in range(len(tier_windows) // windows_per_step)]
        open_steps = [(0, step_index) for step_index in range(len(full_steps))]
        for window in tier_windows[: len(full_steps) * windows_per_step]:
            cost, step_index = heapq.heappop(open_steps)
            full_steps[step_index].append(window)
            if len(full_steps[step_index]) < windows_per_step:
                heapq.heappush(open_steps, (cost + window.attention_cost, step_index))
        steps += filter(
            None, [*full_steps, tier_windows[len(full_steps) * windows_per_step :]]
        )
    return steps


class _SpanPool:
    """Spans not yet assigned to a window, indexed by length. Each tier is a range of lengths."""

    def __init__(self, spans: Iterator[Span]):
        self._spans: dict[int, list[Span]] = defaultdict(list)
        self._lengths: list[int] = []
        self.tokens = 0
        for span in spans:
            self.add(span)

    @property
    def longest(self) -> int:
        return self._lengths[-1]

    def add(self, span: Span) -> None:
        if not self._spans[span.length]:
            insort(self._lengths, span.length)
        self._spans[span.length].append(span)
        self.tokens += span.length

    def take_best_fit(self, capacity: int) -> Span:
        """Pop the longest span that fits in ``capacity``, or the shortest span if none fits."""
        index = max(bisect_right(self._lengths, capacity) - 1, 0)
        span = self._spans[self._lengths[index]].pop()
        if not self._spans[span.length]:
            del self._lengths[index]
        self.tokens -= span.length
        return span
