"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with one-byte registers.

Each hash maps to one of 256 buckets. A register stores only the leading zero count of the bucket's
minimum hash and the mantissa bits after the first set bit. Matching registers usually indicate a
shared element but can also be collisions, whose expected count follows from the set cardinalities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from stationbook.llm.arrays import mix64

_BUCKET_BITS, _ZERO_BITS, _MANTISSA_BITS = 8, 4, 4
NUM_BUCKETS = 1 << _BUCKET_BITS
# Register value for an empty bucket. Others store 1 + leading zeros in the bits above the mantissa.
EMPTY_REGISTER = 0

_VALUE_BITS = 40
# The leading zero count is capped here. At the cap, the mantissa is the bits immediately after it.
_MAX_LEADING_ZEROS = (1 << _ZERO_BITS) - 2
# A pair is pruned if its estimate is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_idx = rows * NUM_BUCKETS + (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    min_hashes = np.full(len(hash_sets) * NUM_BUCKETS, 1 << _VALUE_BITS)
    np.minimum.at(
        min_hashes, register_idx, (hashes & ((1 << _VALUE_BITS) - 1)).view(np.int64)
    )

    leading_zeros = np.minimum(
        _VALUE_BITS - np.frexp(min_hashes)[1], _MAX_LEADING_ZEROS
    )
    prefix_bits = leading_zeros + (leading_zeros < _MAX_LEADING_ZEROS)
    mantissas = (min_hashes >> (_VALUE_BITS - prefix_bits - _MANTISSA_BITS)) & (
        (1 << _MANTISSA_BITS) - 1
    )
    return (
        ((leading_zeros + 1) << _MANTISSA_BITS | mantissas)
        .astype(np.uint8)
        .reshape(-1, NUM_BUCKETS)
    )


def register_probabilities(cardinalities: np.ndarray) -> np.ndarray:
    """Return the probability of each non-empty register value for each set cardinality."""
    leading_zeros, mantissas = np.indices(
        (_MAX_LEADING_ZEROS + 1, 1 << _MANTISSA_BITS)
    ).reshape(2, -1)
    has_leading_one = leading_zeros < _MAX_LEADING_ZEROS
    width = 0.5 ** (leading_zeros + has_leading_one + _MANTISSA_BITS)
    lower_bound = ((has_leading_one << _MANTISSA_BITS) + mantissas) * width

    def survival_probability(bound: np.ndarray) -> np.ndarray:
        return np.exp(np.outer(cardinalities, np.log1p(-bound / NUM_BUCKETS)))

    return (
        survival_probability(lower_bound) - survival_probability(lower_bound + width)
    ).astype(np.float32)


class JaccardEstimator:
    """Estimates Jaccard similarity between non-empty sets from their sketches and cardinalities."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self._registers = registers
        self._empty = np.packbits(registers == EMPTY_REGISTER, axis=1).view(np.uint64)
        distinct_cardinalities, self._size_numbers = np.unique(
            cardinalities, return_inverse=True
        )
        self._chances = register_probabilities(distinct_cardinalities)

    def of(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the matching fraction of non-empty registers, corrected for expected collisions."""
        num_matches = _popcount(
            (self._registers[candidates] == self._registers[row]).view(np.uint64)
        )
        num_both_empty = _popcount(self._empty[candidates] & self._empty[row])
        collisions_by_cardinality = NUM_BUCKETS * (
            self._chances @ self._chances[self._size_numbers[row]]
        )
        expected_collisions = collisions_by_cardinality[self._size_numbers[candidates]]
        effective_buckets = NUM_BUCKETS - num_both_empty - expected_collisions
        return 1 - (NUM_BUCKETS - num_matches) / np.maximum(effective_buckets, 1)


def estimate_lower_bound(similarity: float) -> float:
    """Return the bound that estimates of this similarity fall below about once in a million."""
    return similarity - _MARGIN_STDDEVS * math.sqrt(
        similarity * (1 - similarity) / NUM_BUCKETS
    )


def band_size(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size that stays within ``miss_rate`` at this similarity."""
    sizes = range(1, NUM_BUCKETS + 1)
    return max(
        (n for n in sizes if (1 - similarity**n) ** (NUM_BUCKETS // n) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, registers_per_band: int) -> np.ndarray:
    """Return a hash key for each LSH band of each sketch. The sketched sets must be non-empty."""
    num_bands = NUM_BUCKETS // registers_per_band
    bands = _densify(registers)[:, : num_bands * registers_per_band].reshape(
        -1, num_bands, registers_per_band
    )
    keys = mix64(np.arange(1, num_bands + 1))
    for position in range(registers_per_band):
        keys = mix64(keys + bands[:, :, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one so that short texts don't match on empty bands.

    All sketches use the same probe order, so filled values match at the same rate as registers do.
    """
    probes = np.argsort(
        mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS)).reshape(NUM_BUCKETS, NUM_BUCKETS),
        axis=0,
    )
    densified = registers.astype(np.uint16)
    rows, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for attempt, sources in enumerate(probes, start=1):
        if len(rows) == 0:
            break
        probed_values = registers[rows, sources[buckets]]
        densified[rows, buckets] = probed_values | np.uint16((attempt << 8) & 0xFFFF)
        rows = rows[probed_values == EMPTY_REGISTER]
        buckets = buckets[probed_values == EMPTY_REGISTER]
    return densified


def _popcount(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
