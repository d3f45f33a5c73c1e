"""Stable, vectorized 64-bit hashing of integers and spans of integer sequences."""

import numpy as np

# The golden ratio as a 64-bit fraction, and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class SpanHasher:
    """Position-independent polynomial hash of any span of a sequence, in constant time per span."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = (values.astype(np.uint64) + np.uint64(1)) * _powers(
            _GOLDEN_GAMMA, len(values)
        )
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = _powers(pow(_GOLDEN_GAMMA, -1, 1 << 64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
