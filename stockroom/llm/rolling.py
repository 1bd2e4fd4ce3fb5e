"""Hashes of all sequences of one length at once, and minima over a sliding window."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


def scattered(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, each to its own."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


#: A number for each byte.
BYTE_VALUES = scattered(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Polynomials modulo 2^64 from running sums. Equal sequences have equal hashes; different ones seldom do."""

    def __init__(self) -> None:
        self.up = self.down = _powers(1, 0)

    def sequences(self, values: np.ndarray, k: int) -> np.ndarray:
        """The hash of ``values[i:i + k]`` for every ``i``."""
        n = len(values)
        if n < k:
            return np.zeros(0, np.uint64)
        if n >= len(self.up):
            self.up, self.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        sums = np.append(np.uint64(0), np.cumsum(values * self.up[:n], dtype=np.uint64))
        return scattered((sums[k:] - sums[:-k]) * self.down[:n - k + 1])


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of ``values[i:i + span]`` for every ``i``."""
    if len(values) < span:
        return values[:0]
    width, low = 1, values
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = span - width
    return np.minimum(low[:-rest], low[rest:]) if rest else low
