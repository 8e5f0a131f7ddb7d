"""Hashes of all substrings of a byte buffer at once, for tasks that compare text by content.

The hash is a polynomial over the ring of 64-bit integers, evaluated from prefix sums, so the
hash of any slice costs one subtraction and one product. Equal slices have equal hashes.
Two different slices agree with probability near 2**-64, and a final mix spreads the bits.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for name, step in (("_powers", _BASE), ("_inverses", _INVERSE)):
            values = np.full(size, step, np.uint64)
            values[0] = 1
            globals()[name] = np.multiply.accumulate(values)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHashes:
    """Prefix sums of one buffer; ``of(start, end)`` hashes any slices of it."""

    def __init__(self, data: np.ndarray):
        _grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _inverses[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all slices of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * _inverses[:n] + np.uint64(width)) if n > 0 else np.zeros(0, np.uint64)
