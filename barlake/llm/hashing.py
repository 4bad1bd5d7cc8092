"""Fingerprints of byte strings, computed for many strings at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


class Fingerprints:
    """64-bit fingerprints of any byte string inside ``data``."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(Fingerprints.powers) < size:
            grow = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
            Fingerprints.powers, Fingerprints.inverses = grow(BASE), grow(pow(BASE, -1, 1 << 64))
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: size - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverses[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(29)
