"""Hashes of word windows, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_501)
#: A random 64-bit number for each byte, and the odd base of the rolling polynomial.
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype="u8")
_BASE = 0x5851F42D4C957F2D
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, "u8")
_inverses = np.ones(1, "u8")


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64; kept for later texts."""
    global _powers, _inverses
    while len(_powers) < n:
        size = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, size, 1 << 64))])
        _inverses = np.concatenate([_inverses, _inverses * np.uint64(pow(_BASE, -size, 1 << 64))])
    return _powers, _inverses


class Words:
    """The words of a UTF-8 text, split at ASCII white space, with hashes of their windows."""

    def __init__(self, text: bytes):
        self.joined = b" ".join(text.split())
        raw = np.frombuffer(self.joined, "u1")
        gaps = np.flatnonzero(raw == 32)
        some = 1 if self.joined else 0
        self.starts = np.append(np.zeros(some, "i8"), gaps + 1)
        self.ends = np.append(gaps, np.full(some, len(raw)))
        powers, self._inverse = _tables(len(raw) + 1)
        self._sums = np.append(np.zeros(1, "u8"), np.cumsum(_BYTE[raw] * powers[:len(raw)], dtype="u8"))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, length: int) -> np.ndarray:
        """A 64-bit hash of each window of ``length`` words."""
        n = max(0, len(self) - length + 1)
        start, end = self.starts[:n], self.ends[len(self) - n:]
        mixed = (self._sums[end] - self._sums[start]) * self._inverse[start]
        mixed = (mixed ^ mixed >> np.uint64(32)) * _SPREAD
        return mixed ^ mixed >> np.uint64(29)
