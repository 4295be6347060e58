"""Hashes of all stretches of a sequence from running sums, in NumPy.

A sequence of 64-bit codes c gets the sums S[i] = c[0] + c[1]*B + ... modulo
2**64. The stretch [i, j) then hashes to (S[j] - S[i]) / B**i, whatever stands
around it, so equal stretches have equal hashes wherever they lie.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)

#: A random 64-bit code for each byte value.
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _sized(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(n).bit_length()))


def mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads each hash over all 64 bits; different salts give unrelated values."""
    h = h ^ np.uint64(salt * 0xD1342543DE82EF95 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretches:
    """Hashes of stretches of one code sequence."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _sized(_BASE, len(codes))[: len(codes)], out=self.sums[1:])
        self.unpowers = _sized(_UNBASE, len(codes) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.unpowers[begin], salt)

    def every(self, length: int, salt: int = 0) -> np.ndarray:
        """The hash of each stretch of ``length`` codes, by its start."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:count]) * self.unpowers[:count], salt)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words data[begin:end], which don't overlap.

    Each byte is mixed with its place in the word before the sum. Running sums of
    powers would do for short stretches, but some long words that mirror each other
    get equal ones.
    """
    place = np.arange(len(data), dtype=np.uint64)
    place -= np.repeat(np.append(np.zeros(1, begin.dtype), begin), np.diff(begin, prepend=0, append=len(data))).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed(BYTE_CODES[data] + place * np.uint64(_BASE)), out=sums[1:])
    return mixed(sums[end] - sums[begin])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by doubling."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values
