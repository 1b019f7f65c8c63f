"""Hashes of the words of many texts at once.

Words are runs of bytes other than space and the control characters 9 to 13, with
A-Z in lower case.  A word's hash is a polynomial in a random odd base over random
64-bit values of its bytes, so one running sum over a text gives all of them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 18
_random = np.random.default_rng(20240917)
_bytes = _random.integers(1, 2**63, 256, dtype=np.uint64)
_bytes[65:91] = _bytes[97:123]
_space = np.isin(np.arange(256), [32, *range(9, 14)])
_base = np.uint64(0x9E3779B97F4A7C15)
_inverse = np.uint64(pow(int(_base), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly (the finishing step of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One unsigned 64-bit hash per word of ``text``, in order."""
    data = np.frombuffer(text + b" ", np.uint8)
    space = _space[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _cached_powers(len(data))
    sums = np.cumsum(_bytes[data] * up[:len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * down[starts])


_tables = [_powers(_base, BLOCK), _powers(_inverse, BLOCK)]


def _cached_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse; only texts beyond ``BLOCK`` bytes need new ones."""
    return _tables if n <= BLOCK else [_powers(_base, n), _powers(_inverse, n)]
