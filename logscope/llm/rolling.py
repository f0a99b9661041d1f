"""Rolling hashes over the characters of a text, for whole texts at a time."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``; lone surrogates keep their number."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    grow, shrink = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    grow[0] = shrink[0] = 1
    return np.cumprod(grow, dtype=np.uint64), np.cumprod(shrink, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` values, by its start; none if there are fewer.

    Each follows from running sums of the values times falling powers of the
    base, so the cost does not depend on the width.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    grow, shrink = _powers(1 << max(17, (n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * shrink[:n], out=sums[1:])
    return mix((sums[width:] - sums[:n - width + 1]) * grow[:n - width + 1])
