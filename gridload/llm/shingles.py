"""Hashes of words and of runs of words, for whole batches of text at once.

Words are runs of bytes other than white space, with A-Z lower-cased. Hashes
have 64 bits; two different runs in one corpus of 10^9 share one with a chance
of about 3 %, and a shared hash shifts one similarity by one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridload.llm.batches import text_bytes

LENGTH = 5
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SMALL = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE = mixed(np.arange(1, 257))


def powers(n: int) -> np.ndarray:
    factors = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin and the last end."""
    data, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] |= inside[first]
    at = np.flatnonzero(begins)
    bounds = np.searchsorted(at, offsets)
    letters = SMALL[data[inside]]
    starts = (np.cumsum(inside, dtype=np.int64) - 1)[at]
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    sizes = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat(BYTE[letters] * powers(int(sizes.max()))[place], starts)), bounds


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of every run of LENGTH words; of fewer words, one hash of all."""
    n = min(LENGTH, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i, factor in enumerate(powers(LENGTH + 1)[1 : n + 1]):
        total += words[i : len(words) - n + 1 + i] * factor
    return mixed(total)
