"""Words of a text and hashes of word windows, shared by the operators that compare documents.

A word is a run of bytes other than space and the control characters tab to carriage return,
which is how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, by its first word; empty if there are fewer.

    The window hash is a polynomial in the word hashes. Windows of 2, 4, 8 … words are joined, so a
    window of 50 words takes 8 passes over the text instead of 50.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    part, length = hashes, 1
    while True:
        if size & length:
            total = total * np.uint64(pow(_BASE, length, 1 << 64)) + part[done : done + count]
            done += length
        if length * 2 > size:
            return mix(total)
        part = part[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + part[length:]
        length *= 2


