"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

import sys

import numpy as np
import xxhash
from pyspark import cloudpickle

from docdigest.llm.common import worker_cached

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMO_WORDS = 250_000


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        out = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = out
        return out


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are runs of characters other than blanks, with A-Z in lower case."""
    words = text.encode("utf-8", "replace").lower().split()
    known = worker_cached("word hashes", WordHashes)
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of a well-known hash)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; fewer words make one run, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i]
    return mixed(out + np.uint64(size))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words in ``text``, in ascending order."""
    return np.unique(windows(word_hashes(text or ""), size))
