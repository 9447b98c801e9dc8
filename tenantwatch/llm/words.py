"""Words of a text and 64-bit hashes of words and word windows, computed inside Spark tasks."""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash

# Odd multipliers of the window hash, one per word position (repeated for longer windows).
WINDOW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def ascii_words(text: str | None) -> list[bytes]:
    """Maximal runs without space, tab, line feed, vertical tab, form feed or return; A-Z lower-cased.

    ``bytes.lower`` and ``bytes.split`` touch ASCII only, so other letters keep their case.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordCache(dict):
    """A value per distinct word, computed once. Past ``limit`` words the newer half is dropped.

    Common words arrive first and stay; the words dropped are mostly rare ones.
    """

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) >= self.limit:
            for old in list(islice(reversed(self), self.limit // 2)):
                del self[old]
        self[word] = value
        return value

    def array(self, words: list, dtype) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


_hashes = WordCache(xxhash.xxh3_64_intdigest, 100_000)  # lives as long as the worker process


def word_hashes(words: list[bytes]) -> np.ndarray:
    return _hashes.array(words, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, in order; order of the words matters."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : i + n] * np.uint64(WINDOW_MULTIPLIERS[i % 4]))
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word windows of ``text``; a shorter text is one window, no words give none."""
    words = ascii_words(text)
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(size, len(words))))
