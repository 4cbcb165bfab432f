"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import functools

import numpy as np
import xxhash


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        out = self[word] = xxhash.xxh3_64_intdigest(word)
        return out


class ShingleHasher:
    """Hashes the shingles of a text; remembers word hashes up to ``max_words``, then starts afresh."""

    def __init__(self, width: int, max_words: int = 500_000):
        self.width, self._max_words, self._hashes = width, max_words, _WordHashes()
        self._factors = np.array([xxhash.xxh3_64_intdigest(b"place", seed=i) | 1 for i in range(width)], np.uint64)

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingles of the whole text.

        Words are runs without ASCII white space, with A-Z lower-cased.  A text
        with fewer words than ``width`` has its whole sequence as one shingle;
        a text without words has none.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self._hashes) > self._max_words:
            self._hashes.clear()
        hashes = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        count = max(len(words) - self.width + 1, 1)
        mixed = np.full(count, len(words) if len(words) < self.width else self.width, np.uint64)
        for i in range(min(self.width, len(words))):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count] * self._factors[i]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed.sort()
        return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


@functools.cache
def shingle_hasher(width: int) -> ShingleHasher:
    """One hasher per Python worker and width, so tasks share what it remembers."""
    return ShingleHasher(width)
