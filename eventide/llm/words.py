"""Small helpers for per-word work inside Python tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

# ASCII white space (space and \t..\r) separates words everywhere in this package.
SPACE = r"[\x20\x09-\x0D]+"


def folded_words(text: str) -> list[bytes]:
    """Lower-case words of a text as UTF-8."""
    return text.lower().encode().split()  # bytes know ASCII white space only


class WordMemo(dict):
    """``memo[word]`` computes ``compute(word)`` once and remembers it.

    Text repeats its words, so most lookups hit. When ``limit`` words are held
    the memo starts afresh, which bounds memory whatever the vocabulary."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value


def word_hashes(words: list) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_hashes(words: list, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, in order and with repeats. A
    shorter text is one shingle; a text without words has none."""
    if not words:
        return np.zeros(0, np.uint64)
    h = word_hashes(words)
    width = min(width, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ h[i:len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
