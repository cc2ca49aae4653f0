"""Gradient-boosted regression trees for yes-or-no questions, in numpy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth, stored level by level: node ``i`` has the children
    ``2i + 1`` and ``2i + 2``."""

    def __init__(self, trees: int = 30, depth: int = 4, rate: float = 0.25):
        self.trees, self.depth, self.rate = trees, depth, rate

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, f], "right") for f, c in enumerate(self.cuts)], 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) for f in range(x.shape[1])]
        binned = np.asfortranarray(self._binned(x))  # read by feature
        splits = 2 ** self.depth - 1
        self.feature = np.zeros((self.trees, splits), np.int64)
        self.above = np.full((self.trees, splits), BINS, np.int64)  # by default all rows go left
        self.value = np.zeros((self.trees, splits + 1))
        score = np.zeros(len(y))
        for tree in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, wide = 2 ** level - 1, 2 ** level
                best = np.full(wide, 1e-6)
                for f in range(x.shape[1]):
                    cell = (node - first) * BINS + binned[:, f]
                    s, c = (np.bincount(cell, w, wide * BINS).reshape(wide, BINS).cumsum(1) for w in (slope, curve))
                    all_s, all_c = s[:, -1:], c[:, -1:]
                    gain = s ** 2 / (c + 1) + (all_s - s) ** 2 / (all_c - c + 1) - all_s ** 2 / (all_c + 1)
                    at = gain.argmax(1)
                    better = gain[np.arange(wide), at] > best
                    best[better] = gain[np.arange(wide), at][better]
                    self.feature[tree, first:first + wide][better] = f
                    self.above[tree, first:first + wide][better] = at[better]
                node = self._down(tree, node, binned)
            leaf = node - splits
            self.value[tree] = self.rate * np.bincount(leaf, slope, splits + 1) / (np.bincount(leaf, curve, splits + 1) + 1)
            score += self.value[tree][leaf]
        return self

    def _down(self, tree: int, node: np.ndarray, binned: np.ndarray) -> np.ndarray:
        right = binned[np.arange(len(node)), self.feature[tree, node]] > self.above[tree, node]
        return 2 * node + 1 + right

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned, out = self._binned(x), np.zeros(len(x))
        for tree in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self._down(tree, node, binned)
            out += self.value[tree][node - len(self.feature[tree])]
        return out
