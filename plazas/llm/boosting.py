"""Gradient-boosted trees over feature histograms, for binary labels.

Trees are complete and of one depth, so a model is three arrays; a batch of
rows walks all levels of a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` are (trees, inner nodes), ``leaf`` is
    (trees, leaves); the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1,
              bins: int = 64, ridge: float = 1.0, least: float = 2.0) -> Trees:
    """Fit with logistic loss. A split is taken where it lowers the loss most
    and leaves second-order weight ``least`` on both sides; a node without one
    sends its rows left."""
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    total, inner = np.full(len(y), base), (1 << depth) - 1
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    columns = np.arange(width)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            cell = (((node - first)[:, None] * width + columns) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(axis=2) for v in (gradient, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge)
                    - g_all ** 2 / (h_all + ridge))
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i in range(count):
                j, b = divmod(int(best[i]), bins)
                if gain[i, j, b] > 1e-6:
                    model.feature[tree, first + i] = j
                    model.threshold[tree, first + i] = edges[j][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[tree][node]]
                                   > model.threshold[tree][node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, weight))
        model.leaf[tree] = rate * g / (h + ridge)
        total += model.leaf[tree][leaf]
    return model
