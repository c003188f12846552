"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of a fixed depth, each a list of (feature, bin) splits by level order and leaf values."""

    edges: list[np.ndarray]
    base: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for each row."""
        binned, out, rows = self._binned(x), np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in self.trees:
            node = np.zeros(len(x), np.int64)
            while node[0] < len(features) if len(node) else False:
                node = 2 * node + 1 + (binned[rows, features[node]] > cuts[node])
            out += leaves[node - len(features)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 2.0) -> BoostedTrees:
    """Fit to rows ``x`` and labels ``y`` (0 or 1), one tree after another on the loss that is left."""
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS)[1:-1])) for j in range(x.shape[1])]
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(edges, float(np.log(share / (1 - share))))
    binned, score = model._binned(x), np.full(len(x), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        inner = 2 ** depth - 1
        features, cuts, node = np.zeros(inner, np.int64), np.full(inner, BINS), np.zeros(len(x), np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            for j in range(x.shape[1] if len(rows) > 20 else 0):
                g = np.cumsum(np.bincount(binned[rows, j], slope[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, j], bend[rows], BINS))
                gain = g ** 2 / (h + ridge) + (g[-1] - g) ** 2 / (h[-1] - h + ridge) - g[-1] ** 2 / (h[-1] + ridge)
                if gain.max() > best:
                    best, features[at], cuts[at] = gain.max(), j, gain.argmax()
            node[rows] = 2 * at + 1 + (binned[rows, features[at]] > cuts[at])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        score += leaves[leaf]
        model.trees.append((features, cuts, leaves))
    return model
