"""Gradient-boosted decision trees for small tables of numbers, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth as arrays: node k has children 2k + 1 and 2k + 2; `score` gives probabilities."""

    depth: int = 3
    rate: float = 0.2
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def logits(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            out += value[node - len(feature)]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x)))

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, bins: int = 32) -> BoostedTrees:
        """Newton steps on the log loss, with splits at quantiles of each feature."""
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
        for _ in range(rounds):
            p = self.score(x)
            slope, curve = y - p, p * (1 - p) + 1e-6
            inner = 2**self.depth - 1
            feature, cut, node = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(len(x), dtype=np.int64)
            for k in range(inner):
                rows = np.flatnonzero(node == k)
                best = 1e-6
                for f, edges in enumerate(cuts):
                    g = np.cumsum(np.bincount(binned[f, rows], slope[rows], len(edges) + 1))
                    h = np.cumsum(np.bincount(binned[f, rows], curve[rows], len(edges) + 1))
                    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    at = int(np.argmax(gain[:-1])) if len(edges) else 0
                    if len(edges) and gain[at] > best:
                        best, feature[k], cut[k] = gain[at], f, edges[at]
                node[rows] = 2 * k + 1 + (x[rows, feature[k]] > cut[k])
            leaf = node - inner
            value = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
            self.trees.append((feature, cut, value))
        return self
