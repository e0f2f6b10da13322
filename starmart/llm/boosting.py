"""Gradient-boosted trees for a yes-or-no label, with monotonic constraints.

Trees are complete binary trees of one depth, kept as three arrays, so that a batch of
rows walks through all trees in as many numpy steps as the trees are deep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` by (tree, inner node), ``leaf`` by (tree, leaf).

    Node i has the children 2i+1 (value <= threshold) and 2i+2.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        row, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return _sigmoid(self.base + self.leaf[tree, node - inner].sum(axis=1))


def _sigmoid(v: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(v, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 64, least_rows: int = 5, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the rows ``x`` and their labels ``y`` (0 or 1).

    ``monotonic`` has +1 for a feature whose growth must never lower the probability, -1 if
    it must never raise it, and 0 for a free one.  Splits that would break this are passed
    over, and the subtrees below a constrained split keep to either side of its midpoint.
    With fewer than two labels the model is the label's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    model = BoostedTrees(base, feature, threshold, leaf)
    if len(set(y.tolist())) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    margin = np.full(len(y), base)

    for t in range(trees):
        p = _sigmoid(margin)
        slope, curve = y - p, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        value = lambda g, h, b: np.clip(g / (h + penalty), *b)
        for i in range(inner):
            rows, b = np.flatnonzero(node == i), bounds[i]
            best = (1e-6, None)
            for j, cut in enumerate(cuts) if len(rows) >= 2 * least_rows else ():
                g, h, n = (np.bincount(binned[rows, j], w, len(cut) + 1).cumsum()
                           for w in (slope[rows], curve[rows], np.ones(len(rows))))
                left, right = value(g[:-1], h[:-1], b), value(g[-1] - g[:-1], h[-1] - h[:-1], b)
                whole = value(g[-1], h[-1], b)
                gain = (_gain(g[:-1], h[:-1], left, penalty) + _gain(g[-1] - g[:-1], h[-1] - h[:-1], right, penalty)
                        - _gain(g[-1], h[-1], whole, penalty))
                gain[(n[:-1] < least_rows) | (n[-1] - n[:-1] < least_rows) | (monotonic[j] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (j, k, (left[k] + right[k]) / 2))
            bounds[2 * i + 1] = bounds[2 * i + 2] = b
            right_rows = np.zeros(len(rows), bool)
            if best[1]:
                j, k, middle = best[1]
                feature[t, i], threshold[t, i] = j, cuts[j][k]
                right_rows = binned[rows, j] > k
                if monotonic[j]:
                    low, high = (b[0], min(b[1], middle)), (max(b[0], middle), b[1])
                    bounds[2 * i + 1], bounds[2 * i + 2] = (low, high) if monotonic[j] > 0 else (high, low)
            node[rows] = 2 * i + 1 + right_rows
        for i in range(inner + 1):
            rows = node == inner + i
            leaf[t, i] = rate * value(slope[rows].sum(), curve[rows].sum(), bounds[inner + i]) if rows.any() else 0
        margin += leaf[t, node - inner]
    return model


def _gain(g, h, value, penalty: float):
    """How much a leaf with this value lowers the loss."""
    return 2 * g * value - (h + penalty) * value ** 2
