"""Small gradient-boosted trees with monotonic constraints, scored from flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """All trees' nodes in shared arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of the positive class for each row; every row walks all trees at once."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def constant(probability: float) -> BoostedTrees:
    """A model without trees, for data that show only one class."""
    p = min(max(probability, 1e-6), 1 - 1e-6)
    nothing = np.zeros(0, int)
    return BoostedTrees(nothing, np.zeros(0), nothing, nothing, np.zeros(0), nothing, 0,
                        float(np.log(p / (1 - p))))


def fit(rows: np.ndarray, positive: np.ndarray, directions: np.ndarray, *, trees: int = 60,
        depth: int = 4, rate: float = 0.2, bins: int = 64, smoothing: float = 1.0,
        least_rows: int = 5) -> BoostedTrees:
    """Fit to 0/1 labels with logistic loss.

    `directions` holds one entry per feature: -1 if the chance may only fall as the feature
    grows, 1 if it may only rise, 0 if it is free.  A split whose sides would break the order is
    refused, and the halves of a constrained split stay on their side of its midpoint, so the
    order holds for the whole model.  Rows of one class, or none, give a constant model.
    """
    if not len(rows) or positive.min() == positive.max():
        return constant(float(positive.mean()) if len(rows) else 1.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
             for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left")
                       for e, column in zip(edges, rows.T)], axis=1)
    start = float(np.log(positive.mean() / (1 - positive.mean())))
    total = np.full(len(rows), start)
    nodes: list[list[float]] = []       # feature, threshold, left, right, value
    roots = []

    def grow(members, slope, curve, low, high, level) -> int:
        g, h = slope[members].sum(), curve[members].sum()
        value = float(np.clip(-g / (h + smoothing), low, high))
        index = len(nodes)
        nodes.append([0, np.inf, index, index, value * rate])
        best = None
        if level < depth and len(members) >= 2 * least_rows:
            for f, cuts in enumerate(edges):
                size = len(cuts) + 1
                where = binned[members, f]
                gl = np.cumsum(np.bincount(where, slope[members], size))[:-1]
                hl = np.cumsum(np.bincount(where, curve[members], size))[:-1]
                nl = np.cumsum(np.bincount(where, minlength=size))[:-1]
                a = np.clip(-gl / (hl + smoothing), low, high)
                b = np.clip(-(g - gl) / (h - hl + smoothing), low, high)
                gain = gl**2 / (hl + smoothing) + (g - gl)**2 / (h - hl + smoothing)
                allowed = (nl >= least_rows) & (len(members) - nl >= least_rows) & \
                    (directions[f] * (b - a) >= 0)
                gain = np.where(allowed, gain - g**2 / (h + smoothing), -1)
                if len(gain) and gain.max() > 1e-6 and (best is None or gain.max() > best[0]):
                    cut = int(gain.argmax())
                    best = (gain[cut], f, cut, a[cut], b[cut])
        if best is None:
            total[members] += value * rate
            return index
        _, f, cut, a, b = best
        goes_left = binned[members, f] <= cut
        middle, rise = (a + b) / 2, directions[f]
        left = grow(members[goes_left], slope, curve, middle if rise < 0 else low,
                    middle if rise > 0 else high, level + 1)
        right = grow(members[~goes_left], slope, curve, middle if rise > 0 else low,
                     middle if rise < 0 else high, level + 1)
        nodes[index][:4] = [f, edges[f][cut], left, right]
        return index

    everyone = np.arange(len(rows))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(everyone, p - positive, p * (1 - p), -8.0, 8.0, 0))
    flat = np.array(nodes)
    return BoostedTrees(flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int),
                        flat[:, 3].astype(int), flat[:, 4], np.array(roots), depth, start)
