"""Small gradient-boosted trees for yes-or-no questions, in numpy.

Trees are fitted on binned values and kept as flat node arrays, so a batch of
rows walks all trees with array lookups. A feature can be held to one direction:
a higher value then never lowers (+1) or never raises (-1) the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node arrays of all trees; a leaf points to itself. ``roots`` has each tree's first node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row of features."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: Sequence[int], n_trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit to 0/1 ``labels`` by Newton steps on the logistic loss.

    ``directions`` has +1, -1 or 0 (free) for each feature. A node's value is
    kept between bounds that its ancestors' splits on directed features set,
    which makes the whole ensemble monotone in them.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def step(g: float | np.ndarray, h: float | np.ndarray) -> float | np.ndarray:
        return g / (h + ridge)

    def grow(members: np.ndarray, left_depth: int, low: float, high: float) -> int:
        me = len(nodes)
        g, h = grad[members], hess[members]
        own = float(np.clip(step(g.sum(), h.sum()), low, high))
        nodes.append([0, 0.0, me, me, rate * own])
        best = None
        for f, direction in enumerate(directions if left_depth else ()):
            gs = np.cumsum(np.bincount(binned[members, f], g, len(cuts[f]) + 1))
            hs = np.cumsum(np.bincount(binned[members, f], h, len(cuts[f]) + 1))
            a = np.clip(step(gs[:-1], hs[:-1]), low, high)
            b = np.clip(step(gs[-1] - gs[:-1], hs[-1] - hs[:-1]), low, high)
            gain = (a * gs[:-1] - a * a * (hs[:-1] + ridge) / 2
                    + b * (gs[-1] - gs[:-1]) - b * b * (hs[-1] - hs[:-1] + ridge) / 2)
            gain[(direction * (b - a) < 0) | (hs[:-1] < 1) | (hs[-1] - hs[:-1] < 1)] = -np.inf
            if len(gain) and (best is None or gain.max() > best[0]):
                k = int(gain.argmax())
                best = (gain[k], f, k, (a[k] + b[k]) / 2)
        if best and best[0] > own * g.sum() - own * own * (h.sum() + ridge) / 2 + 1e-6:
            _, f, k, middle = best
            goes_left = binned[members, f] <= k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[directions[f]]
            nodes[me][:2] = [f, cuts[f][k]]
            nodes[me][2] = grow(members[goes_left], left_depth - 1, *bounds[0])
            nodes[me][3] = grow(members[~goes_left], left_depth - 1, *bounds[1])
        else:
            score[members] += rate * own
        return me

    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        grad, hess = labels - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), depth, -np.inf, np.inf))
    table = np.array(nodes, float).reshape(-1, 5)
    feature, left, right = (table[:, i].astype(np.int64) for i in (0, 2, 3))
    return Trees(feature, table[:, 1], left, right, table[:, 4], np.array(roots, np.int64), depth,
                 base)
