"""Gradient-boosted trees for two classes, for small tables of numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH, RATE = 3, 0.3
LEAST_WEIGHT = 1.0


@dataclass
class Tree:
    """A complete binary tree: node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(DEPTH):
            right = x[np.arange(len(x)), self.feature[node]] > self.threshold[node]
            node = 2 * node + 1 + right
        return self.value[node - (len(self.feature))]


@dataclass
class BoostedTrees:
    trees: list[Tree] = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = sum((RATE * t.predict(x) for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-score))


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The feature and threshold that lower the logistic loss most; (0, inf) sends all rows left."""
    best, found = 1e-9, (0, np.inf)
    whole = gradient.sum() ** 2 / (weight.sum() + LEAST_WEIGHT)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        values, g, w = x[order, f], gradient[order].cumsum(), weight[order].cumsum()
        cut = np.flatnonzero(values[1:] > values[:-1])
        if not len(cut):
            continue
        left, right = g[cut] ** 2 / (w[cut] + LEAST_WEIGHT), (g[-1] - g[cut]) ** 2 / (w[-1] - w[cut] + LEAST_WEIGHT)
        at = int(np.argmax(left + right))
        if left[at] + right[at] - whole > best:
            best, found = left[at] + right[at] - whole, (f, float(values[cut[at]] + values[cut[at] + 1]) / 2)
    return found


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60) -> BoostedTrees:
    """Boosts trees on the logistic loss; ``y`` holds 0 and 1."""
    model, score = BoostedTrees(), np.zeros(len(x))
    inner = (1 << DEPTH) - 1
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), dtype=np.int64)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            if len(rows):
                feature[i], threshold[i] = _best_split(x[rows], gradient[rows], weight[rows])
                node[rows] = 2 * i + 1 + (x[rows, feature[i]] > threshold[i])
        leaf = node - inner
        sums = np.bincount(leaf, gradient, 1 << DEPTH) / (np.bincount(leaf, weight, 1 << DEPTH) + LEAST_WEIGHT)
        model.trees.append(Tree(feature, threshold, sums))
        score += RATE * sums[leaf]
    return model


def threshold_for_precision(probability: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest probability above which at least ``precision`` of held-out examples are positive; 1 if none is."""
    order = np.argsort(-probability, kind="stable")
    reached = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(reached >= precision)
    return float(probability[order[good[-1]]]) if len(good) else 1.0
