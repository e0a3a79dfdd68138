"""Sparse linear classifiers trained with follow-the-regularised-leader (FTRL-proximal)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Rows(NamedTuple):
    """Sparse rows: row ``i`` has ``values[k]`` in feature ``features[k]`` for ``k`` from
    ``ends[i - 1]`` to ``ends[i]``."""

    ends: np.ndarray
    features: np.ndarray
    values: np.ndarray  # single precision, as training data fills the memory

    @staticmethod
    def of(features: Sequence[np.ndarray], values: Sequence[np.ndarray] | None = None) -> Rows:
        flat = np.concatenate([np.zeros(0, np.int64), *features]).astype(np.int32)
        weights = np.ones(len(flat), np.float32) if values is None else np.concatenate([np.zeros(0), *values]).astype(np.float32)
        return Rows(np.cumsum([len(f) for f in features], dtype=np.int64), flat, weights)

    def __len__(self) -> int:
        return len(self.ends)

    def take(self, rows: np.ndarray) -> Rows:
        starts = np.concatenate([[0], self.ends])[rows]
        sizes = self.ends[rows] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
        return Rows(ends, self.features[at], self.values[at])

    def owner(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Rows times ``weights`` (features x classes)."""
        owner = self.owner()
        columns = [np.bincount(owner, self.values * w[self.features], len(self)) for w in weights.T]
        return np.stack(columns, axis=1)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_ftrl(
    rows: Rows, labels: np.ndarray, classes: int, size: int, *, l1: float, l2: float,
    rate: float = 0.5, epochs: int = 4, batch: int = 64, seed: int = 7,
) -> np.ndarray:
    """Weights (``size`` features x ``classes``) of a multinomial logistic regression with an
    elastic-net penalty: ``l1`` keeps features of little use at exactly zero, ``l2`` shrinks
    the rest. Rows are visited in random small batches, each feature at its own rate."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed).permutation(len(rows))
    steps = []
    for at in range(0, len(order), batch):
        chosen = order[at : at + batch]
        part = rows.take(chosen)
        used, local = np.unique(part.features, return_inverse=True)
        steps.append((used, Rows(part.ends, local.astype(np.int32), part.values), np.eye(classes)[labels[chosen]]))
    for _ in range(epochs):
        for used, part, truth in steps:
            w = weights(z[used], n[used])
            error, owner = softmax(part.scores(w)) - truth, part.owner()
            g = np.stack([np.bincount(part.features, e[owner] * part.values, len(used)) for e in error.T], axis=1)
            grown = n[used] + g * g
            z[used] += g - (np.sqrt(grown) - np.sqrt(n[used])) / rate * w
            n[used] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which their softmax is least surprised by ``labels``.
    One more row is taken to be mislabelled, so that a faultless sample doesn't make for
    certainty."""
    if not len(labels):
        return 1.0
    slip = 1 / (len(labels) + 1)

    def loss(t: float) -> float:
        logs = np.log(softmax(scores / t) + 1e-12)
        return -((1 - slip) * logs[np.arange(len(labels)), labels] + slip * logs.mean(axis=1)).mean()

    grid = np.geomspace(0.02, 20, 121)
    return float(min(grid, key=loss))
