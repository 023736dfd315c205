"""Toxic text by sparse logistic regression over hashed words, word pairs and skip-grams.

The model is learned one document at a time by the follow-the-regularized-leader
rule: every feature has its own learning rate, and an L1 penalty keeps the
weights of features without evidence at exactly zero.  What is left is small
enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eddy.llm import labelled, ngrams

BITS = 20
MAX_ROWS = 16_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words, pairs of neighbours, and pairs with one word skipped."""
    h, rows = ngrams.tokens(pc.utf8_lower(texts), signs=False)
    return ngrams.distinct_features([(h, rows), ngrams.pairs(h, rows, 1), ngrams.pairs(h, rows, 2)], BITS)


@dataclass
class ToxicityModel:
    """The features with a weight, in rising order, their weights, and the bias."""

    kept: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, docs: DataFrame, threshold: float = 0.5, carry: bool = False) -> DataFrame:
        """See :func:`eddy.llm.labelled.scored`."""
        shared = docs.sparkSession.sparkContext.broadcast((self.kept, self.weights))
        bias = self.bias

        def margin(found: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
            kept, weights = shared.value
            table = np.zeros(1 << BITS, np.float32)
            table[kept] = weights
            return np.bincount(rows, table[found], n) + bias

        return labelled.scored(docs, margin, features, threshold, carry)


def fit_ftrl(rows: list[np.ndarray], y: np.ndarray, alpha: float = 0.3, beta: float = 1.0, l1: float = 20.0,
             l2: float = 0.1, epochs: int = 3) -> tuple[np.ndarray, float]:
    """Weights by feature number, and the bias, after ``epochs`` passes in random order.

    ``alpha`` and ``beta`` set the learning rates, ``l1`` and ``l2`` the
    penalties; the bias, kept behind the last feature, has no penalty.
    """
    n = 1 << BITS
    z, squares = np.zeros(n + 1), np.zeros(n + 1)
    order = np.random.default_rng(2)
    weight = len(y) / (2 * np.array([max(1, (y == v).sum()) for v in (0, 1)]))[y]  # both labels weigh alike

    def weights(i: np.ndarray | slice) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(squares[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0.0, w)

    def own_bias() -> float:
        return -z[n] / ((beta + np.sqrt(squares[n])) / alpha)

    for _ in range(epochs):
        for k in order.permutation(len(y)):
            i = rows[k]
            w, b = weights(i), own_bias()
            g = weight[k] * (1 / (1 + np.exp(-np.clip(w.sum() + b, -50, 50))) - y[k])
            root = np.sqrt(squares[i])
            z[i] += g - (np.sqrt(squares[i] + g * g) - root) / alpha * w
            squares[i] += g * g
            z[n] += g - (np.sqrt(squares[n] + g * g) - np.sqrt(squares[n])) / alpha * b
            squares[n] += g * g
    return weights(slice(0, n)), float(own_bias())


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Learn from at most ``max_rows`` documents with a 0/1 ``toxic`` in ``labels``.

    Without any usable label all scores are 0.5.
    """
    rows, y = labelled.training_sample(docs, labels, "toxic", max_rows, features)
    w, bias = fit_ftrl(rows, y) if len(y) else (np.zeros(1 << BITS), 0.0)
    kept = np.flatnonzero(w)
    return ToxicityModel(kept, w[kept].astype(np.float32), bias)
