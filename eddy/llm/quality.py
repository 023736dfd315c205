"""Text quality by a linear support vector machine over naive Bayes features.

Every word n-gram that a document has counts once, scaled by the logarithm of
how much more common it is among good documents than among bad ones.  A linear
model with hinge loss is fitted to these by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eddy.llm import labelled, ngrams

BITS = 20
MAX_ROWS = 12_000
REPEATED = np.uint64(0x5851F42D4C957F2D)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Single words and signs and pairs of neighbours; a word like the one before it becomes a repetition mark."""
    h, rows = ngrams.tokens(texts, signs=True)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])
    h = np.where(again, REPEATED, h)
    return ngrams.distinct_features([(h, rows), ngrams.pairs(h, rows, 1)], BITS)


@dataclass
class QualityModel:
    """``weights`` and n-gram ``values`` by feature number; a positive margin means good."""

    weights: np.ndarray
    values: np.ndarray
    bias: float
    scale: float = 4.0

    def scores(self, docs: DataFrame, threshold: float, carry: bool = False) -> DataFrame:
        """See :func:`eddy.llm.labelled.scored`."""
        shared = docs.sparkSession.sparkContext.broadcast(
            ((self.weights * self.values).astype(np.float32), (self.values ** 2).astype(np.float32)))
        bias, scale = self.bias, self.scale

        def margin(found: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
            products, squares = shared.value
            length = np.sqrt(np.bincount(rows, squares[found], n))
            return scale * (np.bincount(rows, products[found], n) / np.maximum(length, 1e-9) + bias)

        return labelled.scored(docs, margin, features, threshold, carry)


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """log of (share among rows labelled 1) / (share among rows labelled 0), by feature."""
    shares = []
    for label in (1, 0):
        own = [r for r, v in zip(rows, y, strict=True) if v == label]
        count = smoothing + np.bincount(np.concatenate(own) if own else np.empty(0, np.int32), minlength=1 << BITS)
        shares.append(count / (len(own) + 2 * smoothing))
    return np.log(shares[0] / shares[1])


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, y: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent.

    Row ``i`` has the value ``values[f]`` at each of its features ``f``, divided
    by the row's length.  Rows of the rarer label cost more, so both labels weigh alike.
    """
    w, bias = np.zeros(len(values)), 0.0
    sign = np.where(y == 1, 1.0, -1.0)
    share = np.array([max(1, (y == v).sum()) for v in (0, 1)])
    upper = cost * len(y) / (2 * share[y])
    x = [values[r] / max(np.linalg.norm(values[r]), 1e-9) for r in rows]
    square = np.array([v @ v + 1.0 for v in x])
    alpha = np.zeros(len(y))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(y)):
            gradient = sign[i] * (w[rows[i]] @ x[i] + bias) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), upper[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                w[rows[i]] += step * x[i]
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3:
            break
    return w, bias


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Learn from at most ``max_rows`` documents with a 0/1 ``quality`` in ``labels``.

    Without any usable label all scores are 0.5; with one label only, all lean
    to that one.
    """
    rows, y = labelled.training_sample(docs, labels, "quality", max_rows, features)
    if len(set(y.tolist())) < 2:
        nothing = np.zeros(1 << BITS)
        return QualityModel(nothing, nothing, float(2 * y[0] - 1) if len(y) else 0.0)
    ratio = log_count_ratios(rows, y)
    weights, bias = fit_hinge(rows, ratio, y, cost=1.0, epochs=20)
    return QualityModel(weights, ratio, bias)
