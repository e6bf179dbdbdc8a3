"""Multinomial logistic regression, fitted to its unique optimum.

Each step sums loss and gradient over all rows in Spark; the optimiser (L-BFGS) sees only
these sums. It works on the features as they are: scaling rare ones up first would make the
penalty so uneven that hundreds of steps are needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

MEMORY = 10
MOST_STEPS = 500


def scores(places: list[np.ndarray], values: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities of rows given as places and values of their features, and the row of each value.

    ``weights`` has a row per feature, then one of intercepts, and a column per class.
    """
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    at, x = np.concatenate(places).astype(int), np.concatenate(values)
    raw = np.column_stack([np.bincount(row, x * w[at], len(places)) for w in weights[:-1].T]) + weights[-1]
    shares = np.exp(raw - raw.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True), row


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, tolerance: float) -> np.ndarray:
    """Where a smooth convex function, given with its gradient, is least."""
    x, past = start, deque(maxlen=MEMORY)
    value, slope = loss(x)
    for _ in range(MOST_STEPS):
        if np.abs(slope).max() <= tolerance:
            break
        turn, used = slope.copy(), []
        for dx, dg in reversed(past):
            used.append(dx @ turn / (dx @ dg))
            turn -= used[-1] * dg
        if past:
            turn *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1])
        for (dx, dg), share in zip(past, reversed(used)):
            turn += (share - dg @ turn / (dx @ dg)) * dx
        length = 1.0
        while True:
            new = x - length * turn
            new_value, new_slope = loss(new)
            if new_value <= value - 1e-4 * length * (slope @ turn) or length < 1e-6:
                break
            length /= 2
        if (new - x) @ (new_slope - slope) > 0:
            past.append((new - x, new_slope - slope))
        elif length < 1e-6:
            break  # as near as rounding allows
        x, value, slope = new, new_value, new_slope
    return x


def fit_softmax(rows: DataFrame, features: int, classes: int, penalty: float, tolerance: float = 2e-6) -> np.ndarray:
    """Weights (see :func:`scores`) of least mean log loss plus ``penalty`` times their squares.

    ``rows`` has ``places`` and ``values`` of each row's features and its class ``label``, and is
    read once per step. Intercepts aren't penalised.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    counts = np.zeros(classes)
    for r in rows.groupBy("label").count().collect():  # a row per class
        counts[int(r["label"])] = r["count"]
    shape = (features + 1, classes)

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat.reshape(shape)

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, slope = 0.0, np.zeros(shape)
            for batch in batches:
                places, values = batch["places"].tolist(), batch["values"].tolist()
                p, row = scores(places, values, weights)
                label = batch["label"].to_numpy(int)
                total -= np.log(np.maximum(p[np.arange(len(p)), label], 1e-300)).sum()
                p[np.arange(len(p)), label] -= 1
                at, x = np.concatenate(places).astype(int), np.concatenate(values)
                slope[:-1] += np.column_stack([np.bincount(at, x * off[row], features) for off in p.T])
                slope[-1] += p.sum(axis=0)
            yield pd.DataFrame({"sums": [np.append(slope.ravel(), total)]})

        sums = (rows.mapInPandas(part, "sums array<double>")
                .select(vector_to_array(Summarizer.sum(array_to_vector("sums")))).first()[0])
        sums = np.array(sums) / counts.sum()
        slope = sums[:-1].reshape(shape)
        slope[:-1] += 2 * penalty * weights[:-1]
        return sums[-1] + penalty * (weights[:-1] ** 2).sum(), slope.ravel()

    start = np.zeros(shape)
    start[-1] = np.log(counts / counts.sum())
    return minimise(loss, start.ravel(), tolerance).reshape(shape)
