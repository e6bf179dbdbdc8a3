"""Directions along which classes differ most, compared with how they scatter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from orchard.functions.stats import cross_moments, moments_to_numpy


def fit_discriminants(points: DataFrame, features: list[str], label: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Separations, the largest first, and directions as columns of length 1; None if undefined.

    A direction v solves B v = g W v with the scatter B of class means and W within classes;
    g is its separation. Each class is summed up in Spark, then all classes are, so that only
    two matrices with a row per feature are left. Directions are undefined if W is singular.
    """
    d = len(features)
    sums = cross_moments(points, features, [label])
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    totals = sums.agg(F.sum("n").alias("n"), *(F.sum(f"s_{i}").alias(f"s_{i}") for i in range(d)),
                      *(F.sum(f"p_{i}_{j}").alias(f"p_{i}_{j}") for i, j in pairs),
                      *(F.sum(F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n")).alias(f"c_{i}_{j}") for i, j in pairs)).first()
    if not totals["n"]:
        return None
    n, s, products = moments_to_numpy(totals, d)
    means = np.zeros((d, d))
    for i, j in pairs:
        means[i, j] = means[j, i] = totals[f"c_{i}_{j}"]
    within, between = products - means, means - np.outer(s, s) / n
    scale, turn = np.linalg.eigh(within)
    if scale[0] <= 1e-10 * scale[-1]:
        return None
    whiten = turn / np.sqrt(scale)
    separation, directions = np.linalg.eigh(whiten.T @ between @ whiten)
    directions = whiten @ directions[:, ::-1]
    directions /= np.linalg.norm(directions, axis=0)
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(d)]
    return separation[::-1], directions * np.where(largest < 0, -1, 1)
