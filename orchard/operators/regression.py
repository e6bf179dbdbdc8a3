"""Regressions that end in a few numbers or rules: a penalised linear model and a small tree."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


@dataclass
class LinearModel:
    """``intercept + sum of weight * (feature - mean) / deviation``; features that never vary count as 0."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float

    def predict(self) -> Column:
        total = F.lit(self.intercept)
        for name, mean, deviation, weight in zip(self.features, self.means, self.deviations, self.weights):
            if deviation:
                total = total + F.lit(weight) * (F.col(name) - mean) / deviation
        return total

    def table(self, spark) -> DataFrame:
        """One row per term; the intercept has neither mean nor deviation."""
        rows = [("intercept", self.intercept, None, None),
                *zip(self.features, self.weights, self.means, self.deviations)]
        return spark.createDataFrame(rows, "term string, weight double, mean double, deviation double")


@dataclass
class Moments:
    """Means of features and target, and covariances of the standardised features."""

    means: list[float]
    deviations: list[float]
    scale: np.ndarray
    inner: np.ndarray
    pull: np.ndarray
    target: float


def standard_moments(rows: DataFrame, features: list[str], target: str) -> Moments:
    """All that a linear fit needs to know, in one pass; there is a matrix row per feature."""
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    stats = rows.agg(
        F.avg(target), *(F.avg(c) for c in features), *(F.stddev_samp(c) for c in features),
        *(F.covar_pop(c, target) for c in features), *(F.covar_pop(features[i], features[j]) for i, j in pairs)).first()
    if stats[0] is None:
        raise ValueError("no rows to learn from")
    k = len(features)
    deviations = [d or 0.0 for d in stats[k + 1:2 * k + 1]]
    scale = np.array([1 / d if d else 0.0 for d in deviations])
    inner = np.zeros((k, k))
    for (i, j), value in zip(pairs, stats[3 * k + 1:]):
        inner[i, j] = inner[j, i] = value * scale[i] * scale[j]
    return Moments(list(stats[1:k + 1]), deviations, scale, inner, np.array(stats[2 * k + 1:3 * k + 1]) * scale, float(stats[0]))


def fit_ridge(rows: DataFrame, features: list[str], target: str, penalty: float) -> LinearModel:
    """Least mean squared error plus ``penalty`` times the squared weights of standardised features.

    The intercept isn't penalised.
    """
    stats = standard_moments(rows, features, target)
    weights = np.linalg.solve(stats.inner + penalty * np.eye(len(features)), stats.pull)
    return LinearModel(features, stats.means, stats.deviations, weights.tolist(), stats.target)


def fit_segments(rows: DataFrame, features: list[str], target: str, depth: int, least_rows: int) -> list[tuple[str, float]]:
    """Rule (an SQL condition) and mean target of each leaf of a regression tree, highest mean first.

    The rules exclude each other and cover every row.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    data = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    tree = DecisionTreeRegressor(featuresCol="_features", labelCol=target, maxDepth=depth, minInstancesPerNode=least_rows,
                                 maxBins=64, seed=7).fit(data)
    leaves, path = [], []
    for line in tree.toDebugString.splitlines()[1:]:
        if found := re.search(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            if found[1] == "Else":
                path.pop()
            path.append(f"{features[int(found[2])]} {found[3]} {float(found[4])!r}D")
        elif found := re.search(r"Predict: (\S+)", line):
            leaves.append((" AND ".join(path) or "true", float(found[1])))
            # an Else branch that ends here closes its parents as well
            while path and " > " in path[-1]:
                path.pop()
    return sorted(leaves, key=lambda leaf: -leaf[1])


def fit_elastic_net(rows: DataFrame, features: list[str], target: str, l1: float, l2: float) -> LinearModel:
    """Least half mean squared error plus ``l1`` times the absolute and ``l2`` times the squared weights.

    Weights belong to standardised features and are exactly zero where a feature adds too
    little. Coordinate descent runs on the means and covariances of one pass over ``rows``;
    the intercept isn't penalised.
    """
    stats = standard_moments(rows, features, target)
    curvature = np.diag(stats.inner) + 2 * l2
    weights = np.zeros(len(features))
    while True:
        largest = 0.0
        for j in np.flatnonzero(stats.scale):
            pull = stats.pull[j] - stats.inner[j] @ weights + stats.inner[j, j] * weights[j]
            new = np.sign(pull) * max(0.0, abs(pull) - l1) / curvature[j]
            largest = max(largest, abs(new - weights[j]))
            weights[j] = new
        if largest < 1e-13:
            return LinearModel(features, stats.means, stats.deviations, weights.tolist(), stats.target)
