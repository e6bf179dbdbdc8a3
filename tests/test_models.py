"""Model jobs checked against brute-force computations and their stated properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_logistic_gradient_is_zero(spark, small):
    from orchard.plans import cards

    coef = {r.feature: r.coefficient for r in cards.fraud_logistic_regression(spark, small).collect()}
    sp = cards._complete(cards._train(cards.scaled_payments(spark, small)), cards.NUMERIC)
    pdf = sp.select(*cards.NUMERIC, "is_fraud").toPandas()
    x = pdf[cards.NUMERIC].to_numpy()
    y = pdf["is_fraud"].to_numpy()
    w = np.array([coef[c] for c in cards.NUMERIC])
    p = 1 / (1 + np.exp(-(x @ w + coef["intercept"])))
    grad_w = x.T @ (p - y) / len(y) + 2 * cards.LR_PENALTY * w
    grad_b = np.mean(p - y)
    assert np.abs(grad_w).max() < 1e-4 and abs(grad_b) < 1e-4


def test_lfm_beats_mean(spark, small):
    from orchard.plans import movies

    lfm = movies.lfm_factors(spark, small)
    mu = movies.holdout_split(spark, small).where("split = 'train'").agg(F.avg("rating")).first()[0]
    r = lfm.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("m"),
                F.sqrt(F.avg((F.col("rating") - F.lit(mu)) ** 2)).alias("b")).first()
    assert r.m <= 0.95 * r.b
