"""Penalised regressions, discriminants and article classifiers against their optimality conditions and NumPy versions.

All rows are made up for the tests, apart from the tables named.
"""

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators.discriminant import fit_discriminants
from orchard.operators.regression import fit_elastic_net
from orchard.operators.sampling import smallest_hashes
from orchard.plans import cards, users


def test_elastic_net_meets_the_optimality_conditions(spark):
    pick = np.random.default_rng(1)
    x = pick.normal(size=(400, 5)) * [1, 10, 0.1, 1, 0] + 3
    x[:, 3] = x[:, 0] + pick.normal(size=400) / 50
    y = 2 * x[:, 0] - 0.3 * x[:, 1] + pick.normal(size=400)
    names = list("abcde")
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], [*names, "target"])
    l1, l2 = 0.2, 0.05
    model = fit_elastic_net(rows, names, "target", l1, l2)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0, ddof=1), 1)
    w = np.array(model.weights)
    slope = z.T @ (z @ w + model.intercept - y) / len(y) + 2 * l2 * w
    assert 0 < np.count_nonzero(w) < 5 and w[4] == 0
    assert np.allclose(slope[w != 0], -l1 * np.sign(w[w != 0]), atol=1e-9) and (np.abs(slope[w == 0]) <= l1 + 1e-9).all()


def test_purchase_drivers_use_the_days_before(spark, small):
    got = {r.feature: r for r in users.purchase_drivers(spark, small).collect()}
    assert len(got) == 29 and all(r.kept == (r.coefficient != 0) for r in got.values())
    samples = users.daily_samples(users._behavior(spark, small), users.FORECAST_DAY).toPandas()
    path = os.path.join(small, "behavior_log.parquet")
    expected = duckdb.sql(f"""
        SELECT user_id, ln(1 + count(*) FILTER (action = 'pv' AND ts >= DATE '2025-03-12' AND ts < DATE '2025-03-13')) AS pv_3,
               ln(1 + count(*) FILTER (action = 'buy' AND ts >= DATE '2025-03-14' AND ts < DATE '2025-03-15')) AS buy_1,
               count(*) FILTER (action = 'buy' AND ts >= DATE '2025-03-15' AND ts < DATE '2025-03-22') AS actual
        FROM (SELECT DISTINCT user_id, ts::TIMESTAMP AS ts, lower(trim(action)) AS action, cate_id, brand_id FROM '{path}')
        GROUP BY 1 HAVING count(*) FILTER (ts >= DATE '2025-03-08' AND ts < DATE '2025-03-15') > 0 ORDER BY 1""").df()
    samples = samples.sort_values("user_id")
    assert samples["user_id"].tolist() == expected["user_id"].tolist() and len(samples) > 100
    for c in ("pv_3", "buy_1", "actual"):
        assert np.allclose(samples[c], expected[c])
    assert math.isclose(got["intercept"].coefficient, samples["actual"].mean())


def test_discriminants_equal_numpy(spark, small):
    pick = np.random.default_rng(2)
    label = pick.integers(0, 5, 300)
    x = pick.normal(size=(300, 4)) + np.outer(label % 3, [1, 0, 2, 0]) + np.outer(label == 4, [0, 3, 0, 0])
    rows = [(int(c), *map(float, r)) for c, r in zip(label, x)] + [(9, 0.0, 0.0, 0.0, 9.0)]  # a class of one
    label, x = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows])
    separation, directions = fit_discriminants(spark.createDataFrame(rows, ["c", *"abde"]), list("abde"), "c")
    within = sum((x[label == c] - x[label == c].mean(0)).T @ (x[label == c] - x[label == c].mean(0)) for c in set(label))
    between = sum((label == c).sum() * np.outer(x[label == c].mean(0) - x.mean(0), x[label == c].mean(0) - x.mean(0)) for c in set(label))
    expected = np.sort(np.linalg.eigvals(np.linalg.solve(within, between)).real)[::-1]
    assert np.allclose(separation, expected)
    assert np.allclose(between @ directions, within @ directions * separation)
    assert np.allclose(np.linalg.norm(directions, axis=0), 1)
    flat = spark.createDataFrame([(c, float(c), 1.0) for c in range(5)], "c int, a double, b double")
    assert fit_discriminants(flat, ["a", "b"], "c") is None
    got = cards.merchant_discriminants(spark, small).collect()
    assert [r.direction for r in got] == [1, 2, 3] and all(max(r.weights, key=abs) > 0 for r in got)


@pytest.mark.parametrize("most", [0, 1, 37, 400, 1000])
def test_smallest_hashes(spark, most):
    import hashlib

    rows = spark.range(500).withColumn("other", F.lit("x"))
    expected = sorted(range(500), key=lambda i: hashlib.md5(str(i).encode()).hexdigest())[:most]
    assert sorted(r.id for r in smallest_hashes(rows, F.col("id"), most).collect()) == sorted(expected)


def test_balanced_samples(spark, small):
    import hashlib

    got = cards.fraud_balanced_samples(spark, small).toPandas()
    filled = {r.txn_id: tuple(r)[1:12] for r in cards.card_missing_fill(spark, small).collect()}
    train = {r.txn_id: r.is_fraud for r in cards.payments(spark, small).where("split = 'train'").collect() if r.txn_id in filled}
    frauds = [i for i, fraud in train.items() if fraud]
    normals = sorted((i for i, fraud in train.items() if not fraud), key=lambda i: hashlib.md5(str(i).encode()).hexdigest())
    expected = Counter({i: 5 for i in frauds}) + Counter(normals[:20 * len(frauds)])
    assert frauds and Counter(got["txn_id"]) == expected and not got.duplicated(["txn_id", "copy_no"]).any()
    assert all(tuple(r)[3:] == filled[r.txn_id] for r in got.itertuples(index=False))
