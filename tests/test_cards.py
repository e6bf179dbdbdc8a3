"""Card-payment models against NumPy and counted shares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.plans import cards


@pytest.fixture(scope="module")
def train(spark, small):
    rows = cards._complete(cards._train(cards.scaled_payments(spark, small)), cards.NUMERIC)
    return rows.select(*cards.NUMERIC, "is_fraud").toPandas()


def test_components_are_eigenvectors(spark, small, train):
    cov = np.cov(train[cards.NUMERIC].to_numpy(), rowvar=False)
    rows = cards.card_pca(spark, small).orderBy("component").collect()
    assert [r.explained_variance for r in rows] == pytest.approx(sorted(np.linalg.eigvalsh(cov))[::-1][:len(rows)])
    for r in rows:
        assert cov @ r.loadings == pytest.approx(r.explained_variance * np.array(r.loadings), abs=1e-8)
        assert np.linalg.norm(r.loadings) == pytest.approx(1)
        assert r.explained_ratio == pytest.approx(r.explained_variance / np.trace(cov))


def test_discriminant_separates_best(spark, small):
    rows = cards._complete(cards._train(cards.scaled_payments(spark, small)), cards.V_COLS).toPandas()
    x, fraud = rows[cards.V_COLS].to_numpy(), rows["is_fraud"].to_numpy() == 1
    got = {r.feature: r.weight for r in cards.fraud_discriminant_direction(spark, small).collect()}

    def ratio(w):
        a, b = x[fraud] @ w, x[~fraud] @ w
        return (a.mean() - b.mean()) ** 2 / (a.var() * len(a) + b.var() * len(b))

    found = np.array([got[c] for c in cards.V_COLS])
    rng = np.random.default_rng(5)
    assert np.linalg.norm(found) == pytest.approx(1)
    assert all(ratio(found) >= ratio(found + rng.normal(0, scale, len(found)))
               for scale in (0.01, 0.1, 1.0) for _ in range(50))


def test_tree_leaves_hold_true_fraud_shares(spark, small):
    model, data = cards.fraud_tree_fit(spark, small)
    placed = model.transform(data).select("txn_id", "leaf", "split", "is_fraud").toPandas()
    share = placed[placed["split"] == "train"].groupby("leaf")["is_fraud"].mean()
    want = {r.txn_id: share[r.leaf] for r in placed[placed["split"] == "test"].itertuples()}
    got = cards.fraud_decision_tree(spark, small).collect()
    assert model.depth <= 5 and len(got) == len(want)
    assert {r.txn_id: r.leaf_fraud_rate for r in got} == pytest.approx(want)
    assert all(r.predicted == (r.leaf_fraud_rate >= 0.5) for r in got)


def test_mixture_memberships(spark, small):
    for r in cards.card_gaussian_mixture(spark, small).collect():
        assert sum(r.memberships) == pytest.approx(1)
        assert r.memberships[r.cluster] == max(r.memberships)


@pytest.mark.parametrize("job", [cards.fraud_linear_svm, cards.fraud_kernel_svm])
def test_machines_flag_by_the_sign_of_the_margin(spark, small, job):
    rows = job(spark, small)
    tests = cards._complete(cards.payments(spark, small).where("split = 'test'"), cards.NUMERIC).count()
    assert rows.count() == tests == rows.select("txn_id").distinct().count()
    assert rows.where(F.col("predicted") != (F.col("margin") > 0)).count() == 0


def test_clusters_are_fitted_in_few_parts(spark, small, monkeypatch):
    """Each of hundreds of jobs reports once per part, so parts must not grow with the payments."""
    points = cards._cluster_points
    monkeypatch.setattr(cards, "_cluster_points", lambda *where: points(*where).repartition(40))
    assert cards.card_kmeans_model(spark, small, seeds=(1,))[1].rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
