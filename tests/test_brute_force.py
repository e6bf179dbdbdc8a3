"""Jobs without a SQL statement, checked against brute-force versions on the small tables."""

import re
import unicodedata

import numpy as np
import pytest


def _compact(s):
    return re.sub(r"\s+", "", unicodedata.normalize("NFKC", s).lower())


def test_approx_daily_users_error(spark, small):
    from orchard.plans import shopping

    a = shopping.approx_daily_users(spark, small)
    e = shopping.daily_traffic_stats(spark, small)
    for r in a.join(e, ["day", "action"]).collect():
        if r.users >= 1000:
            assert abs(r.approx_users - r.users) <= 0.05 * r.users
        else:
            assert abs(r.approx_users - r.users) <= 50


def test_approx_price_quantile_ranks(spark, small):
    import math

    from orchard.plans import shopping

    ads = spark.read.parquet(f"{small}/ad_groups.parquet").select("cate_id", "price").toPandas()
    for r in shopping.approx_price_quantiles(spark, small).collect():
        prices = np.sort(ads[ads.cate_id == r.cate_id].price.to_numpy())
        n = len(prices)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert any(abs(k - target) <= tol for k in ranks)


def test_fp_growth_equals_apriori_on_baskets(spark, small):
    from orchard.operators import rules as R
    from orchard.plans import baskets

    items = baskets.basket_items(spark, small)
    fp = {tuple(r["items"]): r["count"] for r in R.fp_growth(items, 0.01).collect()}
    ap = {tuple(r["items"]): r["count"] for r in R.apriori(items, 0.01, 10).collect()}
    assert fp == ap and fp


def test_kmeans_laws(spark, small):
    from orchard.plans import cards

    model, pts = cards.card_kmeans_model(spark, small)
    out = model.transform(pts).collect()
    centres = np.array(model.clusterCenters())
    x = np.array([r.features.toArray() for r in out])
    lab = np.array([r.prediction for r in out])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(1) + 1e-9)
    job = {r.txn_id: r.sq_dist for r in cards.card_kmeans(spark, small).collect()}
    assert len(job) == len(out)
    assert np.allclose(sorted(job.values()), sorted(d[np.arange(len(x)), lab]), atol=1e-9)
    for k in range(len(centres)):
        assert (lab == k).any()
        assert np.allclose(x[lab == k].mean(0), centres[k], atol=1e-4)


def test_dbscan_matches_brute_force(spark):
    from orchard.operators.clustering import dbscan

    rng = np.random.default_rng(3)
    # Made-up points for the test: two dense blobs and scattered noise.
    pts = np.vstack([rng.normal(0, 0.05, (60, 2)), rng.normal(1, 0.05, (60, 2)), rng.uniform(-1, 2, (30, 2))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id long, x double, y double")
    eps, m = 0.08, 5
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(df, eps, m).collect()}
    dist = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    near = dist <= eps
    core = near.sum(1) >= m
    label = {}
    for i in np.where(core)[0]:
        if i in label:
            continue
        stack, comp = [i], []
        label[i] = -1
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.where(near[j] & core)[0]:
                if k not in label:
                    label[k] = -1
                    stack.append(k)
        for j in comp:
            label[j] = min(comp)
    for i in range(len(pts)):
        if core[i]:
            want = label[i]
        else:
            cands = [label[k] for k in np.where(near[i] & core)[0]]
            want = min(cands) if cands else None
        assert got[i] == (want, bool(core[i]))
