"""Forecasts from saved models, local days, vector links and movie lists against plain versions.

Series, vectors and clock times are made up for the tests, apart from the tables named.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from orchard.operators import vectors as V
from orchard.plans import checks, movies


def simulated(seed, n, phi, theta, level):
    pick = np.random.default_rng(seed)
    shocks, y = pick.normal(size=n + 1), [level]
    for t in range(1, n):
        y.append(level + phi * (y[-1] - level) + shocks[t] + theta * shocks[t - 1])
    return y


def test_nearest_vectors(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(60, V.SIZE))
    points = centres[pick.integers(0, 60, 3000)] + pick.normal(size=(3000, V.SIZE)) / 2
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000 + i, points[1].tolist()) for i in range(20)] + [(9999, [0.0] * V.SIZE)]
    all_rows = V.unit(spark.createDataFrame(rows, "id long, vector array<double>")).cache()
    queries = all_rows.where("id % 10 = 0")
    got = V.nearest(queries, all_rows.where("id % 10 > 0"), "id", bucket=100).collect()
    unit = {r.id: np.array(r.vector) for r in all_rows.collect()}
    others = [i for i in unit if i % 10]
    matrix = np.stack([unit[i] for i in others])
    right = total = 0
    for r in got:
        tenth = np.sort(matrix @ np.array(r.vector))[-10]
        assert len(set(r.links)) == 10
        right += sum(unit[i] @ np.array(r.vector) >= tenth - 1e-9 for i in r.links)
        total += 10
    assert total >= 3000 and right / total >= 0.9
    few = V.nearest(queries, all_rows.where("id in (1, 2, 9999)"), "id", bucket=1).collect()
    assert all(len(r.links) == 2 for r in few)


def test_large_buckets_are_compared_in_pieces(spark, monkeypatch):
    """A bucket dealt into pieces gives the same nearest vectors as one compared whole."""
    monkeypatch.setattr(V, "PIECE", 40)
    points = np.random.default_rng(6).normal(size=(400, V.SIZE))
    rows = V.unit(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")).cache()
    got = V.nearest(rows.where("id % 4 = 0"), rows.where("id % 4 > 0"), "id").collect()
    unit = {r.id: np.array(r.vector) for r in rows.collect()}
    others = [i for i in unit if i % 4]
    assert len(got) == 100
    for r in got:
        assert r.links == sorted(others, key=lambda i: -(unit[i] @ np.array(r.vector)))[:10]


def test_broken_rules_are_counted(spark, odd):
    got = {r.rule: (r.n_rows, r.n_bad) for r in checks.nightly_table_checks(spark, odd).collect()}
    table = {n: pd.read_parquet(f"{odd}/{n}.parquet") for n in ("ad_impressions", "ad_groups", "movie_ratings", "card_txns", "series_points", "behavior_log", "user_profiles", "movies")}
    shown, txns = table["ad_impressions"], table["card_txns"]
    assert got["unknown_ad"] == (len(shown), (~shown["adgroup_id"].isin(table["ad_groups"]["adgroup_id"])).sum())
    assert got["no_profile"] == (len(shown), (~shown["user_id"].isin(table["user_profiles"]["user_id"])).sum())
    assert got["click_flags"] == (len(shown), (sorted_flags(shown) != 1).sum())
    assert got["repeated_payment"] == (len(txns), txns.duplicated("txn_id").sum())
    assert got["missing_reading"][1] == table["series_points"]["value"].isna().sum()
    stars = table["movie_ratings"]["rating"] * 2
    assert got["rating_scale"] == (len(stars), (~stars.isin(range(1, 11))).sum())
    actions = table["behavior_log"]["action"].str.strip().str.lower()
    assert got["unknown_action"] == (len(actions), (~actions.isin(["pv", "cart", "fav", "buy"])).sum())
    assert len(got) == 10


def sorted_flags(shown):
    """1 where one flag is 0 and the other 1."""
    return ((shown["clk"].isin([0, 1])) & (shown["clk"] + shown["nonclk"] == 1)).astype(int)
