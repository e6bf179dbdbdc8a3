"""User, campaign and category jobs against plain Python and NumPy versions.

Events and articles that a test builds itself are made up.
"""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators.regression import fit_ridge, fit_segments
from orchard.plans import  users
from orchard.plans.applog import app_events

HOUR = dt.timedelta(hours=1)


def counted_events(spark, folder):
    rows = app_events(spark, folder).collect()
    return [r for r in rows if r.received_at <= r.ts + 6 * HOUR]


def visits_of(events):
    """Sessions by walking through each user's events in order."""
    per_user = defaultdict(list)
    for r in events:
        per_user[r.user_id].append(r)
    found = []
    for user, rows in per_user.items():
        groups = []
        for r in sorted(rows, key=lambda r: r.ts):
            if not groups or r.ts - groups[-1][-1].ts >= HOUR / 2:
                groups.append([])
            groups[-1].append(r)
        found += [(user, g[0].ts, g[-1].ts, len(g), len({r.item_id for r in g} - {None}),
                   any(r.event == "purchase" for r in g)) for g in groups]
    return sorted(found)


def test_daily_facts_keep_every_total(spark, small):
    facts = users.user_daily_facts(spark, small)
    totals = facts.agg(*[F.sum(c).alias(c) for c in facts.columns[2:]]).first()
    actions = {r.action: r["count"] for r in users._behavior(spark, small).groupBy("action").count().collect()}
    shown = users.read_table(spark, small, "ad_impressions").distinct().agg(F.count("*"), F.sum("clk")).first()
    assert {a: totals[a] for a in actions} == actions
    assert (totals.impressions, totals.clicks, totals.app_events) == (*shown, app_events(spark, small).count())
    assert facts.count() == facts.select("user_id", "day").distinct().count()


def test_week_samples_and_forecast(spark, small):
    day = dt.datetime(2025, 3, 15)
    rows = users._behavior(spark, small).collect()
    past, later = defaultdict(list), Counter()
    for r in rows:
        if day - 168 * HOUR <= r.ts < day:
            past[r.user_id].append(r)
        elif day <= r.ts < day + 168 * HOUR and r.action == "buy":
            later[r.user_id] += 1
    want = {u: (*(sum(r.action == a for r in own) for a in ("pv", "fav", "cart", "buy")), len({r.ts.date() for r in own}), later[u])
            for u, own in past.items()}
    got = users.B.week_samples(users._behavior(spark, small), "2025-03-15").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    forecast = {r.user_id: r.actual for r in users.user_purchase_forecast(spark, small).collect()}
    assert forecast == {u: w[-1] for u, w in want.items()}


def test_ridge_is_at_its_optimum(spark):
    rng = np.random.default_rng(3)
    x = np.c_[rng.normal(3000, 300, 200), rng.normal(size=200), np.full(200, 5.0)]
    y = 0.01 * x[:, 0] - x[:, 1] + rng.normal(size=200)
    model = fit_ridge(spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double"),
                      ["a", "b", "c"], "y", 0.1)
    z = np.c_[(x[:, :2] - x[:, :2].mean(0)) / x[:, :2].std(0, ddof=1), np.zeros(200)]
    error = y - model.intercept - z @ model.weights
    assert abs(error.mean()) < 1e-9
    assert np.allclose(-2 * z.T @ error / 200 + 0.2 * np.array(model.weights), 0, atol=1e-8)


def test_segments_cover_all_rows_once(spark):
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), float(3 * (a > 4) + (b > 7) * (a <= 4))) for a, b in rng.integers(0, 10, (400, 2))]
    frame = spark.createDataFrame(rows, "a double, b double, y double")
    leaves = fit_segments(frame, ["a", "b"], "y", 4, 5)
    assert [mean for _, mean in leaves] == [3.0, 1.0, 0.0]
    for rule, mean in leaves:
        assert frame.where(rule).select("y").distinct().collect() == [(mean,)]
    assert sum(frame.where(rule).count() for rule, _ in leaves) == 400
    assert fit_segments(frame.limit(3).withColumn("y", F.lit(2.0)), ["a", "b"], "y", 4, 5) == [("true", 2.0)]


def test_active_streaks_without_python(spark):
    """Made-up days: the first of two equally long runs counts; repeats and row order don't matter."""
    from orchard.operators.behavior import active_streaks

    days = {1: [9, 3, 4, 8, 3], 2: [5], 3: [1, 2, 4, 5, 6, 30]}
    rows = [(user, dt.date(2025, 3, day)) for user, active in days.items() for day in active]
    found = active_streaks(spark.createDataFrame(rows, "user_id bigint, day date"))
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 4, 2, dt.date(2025, 3, 3)), (2, 1, 1, dt.date(2025, 3, 5)),
                                                   (3, 6, 3, dt.date(2025, 3, 4))]
