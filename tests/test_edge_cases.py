"""Odd input that jobs must survive, and results that must not depend on size or order.

Log lines, series and payments here are made up for the tests.
"""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from orchard.operators import clustering, components, pairs
from orchard.plans import cards
from orchard.plans.applog import app_events
from orchard.sources import writers


def test_upserts_survive_crashes_and_replays(spark, tmp_dir):
    root, expected = os.path.join(tmp_dir, "table"), {}
    for number in range(7):
        os.makedirs(os.path.join(root, f"v=000000000000-{number:012d}-broken"))  # what a crash left without its mark
        rows = [(key, number, copy) for key in (number % 3, 10 + number) for copy in range(2)]
        for _ in range(2):  # the second is a replay
            writers.upsert(spark.createDataFrame(rows, "k int, v int, copy int"), ["k"], root, number)
        expected |= {key: number for key, _, _ in rows}
    found = writers.read_upserted(spark, root, ["k"])
    assert sorted(map(tuple, found.collect())) == sorted((k, v, copy) for k, v in expected.items() for copy in range(2))
    assert [(start, end) for start, end, _ in writers.upserted_folders(spark, root)] == [(6, 6), (4, 5), (0, 3)]
    some = writers.read_upserted(spark, root, ["k"], among=spark.createDataFrame([(1,), (12,)], "k int"))
    assert {(r.k, r.v) for r in some.collect()} == {(1, 4), (12, 2)}


def test_dbscan_follows_a_long_chain(spark):
    points = spark.createDataFrame([(i, i * 0.9, 0.0) for i in range(500)] + [(900, 0.0, 50.0)], "id long, x double, y double")
    got = {r.id: r.cluster for r in clustering.dbscan(points, 1.0, 3).collect()}
    assert got.pop(900) is None and set(got.values()) == {1}  # the chain's ends are border points


def test_dbscan_takes_crowded_spots(spark):
    spots = np.random.default_rng(4).normal(0, 1e-3, (20_000, 2))  # made-up points: pairs would number 200 million
    spots[10_000:, 0] += 1.02
    spots[-1] = 0.51, 0.0
    rows = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(spots)], "id long, x double, y double")
    apart = clustering.dbscan(rows, 1.0, 50).groupBy("cluster", "is_core").count().collect()
    assert sorted(map(tuple, apart)) == [(0, True, 20_000)]  # the point between them links both
    apart = clustering.dbscan(rows.where("id < 19999"), 1.0, 50).groupBy("cluster", "is_core").count().collect()
    assert sorted(map(tuple, apart)) == [(0, True, 10_000), (10_000, True, 9_999)]


def test_components_of_random_links(spark):
    links = np.random.default_rng(0).integers(0, 400, (260, 2))
    root = np.arange(400)
    for _ in range(400):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame([tuple(map(int, x)) for x in links], "src long, dst long"))
    linked = {int(i) for a, b in links if a != b for i in (a, b)}
    assert {r.node: r.root for r in got.collect()} == {i: root[i] for i in linked}


def test_pairs_of_a_hot_key(spark):
    rows = spark.createDataFrame([(1, i) for i in range(90)] + [(2, 5), (2, 6)], "k int, item int")
    got = [(r.k, r.a, r.b) for r in pairs.pair_rows(rows, "k", "item", hot_degree=7).collect()]
    assert sorted(got) == [(1, a, b) for a in range(90) for b in range(a + 1, 90)] + [(2, 5, 6)]


def series(spark, values):
    rows = spark.createDataFrame([(name, h, float(v)) for name, own in values.items() for h, v in enumerate(own)],
                                 "series_id string, h int, value double")
    start = F.lit("2025-03-01").cast("timestamp")
    return rows.select("series_id", (start + F.make_dt_interval(hours=F.col("h"))).alias("hour"), "value")


def test_single_class_training_rows(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    posterior = cards.fraud_gaussian_nb(spark, small).collect()
    assert posterior and all(0 <= r.p_fraud <= 1 for r in posterior)
    assert {r.weight for r in cards.fraud_class_weights(spark, small).collect()} == {0.5}
