"""Small hand-worked cases for the operators, built in the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from orchard.operators import collaborative as C
from orchard.operators import rules as R
from orchard.operators.clustering import dbscan


def test_pearson_and_jaccard(spark):
    rows = [(1, "a", 5.0), (1, "b", 3.0), (2, "a", 4.0), (2, "b", 2.0), (2, "c", 5.0),
            (3, "a", 1.0), (3, "b", 5.0), (3, "c", 2.0)]
    ids = {"a": 10, "b": 11, "c": 12}
    df = spark.createDataFrame([(u, ids[i], r) for u, i, r in rows], "user_id long, movie_id long, rating double")
    sims = {(r.src, r.dst): r.sim for r in C.user_pearson(df, min_overlap=2).collect()}
    assert sims[(1, 2)] == pytest.approx(1.0)
    assert sims[(1, 3)] == pytest.approx(-1.0)
    members = df.select(F.col("movie_id").alias("item"), F.col("user_id").alias("grp"))
    jac = {(r.src, r.dst): r.jaccard for r in C.set_jaccard(members, "grp", "item", 1).collect()}
    assert jac[(1, 2)] == pytest.approx(2 / 3)


def test_salted_pairs_equal_plain(spark, small):
    from orchard.plans.movies import holdout_split

    train = holdout_split(spark, small).where("split = 'train'")
    plain = C.item_cosine(train, 2)
    salted = C.item_cosine(train, 2, hot_degree=3)
    key = ["src", "dst"]
    a = {(r.src, r.dst): r.sim for r in plain.select(*key, "sim").collect()}
    b = {(r.src, r.dst): r.sim for r in salted.select(*key, "sim").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_itemsets_and_rules(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c"]]
    df = spark.createDataFrame([(i, x) for i, b in enumerate(baskets) for x in b], "basket_id long, item string")
    fp = {tuple(r["items"]): r["count"] for r in R.fp_growth(df, 0.6).collect()}
    ap = {tuple(r["items"]): r["count"] for r in R.apriori(df, 0.6, 3).collect()}
    assert fp == ap == {("a",): 4, ("b",): 4, ("c",): 4, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 3}
    rules = R.association_rules(R.fp_growth(df, 0.6), 0.0)
    ab = rules.where((F.col("consequent") == "b") & (F.col("antecedent") == F.array(F.lit("a")))).first()
    assert ab.confidence == pytest.approx(0.75) and ab.lift == pytest.approx(0.9375)


def test_dbscan_line(spark):
    pts = spark.createDataFrame([(i, float(x), 0.0) for i, x in enumerate([0, 1, 2, 10, 11, 12, 50])],
                                "id long, x double, y double")
    out = {r.id: (r.cluster, r.is_core) for r in dbscan(pts, 1.0, 3).collect()}
    assert out[1] == (1, True) and out[4] == (4, True)
    assert out[0] == (1, False) and out[2] == (1, False) and out[3] == (4, False) and out[5] == (4, False)
    assert out[6] == (None, False)


def test_tokenise(spark):
    from orchard.functions.text import tokenise

    # Made-up text for the test: full-width letters, Han runs of one and three characters.
    df = spark.createDataFrame([("ＡＢＣ 房 北京市, x1-y",)], "t string")
    assert df.select(tokenise(F.col("t"))).first()[0] == ["abc", "房", "北京", "京市", "x1", "y"]


def test_day_partition_rerun_replaces_only_that_day(spark, small, tmp_dir):
    from orchard.plans.shopping import clean_behavior
    from orchard.sources.writers import write_partitioned

    clean = clean_behavior(spark, small)
    target = f"{tmp_dir}/ingest"
    write_partitioned(clean, target, "day")
    one_day = clean.agg(F.min("day")).first()[0]
    write_partitioned(clean.where(F.col("day") == one_day).limit(5), target, "day")
    back = spark.read.parquet(target)
    assert back.where(F.col("day") == one_day).count() == 5
    assert back.where(F.col("day") != one_day).count() == clean.where(F.col("day") != one_day).count()
