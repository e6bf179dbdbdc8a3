"""Pairs scored in cells: every pair once, and nothing but finished scores leaves a cell."""

import numpy as np
import pytest


def _table(spark, seed, first, ids=40, keys=30):
    """Made-up half-star values; the first keys are held by nearly all ids."""
    rng = np.random.default_rng(seed)
    rows = [(first + i, k, float(rng.integers(1, 11)) / 2) for i in range(ids) for k in range(keys)
            if rng.random() < (0.9 if k < 5 else 0.08)]
    return rows, spark.createDataFrame(rows, "id bigint, key bigint, value double")


def test_pairs_are_not_shuffled(spark):
    """Neighbour lists of users who all rated the same movies: rows grow with users, not with their pairs."""
    from orchard.operators import collaborative as C

    users, movies = 300, 12
    train = spark.range(users * movies).selectExpr(f"id div {movies} user_id", f"id % {movies} movie_id",
                                                   "1 + xxhash64(id) % 5 / 2 rating")
    sims = C.user_pearson(train, 3, best=5)
    assert users <= sims.count() <= 5 * users
    plan = sims._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_recommendations_sum_similarities_in_cells(spark):
    """Users' candidate movies are never listed in a join: only the best of each user are passed on."""
    from orchard.operators import collaborative as C

    train = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 13)], "user_id bigint, movie_id bigint")
    near = spark.createDataFrame([(10, 11, 0.5), (10, 12, 0.25), (11, 12, 0.5), (11, 13, 0.75)], "src bigint, dst bigint, sim double")
    recs = C.recommend_item_based(train, near, 2)
    assert "Join" not in recs._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, recs.collect())) == [(1, 1, 12, 0.75), (1, 2, 13, 0.75), (2, 1, 11, 0.5), (2, 2, 12, 0.25)]
