"""Neighbourhood collaborative filtering on a sparse rating table.

Ratings are (user_id, movie_id, rating[, ts]); a missing row means unknown, not zero.
Similarities are symmetric edge tables (src, dst, sim, overlap) built cell by cell in
:mod:`orchard.operators.cells`; neighbour lists are top-k per src.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.cells import score_pairs
from orchard.operators.pairs import pair_rows
from orchard.operators.ranking import top_k
from orchard.session import materialise


def latest_ratings(raw: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """One current rating per (user, item): the newest row, the larger rating on a tie.

    n_versions counts distinct (rating, ts) rows of the pair, so exact repeats count once.
    """
    newest = F.max(F.struct(F.col("ts"), F.col("rating")))
    return (raw.groupBy(user, item)
            .agg(newest.alias("_n"), F.count_distinct("rating", "ts").alias("n_versions"))
            .select(user, item, F.col("_n.rating").alias("rating"), F.col("_n.ts").alias("ts"),
                    "n_versions"))


def holdout_newest(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Mark each user's newest rating (ties: larger item id) as test when the user has two or more.

    A per-user aggregate joined back, rather than a window, so no user's rows are sorted.
    """
    per_user = ratings.groupBy(user).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("ts", item)).alias("_last"))
    test_key = per_user.where(F.col("_n") >= 2).select(
        user, F.col(f"_last.{item}").alias("_test_item"))
    return (ratings.join(test_key, user, "left")
            .withColumn("split", F.when(F.col(item) == F.col("_test_item"), "test").otherwise("train"))
            .select(user, item, "rating", "ts", "split"))


def _ratings(train: DataFrame, of: str, by: str) -> DataFrame:
    """Ratings as ``id, key, value``; an empty one counts as a shared key, but adds nothing to sums."""
    return materialise(train.select(F.col(of).alias("id"), F.col(by).alias("key"),
                                    F.coalesce("rating", F.lit(0.0)).alias("value")).dropna())


def _similar(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("score").alias("sim"),
                        F.col("first").cast("bigint").alias("overlap"))


def item_cosine(train: DataFrame, min_overlap: int = 2, user: str = "user_id", item: str = "movie_id",
                best: int | None = None, asked: DataFrame | None = None, **parts) -> DataFrame:
    """Item-item cosine over whole rating vectors; ordered pairs with overlap >= min_overlap.

    ``best`` keeps only the so many most similar items of each that are positive, for
    :func:`nearest_neighbours`; ``asked`` (``a, b``) only the pairs that it lists.
    """
    def cosine(sums, a, b):
        overlap, dot = sums
        return np.where(overlap >= min_overlap, dot / np.sqrt(a * b), np.nan)

    r = _ratings(train, item, user)
    return _similar(score_pairs(r, r, [(0, 0), (1, 1)], cosine, best, asked=asked, apart=True, **parts))


def user_pearson(train: DataFrame, min_overlap: int = 3, user: str = "user_id", item: str = "movie_id",
                 best: int | None = None, **parts) -> DataFrame:
    """User-user Pearson over co-rated items only; pairs with zero variance are left out.

    Built from co-rated sums (n, Σx, Σy, Σxy, Σx², Σy²): the centred sums are
    n·Σxy − Σx·Σy etc., which are exact for ratings on a half-star grid. ``best`` is that of
    :func:`item_cosine`.
    """
    def pearson(sums, a, b):
        n, sx, sy, sxy, sxx, syy = sums
        vx, vy = n * sxx - sx * sx, n * syy - sy * sy
        r = np.clip((n * sxy - sx * sy) / np.sqrt(vx * vy), -1.0, 1.0)
        return np.where((n >= min_overlap) & (vx > 0) & (vy > 0), r, np.nan)

    r = _ratings(train, user, item)
    terms = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2)]
    return _similar(score_pairs(r, r, terms, pearson, best, apart=True, **parts))


def set_jaccard(members: DataFrame, group: str, member: str, min_overlap: int = 2, **salt) -> DataFrame:
    """Jaccard of member sets between groups (e.g. buyer sets of categories).

    ``members`` holds distinct (group, member) rows. Output: src, dst, overlap, jaccard,
    src_size; ordered pairs with overlap >= min_overlap.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    pairs = (pair_rows(members.select(member, group), member, group, **salt)
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("overlap"))
             .where(F.col("overlap") >= min_overlap))
    sa = sizes.select(F.col(group).alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col(group).alias("b"), F.col("size").alias("size_b"))
    p = pairs.join(sa, "a").join(sb, "b")
    jac = F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap"))
    # Both directions from one pass over the pair table.
    both = F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("size_a").alias("src_size")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("size_b").alias("src_size")))).alias("e")
    return p.select(both, "overlap", jac.alias("jaccard")).select(
        "e.src", "e.dst", "overlap", "jaccard", "e.src_size")


def nearest_neighbours(sims: DataFrame, k: int = 20) -> DataFrame:
    """The k most similar dst per src with sim > 0; ties to the smaller dst."""
    return (top_k(sims.where(F.col("sim") > 0), "src", [F.col("sim").desc(), F.col("dst").asc()], k)
            .select("src", "rank", "dst", "sim"))


def predict_user_based(split: DataFrame, neighbours: DataFrame, lo: float = 0.5, hi: float = 5.0,
                       user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Mean-centred user-based prediction for each test row, clipped to [lo, hi]."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select(user, item, "rating")
    means = train.groupBy(user).agg(F.avg("rating").alias("mean"))
    nb = neighbours.select(F.col("src").alias(user), F.col("dst").alias("_v"), "sim")
    tr = train.select(F.col(user).alias("_v"), item, F.col("rating").alias("_r"))
    vm = means.select(F.col(user).alias("_v"), F.col("mean").alias("_vmean"))
    contrib = (test.select(user, item).join(nb, user).join(tr, ["_v", item]).join(vm, "_v")
               .groupBy(user, item)
               .agg(F.count(F.lit(1)).alias("n_neighbours"),
                    F.sum(F.col("sim") * (F.col("_r") - F.col("_vmean"))).alias("_num"),
                    F.sum("sim").alias("_den")))
    pred = F.col("mean") + F.try_divide(F.col("_num"), F.col("_den"))
    return (test.join(contrib, [user, item], "left").join(means, user, "left")
            .select(user, item, "rating",
                    F.when(F.col("n_neighbours") > 0, F.least(F.lit(hi), F.greatest(F.lit(lo), pred)))
                    .alias("prediction"),
                    F.coalesce(F.col("n_neighbours"), F.lit(0)).cast("bigint").alias("n_neighbours")))


def predict_item_based(split: DataFrame, neighbours: DataFrame, user: str = "user_id",
                       item: str = "movie_id") -> DataFrame:
    """Item-based prediction Σ sim·r / Σ sim over the test item's neighbours the user rated."""
    train = split.where(F.col("split") == "train").select(user, F.col(item).alias("_j"), F.col("rating").alias("_r"))
    test = split.where(F.col("split") == "test").select(user, item, "rating")
    nb = neighbours.select(F.col("src").alias(item), F.col("dst").alias("_j"), "sim")
    contrib = (test.select(user, item).join(nb, item).join(train, [user, "_j"])
               .groupBy(user, item)
               .agg(F.count(F.lit(1)).alias("n_neighbours"),
                    F.sum(F.col("sim") * F.col("_r")).alias("_num"), F.sum("sim").alias("_den")))
    return (test.join(contrib, [user, item], "left")
            .select(user, item, "rating",
                    F.try_divide(F.col("_num"), F.col("_den")).alias("prediction"),
                    F.coalesce(F.col("n_neighbours"), F.lit(0)).cast("bigint").alias("n_neighbours")))


def recommend_item_based(train: DataFrame, neighbours: DataFrame, n: int = 10, user: str = "user_id",
                         item: str = "movie_id") -> DataFrame:
    """Top n unseen items per user by summed similarity from the items the user rated."""
    seen = materialise(train.select(F.col(user).alias("id"), F.col(item).alias("key"), F.lit(1.0).alias("value")).dropna())
    near = neighbours.select(F.col("dst").alias("id"), F.col("src").alias("key"), F.col("sim").alias("value"))
    scores = score_pairs(seen, materialise(near), [(1, 1)], lambda sums, _, __: sums[0].copy(), n, 9,
                         barred=seen.select(F.col("id").alias("a"), F.col("key").alias("b")))
    scores = scores.select(F.col("a").alias(user), F.col("b").alias(item), "score")
    # Summed scores are rounded for ranking only, so summation order cannot break ties.
    return (top_k(scores, user, [F.round("score", 9).desc(), F.col(item).asc()], n)
            .select(user, "rank", item, "score"))
