"""Content-based recommendation: TF-IDF tag profiles, user profiles, matching and cold start.

Profiles are sparse (id, tag, weight) tables. Common tags match nearly every user with every
movie, so profiles are compared in cells (:mod:`orchard.operators.cells`), which pass on each
user's best movies only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.cells import score_pairs
from orchard.operators.ranking import top_k
from orchard.session import materialise


def tfidf_profiles(terms: DataFrame, doc: str, term: str, k: int) -> DataFrame:
    """Top-k terms per document by tf · ln((N + 1) / (df + 1)) with weight > 0.

    ``terms`` holds one row per occurrence (doc, term). Output: doc, term, weight, rank.
    """
    tf = terms.groupBy(doc, term).agg(F.count(F.lit(1)).alias("tf"))
    n_docs = tf.select(doc).distinct().agg(F.count(F.lit(1)).alias("_N"))
    df = tf.groupBy(term).agg(F.count(F.lit(1)).alias("df"))
    w = (tf.join(df, term).crossJoin(n_docs)
         .withColumn("weight", F.col("tf") * F.log((F.col("_N") + 1) / (F.col("df") + 1)))
         .where(F.col("weight") > 0))
    return top_k(w, doc, [F.col("weight").desc(), F.col(term).asc()], k).select(doc, term, "weight", "rank")


def user_profiles(ratings: DataFrame, item_profiles: DataFrame, k: int = 20, user: str = "user_id",
                  item: str = "movie_id", tag: str = "tag") -> DataFrame:
    """Rating-weighted sums of item tag weights, top k per user, scaled by the user's largest."""
    raw = (ratings.select(user, item, "rating")
           .join(item_profiles.select(item, tag, "weight"), item)
           .groupBy(user, tag).agg(F.sum(F.col("rating") * F.col("weight")).alias("raw")))
    # Sums are rounded for ranking only, so float summation order cannot break ties.
    top = top_k(raw, user, [F.round("raw", 9).desc(), F.col(tag).asc()], k)
    mx = top.where(F.col("rank") == 1).select(user, F.col("raw").alias("_max"))
    return top.join(mx, user).select(user, tag, (F.col("raw") / F.col("_max")).alias("weight"))


def _profiles(rows: DataFrame, of: str, tag: str) -> DataFrame:
    """Profiles as ``id, key, value``; tags are compared by 64-bit hashes."""
    return materialise(rows.select(F.col(of).alias("id"), F.xxhash64(tag).alias("key"), F.col("weight").alias("value")))


def recommend_by_profiles(users: DataFrame, items: DataFrame, seen: DataFrame, n: int = 10,
                          user: str = "user_id", item: str = "movie_id", tag: str = "tag") -> DataFrame:
    """Top n unseen items per user by the dot product of user and item tag profiles (score > 0)."""
    scores = score_pairs(_profiles(users, user, tag), _profiles(items, item, tag), [(1, 1)], lambda sums, _, __: sums[0].copy(),
                         n, 9, barred=seen.select(F.col(user).alias("a"), F.col(item).alias("b")))
    scores = scores.select(F.col("a").alias(user), F.col("b").alias(item), "score")
    return top_k(scores, user, [F.round("score", 9).desc(), F.col(item).asc()], n).select(user, "rank", item, "score")


def profile_cosine_neighbours(sources: DataFrame, targets: DataFrame, k: int = 10, item: str = "movie_id",
                              tag: str = "tag") -> DataFrame:
    """For each source profile, the k target profiles with the largest cosine > 0 (ties: smaller id)."""
    sims = score_pairs(_profiles(sources, item, tag), _profiles(targets, item, tag), [(1, 1)],
                       lambda sums, a, b: sums[0] / (np.sqrt(a) * np.sqrt(b)), k, 12)
    sims = sims.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("score").alias("sim"))
    return top_k(sims, "src", [F.round("sim", 12).desc(), F.col("dst").asc()], k).select("src", "rank", "dst", "sim")
