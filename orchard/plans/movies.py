"""Movie recommendation jobs: rating log reduction, hold-out split, neighbourhood CF,
factor models and their evaluation, over the movie_ratings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import collaborative as C
from orchard.operators import evaluation as E
from orchard.operators import factorisation as FM
from orchard.session import materialise
from orchard.sources.tables import read_table
from orchard.sources.writers import keep_table

# Length of the neighbour lists of movies and users.
NEIGHBOURS = 20


def ratings_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current rating per user and movie (newest row; larger rating on a tie)."""
    return C.latest_ratings(read_table(spark, base, "movie_ratings"))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Each user's newest rating is test (when the user has two or more); the rest is train."""
    return C.holdout_newest(ratings_latest(spark, base))


def _train(spark, base):
    return holdout_split(spark, base).where(F.col("split") == "train")


def written_split(spark: SparkSession, base: str) -> DataFrame:
    """The hold-out split, worked out once for jobs that read it several times."""
    return materialise(holdout_split(spark, base).select("user_id", "movie_id", "rating", "split"))


def item_similarity_cosine(spark: SparkSession, base: str) -> DataFrame:
    return C.item_cosine(_train(spark, base), min_overlap=2)


def user_similarity_pearson(spark: SparkSession, base: str) -> DataFrame:
    return C.user_pearson(_train(spark, base), min_overlap=3)


def _item_neighbours(train: DataFrame) -> DataFrame:
    return C.nearest_neighbours(C.item_cosine(train, 2, best=NEIGHBOURS), NEIGHBOURS)


def _user_neighbours(train: DataFrame) -> DataFrame:
    return C.nearest_neighbours(C.user_pearson(train, 3, best=NEIGHBOURS), NEIGHBOURS)


def item_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return _item_neighbours(_train(spark, base))


def user_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return _user_neighbours(_train(spark, base))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def _predict_by_users(split: DataFrame) -> DataFrame:
    return C.predict_user_based(split, _user_neighbours(train_rows(split)))


def _predict_by_items(split: DataFrame) -> DataFrame:
    return C.predict_item_based(split, _item_neighbours(train_rows(split)))


def recommend_by_items(train: DataFrame) -> DataFrame:
    return C.recommend_item_based(train, _item_neighbours(train), 10)


def user_cf_predict(spark: SparkSession, base: str) -> DataFrame:
    return _predict_by_users(written_split(spark, base))


def item_cf_predict(spark: SparkSession, base: str) -> DataFrame:
    return _predict_by_items(written_split(spark, base))


def item_cf_recommend(spark: SparkSession, base: str) -> DataFrame:
    return recommend_by_items(train_rows(written_split(spark, base)))


def _keep_mean(spark: SparkSession, mu: float, name: str) -> None:
    keep_table(spark.createDataFrame([(mu,)], "mean double"), name)


def baseline_biases(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out predictions from biases; the biases and the mean are written as tables."""
    return _predict_by_biases(spark, written_split(spark, base))


def _predict_by_biases(spark: SparkSession, split: DataFrame) -> DataFrame:
    mu, bu, bi = FM.baseline_biases(split.where(F.col("split") == "train"))
    _keep_mean(spark, mu, "bias-mean")
    return FM.predict_biases(split.where(F.col("split") == "test").select("user_id", "movie_id", "rating"),
                             mu, keep_table(bu, "user-biases"), keep_table(bi, "movie-biases"))


def baseline_bias_tables(spark: SparkSession, base: str):
    """(mu, user bias table, movie bias table) fitted on train rows."""
    return FM.baseline_biases(_train(spark, base))


def lfm_model(spark: SparkSession, base: str, rank: int = 10, reg: float = 0.1, iters: int = 15):
    split = holdout_split(spark, base)
    model, uidx, iidx = FM.fit_als(split.where(F.col("split") == "train"), rank=rank, reg=reg, iters=iters)
    return split, FM.factor_tables(model, uidx, iidx)


def lfm_factors(spark: SparkSession, base: str) -> DataFrame:
    """p_u · q_i from ALS on train rows, clipped to [0.5, 5], for test rows with known user and movie.

    The factors are written as tables.
    """
    split, (uf, itf) = lfm_model(spark, base)
    uf, itf = keep_table(uf, "user-factors"), keep_table(itf, "movie-factors")
    test = split.where(F.col("split") == "test").select("user_id", "movie_id", "rating")
    p = (test.join(uf.withColumnRenamed("factors", "p"), "user_id")
         .join(itf.withColumnRenamed("factors", "q"), "movie_id"))
    return p.select("user_id", "movie_id", "rating",
                    F.least(F.lit(5.0), F.greatest(F.lit(0.5), FM.dot(F.col("p"), F.col("q")))).alias("prediction"))


def bias_svd_model(spark: SparkSession, base: str, **kw):
    split = holdout_split(spark, base)
    return split, FM.biased_factors(split.where(F.col("split") == "train"), **kw)


def bias_svd(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out predictions from biases and factors, which are written as tables with the mean."""
    split, (mu, users, items, _) = bias_svd_model(spark, base)
    _keep_mean(spark, mu, "svd-mean")
    users, items = keep_table(users, "svd-users"), keep_table(items, "svd-movies")
    test = split.where(F.col("split") == "test").select("user_id", "movie_id", "rating")
    return FM.predict_bias_svd(test, mu, users, items)


def cf_holdout_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE, R² and coverage of user-based CF, item-based CF and the bias baseline."""
    split = written_split(spark, base)
    predicted = {"user_cf": _predict_by_users(split), "item_cf": _predict_by_items(split),
                 "baseline": _predict_by_biases(spark, split)}
    parts = [E.regression_metrics(rows).select(F.lit(name).alias("method"), "*") for name, rows in predicted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranking_metrics_at_10(spark: SparkSession, base: str) -> DataFrame:
    split = written_split(spark, base)
    recs = recommend_by_items(train_rows(split))
    relevant = split.where((F.col("split") == "test") & (F.col("rating") >= 4)).select("user_id", "movie_id")
    return E.ranking_metrics(recs, relevant, 10)


def catalogue_metrics(spark: SparkSession, base: str) -> DataFrame:
    train = train_rows(written_split(spark, base))
    recs = materialise(recommend_by_items(train))
    together = recs.select("user_id", F.col("movie_id").alias("a")).join(recs.select("user_id", F.col("movie_id").alias("b")), "user_id")
    listed = together.where("a < b").select("a", "b").distinct()
    return E.catalogue_metrics(recs, train, C.item_cosine(train, 2, asked=listed))


# ----------------------------------------------------------------------------- SQL statements

RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts,
       count(DISTINCT (rating, ts)) AS n_versions
FROM movie_ratings GROUP BY user_id, movie_id"""

HOLDOUT_SPLIT_SQL = f"""
WITH r AS ({RATINGS_LATEST_SQL}),
k AS (SELECT user_id, count(*) AS n, arg_max(movie_id, (ts, movie_id)) AS test_item FROM r GROUP BY user_id)
SELECT r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN k.n >= 2 AND r.movie_id = k.test_item THEN 'test' ELSE 'train' END AS split
FROM r JOIN k USING (user_id)"""

_TRAIN = f"(SELECT user_id, movie_id, rating FROM ({HOLDOUT_SPLIT_SQL}) h WHERE split = 'train')"
_TEST = f"(SELECT user_id, movie_id, rating FROM ({HOLDOUT_SPLIT_SQL}) h WHERE split = 'test')"

ITEM_SIMILARITY_COSINE_SQL = f"""
WITH t AS {_TRAIN},
n AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM t GROUP BY movie_id),
p AS (SELECT a.movie_id AS src, b.movie_id AS dst, count(*) AS overlap, sum(a.rating * b.rating) AS dot
      FROM t a JOIN t b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.src, p.dst, p.dot / (na.norm * nb.norm) AS sim, p.overlap
FROM p JOIN n na ON na.movie_id = p.src JOIN n nb ON nb.movie_id = p.dst"""

USER_SIMILARITY_PEARSON_SQL = f"""
WITH t AS {_TRAIN},
s AS (SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n, sum(a.rating) AS sx, sum(b.rating) AS sy,
             sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy
      FROM t a JOIN t b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT src, dst, greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) AS sim,
       n AS overlap
FROM s WHERE n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0"""

ITEM_NEIGHBOURS_SQL = f"""
SELECT src, CAST(rank AS INTEGER) AS rank, dst, sim FROM (
  SELECT src, dst, sim, row_number() OVER (PARTITION BY src ORDER BY sim DESC, dst) AS rank
  FROM ({ITEM_SIMILARITY_COSINE_SQL}) s WHERE sim > 0) r WHERE rank <= 20"""

_USER_NEIGHBOURS = f"""(
SELECT src, dst, sim FROM (
  SELECT src, dst, sim, row_number() OVER (PARTITION BY src ORDER BY sim DESC, dst) AS rank
  FROM ({USER_SIMILARITY_PEARSON_SQL}) s WHERE sim > 0) r WHERE rank <= 20)"""

USER_CF_PREDICT_SQL = f"""
WITH t AS {_TRAIN}, q AS {_TEST},
mu AS (SELECT user_id, avg(rating) AS mean FROM t GROUP BY user_id),
c AS (SELECT q.user_id, q.movie_id, count(*) AS n, sum(nb.sim * (t.rating - mv.mean)) AS num, sum(nb.sim) AS den
      FROM q JOIN {_USER_NEIGHBOURS} nb ON nb.src = q.user_id
      JOIN t ON t.user_id = nb.dst AND t.movie_id = q.movie_id JOIN mu mv ON mv.user_id = nb.dst
      GROUP BY 1, 2)
SELECT q.user_id, q.movie_id, q.rating,
       CASE WHEN c.n > 0 AND mu.mean IS NOT NULL THEN greatest(0.5, least(5.0, mu.mean + c.num / c.den)) END AS prediction,
       coalesce(c.n, 0) AS n_neighbours
FROM q LEFT JOIN c USING (user_id, movie_id) LEFT JOIN mu USING (user_id)"""

ITEM_CF_PREDICT_SQL = f"""
WITH t AS {_TRAIN}, q AS {_TEST},
c AS (SELECT q.user_id, q.movie_id, count(*) AS n, sum(nb.sim * t.rating) AS num, sum(nb.sim) AS den
      FROM q JOIN ({ITEM_NEIGHBOURS_SQL}) nb ON nb.src = q.movie_id
      JOIN t ON t.user_id = q.user_id AND t.movie_id = nb.dst GROUP BY 1, 2)
SELECT q.user_id, q.movie_id, q.rating, c.num / c.den AS prediction, coalesce(c.n, 0) AS n_neighbours
FROM q LEFT JOIN c USING (user_id, movie_id)"""

ITEM_CF_RECOMMEND_SQL = f"""
WITH t AS {_TRAIN},
s AS (SELECT t.user_id, nb.dst AS movie_id, sum(nb.sim) AS score
      FROM t JOIN ({ITEM_NEIGHBOURS_SQL}) nb ON nb.src = t.movie_id GROUP BY 1, 2),
u AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = s.user_id AND t.movie_id = s.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM u) r
WHERE rank <= 10"""


def _baseline_sql(sweeps: int = 10) -> str:
    ctes = [f"t AS {_TRAIN}", "g AS (SELECT avg(rating) AS mu FROM t)",
            "bu0 AS (SELECT DISTINCT user_id, 0.0 AS b_u FROM t)"]
    for s in range(1, sweeps + 1):
        ctes.append(f"bi{s} AS (SELECT t.movie_id, sum(t.rating - g.mu - bu.b_u) / (25 + count(*)) AS b_i "
                    f"FROM t JOIN bu{s - 1} bu USING (user_id), g GROUP BY t.movie_id)")
        ctes.append(f"bu{s} AS (SELECT t.user_id, sum(t.rating - g.mu - bi.b_i) / (10 + count(*)) AS b_u "
                    f"FROM t JOIN bi{s} bi USING (movie_id), g GROUP BY t.user_id)")
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT q.user_id, q.movie_id, q.rating, g.mu + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0) AS prediction"
            f"\nFROM {_TEST} q LEFT JOIN bu{sweeps} bu USING (user_id) LEFT JOIN bi{sweeps} bi USING (movie_id), g")


BASELINE_BIASES_SQL = _baseline_sql(10)


def _metrics_sql(name: str, sql: str) -> str:
    return f"""SELECT '{name}' AS method, count(*) AS n_test, count(prediction) AS n_predicted,
       count(prediction) / count(*) AS coverage,
       sqrt(avg((rating - prediction) * (rating - prediction)) FILTER (WHERE prediction IS NOT NULL)) AS rmse,
       avg(abs(rating - prediction)) FILTER (WHERE prediction IS NOT NULL) AS mae,
       CASE WHEN var_pop(rating) FILTER (WHERE prediction IS NOT NULL) > 1e-12 THEN
         1 - sum((rating - prediction) * (rating - prediction)) FILTER (WHERE prediction IS NOT NULL)
             / (var_pop(rating) FILTER (WHERE prediction IS NOT NULL) * count(prediction)) END AS r2
FROM ({sql}) x"""


CF_HOLDOUT_METRICS_SQL = " UNION ALL ".join(
    _metrics_sql(n, s) for n, s in (("user_cf", USER_CF_PREDICT_SQL), ("item_cf", ITEM_CF_PREDICT_SQL),
                                    ("baseline", BASELINE_BIASES_SQL)))

RANKING_METRICS_AT_10_SQL = f"""
WITH rec AS ({ITEM_CF_RECOMMEND_SQL}),
rel AS (SELECT user_id, movie_id FROM ({HOLDOUT_SPLIT_SQL}) h WHERE split = 'test' AND rating >= 4),
nrel AS (SELECT user_id, count(*) AS n_rel FROM rel GROUP BY user_id),
h AS (SELECT rec.user_id, rec.rank, CASE WHEN rel.movie_id IS NULL THEN 0 ELSE 1 END AS hit
      FROM rec LEFT JOIN rel USING (user_id, movie_id)),
c AS (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cum FROM h),
pu AS (SELECT user_id, sum(hit) AS hits, sum(CASE WHEN hit = 1 THEN cum / rank END) AS ap,
              sum(CASE WHEN hit = 1 THEN 1 / log2(rank + 1) END) AS dcg FROM c GROUP BY user_id),
idl AS (SELECT n.user_id, sum(1 / log2(k + 1)) AS idcg FROM nrel n, range(1, 11) r(k)
        WHERE k <= least(n.n_rel, 10) GROUP BY n.user_id)
SELECT count(*) AS users, avg(coalesce(hits, 0) / 10) AS precision_at_10, avg(coalesce(hits, 0) / n_rel) AS recall_at_10,
       avg(coalesce(ap, 0) / least(n_rel, 10)) AS map_at_10, avg(coalesce(dcg, 0) / idcg) AS ndcg_at_10
FROM nrel LEFT JOIN pu USING (user_id) JOIN idl USING (user_id)"""

CATALOGUE_METRICS_SQL = f"""
WITH t AS {_TRAIN}, rec AS ({ITEM_CF_RECOMMEND_SQL}), sim AS ({ITEM_SIMILARITY_COSINE_SQL}),
pop AS (SELECT movie_id, count(DISTINCT user_id) AS raters FROM t GROUP BY movie_id),
nu AS (SELECT count(DISTINCT user_id) AS n FROM t),
d AS (SELECT a.user_id, avg(1 - coalesce(s.sim, 0)) AS div FROM rec a JOIN rec b
      ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      LEFT JOIN sim s ON s.src = a.movie_id AND s.dst = b.movie_id GROUP BY a.user_id)
SELECT (SELECT count(DISTINCT movie_id) FROM rec) / (SELECT count(*) FROM pop) AS coverage,
       (SELECT avg(-log2(pop.raters / nu.n)) FROM rec JOIN pop USING (movie_id), nu) AS novelty,
       (SELECT avg(div) FROM d) AS diversity"""
