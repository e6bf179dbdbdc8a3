"""Card-payment jobs over card_txns: profiling and preparation, fraud models, clustering and
projections. Splits are by time: train before 2025-03-14, validation until 2025-03-17, test after.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.stats import cross_moments, linear_score, moments_to_numpy
from orchard.operators import preparation as P
from orchard.operators.discriminant import fit_discriminants
from orchard.operators.sampling import smallest_hashes
from orchard.session import fit_input, long_fit_input, output_path
from orchard.sources.tables import read_table
from orchard.sources.writers import keep_table

V_COLS = [f"v{i}" for i in range(1, 11)]
NUMERIC = ["amount", *V_COLS]
# Time split boundaries (UTC).
VALID_START = "2025-03-14 00:00:00"
TEST_START = "2025-03-17 00:00:00"


def payments(spark: SparkSession, base: str) -> DataFrame:
    """One row per txn_id (rows equal in txn_id are copies) with its split."""
    t = read_table(spark, base, "card_txns").dropDuplicates(["txn_id"])
    ts = F.col("ts")
    split = (F.when(ts < F.lit(VALID_START).cast("timestamp"), "train")
             .when(ts < F.lit(TEST_START).cast("timestamp"), "validation").otherwise("test"))
    return t.withColumn("split", split)


def _train(df):
    return df.where(F.col("split") == "train")


def card_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return P.column_profile(payments(spark, base), ["merchant_cat", *NUMERIC])


def scaled_payments(spark: SparkSession, base: str) -> DataFrame:
    """Z-scored amount and v1..v10 with train statistics; keeps txn_id, is_fraud, split."""
    pay = payments(spark, base)
    stats = P.fit_standard(_train(pay), NUMERIC)
    return P.apply_standard(pay, stats, NUMERIC)


def card_feature_scaling(spark: SparkSession, base: str) -> DataFrame:
    return scaled_payments(spark, base).select("txn_id", *NUMERIC)


def card_missing_fill(spark: SparkSession, base: str) -> DataFrame:
    pay = payments(spark, base)
    med = P.fit_medians(_train(pay), NUMERIC)
    return P.fill_missing(pay, med, NUMERIC, 2).select(
        "txn_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC], F.col("n_filled").cast("int"))


def card_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    pay = payments(spark, base).select("txn_id", "merchant_cat", "amount")
    fences = P.iqr_fences(pay, ["merchant_cat"], "amount")
    j = pay.join(fences, "merchant_cat", "left")
    return j.select("txn_id", "merchant_cat", "amount", "lower", "upper",
                    F.when(F.col("amount").isNull(), None)
                    .otherwise((F.col("amount") < F.col("lower")) | (F.col("amount") > F.col("upper")))
                    .alias("is_outlier"))


def fraud_class_weights(spark: SparkSession, base: str) -> DataFrame:
    return P.balanced_weights(_train(payments(spark, base)), "is_fraud").select("txn_id", "is_fraud", "weight")


def _complete(df, cols):
    cond = None
    for c in cols:
        c_ok = F.col(c).isNotNull() & ~F.isnan(c)
        cond = c_ok if cond is None else cond & c_ok
    return df.where(cond)


def _assemble(df, cols, out="features"):
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


# L2 strength of the fraud logistic regression: mean log loss + LR_PENALTY·|w|².
LR_PENALTY = 0.005


def fraud_logistic_fit(spark: SparkSession, base: str):
    """MLlib logistic regression on scaled complete train rows; penalty on raw coefficients."""
    from pyspark.ml.classification import LogisticRegression

    train = _assemble(_complete(_train(scaled_payments(spark, base)), NUMERIC), NUMERIC)
    lr = LogisticRegression(featuresCol="features", labelCol="is_fraud", regParam=2 * LR_PENALTY,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=500, tol=1e-12)
    return lr.fit(fit_input(train.withColumn("is_fraud", F.col("is_fraud").cast("double"))
                            .select("features", "is_fraud")))


def fraud_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    m = fraud_logistic_fit(spark, base)
    rows = [(c, float(w)) for c, w in zip(NUMERIC, m.coefficients.toArray())] + [("intercept", float(m.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _filled_features(spark, base):
    """Train-median imputed features (no rows dropped), for models that need complete rows."""
    pay = payments(spark, base)
    med = P.fit_medians(_train(pay), NUMERIC)
    return P.fill_missing(pay, med, NUMERIC, len(NUMERIC)).drop("n_filled")


TREE_FEATURES = ["amount", "merchant_cat", *V_COLS]
# A leaf needs so many training rows, so that no split is made for a handful of payments.
TREE_LEAF_ROWS = 100


def fraud_tree_fit(spark: SparkSession, base: str):
    """Tree fitted on train rows with balanced classes, and the rows of all splits with features and label."""
    from pyspark.ml.classification import DecisionTreeClassifier

    data = _assemble(_filled_features(spark, base).withColumn("merchant_cat", F.col("merchant_cat").cast("double")),
                     TREE_FEATURES).withColumn("label", F.col("is_fraud").cast("double"))
    train = fit_input(P.balanced_weights(_train(data), "is_fraud").select("features", "label", "weight"))
    model = DecisionTreeClassifier(maxDepth=5, labelCol="label", featuresCol="features", weightCol="weight", seed=3,
                                   impurity="entropy", maxBins=64, minInstancesPerNode=TREE_LEAF_ROWS, leafCol="leaf").fit(train)
    return model, data


def fraud_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 tree; leaf_fraud_rate is the train fraud share of the row's leaf."""
    model, data = fraud_tree_fit(spark, base)
    placed = model.transform(data.where(F.col("split").isin("train", "test")))
    # At most 32 leaves: a bounded broadcast.
    rates = _train(placed).groupBy("leaf").agg(F.avg("label").alias("leaf_fraud_rate"))
    return placed.where(F.col("split") == "test").join(F.broadcast(rates), "leaf").select(
        "txn_id", "is_fraud", (F.col("leaf_fraud_rate") >= 0.5).cast("int").alias("predicted"), "leaf_fraud_rate")


def fraud_tree_importances(spark: SparkSession, base: str) -> DataFrame:
    model, _ = fraud_tree_fit(spark, base)
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(c, float(w)) for c, w in zip(TREE_FEATURES, imp)], "feature string, importance double")


def fraud_gaussian_nb(spark: SparkSession, base: str) -> DataFrame:
    """Posterior of fraud under independent normal likelihoods of v1..v10 per class."""
    pay = _complete(payments(spark, base).where(F.col("split").isin("train", "test")), V_COLS)
    train = _train(pay)
    stats = train.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"),
                                          *[F.avg(c).alias(f"m_{c}") for c in V_COLS],
                                          *[F.var_pop(c).alias(f"s_{c}") for c in V_COLS])
    tot = train.agg(F.count(F.lit(1)).alias("n_all"))
    s = stats.crossJoin(tot)
    # One row holding both classes' parameters (two classes: a bounded broadcast).
    # A class without training rows has nulls.
    wide = tot
    for k in (0, 1):
        wide = wide.join(s.where(F.col("is_fraud") == k).select(*[F.col(c).alias(f"c{k}_{c}") for c in s.columns]),
                         F.lit(True), "left")

    def loglik(k):
        ll = F.log(F.col(f"c{k}_n") / F.col(f"c{k}_n_all"))
        for c in V_COLS:
            var = F.col(f"c{k}_s_{c}")
            ll = ll - 0.5 * F.log(2 * np.pi * var) - (F.col(c) - F.col(f"c{k}_m_{c}")) ** 2 / (2 * var)
        return ll

    test = pay.where(F.col("split") == "test").crossJoin(F.broadcast(wide))
    l0, l1 = loglik(0), loglik(1)
    return test.select("txn_id", "is_fraud", F.when(F.col("c1_n").isNull(), 0.0).when(F.col("c0_n").isNull(), 1.0)
                       .otherwise(1 / (1 + F.exp(l0 - l1))).alias("p_fraud"))


def _svm_data(spark, base):
    sp = _complete(scaled_payments(spark, base), NUMERIC)
    return sp


def _fit_svm(train, reg=0.001):
    """Weighted LinearSVC on ``features``, or None when the training rows hold a single class."""
    from pyspark.ml.classification import LinearSVC

    if train.select("is_fraud").distinct().limit(2).count() < 2:
        return None

    data = P.balanced_weights(train, "is_fraud").withColumn("label", F.col("is_fraud").cast("double"))
    data = fit_input(data.select("features", "label", "weight"))
    return LinearSVC(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg,
                     maxIter=60, tol=1e-5, standardization=False).fit(data)


def _only_margin(train):
    """A constant margin of the only training class's sign."""
    only = train.select("is_fraud").first()
    return F.lit(1.0 if only is not None and only[0] == 1 else -1.0)


def _svm_result(rows, margin):
    return rows.where(F.col("split") == "test").select("txn_id", "is_fraud", margin.alias("margin")) \
        .withColumn("predicted", F.col("margin") > 0)


def fraud_linear_svm(spark: SparkSession, base: str) -> DataFrame:
    sp = _svm_data(spark, base)
    m = _fit_svm(_assemble(_train(sp), NUMERIC))
    return _svm_result(sp, _only_margin(_train(sp)) if m is None else
                       linear_score(NUMERIC, m.coefficients.toArray(), m.intercept))


# Random Fourier features: dimension, RBF width and seed.
RFF_DIM = 200
RFF_GAMMA = 0.05
RFF_SEED = 17


def random_fourier(width: int, dim: int, gamma: float, seed: int):
    """The map x -> sqrt(2/D)·cos(W x + b), W ~ N(0, 2γ), b ~ U[0, 2π), for a batch of rows."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2 * gamma), size=(dim, width))
    b = rng.uniform(0, 2 * np.pi, size=dim)

    def mapped(rows: pd.Series) -> np.ndarray:
        return np.sqrt(2.0 / dim) * np.cos(np.array(rows.tolist(), float).reshape(-1, width) @ w.T + b)

    return mapped


def fraud_kernel_svm(spark: SparkSession, base: str) -> DataFrame:
    """Linear machine on random Fourier features, worked out by a matrix product per batch."""
    from pyspark.ml.functions import array_to_vector

    fourier = random_fourier(len(NUMERIC), RFF_DIM, RFF_GAMMA, RFF_SEED)

    @F.pandas_udf("array<double>")
    def features(rows: pd.Series) -> pd.Series:
        return pd.Series(list(fourier(rows)), dtype=object)

    sp = _svm_data(spark, base)
    x = F.array(*NUMERIC)
    m = _fit_svm(_train(sp).select("is_fraud", array_to_vector(features(x)).alias("features")))
    if m is None:
        return _svm_result(sp, _only_margin(_train(sp)))
    weights, intercept = m.coefficients.toArray(), m.intercept

    @F.pandas_udf("double")
    def margin(rows: pd.Series) -> pd.Series:
        return pd.Series(fourier(rows) @ weights + intercept)

    return _svm_result(sp, margin(x))


def fraud_discriminant_fit(spark: SparkSession, base: str):
    """Fisher direction w ∝ S_w⁻¹ (m1 − m0) from per-class moment sums (one aggregate)."""
    train = _complete(_train(scaled_payments(spark, base)), V_COLS)
    rows = {r["is_fraud"]: r for r in cross_moments(train, V_COLS, ["is_fraud"]).collect()}
    d = len(V_COLS)
    if 0 not in rows or 1 not in rows:
        return None  # The direction is undefined unless both classes have training rows.
    means, sw = {}, np.zeros((d, d))
    for c in (0, 1):
        n, s, p = moments_to_numpy(rows[c], d)
        m = s / n
        means[c] = m
        sw += p - n * np.outer(m, m)
    diff = means[1] - means[0]
    w = np.linalg.solve(sw, diff)
    w = w / np.linalg.norm(w)
    if w @ diff < 0:
        w = -w
    return w


def fraud_discriminant_direction(spark: SparkSession, base: str) -> DataFrame:
    w = fraud_discriminant_fit(spark, base)
    vals = [None] * len(V_COLS) if w is None else [float(x) for x in w]
    return spark.createDataFrame(list(zip(V_COLS, vals)), "feature string, weight double")


def fraud_discriminant_projection(spark: SparkSession, base: str) -> DataFrame:
    w = fraud_discriminant_fit(spark, base)
    sp = _complete(scaled_payments(spark, base), V_COLS)
    proj = F.lit(None).cast("double") if w is None else linear_score(V_COLS, w)
    return sp.select("txn_id", "is_fraud", proj.alias("projection"))


DISCRIMINANTS, FEWEST_CLASSES = 3, 4


def merchant_discriminants(spark: SparkSession, base: str) -> DataFrame:
    """The mixes of payment features that best tell merchant categories apart.

    The categories' mean positions on these directions are written as a table.
    """
    points = fit_input(_complete(_train(scaled_payments(spark, base)), V_COLS).select("merchant_cat", *V_COLS))
    found = fit_discriminants(points, V_COLS, "merchant_cat")
    rows = []
    if found and points.select("merchant_cat").distinct().count() >= FEWEST_CLASSES:
        separation, directions = found
        rows = [(i + 1, float(separation[i]), float(separation[i] / separation.sum()), directions[:, i].tolist())
                for i in range(DISCRIMINANTS)]
        keep_table(points.groupBy("merchant_cat").agg(
            F.count("*").alias("payments"),
            *(F.avg(linear_score(V_COLS, weights)).alias(f"position_{i}") for i, _, _, weights in rows)), "merchant-positions")
    return spark.createDataFrame(rows, "direction int, separation double, share double, weights array<double>")


# Normal payments drawn for each fraud, and copies made of each fraud.
NORMALS_PER_FRAUD, FRAUD_COPIES = 20, 5


def fraud_balanced_samples(spark: SparkSession, base: str) -> DataFrame:
    """Training payments with few normal ones, drawn by a hash of the id, and each fraud several times."""
    train = _train(payments(spark, base)).select("txn_id", "is_fraud")
    rows = fit_input(train.join(card_missing_fill(spark, base).drop("n_filled"), "txn_id"))
    frauds, normals = rows.where("is_fraud = 1"), rows.where("is_fraud = 0")
    drawn = smallest_hashes(normals, F.col("txn_id"), NORMALS_PER_FRAUD * frauds.count())
    copies = F.explode(F.sequence(F.lit(1), F.when(F.col("is_fraud") == 1, FRAUD_COPIES).otherwise(1))).alias("copy_no")
    return drawn.unionByName(frauds).select("txn_id", copies, "is_fraud", *NUMERIC)


def card_pca_fit(spark: SparkSession, base: str, k: int = 3):
    """Eigen-decomposition of the sample covariance of scaled complete train rows."""
    train = _complete(_train(scaled_payments(spark, base)), NUMERIC)
    n, s, p = moments_to_numpy(cross_moments(train, NUMERIC).first(), len(NUMERIC))
    mean = s / n
    cov = (p - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return mean, vals, vecs[:, :k], float(np.trace(cov))


def card_pca(spark: SparkSession, base: str) -> DataFrame:
    _, vals, vecs, total = card_pca_fit(spark, base)
    rows = [(j + 1, float(vals[j]), float(vals[j] / total), [float(x) for x in vecs[:, j]])
            for j in range(vecs.shape[1])]
    return spark.createDataFrame(rows, "component int, explained_variance double, explained_ratio double, "
                                       "loadings array<double>")


def card_pca_projection(spark: SparkSession, base: str) -> DataFrame:
    mean, _, vecs, _ = card_pca_fit(spark, base)
    sp = _complete(scaled_payments(spark, base), NUMERIC)
    centred = [F.col(c) - float(m) for c, m in zip(NUMERIC, mean)]
    proj = []
    for j in range(vecs.shape[1]):
        e = F.lit(0.0)
        for cexpr, w in zip(centred, vecs[:, j]):
            e = e + cexpr * float(w)
        proj.append(e.alias(f"pc{j + 1}"))
    return sp.select("txn_id", *proj)


# ------------------------------------------------------------------ fraud detection end to end

MIN_RECALL = 0.8
# Class weights are raised to this power: full balance lets a few odd frauds outweigh the many normal payments.
BALANCE = 0.5


def fraud_detection_model(spark: SparkSession, base: str):
    """Impute and scale with train statistics, weight classes on train rows, fit a logistic
    regression, and pick the largest threshold with validation recall >= MIN_RECALL.

    Returns (scored rows of all splits with ``score``, threshold). All that scoring new payments
    needs is written: medians, scales, the fitted pipeline and the threshold.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    from orchard.functions.stats import exact_quantiles

    pay = payments(spark, base)
    train = _train(pay)
    med = keep_table(P.fit_medians(train, NUMERIC), "fraud-medians")
    filled = P.fill_missing(pay, med, NUMERIC, len(NUMERIC)).drop("n_filled")
    stats = keep_table(P.fit_standard(_train(filled), NUMERIC), "fraud-scales")
    scaled = P.apply_standard(filled, stats, NUMERIC)
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler

    scaled = scaled.withColumn("label", F.col("is_fraud").cast("double")) \
        .withColumn("merchant_s", F.col("merchant_cat").cast("string"))
    # Merchant category is a code, not a magnitude: one-hot with a slot for unseen codes. Squares
    # tell values far from the mean on either side from usual ones.
    squares = [f"{c}_squared" for c in V_COLS]
    prep = Pipeline(stages=[
        SQLTransformer(statement="SELECT *, " + ", ".join(f"{c} * {c} AS {c}_squared" for c in V_COLS) + " FROM __THIS__"),
        StringIndexer(inputCol="merchant_s", outputCol="merchant_i", handleInvalid="keep"),
        OneHotEncoder(inputCol="merchant_i", outputCol="merchant_v", handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[*NUMERIC, *squares, "merchant_v"], outputCol="features")]).fit(_train(scaled))
    data = prep.transform(scaled)
    weighted = fit_input(P.balanced_weights(_train(data), "is_fraud")
                         .select("features", "label", F.pow("weight", F.lit(BALANCE)).alias("weight")))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01,
                               standardization=False, maxIter=100, tol=1e-6).fit(weighted)
    PipelineModel(stages=[prep, model]).write().save(output_path(spark, "fraud-model"))
    scored = fit_input(model.transform(data).withColumn("score", vector_to_array("probability")[1])
                       .select("txn_id", "is_fraud", "split", "score"))
    pos = scored.where((F.col("split") == "validation") & (F.col("is_fraud") == 1)).select("score")
    n_pos = pos.count()
    threshold = 0.5
    if n_pos:
        k = -(-int(MIN_RECALL * n_pos * 1_000_000) // 1_000_000)
        # The k-th largest positive score: ascending position n_pos − k (0-based). The quantile may
        # lie a rounding error beside it, so the nearest score is taken.
        near = exact_quantiles(pos, [], "score", [(n_pos - k) / max(1, n_pos - 1)]).first()["q0"]
        threshold = pos.agg(F.min_by("score", F.abs(F.col("score") - near))).first()[0]
    keep_table(spark.createDataFrame([(threshold,)], "threshold double"), "fraud-threshold")
    return scored, threshold


def fraud_detection(spark: SparkSession, base: str) -> DataFrame:
    scored, thr = fraud_detection_model(spark, base)
    return scored.where(F.col("split") == "test").select("txn_id", "is_fraud", "score",
                                                        (F.col("score") >= thr).alias("flagged"))


def fraud_validation_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and false-positive rate over a threshold grid on validation rows."""
    from orchard.operators.evaluation import threshold_sweep

    scored, _ = fraud_detection_model(spark, base)
    return threshold_sweep(scored.where(F.col("split") == "validation"), "is_fraud", "score",
                           [k / 100 for k in range(1, 100)])


def fraud_test_confusion(spark: SparkSession, base: str) -> DataFrame:
    from orchard.operators.evaluation import classification_report

    return classification_report(fraud_detection(spark, base).withColumn("pred", F.col("flagged").cast("int")),
                                 "is_fraud", "pred")


# ------------------------------------------------------------------ clustering

def _cluster_points(spark, base):
    return _complete(scaled_payments(spark, base), V_COLS)


def card_kmeans_model(spark: SparkSession, base: str, k: int = 8, seeds=(1, 2, 3)):
    """Best of a few seeded k-means|| fits (lowest within-cluster squared error)."""
    from pyspark.ml.clustering import KMeans

    pts = long_fit_input(_assemble(_cluster_points(spark, base), V_COLS).select("txn_id", "features"))
    best = None
    for s in seeds:
        m = KMeans(k=k, seed=s, maxIter=100, tol=1e-9, featuresCol="features").fit(pts)
        cost = m.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, m)
    return best[1], pts


def card_kmeans(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    model, pts = card_kmeans_model(spark, base)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    centres = keep_table(centres, "card-centres")
    out = model.transform(pts).select("txn_id", F.col("prediction").cast("int").alias("cluster"),
                                      vector_to_array("features").alias("x"))
    d = F.aggregate(F.zip_with("x", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    # k centres: a bounded broadcast.
    return out.join(F.broadcast(centres), "cluster").select("txn_id", "cluster", d.alias("sq_dist"))


def card_kmeans_quality(spark: SparkSession, base: str) -> DataFrame:
    """Cluster sizes and the squared-Euclidean silhouette of the k-means segmentation."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    model, pts = card_kmeans_model(spark, base)
    pred = model.transform(pts)
    sil = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                              distanceMeasure="squaredEuclidean").evaluate(pred)
    return pred.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("size")) \
        .withColumn("silhouette", F.lit(float(sil)))


def card_gaussian_mixture(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """EM-fitted Gaussian mixture on scaled v1..v10: hard cluster and soft memberships per payment."""
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.functions import vector_to_array

    pts = long_fit_input(_assemble(_cluster_points(spark, base), V_COLS).select("txn_id", "features"))
    model = GaussianMixture(k=k, seed=3, maxIter=100, tol=1e-4, featuresCol="features").fit(pts)
    out = model.transform(pts)
    return out.select("txn_id", F.col("prediction").cast("int").alias("cluster"),
                      vector_to_array("probability").alias("memberships"))


# DBSCAN parameters in the (v1, v2) plane.
DBSCAN_EPS = 0.02
DBSCAN_MIN_PTS = 25


def card_dbscan(spark: SparkSession, base: str) -> DataFrame:
    from orchard.operators.clustering import dbscan

    pay = payments(spark, base).where(F.col("v1").isNotNull() & F.col("v2").isNotNull() &
                                      ~F.isnan("v1") & ~F.isnan("v2"))
    return dbscan(pay.select(F.col("txn_id").alias("id"), F.col("v1").alias("x"), F.col("v2").alias("y")),
                  DBSCAN_EPS, DBSCAN_MIN_PTS).withColumnRenamed("id", "txn_id")


# ------------------------------------------------------------------ SQL statements

_PAY = """(SELECT DISTINCT * FROM card_txns)"""
_TRAIN_PAY = f"(SELECT * FROM {_PAY} p WHERE ts < TIMESTAMPTZ '2025-03-14 00:00:00+00')"
_NUM = NUMERIC

CARD_FEATURE_SCALING_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _NUM)
    + f" FROM {_TRAIN_PAY} t) SELECT txn_id, "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 "
                f"ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in _NUM)
    + f" FROM {_PAY} p, s")

CARD_MISSING_FILL_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"median({c}) AS d_{c}" for c in _NUM) + f" FROM {_TRAIN_PAY} t), "
    "k AS (SELECT *, " + " + ".join(f"CAST({c} IS NULL OR isnan({c}) AS INTEGER)" for c in _NUM)
    + f" AS n_filled FROM {_PAY} p) SELECT txn_id, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN d_{c} ELSE {c} END AS {c}" for c in _NUM)
    + ", CAST(n_filled AS INTEGER) AS n_filled FROM k, m WHERE n_filled <= 2")

CARD_AMOUNT_OUTLIERS_SQL = f"""
WITH q AS (SELECT merchant_cat, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
           FROM {_PAY} p WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY merchant_cat)
SELECT p.txn_id, p.merchant_cat, p.amount, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       CASE WHEN p.amount IS NULL THEN NULL ELSE p.amount < q1 - 1.5 * (q3 - q1) OR p.amount > q3 + 1.5 * (q3 - q1) END
         AS is_outlier
FROM {_PAY} p LEFT JOIN q USING (merchant_cat)"""

FRAUD_CLASS_WEIGHTS_SQL = f"""
WITH t AS {_TRAIN_PAY}, c AS (SELECT is_fraud, count(*) AS n_c FROM t GROUP BY is_fraud)
SELECT txn_id, is_fraud, (SELECT count(*) FROM t) / (2 * n_c) AS weight FROM t JOIN c USING (is_fraud)"""

CARD_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_rate, "
    f"count(DISTINCT {c}) AS n_distinct, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"avg({c}) AS mean, stddev_samp({c}) AS stddev FROM {_PAY} p" for c in ["merchant_cat", *_NUM])
