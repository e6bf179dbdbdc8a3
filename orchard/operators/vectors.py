"""Dense vectors learned from what occurs together, and the nearest of them.

Vectors come from a few sweeps of subspace iteration on the table of documents and terms: each
sweep is two joins with sums, whatever the number of terms. Neighbours come from hashing by
random hyperplanes: vectors on the same sides of all planes of a table share a bucket and
are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orchard.operators.ranking import top_k
from orchard.session import materialise

SIZE = 32
SWEEPS = 3
#: Hash tables, and vectors that a bucket holds on average.
TABLES, BUCKET = 12, 500
#: Vectors of either side that a task compares at once; larger buckets are dealt into pieces.
PIECE = 8_192
DECIMALS = 9


def weighted_sum(rows: DataFrame, by: str, size: int = SIZE) -> DataFrame:
    """``by`` and ``vector``, the sum of ``weight`` times ``vector`` over its rows."""
    return rows.groupBy(by).agg(F.array(*(F.sum(F.col("weight") * F.col("vector")[i]) for i in range(size))).alias("vector"))


def apply_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Every row vector times ``matrix``."""
    @F.pandas_udf("array<double>")
    def multiply(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_numpy()) @ matrix), dtype=object) if len(rows) else rows

    return vectors.withColumn("vector", multiply("vector"))


def whitening(vectors: DataFrame, size: int = SIZE) -> np.ndarray:
    """The matrix that turns the columns of ``vectors`` into orthonormal ones; lost directions become zero."""
    products = (vectors.select("vector", F.posexplode("vector").alias("row", "weight"))
                .transform(weighted_sum, "row", size).toPandas())  # size rows
    gram = np.zeros((size, size))
    gram[products["row"]] = np.stack(products["vector"].to_numpy()) if len(products) else 0
    scale, turn = np.linalg.eigh((gram + gram.T) / 2)
    kept = scale > 1e-12 * max(scale[-1], 1e-300)
    return turn * np.where(kept, 1 / np.sqrt(np.where(kept, scale, 1)), 0)


def term_vectors(weights: DataFrame, doc: str, term: str, size: int = SIZE, sweeps: int = SWEEPS) -> DataFrame:
    """``term`` and ``vector``: terms of the same documents have similar vectors.

    ``weights`` has a row per document and term with its ``weight``. The start is a hash of
    each term, so runs agree.
    """
    bits = F.xxhash64(term)
    start = F.array(*(F.when(F.bit_get(bits, F.lit(i)) == 1, 1.0).otherwise(-1.0) for i in range(size)))
    weights = materialise(weights.select(doc, term, "weight"))
    vectors = weights.select(term).distinct().withColumn("vector", start)
    for _ in range(sweeps):
        vectors = apply_matrix(materialise(vectors), whitening(vectors, size))
        docs = weighted_sum(weights.join(vectors, term), doc, size)
        vectors = weighted_sum(weights.join(docs, doc), term, size)
    return materialise(vectors)


def unit(vectors: DataFrame) -> DataFrame:
    """Vectors of length 1, rounded so that equal directions are equal; vectors of zeros stay."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.round(
        F.coalesce(F.try_divide(x, length), F.lit(0.0)), DECIMALS) + 0.0))


def nearest(queries: DataFrame, others: DataFrame, key: str, k: int = 10, tables: int = TABLES, bucket: int = BUCKET,
            size: int = SIZE) -> DataFrame:
    """The ``k`` rows of ``others`` with the greatest cosine for each distinct ``vector`` of ``queries``.

    Both have unit vectors from :func:`unit`; those of zeros take no part. Returns ``vector``
    and ``links``, the keys, nearest first. Queries that find fewer than ``k`` in their buckets try
    again with fewer planes, in the end with none, which compares them with all.
    """
    some = F.exists("vector", lambda x: x != 0)
    todo = materialise(queries.where(some).select("vector").distinct())
    # of equal vectors, k are enough
    others = materialise(top_k(others.where(some).select(key, "vector"), "vector", [F.col(key)], k, "copy"))
    wanted = min(k, others.count())
    planes = max(0, int(np.ceil(np.log2(max(1, others.select("vector").distinct().count()) / bucket))))
    done = None
    while True:
        found = materialise(_linked(todo, others, key, k, tables if planes else 1, planes, size))
        full = found.where(F.size("links") >= wanted)
        done = full if done is None else done.unionByName(full)
        todo = materialise(todo.join(full, "vector", "left_anti"))
        if not planes or todo.isEmpty():
            return done
        planes //= 2


def _linked(queries: DataFrame, others: DataFrame, key: str, k: int, tables: int, planes: int, size: int) -> DataFrame:
    normals = np.random.default_rng(5).standard_normal((size, tables * planes))

    @F.pandas_udf("array<long>")
    def buckets(rows: pd.Series) -> pd.Series:
        sides = (np.stack(rows.to_numpy()) @ normals > 0).reshape(len(rows), tables, planes) if len(rows) else np.zeros((0, tables, planes))
        codes = sides @ (1 << np.arange(planes, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << planes)
        return pd.Series(list(codes.astype(np.int64)), dtype=object)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = {"vector": [], "key": [], "cosine": []}
        if len(left) and len(right):
            there, keys = np.stack(right["vector"].to_numpy()), right[key].to_numpy()
            for at in range(0, len(left), 256):
                own = left["vector"].iloc[at:at + 256]
                cosines = np.stack(own.to_numpy()) @ there.T
                best = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
                for vector, row, scores in zip(own, best, cosines):
                    out["vector"] += [vector] * len(row)
                    out["key"] += keys[row].tolist()
                    out["cosine"] += scores[row].tolist()
        return pd.DataFrame({c: pd.Series(v, dtype=object) for c, v in out.items()})

    left, right = (materialise(df.withColumn("bucket", F.explode(buckets("vector")))) for df in (queries, others))
    n_left, n_right = (df.groupBy("bucket").agg(F.ceil(F.count("*") / PIECE).cast("int").alias(name))
                       for df, name in ((left, "n_left"), (right, "n_right")))
    pieces = materialise(n_left.join(n_right, "bucket"))
    of, every = (lambda n: F.pmod(F.xxhash64("vector"), F.col(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    left = left.join(pieces, "bucket").withColumn("i", of("n_left")).withColumn("j", every("n_right"))
    right = right.join(pieces, "bucket").withColumn("j", of("n_right")).withColumn("i", every("n_left"))
    at = ["bucket", "i", "j"]
    left, right = (df.select(*(F.col(c).alias(c) for c in (*at, *columns))) for df, columns in ((left, ["vector"]), (right, [key, "vector"])))
    pairs = (left.groupBy(*at).cogroup(right.groupBy(*at))
             .applyInPandas(compare, "vector array<double>, key long, cosine double"))
    pairs = pairs.groupBy("vector", "key").agg(F.max("cosine").alias("cosine"))
    best = top_k(pairs, "vector", [F.col("cosine").desc(), F.col("key")], k)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "key")))
    return best.groupBy("vector").agg(F.transform(ordered, lambda r: r["key"]).alias("links"))
