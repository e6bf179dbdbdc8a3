"""Co-occurrence pairs by a skew-aware self-join.

Similarity between items (or users) comes from a self-join on the other axis: every key
(a user, or a movie) that holds both ``a`` and ``b`` contributes one pair row. The number
of pair rows a key produces is quadratic in its degree, so one heavy key (a crawler
account, a blockbuster movie) would otherwise put all of its pairs into a single task.

:func:`pair_rows` splits such keys: a key with degree ``d`` has its items dealt into
``s = ceil(d / hot_degree)`` parts by a hash, and every part meets every other in a cell of its
own. No cell has more than about ``hot_degree`` squared pairs, however large the key; light
keys (``s = 1``) are not replicated at all. Pair statistics are summed by ``groupBy(a, b)``,
which Spark pre-aggregates map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_DEGREE = 2000


def pair_rows(df: DataFrame, key: str, item: str, values: list[str] | None = None,
              hot_degree: int = HOT_DEGREE) -> DataFrame:
    """All (a, b) item pairs with a < b sharing a key, with ``values`` suffixed _a / _b.

    ``df`` must hold at most one row per (key, item).
    """
    values = values or []
    deg = df.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
    parts = F.ceil(F.col("_deg") / F.lit(hot_degree)).alias("_parts")
    dealt = df.join(deg.select(key, parts), key).withColumn("_own", F.pmod(F.xxhash64(F.col(item)), F.col("_parts")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))
    left = dealt.select(F.col(key), F.col(item).alias("a"), *[F.col(v).alias(f"{v}_a") for v in values],
                        F.col("_own").alias("_row"), others.alias("_column"))
    right = dealt.select(F.col(key), F.col(item).alias("b"), *[F.col(v).alias(f"{v}_b") for v in values],
                         others.alias("_row"), F.col("_own").alias("_column"))
    return left.join(right, [key, "_row", "_column"]).where(F.col("a") < F.col("b")).drop("_row", "_column")
