"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orchard.session import materialise


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``(node, root)`` per linked node; the root is the smallest node of its component.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node in sight. Components turn into stars in a
    number of rounds that grows with the logarithm of their size. Each round joins tables
    of links; no node's neighbours are gathered in one place. Rounds are checkpointed.
    """
    stars = materialise(_oriented(links.select(F.col(src).alias("node"), F.col(dst).alias("root"))))
    mark = _mark(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
        larger = (both.join(least, F.col("node") == F.col("centre")).where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")))
        stars = materialise(_oriented(larger))
        least = stars.groupBy("node").agg(F.min("root").alias("least")).withColumnRenamed("node", "centre")
        smaller = (stars.join(least, F.col("node") == F.col("centre"))
                   .select(F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("root")),
                                             F.struct(F.col("root").alias("node"), F.col("least").alias("root")))))
                   .select("col.*"))
        stars = materialise(_oriented(smaller))
        before, mark = mark, _mark(stars)
        if mark == before:
            break
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from a larger to a smaller node."""
    return (links.where("node <> root")
            .select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct())


def _mark(links: DataFrame) -> tuple:
    """Changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                           F.bit_xor(F.xxhash64("root", "node"))).first())
