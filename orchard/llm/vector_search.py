"""Exact top-k inner products by a dual search of cover trees.

Vectors are put into trees whose nodes know a centre and a radius that covers all of their
vectors. A block of queries and each block of candidates have a tree of their own, and both
are searched together: no product between two nodes exceeds
``cq.cc + |cq| rc + |cc| rq + rq rc``, so a pair of nodes is passed over if that is below the
worst kth score among the node's queries. Blocks give their best k; Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orchard.sources.tables import read_table

TOP = 5
#: One vector in so many is a query.
QUERY_EVERY = 50
#: Queries sent to the tasks at a time, and candidates in a tree.
QUERY_ROWS = 8_192
TREE_ROWS = 32_768
LEAF_ROWS = 256
CHILDREN = 8


@dataclass
class Node:
    """Rows of a tree's vectors, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Nested covers: each level's centres lie far apart and its radii shrink.

    Centres are chosen farthest first, until half the radius covers all or a node has
    ``CHILDREN``; radii are measured, so the bound holds whatever the shape of the data.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    radius = float(distance.max()) * (1 + 1e-9)
    node = Node(rows, centre, radius, float(np.sqrt(centre @ centre)))
    if len(rows) <= LEAF_ROWS or radius == 0:
        return node
    nearest, group = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    at = int(distance.argmax())
    for child in range(CHILDREN):
        away = np.sqrt(((own - own[at]) ** 2).sum(axis=1))
        group[away < nearest] = child
        nearest = np.minimum(nearest, away)
        at = int(nearest.argmax())
        if nearest[at] <= radius / 2:
            break
    node.children = [cover_tree(vectors, rows[group == g]) for g in np.unique(group)]
    return node


@dataclass
class Best:
    """The best scores so far of each query, with the candidates' ids."""

    scores: np.ndarray
    ids: np.ndarray

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        top = self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        if scores.shape[1] > 4 * top:  # ties at the kth score stay in, for the order by id
            kth = -np.partition(-scores, top - 1, axis=1)[:, top - 1:top]
            some = np.flatnonzero((scores >= kth).any(axis=0))
            scores, ids = scores[:, some], ids[:, some]
        order = np.lexsort((ids, -scores), axis=1)[:, :top]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, query_tree: Node, vectors: np.ndarray, ids: np.ndarray,
           top: int = TOP) -> Best:
    """Exact best candidates of every query among ``vectors``, ties to the smaller id."""
    best = Best(np.full((len(queries), top), -np.inf), np.full((len(queries), top), np.iinfo(np.int64).max))
    todo = [(query_tree, cover_tree(vectors))]
    while todo:
        one, two = todo.pop()
        if bound(one, two) < best.scores[one.rows, -1].min():
            continue
        if not one.children and not two.children:
            scores = queries[one.rows] @ vectors[two.rows].T
            scores[query_ids[one.rows][:, None] == ids[two.rows]] = -np.inf
            best.add(one.rows, scores, ids[two.rows])
        else:
            split_two = two.children and (not one.children or two.radius >= one.radius)
            pairs = [(one, x) for x in two.children] if split_two else [(x, two) for x in one.children]
            todo += sorted(pairs, key=lambda pair: bound(*pair))  # the most promising pair comes first
    return best


def bound(one: Node, two: Node) -> float:
    """No query of one node has a higher product with any vector of the other."""
    most = one.centre @ two.centre + one.norm * two.radius + two.norm * one.radius + one.radius * two.radius
    return float(most + 1e-9 * abs(most) + 1e-6)


def whole_numbers(vector: Column, factor: int = 256) -> Column:
    """``floor(factor * x)`` of every component, as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def usable(vector: Column) -> Column:
    """False for null vectors and for those with null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` best candidates of every query.

    Candidates are all rows but those with the query's own id. Scores are exact for
    whole-number components whose products stay below 2^53. Unusable vectors and rows without
    an id take no part; rows that repeat an id are queries and candidates of their own.
    Only vectors of equal length are compared. Fewer candidates give fewer rows; an empty table
    gives none. Queries go to the tasks in blocks of ``QUERY_ROWS``, each of
    which is searched in one pass over the candidates.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("vector"), is_query.alias("asks"))
    asks = rows.where("asks").select("vec_id", "vector")
    blocks = asks.count() // QUERY_ROWS + 1
    schema = "query long, query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        some = asks.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        some["query"] = np.arange(len(some)) * blocks + block
        if len(some):
            found = found.unionByName(rows.select("vec_id", "vector").mapInPandas(searcher(spark, some, top), schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def searcher(spark: SparkSession, queries: pd.DataFrame, top: int):
    """A function that searches a partition's candidates for a block of queries."""
    groups = {}
    for size, own in queries.groupby(queries["vector"].map(len)):
        matrix = np.array(own["vector"].tolist(), float).reshape(len(own), size)
        groups[size] = (matrix, own["vec_id"].to_numpy(np.int64), own["query"].to_numpy(np.int64), cover_tree(matrix))
    shared = spark.sparkContext.broadcast(groups)

    def best(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for size, own in rows.groupby(rows["vector"].map(len)):
            if size not in shared.value:
                continue
            matrix, query_ids, numbers, tree = shared.value[size]
            vectors = np.array(own["vector"].tolist(), float).reshape(len(own), size)
            result = search(matrix, query_ids, tree, vectors, own["vec_id"].to_numpy(np.int64), top)
            found = np.isfinite(result.scores)
            times = found.sum(axis=1)
            yield pd.DataFrame({"query": np.repeat(numbers, times), "query_id": np.repeat(query_ids, times),
                                "vec_id": result.ids[found], "score": result.scores[found].astype(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= TREE_ROWS:
                yield from best(pd.concat(held))
                held, size = [], 0
        if size:
            yield from best(pd.concat(held))

    return run


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
