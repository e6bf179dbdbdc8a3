"""Deals documents into shards of equal size by vector bin packing.

Shards should need the same disk space, the same training steps and the same number of
reads, so bytes, tokens and rows are balanced jointly. Equal texts stay together: each
group of copies is one item with three loads, placed where the dot product of its loads
with the shards' residual capacity is highest, among shards with room for it.

Groups are packed in descending order. The few that hold more than one part in
``SHARD_STEPS`` of a shard come first, one by one. They leave residual capacities; all other
groups are dealt into many small packings, each with its share of these, which run side by
side. A group too large for a shard is split into as few pieces as fit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orchard.session import materialise
from orchard.sources.tables import read_table

SHARDS = 16
#: Loads in the order of their weight; shards get equal amounts of the first above all.
LOADS = ("size", "n_tokens", "n_rows")
#: How far a shard may be filled beyond its share of each load.
SLACK = (0.0005, 0.02, 0.02)
ORDER_WEIGHTS = (1, 0.5, 0.5)
#: Groups with more than one part in so many of a shard are placed before all others.
SHARD_STEPS = 1_250
#: Groups of a packing that runs beside others, about.
PACKING_GROUPS = 2_000


def place(items: np.ndarray, room: np.ndarray, total: np.ndarray, first: int = 0) -> np.ndarray:
    """The shard of each item; ``room`` (shards x loads) shrinks by what they take.

    ``items`` (items x loads) come in the order of placing. ``total`` is what a full shard
    holds; ties go round from shard ``first`` on.
    """
    turn = np.roll(np.arange(len(room)), -first)
    left = (room / total)[turn]
    slack = np.array(SLACK)
    out = np.empty(len(items), np.int64)
    for i, item in enumerate(items / total):
        after = left - item + slack
        fits = after.min(axis=1) >= 0
        if not fits.any():
            fits = after[:, 0] >= 0
        if fits.any():
            best = np.where(fits, left @ item, -np.inf).argmax()
        else:
            best = left[:, 0].argmax()
        left[best] -= item
        out[i] = best
    room[turn] = left * total
    return turn[out]


def descending(groups: pd.DataFrame, total: np.ndarray) -> pd.DataFrame:
    """Groups by their greatest load, as a share of ``total``, the largest first.

    Tokens and rows count half, so that what comes last is small in bytes, which matter most.
    """
    greatest = (groups[list(LOADS)].to_numpy(float) / total * ORDER_WEIGHTS).max(axis=1)
    return groups.assign(greatest=greatest).sort_values(["greatest", "group", "piece"], ascending=[False, True, True])


def pack_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``group, piece, shard`` for rows of ``group, piece`` and their ``LOADS``."""
    spark = groups.sparkSession
    sums = groups.agg(F.count("*"), *(F.sum(c).cast("double") for c in LOADS)).first()
    total = np.maximum(1e-9, np.array(sums[1:], float)) / shards if sums[0] else np.ones(len(LOADS))
    room = np.tile(total, (shards, 1))
    share = F.greatest(*(F.col(c) / float(t) for c, t in zip(LOADS, total)))
    # each load has at most shards * SHARD_STEPS groups of that share
    large = descending(groups.where(share > 1 / SHARD_STEPS).toPandas(), total)
    large["shard"] = place(large[list(LOADS)].to_numpy(float), room, total)
    placed = spark.createDataFrame(large[["group", "piece", "shard"]], "group string, piece int, shard int")
    room = np.maximum(room, 0)
    packings = sums[0] // PACKING_GROUPS + 1

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        loads = own[list(LOADS)].to_numpy(float).sum(axis=0)
        rest = room * (loads / np.maximum(1e-9, room.sum(axis=0)))
        full = np.maximum(1e-9, loads / shards)
        own = descending(own, full)
        own["shard"] = place(own[list(LOADS)].to_numpy(float), rest, full, int(own["packing"].iloc[0]) % shards)
        return own[["group", "piece", "shard"]]

    small = groups.where(share <= 1 / SHARD_STEPS).withColumn("packing", F.pmod(F.xxhash64("group"), F.lit(packings)))
    return placed.unionByName(small.groupBy("packing").applyInPandas(pack, "group string, piece int, shard int"))


def pack_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    ``docs`` has a column ``group`` that copies share, and the loads ``size`` and ``n_tokens`` of each row.
    Shards hold equal amounts of ``size`` up to a fraction of a percent, unless single rows are larger
    than that; tokens and rows are balanced as far as this allows. Repeated rows and null ids get
    slots of their own; an empty table gives an empty result. Columns named ``shard`` or ``slot`` are
    replaced.
    """
    # copies of one text may be a third of all rows: they are dealt out by a part of the id's hash
    salts = 4 * shards
    docs = docs.drop("shard", "slot").withColumn("__salt", F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int"))
    cells = materialise(docs.groupBy("group", "__salt").agg(
        F.sum("size").alias("size"), F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")))
    total = cells.agg(*(F.sum(c).alias(c) for c in LOADS)).first()
    share = F.greatest(*(F.col(c) * shards / float(total[c] or 1) for c in LOADS))
    groups = cells.groupBy("group").agg(*(F.sum(c).alias(c) for c in LOADS))
    # at most one group per shard and load is larger than a shard
    pieces = F.broadcast(groups.where(share > 1).select("group", F.ceil(share).cast("int").alias("pieces")))
    cells = cells.join(pieces, "group", "left").withColumn("piece", F.coalesce(F.col("__salt") % F.col("pieces"), F.lit(0)))
    packed = pack_groups(materialise(cells.groupBy("group", "piece").agg(*(F.sum(c).alias(c) for c in LOADS))), shards)
    of_cell = cells.select("group", "__salt", "piece").join(materialise(packed), ["group", "piece"]).drop("piece")
    return number_slots(docs.join(of_cell, ["group", "__salt"]).drop("__salt"), id_col)


def number_slots(docs: DataFrame, id_col: str) -> DataFrame:
    """``slot`` for rows with a ``shard``: numbered within parts of the shard, after those before them."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("__part", F.pmod(F.xxhash64(F.lit(1), F.col(id_col)), F.lit(parts)).cast("int"))
    docs = materialise(docs)
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.groupBy("shard", "__part").agg(F.count("*").alias("rows"))
              .select("shard", "__part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy("shard", "__part").orderBy(id_col)
    return (docs.withColumn("slot", F.row_number().over(within) - 1).join(F.broadcast(starts), ["shard", "__part"])
            .withColumn("slot", F.col("slot") + F.col("__start")).drop("__part", "__start"))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with what packing needs: ``group``, a digest of the text, ``size`` in bytes plus one, and ``n_tokens``.

    A null text has no bytes and no tokens, like an empty one, and shares its group.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.length(text) - F.length(F.translate(text, " \n", "")) + 1
    return docs.withColumns({"group": F.md5(text), "size": F.octet_length(text).cast("long") + 1,
                             "n_tokens": words.cast("long")})


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with near-equal bytes in each shard."""
    docs = read_table(spark, folder, "documents")
    sized = measure(docs.select("doc_id", "text")).withColumn(
        "text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))).drop("text")
    return pack_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
