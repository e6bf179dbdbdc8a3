"""Groups of near-equal documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits, each the majority over the hashes of its shingles.
Two fingerprints that differ in three bits share one of their four quarters, so distinct
fingerprints are dealt out once by each quarter: four copies, however many there are. Within
a shard they are split by their Hamming distance from a vantage point, again and again. By
the triangle inequality, a partner within ``most_bits`` of a fingerprint lies on the same
side or within ``most_bits`` of the boundary, so outer fingerprints near the boundary are
also looked up on the inner side. The pairs found are exactly the pairs within the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators.components import connected_components
from orchard.session import materialise, text_batches
from orchard.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints that a shard should have; shards of eight times as many are dealt out again.
SHARD_ROWS = 20_000
#: At most so many fingerprints are compared one by one; larger sets are split.
LEAF_ROWS = 384
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit integer; zero if it has no words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in
                          zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The id column and ``print`` (bigint) of every row; null and wordless texts have zero."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return text_batches(docs).select(F.col(id_col), of(F.col(text_col)).alias("print"))


def split_at(prints: np.ndarray) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point with the radius that halves ``prints``; None if none splits them."""
    if len(prints) < 2:
        return None
    point = prints[len(prints) // 2]
    distance = np.bitwise_count(prints ^ point).astype(np.int16)
    radius = int(np.median(distance))
    if radius >= distance.max():
        radius = int(distance.max()) - 1
    return (point, radius, distance) if radius >= 0 else None


def sides(distance: np.ndarray, radius: int, guest: np.ndarray, most_bits: int):
    """Who goes to the inner and the outer side, and who is a guest there.

    A pair that a boundary parts is looked for on the inner side only, so a resident of the
    outer side is a guest within, but none of the inner side is one without.
    """
    inner = distance <= np.where(guest | (distance > radius), radius + most_bits, radius)
    outer = distance > np.where(guest, radius - most_bits, radius)
    return inner, outer, (guest | (distance > radius))[inner], guest[outer]


def near_pairs(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``most_bits``, by a vantage-point tree."""
    todo = [(np.arange(len(prints)), np.zeros(len(prints), bool))]
    while todo:
        at, away = todo.pop()
        home = at[~away]
        if not len(home) or len(at) < 2:
            continue
        split = split_at(prints[home]) if len(home) > LEAF_ROWS else None
        if split is None:
            for part in range(0, len(home), LEAF_ROWS):
                own = home[part:part + LEAF_ROWS]
                for some in range(0, len(at), 1 << 14):
                    other = at[some:some + (1 << 14)]
                    a, b = np.nonzero(np.bitwise_count(prints[own][:, None] ^ prints[other]) <= most_bits)
                    apart = own[a] != other[b]
                    if apart.any():
                        yield own[a[apart]], other[b[apart]]
            continue
        distance = np.bitwise_count(prints[at] ^ split[0]).astype(np.int16)
        inner, outer, inner_guest, outer_guest = sides(distance, split[1], away, most_bits)
        todo += [(at[inner], inner_guest), (at[outer], outer_guest)]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after the links a-b: every position points to the smallest one of its group."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def shard_links(shard: pd.DataFrame, most_bits: int = MOST_BITS) -> pd.DataFrame:
    """Links that join what is near within a shard: one per fingerprint, not one per pair."""
    prints = shard["print"].to_numpy(np.int64).view(np.uint64)
    root = np.arange(len(prints))
    for a, b in near_pairs(prints, most_bits):
        root = join_roots(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    signed = prints.view(np.int64)
    return pd.DataFrame({"src": signed[linked], "dst": signed[root[linked]]})


def deal_shards(prints: DataFrame, most_bits: int = MOST_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Rows ``(shard, part, print)`` such that any two prints within ``most_bits`` share a shard and part.

    A fingerprint goes to one shard for each of ``most_bits + 1`` pieces of its bits, as one
    piece at least is equal in both. Where a piece has a value that very many share, the
    shard is dealt into parts by pieces of the other bits.
    """
    pieces = most_bits + 1
    first = min(16, 64 // pieces)
    second = min(16, (64 - first) // pieces)
    rows = prints.count()
    shards = max(1, min(1 << first, -(-rows // shard_rows)))

    def turned(piece: int):
        """The fingerprint with the given piece moved to its top bits."""
        by = first * (piece + 1) % 64
        return F.shiftrightunsigned("print", by).bitwiseOR(F.shiftleft("print", (64 - by) % 64))

    top = [F.struct((F.shiftrightunsigned(turned(k), 64 - first) * shards / (1 << first) + k * shards).cast("int").alias("shard"),
                    turned(k).alias("turned")) for k in range(pieces)]
    dealt = prints.select("print", F.explode(F.array(*top)).alias("to")).select("print", "to.*")
    # at most one row per shard, and there are 2^16 shards per piece at most
    large = (dealt.groupBy("shard").agg(F.count("*").alias("rows")).where(F.col("rows") > 8 * shard_rows)
             .select("shard", F.least(F.ceil(F.col("rows") / shard_rows), F.lit(1 << second)).alias("parts")))
    parts = F.array(*[(F.shiftrightunsigned("turned", k * second).bitwiseAND(F.lit((1 << second) - 1)) * F.col("parts")
                       / (1 << second) + k * F.col("parts")).cast("int") for k in range(pieces)])
    return (dealt.join(F.broadcast(large), "shard", "left")
            .select("shard", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(parts)).alias("part"), "print"))


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``(src, dst)`` whose components are those of all pairs within ``most_bits``.

    ``prints`` holds distinct fingerprints in a column ``print`` and is read more than once.
    """
    def links(shard: pd.DataFrame) -> pd.DataFrame:
        return shard_links(shard, most_bits)

    return (deal_shards(prints, most_bits, shard_rows).groupBy("shard", "part")
            .applyInPandas(links, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``print`` and ``component_id``, the smallest id reachable over near pairs.

    Texts link if their fingerprints differ in at most ``most_bits`` bits. Null and wordless
    texts share the fingerprint zero and link like any other. Repeated rows are returned as
    often as they come; an empty table gives an empty result.
    """
    printed = materialise(fingerprint_documents(docs, shingle_words, id_col, text_col))
    distinct = materialise(printed.groupBy("print").agg(F.min(id_col).alias("least")))
    roots = connected_components(near_links(distinct, most_bits))
    groups = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")))
    smallest = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = groups.join(smallest, "root").select(F.col("print").alias("own"), "component_id")
    return printed.join(groups, F.col("print") == F.col("own")).select(id_col, "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
