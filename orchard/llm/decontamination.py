"""Benchmark passages inside documents, found by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words. A document contains a window
only if it contains all of its shingles, so one of them is enough to look for: the rarest
in the corpus, the window's prefix in an order by rarity. Where a document has it, the
shingle's position in the window gives the only place where the window can start; the
document must reach far enough on both sides, and the words are then compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.llm.common import count_frames
from orchard.session import scratch_path, text_batches
from orchard.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Benchmark text that is searched for at a time, in characters (some 300 MB in memory).
BLOCK_CHARS = 4_000_000
#: A document is contaminated if at least one in so many of its words is hit.
WORDS_PER_HIT = 20
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS).split()


def shingles(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(size)))


class Windows:
    """The distinct windows of a block of items, with the items that each one stands in."""

    def __init__(self, items: list[tuple[str, str]], window_words: int = WINDOW_WORDS):
        found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            for window in shingles(words, min(window_words, len(words))) if words else ():
                found[window].add(item_id)
        self.items = {window: sorted(ids) for window, ids in found.items()}
        self.sizes = sorted({min(SHINGLE_WORDS, len(w)) for w in found})
        self.shingles = {s for w in found for s in shingles(w, min(SHINGLE_WORDS, len(w)))}
        self.prefixes: dict[tuple[bytes, ...], list[tuple[int, tuple[bytes, ...]]]] = {}

    def order(self, documents_with: dict[tuple[bytes, ...], int]) -> None:
        """Choose each window's rarest shingle as its prefix."""
        prefixes = defaultdict(list)
        for window in self.items:
            parts = list(shingles(window, min(SHINGLE_WORDS, len(window))))
            at = min(range(len(parts)), key=lambda i: (documents_with.get(parts[i], 0), parts[i], i))
            prefixes[parts[at]].append((at, window))
        self.prefixes, self.shingles = dict(prefixes), set()

    def count(self, texts: Iterator[str | None]) -> Counter:
        """Number of texts that hold each shingle of the windows."""
        counts: Counter = Counter()
        for text in texts:
            words = words_of(text)
            for size in self.sizes:
                counts.update(self.shingles.intersection(shingles(words, size)))
        return counts

    def search(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Number of words; starts and ends of the runs hit, in turn; ids of the items found."""
        words = words_of(text)
        runs, items = [], set()
        for size in self.sizes:
            if self.prefixes.keys().isdisjoint(shingles(words, size)):
                continue
            for i, shingle in enumerate(shingles(words, size)):
                for offset, window in self.prefixes.get(shingle, ()):
                    start, end = i - offset, i - offset + len(window)
                    if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                        runs.append((start, end))
                        items.update(self.items[window])
        return len(words), [x for run in merged(runs) for x in run], sorted(items)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of word positions as disjoint ones in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> list[DataFrame]:
    """The benchmark in blocks of bounded text, each to be fetched on its own."""
    texts = items.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    return [texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own per row, ``__row``, written so that every later read finds the same."""
    path = scratch_path(docs.sparkSession, "numbered-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def searcher(windows: Broadcast) -> Callable:
    """A column function that looks for a block's windows in texts."""
    @F.pandas_udf("n_words long, runs array<int>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([windows.value.search(t) for t in texts], columns=["n_words", "runs", "items"])

    return search


def find_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit`` (words inside a window found) and ``items``.

    ``items`` are the ids, as text in order, of the items with a window in the document; rows
    of one item count together, rows without id or text not at all. Items shorter than a
    window are one window; null and empty texts have no words. Document ids may repeat or be
    null. The corpus is read twice per block of the benchmark: to count and to search.
    """
    context = text_batches(docs).sparkSession.sparkContext
    blocks, keys, found = item_blocks(items, item_col, item_text_col), [id_col], []
    if len(blocks) > 1:  # ids can't tell which results of the blocks belong to one row
        docs, keys = numbered(docs.select(id_col, text_col)), ["__row", id_col]
    for texts in blocks:
        block = [tuple(row) for row in texts.collect()]
        windows = context.broadcast(Windows(block, window_words))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts: Counter = Counter()
            for batch in batches:
                counts.update(windows.value.count(batch["text"]))
            yield from count_frames({b" ".join(s): n for s, n in counts.items()}, "shingle")

        counted = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "shingle binary, docs long")
                   .groupBy("shingle").agg(F.sum("docs")).collect())  # no more rows than the block has shingles
        ordered = Windows(block, window_words)
        ordered.order({tuple(bytes(s).split(b" ")): n for s, n in counted})
        search = searcher(context.broadcast(ordered))
        found.append(docs.select(*keys, search(F.col(text_col)).alias("found")).select(*keys, "found.*"))
    result = found[0]
    if len(found) > 1:
        for part in found[1:]:
            result = result.unionByName(part)
        result = result.groupBy(*keys).agg(  # a row per block
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))

    @F.pandas_udf("long")
    def words_hit(runs: pd.Series) -> pd.Series:
        pairs = (np.asarray(x, np.int64).reshape(-1, 2).tolist() for x in runs)
        return pd.Series([sum(b - a for a, b in merged([tuple(p) for p in x])) for x in pairs], dtype="int64")

    return result.select(id_col, "n_words", words_hit("runs").alias("n_hit"), "items")


def judge(found: DataFrame) -> DataFrame:
    """Adds ``contaminated``: enough of a document's words are hit."""
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found."""
    found = judge(find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
