"""Phrases whose words stand together far more often than chance would have it.

Words are numbered by frequency, and pairs of neighbouring numbers are counted in tiles:
those of the commonest words in one dense array by direct address, all others as sorted
coordinates with counts. The frequent pairs are then numbered by frequency themselves, so
that a phrase of three words is a pair of overlapping pairs, one of four a pair of those, and
so on. A phrase can't be more frequent than its parts, so pairs with an unnumbered part are
left out.

Only the ``NUMBERED`` most frequent phrases of each length get numbers, which bounds what
tasks are sent. For the rest a bitmap of fixed size tells which texts may be frequent, and
phrases with such a part are counted by their words. Their counts are as exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.llm.common import slices
from orchard.operators.ranking import top_k
from orchard.session import materialise, text_batches
from orchard.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
MOST_PHRASES = 2_000
#: A phrase is part of a longer one that has at least this share of its occurrences, in percent.
COVERED_FROM = 100

#: Phrases of one length, in all languages, that get numbers.
NUMBERED = 300_000
BITMAP_BITS = 1 << 25
#: Side of the dense tile.
TILE = 1_024
#: Coordinates or words that a task gathers before it hands on their counts.
TASK_ROWS = 4_000_000
TASK_WORDS = 500_000
#: Stands between pieces of text; no UTF-8 text has this byte.
BREAK = b"\xff"
FOLD = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(texts: list[str]) -> list[bytes]:
    """Words of the texts in UTF-8, A-Z in lower case, with ``BREAK`` between pieces."""
    joined = "\n".join(texts).encode().translate(FOLD)
    return (joined.replace(BREAK, b" \xff ") + b" \xff").split()


def by_language(batch: pd.DataFrame) -> Iterator[tuple[str, list[str]]]:
    for language, own in batch.groupby("lang"):
        for part in slices([t for t in own["text"] if t]):
            yield language, part


@dataclass
class Level:
    """Numbers of the frequent phrases of one length in one language, the most frequent first."""

    words: dict[bytes, int] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    numbers: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One integer per pair of numbers, -1 if one of them is missing."""
    return np.where((left < 0) | (right < 0), -1, left << 32 | right)


def numbered(codes: np.ndarray, level: Level) -> np.ndarray:
    """The numbers of pairs, -1 for those without."""
    if not len(level.pairs):
        return np.full(len(codes), -1)
    at = np.searchsorted(level.pairs, codes)
    at[at == len(level.pairs)] = 0
    return np.where(level.pairs[at] == codes, level.numbers[at], -1)


class PairCounts:
    """Counts of pair codes, gathered over many texts in sorted order."""

    def __init__(self):
        self.codes, self.counts, self.size = [], [], 0

    def add(self, codes: np.ndarray) -> None:
        left, right = codes >> 32, codes & 0xFFFFFFFF
        dense = (left < TILE) & (right < TILE)
        tile = np.bincount(left[dense] * TILE + right[dense], minlength=TILE * TILE)
        cells = np.flatnonzero(tile)
        sparse, counts = np.unique(codes[~dense], return_counts=True)
        self.keep(np.concatenate([cells // TILE << 32 | cells % TILE, sparse]), np.concatenate([tile[cells], counts]))

    def keep(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.codes.append(codes)
        self.counts.append(counts)
        self.size += len(codes)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All codes with their counts; nothing is left behind."""
        codes, counts = np.concatenate(self.codes), np.concatenate(self.counts)
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        self.__init__()
        return codes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` of single words; the row without a phrase counts all words."""
    def frames(counts: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for language, own in counts.items():
            total = sum(own.values()) - own.pop(BREAK, 0)
            yield pd.DataFrame({"lang": [language], "phrase": [None], "n": [total]})
            words = list(own)
            for at in range(0, len(words), 100_000):
                part = words[at:at + 100_000]
                yield pd.DataFrame({"lang": language, "phrase": [w.decode() for w in part], "n": [own[w] for w in part]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for language, texts in by_language(batch):
                counts.setdefault(language, Counter()).update(tokens(texts))
                if sum(map(len, counts.values())) >= TASK_WORDS:
                    yield from frames(counts)
                    counts = {}
        yield from frames(counts)

    return (docs.mapInPandas(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def count_pairs(docs: DataFrame, levels: list[dict[str, Level]], bitmaps: list[bytes | None]) -> DataFrame:
    """Counts of phrases one word longer than those of the last level.

    Rows carry the numbers ``a`` and ``b`` of the phrase without its last and its first word,
    or the ``phrase`` itself if one of these has no number but may be frequent.
    """
    sent = docs.sparkSession.sparkContext.broadcast((levels, bitmaps))
    size = len(levels) + 1

    def frame(language: str, counts: PairCounts) -> Iterator[pd.DataFrame]:
        codes, n = counts.merge()
        for at in range(0, len(codes), 500_000):
            part = codes[at:at + 500_000]
            yield pd.DataFrame({"lang": language, "a": part >> 32, "b": part & 0xFFFFFFFF, "phrase": None,
                                "n": n[at:at + 500_000]})

    def spelt(language: str, counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"lang": language, "a": -1, "b": -1, "phrase": list(counts), "n": list(counts.values())})

    def unnumbered(words: list[bytes], last: np.ndarray, bitmap: bytes | None) -> Iterator[str]:
        """Phrases of which a part has no number, but both may be frequent."""
        def may_be(at: int) -> bool:
            if last[at] >= 0:
                return True
            part = words[at:at + size - 1]
            return BREAK not in part and in_bitmap(bitmap, b" ".join(part))

        for at in np.flatnonzero((last[:-1] < 0) | (last[1:] < 0)):
            if may_be(at) and may_be(at + 1):
                yield b" ".join(words[at:at + size]).decode()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels, bitmaps = sent.value
        pairs: dict[str, PairCounts] = {}
        rest: dict[str, Counter] = {}
        for batch in batches:
            for language, texts in by_language(batch):
                words = tokens(texts)
                known = levels[0].get(language, Level()).words
                last = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
                for level in levels[1:]:
                    last = numbered(pair_codes(last[:-1], last[1:]), level.get(language, Level()))
                codes = pair_codes(last[:-1], last[1:])
                own = pairs.setdefault(language, PairCounts())
                own.add(codes[codes >= 0])
                if own.size >= TASK_ROWS:
                    own.keep(*own.merge())
                    if own.size >= TASK_ROWS // 2:
                        yield from frame(language, own)
                if bitmaps[-1]:
                    counts = rest.setdefault(language, Counter())
                    counts.update(unnumbered(words, last, bitmaps[-1]))
                    if len(counts) >= TASK_WORDS:
                        yield spelt(language, rest.pop(language))
        for language, own in pairs.items():
            if own.size:
                yield from frame(language, own)
        for language, counts in rest.items():
            yield spelt(language, counts)

    return (docs.mapInPandas(count, "lang string, a long, b long, phrase string, n long")
            .groupBy("lang", "a", "b", "phrase").agg(F.sum("n").alias("n")))


def in_bitmap(bitmap: bytes | None, phrase: bytes) -> bool:
    bit = crc32(phrase) % BITMAP_BITS
    return bitmap is not None and bool(bitmap[bit >> 3] >> (bit & 7) & 1)


def bitmap_of(phrases: DataFrame) -> bytes | None:
    """A bitmap with a bit for each text in column ``phrase``; None if there are none."""
    rows = (phrases.select(F.crc32(F.encode("phrase", "UTF-8")).alias("hash"))
            .selectExpr(f"cast(hash % {BITMAP_BITS} div 64 as int) as at", "shiftleft(1L, cast(hash % 64 as int)) as bits")
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())  # BITMAP_BITS / 64 rows at most
    if rows.empty:
        return None
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[rows["at"]] = rows["bits"]
    return bitmap.tobytes()


def frequent_phrases(docs: DataFrame, most_words: int, least_count: int, numbers: int) -> tuple[DataFrame, DataFrame]:
    """``lang, size, phrase, n`` of all phrases with ``least_count`` occurrences, and ``lang, total``."""
    counted = materialise(count_words(docs).where((F.col("n") >= least_count) | F.col("phrase").isNull()))
    totals = counted.where("phrase is null").select("lang", F.col("n").alias("total"))
    found = [counted.where("phrase is not null").select("lang", F.lit(1).alias("size"), "phrase", "n",
                                                        F.lit(0).alias("a"), F.lit(0).alias("b"))]
    levels, bitmaps = [], []
    while len(found) < most_words:
        last = found[-1]
        # numbers are given by pairs of numbers, so a phrase counted by its words gets none
        head = (last.where("a >= 0").orderBy(F.desc("n"), "lang", "phrase").limit(numbers)
                .select("lang", "phrase", "a", "b").toPandas())
        head["number"] = head.groupby("lang").cumcount()
        levels.append({language: number_level(own, words=not levels) for language, own in head.groupby("lang")})
        known = docs.sparkSession.createDataFrame(head[["lang", "phrase", "number"]], "lang string, phrase string, number long")
        bitmaps.append(bitmap_of(last.join(F.broadcast(known), ["lang", "phrase"], "left_anti")))
        if head.empty and not bitmaps[-1]:
            break
        pairs = count_pairs(docs, levels, bitmaps).where(F.col("n") >= least_count)
        left = F.broadcast(known.select("lang", F.col("number").alias("a"), F.col("phrase").alias("start")))
        right = F.broadcast(known.select("lang", F.col("number").alias("b"), F.substring_index("phrase", " ", -1).alias("end")))
        spelt = F.coalesce("phrase", F.concat_ws(" ", "start", "end"))
        found.append(materialise(pairs.join(left, ["lang", "a"], "left").join(right, ["lang", "b"], "left")
                                 .select("lang", F.lit(len(found) + 1).alias("size"), spelt.alias("phrase"), "n", "a", "b")))
    return reduce(DataFrame.unionByName, found).drop("a", "b"), totals


def number_level(own: pd.DataFrame, words: bool) -> Level:
    if words:
        return Level({w.encode(): n for w, n in zip(own["phrase"], own["number"])})
    codes = own["a"].to_numpy(np.int64) << 32 | own["b"].to_numpy(np.int64)
    order = np.argsort(codes)
    return Level({}, codes[order], own["number"].to_numpy(np.int64)[order])


def score_phrases(frequent: DataFrame, totals: DataFrame, covered_from: int = COVERED_FROM) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases that no longer one covers.

    A phrase of ``a`` occurrences scores 1000 * a * n / (l * r), rounded down, at its weakest cut;
    ``l`` and ``r`` are the occurrences of the parts before and after it, ``n`` those of all words.
    """
    words = F.split("phrase", " ")
    longer = frequent.where("size > 1").withColumn("words", words)
    counts = frequent.select("lang", "phrase", F.col("n").alias("of"))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", "size",
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("of").alias(name))
        cuts = cuts.join(part, ["lang", side])
    exact = "(1000 * cast(a as decimal(15, 0)) * cast(total as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    scored = (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("weakest")))
    within = (longer.where("size > 2")
              .select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
              .select("lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
              .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"))
              .agg(F.max("n").alias("most")))
    covered = F.coalesce(100 * F.col("most") >= covered_from * F.col("a"), F.lit(False))
    return (scored.join(within, ["lang", "phrase"], "left").where(~covered)
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = MOST_WORDS,
                 least_count: int = LEAST_COUNT, covered_from: int = COVERED_FROM, numbers: int = NUMBERED) -> DataFrame:
    """All phrases of 2 to ``most_words`` words with ``least_count`` occurrences, scored.

    Phrases don't reach over punctuation marks or line ends. Languages are counted apart; a null
    language is ``und``. Null and empty texts have no words, repeated rows count again, other
    columns are ignored, and an empty table gives an empty result.
    """
    own = text_batches(docs).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return score_phrases(*frequent_phrases(own, most_words, least_count, numbers), covered_from)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    found = mine_phrases(read_table(spark, folder, "documents"))
    best = top_k(found, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], MOST_PHRASES)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
