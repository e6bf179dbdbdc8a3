"""Spelling variants: words one letter apart, each pointing to its commonest neighbour.

Comparing all words with all others is out of the question, so every word's neighbourhood is
generated instead: each letter deleted, each letter replaced. Nearly all of these strings are
no words. A Bloom filter per word length, sent to every task, tells so at once; only what
passes is shuffled to an exact join with the vocabulary, which removes false positives. An
inserted letter is a deleted one seen from the other word.

A filter consists of 64-bit blocks. A word sets five bits of one block, so a probe reads
memory once. The filters of all lengths together never exceed ``FILTER_BYTES``; a vocabulary
too large for that makes them let more through, which costs time but no results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orchard.llm.common import count_frames, slices
from orchard.session import materialise, text_batches

#: Words are runs of these letters, with A-Z in lower case.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = re.compile(f"[{LETTERS}]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least so many times as common as its variant.
LEAST_RATIO = 2

FILTER_BYTES = 32 << 20
WORDS_PER_BLOCK = 2
#: Distinct words that a task counts before it hands them on.
TASK_WORDS = 500_000
#: Words whose neighbourhoods one task generates, about.
PROBE_WORDS = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. Null and empty texts have no words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices([t for t in batch["text"] if t]):
                counts.update(RUN.findall("\n".join(part).encode().translate(LOWER).decode()))
                if len(counts) >= TASK_WORDS:
                    yield from count_frames(counts, "word")
                    counts = Counter()
        yield from count_frames(counts, "word")

    found = text_batches(docs).select(F.col(text_col).alias("text")).mapInPandas(count, "word string, docs long")
    return found.groupBy("word").agg(F.sum("docs").alias("n"))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    """The factor of each letter in a word's hash, the sum of letter times factor."""
    return np.cumprod(np.full(length, BASE, np.uint64), dtype=np.uint64)


def blocks_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block that each hash falls into, and its bits there."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros_like(mixed)
    for at in range(0, 30, 6):
        bits |= np.uint64(1) << (mixed >> np.uint64(at) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def by_length(words: pd.Series) -> Iterator[tuple[int, list[str]]]:
    for length, part in words.groupby(words.str.len()):
        yield int(length), part.tolist()


def build_filters(words: DataFrame, most_bytes: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length among the distinct words in column ``word``."""
    lengths = words.groupBy(F.length("word").alias("length")).count().toPandas()
    wanted = np.ceil(lengths["count"] / WORDS_PER_BLOCK)
    room = min(1.0, most_bytes / 8 / max(1.0, wanted.sum()))
    sizes = {int(length): max(1, int(n * room)) for length, n in zip(lengths["length"], wanted)}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in by_length(batch["word"]):
                block, bits = blocks_and_bits(letter_codes(own) @ powers(length), sizes[length])
                yield pd.DataFrame({"length": length, "block": block, "bits": bits.view(np.int64)})

    set_bits = (words.select("word").mapInPandas(place, "length int, block long, bits long")
                .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas())  # most_bytes / 8 rows at most
    filters = {length: np.zeros(n, np.uint64) for length, n in sizes.items()}
    for length, own in set_bits.groupby("length"):
        filters[int(length)][own["block"]] = own["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def passes(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which hashes the filter ``own`` may hold."""
    block, bits = blocks_and_bits(hashes, len(own))
    return own[block] & bits == bits


def edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str, bool]]:
    """Equally long words, strings one edit away that pass a filter, and whether a letter was deleted."""
    length = len(words[0])
    codes, factor = letter_codes(words), powers(length)
    terms = codes * factor
    total = terms.sum(axis=1, dtype=np.uint64)
    letters = letter_codes(list(LETTERS))[:, 0]
    if length - 1 in filters:
        before = np.zeros(len(words), np.uint64)
        after = codes[:, 1:] @ factor[:-1]
        for at in range(length):
            hit = passes(before + after, filters[length - 1])
            if at:  # the same string results if this letter equals the one before
                hit &= codes[:, at] != codes[:, at - 1]
            for i in np.flatnonzero(hit):
                yield words[i], words[i][:at] + words[i][at + 1:], True
            before += terms[:, at]
            if at + 1 < length:
                after -= codes[:, at + 1] * factor[at]
    for at in range(length):
        changed = (total - terms[:, at])[:, None] + letters * factor[at]
        for i, x in zip(*np.nonzero(passes(changed, filters[length]) & (codes[:, at, None] != letters))):
            yield words[i], words[i][:at] + LETTERS[x] + words[i][at + 1:], False


def near_words(words: DataFrame, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """Both directions of every pair of words that one edit parts: ``word, n, near, near_n``."""
    spark = words.sparkSession
    filters = spark.sparkContext.broadcast(build_filters(words, most_bytes))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = dict(zip(batch["word"], batch["n"]))
            for _, own in by_length(batch["word"]):
                found = pd.DataFrame(edits(own, filters.value), columns=["word", "near", "shorter"])
                found.insert(1, "n", found["word"].map(counts).astype("int64"))
                yield found

    tasks = max(spark.sparkContext.defaultParallelism, words.count() // PROBE_WORDS)
    probed = (words.repartition(tasks, "word")
              .mapInPandas(probe, "word string, n long, near string, shorter boolean"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    both = F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))
    return probed.join(known, "near").select(F.inline(both))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` leads to.

    Counts at least double with each step, so chains are short; every round halves them.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialise(roots.join(further, "root", "left"))
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT, least_ratio: float = LEAST_RATIO,
                   filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every word of the texts with the word that it is probably a variant of.

    Words have at least ``least_length`` letters and ``least_count`` occurrences ``n``.
    ``n_near`` counts the words that one inserted, deleted or replaced letter makes of them.
    The commonest of these (of equals the first in code-point order) is the word's ``form``
    if it occurs ``least_ratio`` times as often, ``form_n`` times; else both are null.
    ``root`` ends the chain of forms; it is the word itself if it has none.

    Repeated rows count again; null and empty texts have no words; other columns are ignored;
    an empty table gives an empty result.
    """
    words = materialise(count_words(docs, text_col)
                        .where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= least_ratio * F.col("n")
    formed = materialise(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    return formed.join(follow(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
