"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                  columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """Labelled documents to learn from: ``label`` (0 or 1) and the given document columns.

    Takes at most ``per_class`` documents of each class, the first by a hash of the id, and
    none that is held out. The choice runs on ids alone; texts are fetched for chosen ids.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))))
    chosen = None
    for value in (0, 1):
        part = (usable.where(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most 2 * per_class ids, so the broadcast is bounded
    return docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id").drop("doc_id")


def slices(texts: list[str], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most_chars`` characters (one text at least)."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_frames(counts: Mapping, key: str = "key", most_rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """A task's counts as frames of bounded size, with columns ``key`` and ``docs``."""
    for part in batched(counts.items(), most_rows):
        keys, values = zip(*part)
        yield pd.DataFrame({key: pd.Series(keys, dtype=object), "docs": values})
