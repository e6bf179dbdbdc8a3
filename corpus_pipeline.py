"""Cleans a corpus for training, stage by stage.

Toxic documents go first, then lines that sites repeat, then all but one of each group of
near-equal documents, then documents with benchmark passages; the rest is encoded. Each
stage reads what the one before it wrote, works on all of it and keeps the columns of the
documents table; only the last returns piece counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.llm import decontamination, fingerprints, pieces, site_lines, toxicity
from orchard.session import scratch_path
from orchard.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't find toxic."""
    lexicon = toxicity.learn_lexicon(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.where(F.col("score") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    kept = site_lines.drop_site_lines(docs)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", changed)
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-equal ones."""
    groups = fingerprints.near_duplicates(docs)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which no considerable part comes from the benchmark."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return without(docs, decontamination.judge(found).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece counts and digests of ids and decoded text per document."""
    return pieces.piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
