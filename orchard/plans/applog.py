"""App-log jobs over app_log_json: parsing with quarantine, flattening, and batch forms of the
streamed event table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources import applog as A
from orchard.sources.tables import read_table


def app_log_parse(spark: SparkSession, base: str) -> DataFrame:
    return A.parse_app_lines(read_table(spark, base, "app_log_json"))


def app_log_parse_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of valid and rejected lines."""
    return app_log_parse(spark, base).groupBy("valid").agg(F.count(F.lit(1)).alias("lines"))


def app_log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines with their raw text, for the quarantine table."""
    return app_log_parse(spark, base).where(~F.col("valid")).select("log_offset", "received_at", "raw")


def app_events(spark: SparkSession, base: str) -> DataFrame:
    """The clean event table (one row per event_id, smallest log_offset), computed in batch."""
    return A.first_per_event(app_log_parse(spark, base))


def app_log_flatten(spark: SparkSession, base: str) -> DataFrame:
    return A.flatten_tags(app_events(spark, base))
