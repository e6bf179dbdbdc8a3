"""Samples that every run draws alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Hex digits told apart in one pass.
DIGITS = 3


def smallest_hashes(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """The ``most`` rows with the smallest MD5 of ``key`` (all rows if fewer); keys are distinct.

    The last row's hash is found digit by digit: each pass counts rows by their next digits
    among those that agree so far. No rows are sorted or gathered, however many are drawn.
    """
    digest = F.md5(key.cast("string"))
    found, left = "", most
    while len(found) < 32:
        own = rows.where(digest.startswith(found)) if found else rows
        counts = own.groupBy(digest.substr(len(found) + 1, DIGITS).alias("next")).count().orderBy("next").collect()
        if sum(r["count"] for r in counts) <= left:
            break
        for r in counts:
            if r["count"] > left:
                found += r["next"]
                break
            left -= r["count"]
        if not left:
            return rows.where(digest < found)
    return rows.where((digest < found) | digest.startswith(found)) if found else rows
