"""Feature preparation fitted on training rows only: profiling, scaling, imputation,
outlier fences and class weights. Fitted statistics are one-row (or one-row-per-group)
DataFrames joined back to the data, so nothing but model-sized values is ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.stats import exact_quantiles


def column_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: missing rate, distinct non-null values, min, max, mean and sample stddev.

    One pass: each column is unpivoted to (column, value) rows and aggregated per column.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")) \
        .select("s.column", "s.v")
    return stacked.groupBy("column").agg(
        (F.count(F.when(F.col("v").isNull(), 1)) / F.count(F.lit(1))).alias("missing_rate"),
        F.count_distinct("v").alias("n_distinct"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"))


def fit_standard(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row of means and sample standard deviations over non-null training values."""
    return train.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                     *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])


def apply_standard(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """(x − mean) / sd; 0 where sd is 0 or undefined; null stays null. ``stats`` is one row."""
    j = df.crossJoin(F.broadcast(stats))
    out = j
    for c in cols:
        sd = F.col(f"_s_{c}")
        out = out.withColumn(c, F.when(F.col(c).isNull(), None)
                             .when(sd.isNull() | (sd == 0), F.lit(0.0))
                             .otherwise((F.col(c) - F.col(f"_m_{c}")) / sd))
    return out.drop(*[x for x in stats.columns])


def fit_medians(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row of exact training medians (mean of the two middle values for an even count).

    All columns are stacked into (column, value) rows and solved by one grouped exact
    quantile job, then turned back into one row (columns named ``_med_<col>``).
    """
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")) \
        .select("s.column", "s.v")
    q = exact_quantiles(stacked, ["column"], "v", [0.5])
    return q.groupBy().pivot("column", cols).agg(F.first("q0")).select(
        *[F.col(c).alias(f"_med_{c}") for c in cols])


def fill_missing(df: DataFrame, medians: DataFrame, cols: list[str], max_missing: int) -> DataFrame:
    """Drop rows with more than ``max_missing`` missing values, fill the rest with medians.

    NaN counts as missing. Adds ``n_filled``.
    """
    def missing(c):
        return F.col(c).isNull() | F.isnan(c)

    n_missing = reduce(lambda a, b: a + b, [missing(c).cast("int") for c in cols])
    kept = df.withColumn("n_filled", n_missing).where(F.col("n_filled") <= max_missing)
    j = kept.crossJoin(F.broadcast(medians))
    for c in cols:
        j = j.withColumn(c, F.when(missing(c), F.col(f"_med_{c}")).otherwise(F.col(c)))
    return j.drop(*medians.columns)


def iqr_fences(df: DataFrame, group: list[str], value: str, k: float = 1.5) -> DataFrame:
    """Per group: q25, q75 (linear interpolation) and fences q25 − k·IQR, q75 + k·IQR."""
    q = exact_quantiles(df, group, value, [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    return q.select(*group, (F.col("q0") - k * iqr).alias("lower"), (F.col("q1") + k * iqr).alias("upper"))


def balanced_weights(train: DataFrame, label: str, classes: int = 2) -> DataFrame:
    """weight = n / (classes · n_class), so every class carries the same total weight.

    ``classes`` counts the classes that exist, also those without a row in ``train``.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = counts.agg(F.sum("_nc").alias("_n"))
    w = counts.crossJoin(tot).select(label, (F.col("_n") / (classes * F.col("_nc"))).alias("weight"))
    return train.join(F.broadcast(w), label)
