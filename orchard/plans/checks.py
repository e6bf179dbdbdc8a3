"""Rules that the raw tables are checked for every night, before other jobs read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orchard.operators.behavior import normalise_behavior
from orchard.plans.applog import app_log_parse
from orchard.plans.shopping import PRICE_PLACEHOLDER
from orchard.sources.tables import read_table


def count_broken(rows: DataFrame, **rules: Column) -> DataFrame:
    """``rule, n_rows, n_bad``: rows of the table, and those that break each rule, in one pass."""
    counts = rows.agg(F.count("*").alias("n_rows"), *(F.count(F.when(broken, 1)).alias(name) for name, broken in rules.items()))
    each = F.array(*(F.struct(F.lit(name).alias("rule"), "n_rows", F.col(name).alias("n_bad")) for name in rules))
    return counts.select(F.inline(each))


def nightly_table_checks(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of the raw tables break which rule."""
    def table(name: str) -> DataFrame:
        return read_table(spark, base, name)

    def known(name: str, key: str) -> DataFrame:
        return table(name).select(key, F.lit(True).alias(f"known_{key}")).distinct()

    behavior = table("behavior_log")
    rejected = normalise_behavior(behavior)[1].agg(F.count("*").alias("n_bad"))
    shown = (table("ad_impressions").join(known("ad_groups", "adgroup_id"), "adgroup_id", "left")
             .join(known("user_profiles", "user_id"), "user_id", "left"))
    price, stars = F.col("price"), F.col("rating") * 2
    return reduce(DataFrame.unionByName, [
        behavior.agg(F.count("*").alias("n_rows")).crossJoin(rejected).select(F.lit("unknown_action").alias("rule"), "n_rows", "n_bad"),
        count_broken(shown, click_flags=~F.coalesce(F.col("clk").isin(0, 1) & (F.col("clk") + F.col("nonclk") == 1), F.lit(False)),
                     unknown_ad=F.col("known_adgroup_id").isNull(), no_profile=F.col("known_user_id").isNull()),
        count_broken(table("ad_groups"), price_placeholder=~F.coalesce((price > 0) & (price < PRICE_PLACEHOLDER), F.lit(False))),
        count_broken(table("movie_ratings").join(known("movies", "movie_id"), "movie_id", "left"),
                     rating_scale=~F.coalesce(stars.isin(*map(float, range(1, 11))), F.lit(False)),
                     unknown_movie=F.col("known_movie_id").isNull()),
        table("card_txns").groupBy("txn_id").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count("*").alias("ids"))
        .select(F.lit("repeated_payment").alias("rule"), "n_rows", (F.col("n_rows") - F.col("ids")).alias("n_bad")),
        count_broken(table("series_points"), missing_reading=F.col("value").isNull()),
        count_broken(app_log_parse(spark, base), invalid_line=~F.col("valid")),
    ])
