"""What users do and will buy: daily facts, credited purchases, forecasts and value segments."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orchard.operators import behavior as B
from orchard.operators.regression import fit_elastic_net, fit_ridge, fit_segments
from orchard.plans.applog import app_events
from orchard.session import materialise, output_path
from orchard.sources.tables import read_table
from orchard.sources.writers import write_bucketed

#: Forecasts learn from the week before the first day and apply to the week before the second.
FIT_DAY, FORECAST_DAY = "2025-03-08", "2025-03-15"
PENALTY = 0.1
TREE_DEPTH = 4
#: Users that a segment has at least when it is learned.
SEGMENT_USERS = 20
WEEK_US = 7 * 24 * 3600 * 1_000_000

AD_CLICK_CONVERSIONS_SQL = """
WITH buys AS (
  SELECT DISTINCT user_id, ts, cate_id, brand_id FROM behavior_log WHERE lower(trim(action)) = 'buy'),
clicks AS (
  SELECT DISTINCT i.user_id, i.ts AS click_ts, i.adgroup_id, a.campaign_id, a.cate_id
  FROM ad_impressions i JOIN ad_groups a USING (adgroup_id) WHERE i.clk = 1)
SELECT b.user_id, b.ts, b.cate_id, b.brand_id, c.adgroup_id, c.campaign_id, c.click_ts
FROM buys b LEFT JOIN clicks c ON b.user_id = c.user_id AND b.cate_id = c.cate_id
  AND c.click_ts < b.ts AND c.click_ts >= b.ts - INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY b.user_id, b.ts, b.cate_id, b.brand_id
                           ORDER BY c.click_ts DESC NULLS LAST, c.adgroup_id) = 1
"""


def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return B.normalise_behavior(read_table(spark, base, "behavior_log"))[0]


def ad_click_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with the user's latest click on an ad of its category in the seven days before.

    Purchases and clicks are sorted together per user, category and week; clicks also count
    for the week after theirs, so that no task gets the whole history of a busy account.
    """
    week = F.floor(F.unix_micros("ts") / WEEK_US)
    buys = _behavior(spark, base).where("action = 'buy'").select(
        "user_id", "ts", "cate_id", "brand_id", week.alias("week"), F.lit(None).cast(
            "struct<click_ts:timestamp,order:bigint,campaign_id:bigint>").alias("click"))
    ads = read_table(spark, base, "ad_groups").select("adgroup_id", "cate_id", "campaign_id")
    clicks = (read_table(spark, base, "ad_impressions").where("clk = 1").select("user_id", "ts", "adgroup_id")
              .join(ads, "adgroup_id")
              .select("user_id", "ts", "cate_id", F.lit(None).cast("bigint").alias("brand_id"),
                      F.explode(F.array(week, week + 1)).alias("week"),
                      F.struct(F.col("ts").alias("click_ts"), (-F.col("adgroup_id")).alias("order"), "campaign_id").alias("click")))
    earlier = (Window.partitionBy("user_id", "cate_id", "week").orderBy(F.unix_micros("ts"))
               .rangeBetween(Window.unboundedPreceding, -1))
    matched = (buys.unionByName(clicks).withColumn("last", F.max("click").over(earlier)).where("click is null")
               .withColumn("last", F.when(F.col("last.click_ts") >= F.col("ts") - F.expr("INTERVAL 7 DAYS"), F.col("last"))))
    return matched.select("user_id", "ts", "cate_id", "brand_id", (-F.col("last.order")).alias("adgroup_id"),
                          "last.campaign_id", "last.click_ts")


def user_daily_facts(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Behaviour, impressions, clicks and app events per user and UTC day.

    The result is written as ``table`` (a fresh name by default), partitioned by day and
    bucketed by user.
    """
    measures = [*B.WEEK_FEATURES[:4], "impressions", "clicks", "app_events"]

    def measured(rows: DataFrame, **values) -> DataFrame:
        return rows.select("user_id", F.to_date("ts").alias("day"),
                           *[values.get(m, F.lit(0)).cast("bigint").alias(m) for m in measures])

    facts = (measured(_behavior(spark, base), **{a: F.col("action") == a for a in measures[:4]})
             .unionByName(measured(read_table(spark, base, "ad_impressions").distinct(), impressions=F.lit(1), clicks=F.col("clk")))
             .unionByName(measured(app_events(spark, base), app_events=F.lit(1)))
             .groupBy("user_id", "day").agg(*[F.sum(m).alias(m) for m in measures]))
    table = table or f"user_daily_facts_{uuid.uuid4().hex[:12]}"
    write_bucketed(facts, table, output_path(spark, "user-daily-facts"), "day", "user_id")
    return spark.table(table).select("user_id", "day", *measures)


def user_purchase_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each active user's purchases next week, by ridge regression on the logs of this week's counts."""
    clean = _behavior(spark, base)

    def samples(day: str) -> DataFrame:
        return B.week_samples(clean, day).withColumns({f: F.log1p(f) for f in B.WEEK_FEATURES})

    model = fit_ridge(samples(FIT_DAY), B.WEEK_FEATURES, "actual", PENALTY)
    model.table(spark).write.parquet(output_path(spark, "purchase-forecast-model"))
    return samples(FORECAST_DAY).select("user_id", model.predict().alias("prediction"), "actual")


def user_value_segments(spark: SparkSession, base: str) -> DataFrame:
    """Active users in segments of similar expected purchases; segment 1 buys most.

    A regression tree gives the segments. Their rules are written as a table of SQL conditions.
    """
    clean = _behavior(spark, base)
    leaves = fit_segments(materialise(B.week_samples(clean, FIT_DAY)), B.WEEK_FEATURES, "actual", TREE_DEPTH, SEGMENT_USERS)
    (spark.createDataFrame([(i, *leaf) for i, leaf in enumerate(leaves, 1)], "segment int, rule string, predicted double")
     .write.parquet(output_path(spark, "value-segments")))
    own = F.coalesce(*(F.when(F.expr(rule), F.struct(F.lit(i).alias("segment"), F.lit(mean).alias("predicted")))
                       for i, (rule, mean) in enumerate(leaves, 1)))
    return (B.week_samples(clean, FORECAST_DAY).withColumn("own", own)
            .select("user_id", *B.WEEK_FEATURES, "own.segment", "own.predicted", "actual"))


DRIVER_DAYS = range(1, 8)
DRIVER_ACTIONS = ["pv", "fav", "cart", "buy"]
# Penalties of absolute and of squared weights.
DRIVER_L1, DRIVER_L2 = 0.05, 0.025


def daily_samples(clean: DataFrame, day: str) -> DataFrame:
    """Users active in the week before ``day``: the log of each action's count ``k`` days before, and next week's buys."""
    at, week = F.lit(day).cast("timestamp"), F.expr("INTERVAL 7 DAYS")
    before = F.col("ts") < at
    days_ago = F.ceil((F.unix_micros(at) - F.unix_micros("ts")) / 86_400_000_000)
    counts = [F.log1p(F.count(F.when((F.col("action") == a) & (F.col("days_ago") == k), 1))).alias(f"{a}_{k}")
              for a in DRIVER_ACTIONS for k in DRIVER_DAYS]
    return (clean.where((F.col("ts") >= at - week) & (F.col("ts") < at + week)).withColumn("days_ago", days_ago)
            .groupBy("user_id").agg(*counts, F.count(F.when(~before & (F.col("action") == "buy"), 1)).alias("actual"),
                                    F.max(before).alias("active"))
            .where("active").drop("active"))


def purchase_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Which actions on which of the past seven days tell something about next week's purchases.

    An elastic net drops the rest: their coefficients are exactly zero.
    """
    samples = materialise(daily_samples(_behavior(spark, base), FORECAST_DAY))
    rows = []
    if not samples.isEmpty():
        model = fit_elastic_net(samples, samples.columns[1:-1], "actual", DRIVER_L1, DRIVER_L2)
        rows = [("intercept", model.intercept), *zip(model.features, model.weights)]
    return spark.createDataFrame(rows, "feature string, coefficient double").withColumn("kept", F.col("coefficient") != 0)
