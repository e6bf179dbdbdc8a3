"""Shopping-behaviour and ad-report jobs over behavior_log, ad_impressions and ad_groups.

The ``*_SQL`` constants state each result in plain SQL over the raw tables; tests run them
in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import behavior as B
from orchard.operators.collaborative import set_jaccard
from orchard.session import output_path
from orchard.sources.tables import read_table
from orchard.sources.writers import write_partitioned


def clean_behavior(spark: SparkSession, base: str) -> DataFrame:
    return B.normalise_behavior(read_table(spark, base, "behavior_log"))[0]


def distinct_impressions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_impressions").dropDuplicates()


def behavior_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Normalised, de-duplicated behaviour rows, written as a table partitioned by UTC day."""
    target = output_path(spark, "behavior-log")
    clean = clean_behavior(spark, base)
    write_partitioned(clean, target, "day")
    return spark.read.schema(clean.schema).parquet(target)


def behavior_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose action is not one of pv, cart, fav, buy after normalising."""
    return B.normalise_behavior(read_table(spark, base, "behavior_log"))[1]


def ad_preference_scores(spark: SparkSession, base: str) -> DataFrame:
    return B.preference_scores(clean_behavior(spark, base)).select(
        "user_id", "cate_id", "pv", "fav", "cart", "buy", "score")


def top_categories_per_user(spark: SparkSession, base: str) -> DataFrame:
    return B.top_categories(ad_preference_scores(spark, base), 3)


def category_conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    return B.conversion_funnel(clean_behavior(spark, base))


def daily_action_pivot(spark: SparkSession, base: str) -> DataFrame:
    return B.daily_action_pivot(clean_behavior(spark, base))


def daily_traffic_stats(spark: SparkSession, base: str) -> DataFrame:
    return B.daily_traffic(clean_behavior(spark, base))


def approx_daily_users(spark: SparkSession, base: str) -> DataFrame:
    return B.approx_daily_users(clean_behavior(spark, base))


def user_category_lists(spark: SparkSession, base: str) -> DataFrame:
    return B.user_category_lists(clean_behavior(spark, base))


def user_active_streaks(spark: SparkSession, base: str) -> DataFrame:
    return B.active_streaks(clean_behavior(spark, base))


def buyers_never_clicked(spark: SparkSession, base: str) -> DataFrame:
    return B.buyers_vs_clickers(clean_behavior(spark, base), read_table(spark, base, "ad_impressions"))


def category_jaccard_similarity(spark: SparkSession, base: str) -> DataFrame:
    buyers = clean_behavior(spark, base).where(F.col("action") == "buy").select("cate_id", "user_id").distinct()
    return set_jaccard(buyers, "cate_id", "user_id").select(
        "src", "dst", "overlap", "jaccard", F.col("src_size").alias("src_buyers"))


def ctr_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Impressions, clicks and CTR per UTC day, placement and ad category."""
    imp = distinct_impressions(spark, base)
    ads = read_table(spark, base, "ad_groups").select("adgroup_id", "cate_id")
    return (imp.join(ads, "adgroup_id", "left")
            .groupBy(F.to_date("ts").alias("day"), "pid", "cate_id")
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum("clk").cast("bigint").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def advertiser_ctr_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Impressions, clicks, reach and CTR by (advertiser, campaign), advertiser and overall."""
    imp = distinct_impressions(spark, base)
    ads = read_table(spark, base, "ad_groups").select("adgroup_id", "advertiser_id", "campaign_id")
    return (imp.join(ads, "adgroup_id")
            .rollup("advertiser_id", "campaign_id")
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum("clk").cast("bigint").alias("clicks"),
                 F.count_distinct("user_id").alias("users"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def ads_never_shown(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue ads without impressions, and impression ads missing from the catalogue."""
    ads = read_table(spark, base, "ad_groups").select("adgroup_id", "cate_id", "campaign_id")
    shown = read_table(spark, base, "ad_impressions").select("adgroup_id").distinct()
    unshown = ads.join(shown, "adgroup_id", "left_anti").select(
        "adgroup_id", F.lit("unshown").alias("kind"), "cate_id", "campaign_id")
    orphan = shown.join(ads, "adgroup_id", "left_anti").select(
        "adgroup_id", F.lit("orphan").alias("kind"), F.lit(None).cast("bigint").alias("cate_id"),
        F.lit(None).cast("bigint").alias("campaign_id"))
    return unshown.unionByName(orphan)


# Prices at or below 0 and at or above this value are placeholders, not prices.
PRICE_PLACEHOLDER = 99_999_999


def ad_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Real-priced ads with their decade band (floor log10 price) and brand flag."""
    ads = read_table(spark, base, "ad_groups").where(
        (F.col("price") > 0) & (F.col("price") < PRICE_PLACEHOLDER))
    band = F.floor(F.log10("price")).cast("int")
    return ads.select("adgroup_id", "price", band.alias("band"),
                      F.concat(F.lit("10^"), band.cast("string")).alias("band_label"),
                      F.col("brand_id").isNotNull().alias("has_brand"))


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per category: exact ad count and sketch-based median and 90th percentile of price.

    ``percentile_approx`` keeps a mergeable quantile summary per category (rank error at
    most n / accuracy), combined map-side, so prices are never sorted per category.
    """
    ads = read_table(spark, base, "ad_groups")
    return ads.groupBy("cate_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q")).select(
        "cate_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


_CLEAN_BEHAVIOR_SQL = """(SELECT DISTINCT user_id, ts, lower(trim(action)) AS action, cate_id, brand_id,
        CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
   FROM behavior_log WHERE lower(trim(action)) IN ('pv', 'cart', 'fav', 'buy'))"""

BEHAVIOR_LOG_INGEST_SQL = f"SELECT * FROM {_CLEAN_BEHAVIOR_SQL} b"

AD_PREFERENCE_SCORES_SQL = f"""
SELECT user_id, cate_id, pv, fav, cart, buy,
       CAST(least(pv, 100) + 2 * least(fav, 100) + 3 * least(cart, 100) + 4 * least(buy, 100) AS BIGINT) AS score
FROM (SELECT user_id, cate_id,
             count(*) FILTER (WHERE action = 'pv') AS pv, count(*) FILTER (WHERE action = 'fav') AS fav,
             count(*) FILTER (WHERE action = 'cart') AS cart, count(*) FILTER (WHERE action = 'buy') AS buy
      FROM {_CLEAN_BEHAVIOR_SQL} b GROUP BY user_id, cate_id) s"""

TOP_CATEGORIES_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, cate_id, score FROM (
  SELECT user_id, cate_id, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, cate_id) AS rank
  FROM ({AD_PREFERENCE_SCORES_SQL}) p) r WHERE rank <= 3"""

CATEGORY_CONVERSION_FUNNEL_SQL = f"""
SELECT cate_id, count(fpv) AS viewers, count(fcart) AS carters, count(ffav) AS favers, count(fbuy) AS buyers,
       CASE WHEN count(fpv) > 0 THEN count(fbuy) / count(fpv) END AS conversion,
       count(*) FILTER (WHERE fbuy > fpv) AS view_then_buy
FROM (SELECT cate_id, user_id,
             min(ts) FILTER (WHERE action = 'pv') AS fpv, min(ts) FILTER (WHERE action = 'cart') AS fcart,
             min(ts) FILTER (WHERE action = 'fav') AS ffav, min(ts) FILTER (WHERE action = 'buy') AS fbuy
      FROM {_CLEAN_BEHAVIOR_SQL} b GROUP BY cate_id, user_id) u GROUP BY cate_id"""

DAILY_ACTION_PIVOT_SQL = f"""
SELECT day, count(*) FILTER (WHERE action = 'pv') AS pv, count(*) FILTER (WHERE action = 'cart') AS cart,
       count(*) FILTER (WHERE action = 'fav') AS fav, count(*) FILTER (WHERE action = 'buy') AS buy,
       CASE WHEN count(*) FILTER (WHERE action = 'pv') > 0
            THEN count(*) FILTER (WHERE action = 'buy') / count(*) FILTER (WHERE action = 'pv') END AS buy_rate
FROM {_CLEAN_BEHAVIOR_SQL} b GROUP BY day"""

DAILY_TRAFFIC_STATS_SQL = f"""
SELECT day, action, count(*) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT cate_id) AS cates
FROM {_CLEAN_BEHAVIOR_SQL} b GROUP BY day, action"""

USER_ACTIVE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, day FROM {_CLEAN_BEHAVIOR_SQL} b),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d),
runs AS (SELECT user_id, grp, count(*) AS len, min(day) AS start FROM g GROUP BY user_id, grp),
best AS (SELECT user_id, len, start, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS rn FROM runs)
SELECT b.user_id, a.active_days, b.len AS longest_streak, b.start AS streak_start
FROM best b JOIN (SELECT user_id, count(*) AS active_days FROM d GROUP BY user_id) a USING (user_id)
WHERE b.rn = 1"""

BUYERS_NEVER_CLICKED_SQL = f"""
(SELECT user_id, 'buyer_only' AS side FROM {_CLEAN_BEHAVIOR_SQL} b WHERE action = 'buy'
 EXCEPT SELECT user_id, 'buyer_only' FROM ad_impressions WHERE clk = 1)
UNION ALL
(SELECT user_id, 'clicker_only' FROM ad_impressions WHERE clk = 1
 EXCEPT SELECT user_id, 'clicker_only' FROM {_CLEAN_BEHAVIOR_SQL} b WHERE action = 'buy')"""

CATEGORY_JACCARD_SIMILARITY_SQL = f"""
WITH s AS (SELECT DISTINCT cate_id, user_id FROM {_CLEAN_BEHAVIOR_SQL} b WHERE action = 'buy'),
n AS (SELECT cate_id, count(*) AS size FROM s GROUP BY cate_id),
p AS (SELECT a.cate_id AS src, b.cate_id AS dst, count(*) AS overlap FROM s a JOIN s b
      ON a.user_id = b.user_id AND a.cate_id <> b.cate_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.src, p.dst, p.overlap, p.overlap / (na.size + nb.size - p.overlap) AS jaccard, na.size AS src_buyers
FROM p JOIN n na ON na.cate_id = p.src JOIN n nb ON nb.cate_id = p.dst"""

CTR_DAILY_REPORT_SQL = """
SELECT CAST(i.ts AT TIME ZONE 'UTC' AS DATE) AS day, i.pid, g.cate_id, count(*) AS impressions,
       CAST(sum(i.clk) AS BIGINT) AS clicks, sum(i.clk) / count(*) AS ctr
FROM (SELECT DISTINCT * FROM ad_impressions) i LEFT JOIN ad_groups g USING (adgroup_id)
GROUP BY 1, 2, 3"""

ADVERTISER_CTR_ROLLUP_SQL = """
SELECT g.advertiser_id, g.campaign_id, count(*) AS impressions, CAST(sum(i.clk) AS BIGINT) AS clicks,
       count(DISTINCT i.user_id) AS users, sum(i.clk) / count(*) AS ctr
FROM (SELECT DISTINCT * FROM ad_impressions) i JOIN ad_groups g USING (adgroup_id)
GROUP BY GROUPING SETS ((g.advertiser_id, g.campaign_id), (g.advertiser_id), ())"""

ADS_NEVER_SHOWN_SQL = """
SELECT adgroup_id, 'unshown' AS kind, cate_id, campaign_id FROM ad_groups
WHERE adgroup_id NOT IN (SELECT adgroup_id FROM ad_impressions)
UNION ALL
SELECT DISTINCT adgroup_id, 'orphan', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM ad_impressions
WHERE adgroup_id NOT IN (SELECT adgroup_id FROM ad_groups)"""

AD_PRICE_BANDS_SQL = """
SELECT adgroup_id, price, CAST(floor(log10(price)) AS INTEGER) AS band,
       '10^' || CAST(CAST(floor(log10(price)) AS INTEGER) AS VARCHAR) AS band_label, brand_id IS NOT NULL AS has_brand
FROM ad_groups WHERE price > 0 AND price < 99999999"""
