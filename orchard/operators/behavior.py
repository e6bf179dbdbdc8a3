"""Shopping-behaviour log: normalisation, per-user and per-category summaries.

All jobs start from :func:`normalise_behavior`: actions are trimmed and lower-cased,
unknown actions are rejected, and exact repeated rows count once. Aggregations are keyed
by (user, category) or (day, action) and run as partial + final hash aggregates, so a
single heavy account (a crawler with a large share of all rows) is combined map-side
before any shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.ranking import top_k

ACTIONS = ["pv", "cart", "fav", "buy"]
# Preference weight of each action, and the per-action cap on counted rows.
ACTION_WEIGHTS = {"pv": 1, "fav": 2, "cart": 3, "buy": 4}
ACTION_CAP = 100


def normalise_behavior(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean, rejected).

    clean: distinct rows with a known action, plus ``day`` (UTC date of ts).
    rejected: raw rows whose normalised action is unknown (kept for counting/quarantine).
    """
    norm = raw.withColumn("action", F.lower(F.regexp_replace("action", r"^\s+|\s+$", "")))
    known = F.col("action").isin(ACTIONS)
    clean = (norm.where(known)
             .select("user_id", "ts", "action", "cate_id", "brand_id")
             .dropDuplicates(["user_id", "ts", "action", "cate_id", "brand_id"])
             .withColumn("day", F.to_date("ts")))
    rejected = norm.where(~known | F.col("action").isNull())
    return clean, rejected


def preference_scores(clean: DataFrame, weights: dict[str, int] | None = None,
                      cap: int = ACTION_CAP) -> DataFrame:
    """Per user and category: capped, weighted action counts as an implicit-feedback score."""
    weights = weights or ACTION_WEIGHTS
    counts = clean.groupBy("user_id", "cate_id").agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(a) for a in ["pv", "fav", "cart", "buy"]])
    score = None
    for a, w in weights.items():
        term = F.lit(w) * F.least(F.col(a), F.lit(cap))
        score = term if score is None else score + term
    return counts.withColumn("score", score.cast("bigint"))


def top_categories(scores: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k strongest categories, ties to the smaller category id."""
    return top_k(scores, "user_id", [F.col("score").desc(), F.col("cate_id").asc()], k) \
        .select("user_id", "rank", "cate_id", "score")


def conversion_funnel(clean: DataFrame) -> DataFrame:
    """Distinct users per category and action stage, and view-to-buy conversion.

    First reduced to one row per (category, user) with each stage's earliest time, so the
    distinct counts become plain counts over that reduced table.
    """
    per_user = clean.groupBy("cate_id", "user_id").agg(
        *[F.min(F.when(F.col("action") == a, F.col("ts"))).alias(f"first_{a}") for a in ACTIONS])
    out = per_user.groupBy("cate_id").agg(
        F.count("first_pv").alias("viewers"),
        F.count("first_cart").alias("carters"),
        F.count("first_fav").alias("favers"),
        F.count("first_buy").alias("buyers"),
        F.count(F.when(F.col("first_buy") > F.col("first_pv"), 1)).alias("view_then_buy"),
    )
    return out.select("cate_id", "viewers", "carters", "favers", "buyers",
                      F.try_divide(F.col("buyers").cast("double"), F.col("viewers")).alias("conversion"),
                      "view_then_buy")


def daily_action_pivot(clean: DataFrame) -> DataFrame:
    """One row per day, a count column per action (explicit pivot values: no extra pass)."""
    p = clean.groupBy("day").pivot("action", ACTIONS).count().na.fill(0, ACTIONS)
    return p.select("day", *[F.col(a).cast("bigint").alias(a) for a in ["pv", "cart", "fav", "buy"]],
                    F.try_divide(F.col("buy").cast("double"), F.col("pv")).alias("buy_rate"))


def daily_traffic(clean: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct categories per day and action."""
    return clean.groupBy("day", "action").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("cate_id").alias("cates"))


def approx_daily_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct users per day and action.

    The sketch is merged map-side, so no per-user state is shuffled; its estimate does
    not depend on row order.
    """
    return clean.groupBy("day", "action").agg(
        F.count(F.lit(1)).alias("actions"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def user_category_lists(clean: DataFrame) -> DataFrame:
    """Per user: sorted distinct bought categories, action -> count map, distinct categories.

    Pre-aggregated to (user, category, action) first, so the lists collected per user are
    bounded by the category catalogue, not by the user's row count.
    """
    uca = clean.groupBy("user_id", "cate_id", "action").agg(F.count(F.lit(1)).alias("n"))
    per_user = uca.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("action") == "buy", F.col("cate_id")))).alias("bought_cates"),
        F.count_distinct("cate_id").alias("n_cates"))
    counts = uca.groupBy("user_id", "action").agg(F.sum("n").alias("n")).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("action", F.col("n").cast("bigint")))).alias("action_counts"))
    return per_user.join(counts, "user_id").select("user_id", "bought_cates", "action_counts", "n_cates")


def _next_day(state: Column, day: Column) -> Column:
    """One step of a user's reducer: the run of days that ends with ``day``, and the longest run so far."""
    goes_on = F.coalesce(state["last"] == F.date_sub(day, 1), F.lit(False))
    length = F.when(goes_on, state["length"] + 1).otherwise(F.lit(1).cast("bigint"))
    start = F.when(goes_on, state["start"]).otherwise(day)
    longer = length > state["longest"]
    return F.struct(day.alias("last"), length.alias("length"), start.alias("start"),
                    F.when(longer, length).otherwise(state["longest"]).alias("longest"),
                    F.when(longer, start).otherwise(state["longest_start"]).alias("longest_start"))


def active_streaks(clean: DataFrame) -> DataFrame:
    """Per user: active days, longest run of consecutive active days and its first day.

    A reducer goes through each user's distinct active days in order. It is made of column
    expressions, so a user costs no call of a Python function; the list of days holds at most
    one per calendar day however many rows the user produced.
    """
    none, zero = F.lit(None).cast("date"), F.lit(0).cast("bigint")
    start = F.struct(none.alias("last"), zero.alias("length"), none.alias("start"), zero.alias("longest"), none.alias("longest_start"))
    days = clean.groupBy("user_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    return (days.withColumn("run", F.aggregate("days", start, _next_day))
            .select("user_id", F.size("days").cast("bigint").alias("active_days"), F.col("run.longest").alias("longest_streak"),
                    F.col("run.longest_start").alias("streak_start")))


def buyers_vs_clickers(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    """Users who bought but never clicked an ad, and users who clicked but never bought."""
    buyers = clean.where(F.col("action") == "buy").select("user_id")
    clickers = impressions.where(F.col("clk") == 1).select("user_id")
    return (buyers.subtract(clickers).withColumn("side", F.lit("buyer_only"))
            .unionByName(clickers.subtract(buyers).withColumn("side", F.lit("clicker_only"))))


WEEK_FEATURES = ["pv", "fav", "cart", "buy", "active_days"]


def week_samples(clean: DataFrame, day: str) -> DataFrame:
    """Users active in the week before ``day`` (UTC), with that week's counts.

    ``pv``, ``fav``, ``cart`` and ``buy`` count rows, ``active_days`` days with a row;
    ``actual`` is the number of buy rows in the week from ``day`` on. Days are kept as bits,
    so that one pre-aggregated shuffle does for all of them.
    """
    at = F.lit(day).cast("timestamp")
    week = F.expr("INTERVAL 7 DAYS")
    before = F.col("ts") < at
    bit = F.call_function("shiftleft", F.lit(1), F.date_diff(F.lit(day).cast("date"), F.to_date("ts")))
    return (clean.where((F.col("ts") >= at - week) & (F.col("ts") < at + week)).groupBy("user_id").agg(
        *[F.count(F.when(before & (F.col("action") == a), 1)).alias(a) for a in WEEK_FEATURES[:4]],
        F.bit_count(F.bit_or(F.when(before, bit))).cast("bigint").alias("active_days"),
        F.count(F.when(~before & (F.col("action") == "buy"), 1)).alias("actual"))
        .where(F.col("active_days") > 0)
        .select("user_id", *WEEK_FEATURES, "actual"))
