"""Frequent itemsets and association rules over (basket_id, item) rows.

``fp_growth`` uses MLlib's parallel FP-growth. ``apriori`` finds the same itemsets level
by level with joins: frequent pairs are counted from the pairs of frequent items inside each
basket (baskets are the join key, so no item is a hot key), and each level's candidates are
built by a prefix join of the previous level and pruned by a semi join on their subsets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.ranking import top_k


def _n_baskets(items: DataFrame, basket: str) -> int:
    return items.select(basket).distinct().count()


def fp_growth(items: DataFrame, min_support: float, basket: str = "basket_id", item: str = "item") -> DataFrame:
    """All itemsets in at least ceil(min_support · N) baskets: items (sorted), size, count, support."""
    from pyspark.ml.fpm import FPGrowth

    baskets = items.groupBy(basket).agg(F.collect_set(item).alias("items"))
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    fi = model.freqItemsets
    return fi.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                     F.col("freq").cast("bigint").alias("count"), (F.col("freq") / F.lit(n)).alias("support"))


def apriori(items: DataFrame, min_support: float, max_len: int = 3, basket: str = "basket_id",
            item: str = "item") -> DataFrame:
    """Frequent itemsets of size 1..max_len, level by level (same output shape as fp_growth)."""
    n = _n_baskets(items, basket)
    min_count = math.ceil(min_support * n)
    bi = items.select(basket, item).distinct()
    l1 = bi.groupBy(item).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    levels = [l1.select(F.array(item).alias("items"), "count")]
    # Basket rows restricted to frequent items: only they can extend to larger frequent sets.
    fb = bi.join(l1.select(item), item, "left_semi")
    # Level k holds, per basket, the frequent (k)-itemsets it contains, as sorted arrays.
    in_basket = fb.select(basket, F.array(item).alias("items"))
    prev = levels[0]
    for k in range(2, max_len + 1):
        ext = in_basket.join(fb.withColumnRenamed(item, "_next"), basket) \
            .where(F.col("_next") > F.element_at("items", -1)) \
            .select(basket, F.concat("items", F.array("_next")).alias("items"))
        if k > 2:
            ext = ext.join(_candidates(prev, k), "items", "left_semi")
        counts = ext.groupBy("items").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
        counts = counts.cache()
        if counts.limit(1).count() == 0:
            break
        levels.append(counts)
        in_basket = ext.join(counts.select("items"), "items", "left_semi")
        prev = counts
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("items", F.size("items").cast("int").alias("size"), F.col("count").cast("bigint").alias("count"),
                      (F.col("count") / F.lit(n)).alias("support"))


def _candidates(prev: DataFrame, k: int) -> DataFrame:
    """Candidate k-itemsets: prefix join of frequent (k-1)-itemsets, every (k-1)-subset frequent."""
    a = prev.select(F.col("items").alias("a"))
    b = prev.select(F.col("items").alias("b"))
    pre = F.slice("a", 1, k - 2)
    joined = a.join(b, pre == F.slice("b", 1, k - 2)) \
        .where(F.element_at("a", -1) < F.element_at("b", -1)) \
        .select(F.concat("a", F.array(F.element_at("b", -1))).alias("items"))
    subsets = joined.select("items", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_drop")) \
        .select("items", F.filter("items", lambda x, i: i != F.col("_drop") - 1).alias("sub"))
    good = subsets.join(prev.select(F.col("items").alias("sub")), "sub", "left_semi") \
        .groupBy("items").agg(F.count(F.lit(1)).alias("_ok")).where(F.col("_ok") == k)
    return good.select("items")


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules X -> y with one consequent: support, confidence and lift, confidence >= min_confidence."""
    big = itemsets.where(F.col("size") >= 2)
    rules = big.select(F.col("items").alias("s"), F.col("count").alias("cs"), F.col("support"),
                       F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("s", F.col("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("count").alias("cx"))
    single = itemsets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                       F.col("support").alias("sy"))
    r = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("cs") / F.col("cx")
    return r.select("antecedent", "consequent", "support", conf.alias("confidence"),
                    (conf / F.col("sy")).alias("lift")).where(F.col("confidence") >= min_confidence)


def recommend_from_rules(items: DataFrame, rules: DataFrame, n: int = 3, basket: str = "basket_id",
                         item: str = "item") -> DataFrame:
    """Up to n absent consequents per basket from rules whose whole antecedent the basket holds."""
    # A rule is identified by its antecedent and consequent.
    r = rules.withColumn("_rule", F.struct("antecedent", "consequent")) \
        .withColumn("_alen", F.size("antecedent"))
    r = r.select("_rule", "_alen", "antecedent", "consequent", "confidence", "lift")
    ante_items = r.select("_rule", "_alen", F.explode("antecedent").alias(item))
    bi = items.select(basket, item).distinct()
    matched = (bi.join(ante_items, item).groupBy(basket, "_rule", "_alen").agg(F.count(F.lit(1)).alias("_hit"))
               .where(F.col("_hit") == F.col("_alen"))
               .join(r.select("_rule", "consequent", "confidence", "lift"), "_rule")
               .join(bi.withColumnRenamed(item, "consequent"), [basket, "consequent"], "left_anti"))
    best = top_k(matched, [basket, "consequent"], [F.col("confidence").desc(), F.col("lift").desc()], 1,
                 "_best").where(F.col("_best") == 1)
    return top_k(best, basket, [F.col("confidence").desc(), F.col("lift").desc(), F.col("consequent").asc()], n) \
        .select(basket, "rank", F.col("consequent").alias(item), "confidence", "lift")
