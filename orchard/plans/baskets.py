"""Grocery basket mining over basket_lines: frequent itemsets, rules and rule-based suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.text import squeeze_spaces
from orchard.operators import rules as R
from orchard.sources.tables import read_table

# Minimum supports and confidence of the basket jobs.
FREQUENT_SUPPORT = 0.01
APRIORI_SUPPORT = 0.005
APRIORI_MAX_LEN = 3
RULE_CONFIDENCE = 0.2


def basket_items(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (basket_id, item) with item trimmed, lower-cased and inner spaces collapsed."""
    lines = read_table(spark, base, "basket_lines")
    return lines.select("basket_id", squeeze_spaces(F.lower("item")).alias("item")).distinct()


def basket_frequent_itemsets(spark: SparkSession, base: str) -> DataFrame:
    return R.fp_growth(basket_items(spark, base), FREQUENT_SUPPORT)


def basket_apriori_itemsets(spark: SparkSession, base: str) -> DataFrame:
    return R.apriori(basket_items(spark, base), APRIORI_SUPPORT, APRIORI_MAX_LEN)


def basket_association_rules(spark: SparkSession, base: str) -> DataFrame:
    return R.association_rules(basket_frequent_itemsets(spark, base), RULE_CONFIDENCE)


def basket_rule_recommend(spark: SparkSession, base: str) -> DataFrame:
    items = basket_items(spark, base)
    rules = R.association_rules(R.fp_growth(items, FREQUENT_SUPPORT), RULE_CONFIDENCE)
    return R.recommend_from_rules(items, rules, 3)


_ITEMS = r"(SELECT DISTINCT basket_id, trim(regexp_replace(lower(item), '\s+', ' ', 'g')) AS item FROM basket_lines)"


def _itemsets_sql(support: float, max_len: int) -> str:
    """Frequent itemsets up to max_len by plain self-joins of basket rows (the definition)."""
    sel, frm, cond = [], [], []
    parts = []
    for k in range(1, max_len + 1):
        cols = [f"i{j}.item" for j in range(k)]
        joins = " ".join(f"JOIN b i{j} ON i{j}.basket_id = i0.basket_id AND i{j}.item > i{j-1}.item"
                         for j in range(1, k))
        parts.append(f"SELECT [{', '.join(cols)}] AS items, {k} AS size, count(*) AS count FROM b i0 {joins} "
                     f"GROUP BY {', '.join(cols)} HAVING count(*) >= (SELECT m FROM mc)")
    return (f"WITH b AS {_ITEMS}, n AS (SELECT count(DISTINCT basket_id) AS n FROM b), "
            f"mc AS (SELECT ceil({support} * n) AS m FROM n) "
            f"SELECT items, CAST(size AS INTEGER) AS size, count, count / (SELECT n FROM n) AS support FROM ("
            + " UNION ALL ".join(parts) + ") x")


BASKET_APRIORI_ITEMSETS_SQL = _itemsets_sql(APRIORI_SUPPORT, APRIORI_MAX_LEN)
