"""Declared-schema scans of the project's Parquet tables.

Every job reads its inputs through :func:`read_table`, which applies the schema below
instead of inferring one, so a changed file fails loudly rather than silently retyping
a column. Parquet scans keep filter pushdown and column pruning: callers select and
filter on the returned DataFrame and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "behavior_log": "user_id bigint, ts timestamp, action string, cate_id bigint, brand_id bigint",
    "ad_impressions": "user_id bigint, ts timestamp, adgroup_id bigint, pid string, nonclk int, clk int",
    "ad_groups": ("adgroup_id bigint, cate_id bigint, campaign_id bigint, advertiser_id bigint, "
                  "brand_id bigint, price double"),
    "user_profiles": ("user_id bigint, cms_segid int, cms_group_id int, final_gender_code int, "
                      "age_level int, pvalue_level int, shopping_level int, occupation int, "
                      "new_user_class_level int, updated_at timestamp"),
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, ts timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, ts timestamp",
    "card_txns": ("txn_id bigint, card_id bigint, ts timestamp, merchant_cat int, amount double, "
                  + ", ".join(f"v{i} double" for i in range(1, 11)) + ", is_fraud int"),
    "news_articles": ("doc_id bigint, title string, body string, category string, source string, "
                      "published_at timestamp"),
    "series_points": "series_id string, ts timestamp, value double",
    "basket_lines": "basket_id bigint, line_no int, ts timestamp, item string, qty int",
    "app_log_json": "log_offset bigint, received_at timestamp, line string",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan ``<base>/<name>.parquet`` with its declared schema.

    Days, hours and calendar boundaries in every job are UTC, so the session time zone is
    pinned to UTC here, where each job starts.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_any(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None,
             options: dict | None = None) -> DataFrame:
    """Typed scan of Parquet, ORC, CSV, JSON or text files (schema inference only if no schema)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
