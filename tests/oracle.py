"""Compare a Spark result with a DuckDB SQL statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["behavior_log", "ad_impressions", "ad_groups", "user_profiles", "movie_ratings", "movies",
          "movie_tags", "card_txns", "news_articles", "series_points", "basket_lines", "app_log_json"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if digits else v
    return v


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, digits=9):
    res = con.execute(sql)
    out = []
    for r in res.fetchall():
        out.append(tuple(_norm(x, digits) for x in r))
    return sorted(out, key=repr)


def assert_same(df, sql, base, digits=9):
    con = duck(base)
    a = rows_of_spark(df, digits)
    b = rows_of_sql(con, sql, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
