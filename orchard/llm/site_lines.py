"""Lines that a site repeats on many of its pages: menus, notices, licence lines.

A line's frequency is taken relative to its site: the number of the site's pages that hold
it, divided by the number of its pages. Copies of a page count as one page, so that a much
copied article is no boilerplate. Everything runs as DataFrame expressions. The lists of
repeated lines are found by shuffling hashes and written first; they are short, so they are
then sent to the texts. Only lists too long for that are joined by site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orchard.session import materialise
from orchard.sources.tables import read_table

#: A line on more than this share of a site's pages is boilerplate, two pages not counted:
#: two pages that share a line may as well be versions of one article.
MOST_SHARE = 0.05
VERSIONS = 2
#: So many listed lines at most are sent to every executor, about 50 bytes each.
SENT_LINES = 500_000
#: Pages of a site that are joined with its list in one part.
PART_PAGES = 1_000_000

SITE_LINES_SQL = """
WITH pages AS (
  SELECT DISTINCT source, text FROM documents WHERE source IS NOT NULL AND text IS NOT NULL),
totals AS (SELECT source, count(*) AS pages FROM pages GROUP BY source),
lines AS (
  SELECT source, line, count(*) AS pages
  FROM (SELECT DISTINCT source, text, trim(unnest(string_split(text, chr(10)))) AS line FROM pages)
  WHERE line <> '' GROUP BY source, line),
boilerplate AS (
  SELECT source, line FROM lines JOIN totals USING (source)
  WHERE lines.pages - 2 > 0.05 * totals.pages),
numbered AS (
  SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS at FROM documents),
marked AS (
  SELECT n.doc_id, n.line, n.at, b.line IS NULL AS kept
  FROM numbered n LEFT JOIN boilerplate b ON n.source = b.source AND trim(n.line) = b.line)
SELECT d.doc_id, CASE WHEN d.text IS NULL THEN NULL
       ELSE coalesce(string_agg(m.line, chr(10) ORDER BY m.at) FILTER (WHERE m.kept), '') END AS text,
       count(m.at) AS n_lines, count(m.at) FILTER (WHERE NOT m.kept) AS n_dropped
FROM documents d LEFT JOIN marked m USING (doc_id) GROUP BY d.doc_id, d.text
"""


def _key(line: Column) -> Column:
    """128 bits that stand for a line without the spaces around it."""
    line = F.trim(line)
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def site_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     most_share: float = MOST_SHARE) -> DataFrame:
    """One row per site with boilerplate: ``site``, its ``pages`` and ``dropped``, the keys of such lines.

    A site's list is short: its lines are each on over ``most_share`` of its pages, so there
    are fewer than the lines of an average page divided by that share.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"),
                        F.split(text_col, "\n").alias("lines")).where("site is not null and lines is not null")
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = (pages.select("site", "page", F.explode("lines").alias("line")).where(F.trim("line") != "")
             .select("site", "page", _key(F.col("line")).alias("line")).distinct()
             .groupBy("site", "line").agg(F.count("*").alias("held_by")).where(F.col("held_by") > VERSIONS))
    return (lines.join(totals, "site").where(F.col("held_by") - VERSIONS > most_share * F.col("pages"))
            .groupBy("site", "pages").agg(F.collect_list("line").alias("dropped")))


def with_site_lists(docs: DataFrame, lists: DataFrame, site_col: str, sent_lines: int = SENT_LINES,
                    part_pages: int = PART_PAGES) -> DataFrame:
    """``docs`` with their site's list as ``__dropped``; null where the site has none.

    Up to ``sent_lines`` listed lines are broadcast, and texts stay where they are. More are
    joined by site, where sites of over ``part_pages`` pages are dealt into parts.
    """
    own = lists.select(F.col("site").alias("__site"), F.col("dropped").alias("__dropped"))
    same_site = F.col(site_col) == F.col("__site")
    if (lists.agg(F.sum(F.size("dropped"))).first()[0] or 0) <= sent_lines:
        return docs.join(F.broadcast(own), same_site, "left").drop("__site")
    parts = F.ceil(F.col("pages") / part_pages).cast("int")
    # one row at most per part_pages pages of the corpus
    large = lists.where(parts > 1).select(F.col("site").alias("__large"), parts.alias("__parts"))
    own = lists.select(F.col("site").alias("__site"), F.col("dropped").alias("__dropped"),
                       F.explode(F.sequence(F.lit(0), parts - 1)).alias("__part"))
    part = F.pmod(F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind)), F.coalesce("__parts", F.lit(1)))
    return (docs.join(F.broadcast(large), F.col(site_col) == F.col("__large"), "left")
            .withColumn("__own_part", part).join(own, same_site & (F.col("__own_part") == F.col("__part")), "left")
            .drop("__site", "__part", "__own_part", "__large", "__parts"))


def drop_site_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                    most_share: float = MOST_SHARE) -> DataFrame:
    """``docs`` without boilerplate lines, plus ``n_lines`` and ``n_dropped``.

    Every row stays, and every other line as it is. A text of which nothing remains is
    empty. Null texts and texts of unknown sites are left alone. Columns named ``n_lines``
    or ``n_dropped`` are replaced.
    """
    joined = with_site_lists(docs, materialise(site_boilerplate(docs, site_col, text_col, most_share)), site_col)
    lines = F.split(text_col, "\n")
    kept = F.when(F.col("__dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains(F.col("__dropped"), _key(line))))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return (joined.withColumn("__kept", kept)
            .withColumns({"n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(n_lines).cast("long"),
                          text_col: F.when(F.col("__dropped").isNull(), F.col(text_col))
                                     .otherwise(F.array_join("__kept", "\n"))})
            .withColumn("n_dropped", F.when(F.col(text_col).isNull(), 0)
                        .otherwise(F.col("n_lines") - F.size("__kept")).cast("long"))
            .drop("__dropped", "__kept"))


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines."""
    return drop_site_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_dropped")
