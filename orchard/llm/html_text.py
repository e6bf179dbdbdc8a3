"""Main text of web pages by a maximum-scoring run of words and tags.

A page is read as a sequence of words, which score positive, and tags, which score
negative; words in menus, adverts, forms and the like score negative as well. One scan finds
the contiguous run with the highest sum. The weights are log odds between content and the
rest, learned from pages that mark their article. The text is what the run's content blocks
hold.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.sources.tables import read_table

#: Pages to learn from.
TRAIN_PAGES = 1_000

#: A word in an article element counts as so many elsewhere: a mark is a hint, as teasers have it too.
ARTICLE_BONUS = 2

#: Comments, declarations, elements whose content is no markup, and single tags. A quote opens a value only after an
#: equals sign. No part of the pattern looks past the next tag for an end that isn't there, so time grows with length.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|iframe|svg|title|select|object)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>"""
    r"|<[!?/][^<>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Tags that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
#: Tags that are opened and closed in pairs, so that what stands inside them is known.
PAIRED = frozenset("""article aside blockquote body button details dialog div dl fieldset figure footer form header
    html main menu nav ol section table ul label""".split())
#: Elements that are never part of an article.
ASIDE = {"nav": "menu", "menu": "menu", "footer": "footer", "aside": "sidebar", "form": "form", "button": "form",
         "fieldset": "form", "dialog": "notice", "header": "header", "label": "form"}
#: Names in class, id and role that tell the same of any other element.
NAMES = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc skip",
    "header": "masthead banner topbar toolbar header",
    "footer": "footer copyright colophon contentinfo",
    "sidebar": "sidebar aside related recommended recommendations widget widgets complementary trending",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay disclaimer warning notification",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment comments disqus reply replies respond discussion reactions",
    "share": "share sharing social",
}
#: Tags that are never wrapped around an article. Other elements may be: a form that holds the whole page, a layout
#: named after its sidebar. These are what their tag or name says only up to this share of the page's words.
CERTAIN = frozenset(["nav", "menu", "footer", "aside", "button", "dialog", "label"])
MOST_WORDS = 0.5
#: A discussion may be longer than the article.
MOST_COMMENTS = 0.9
#: Kinds that also stand in the midst of an article.
PASSING = frozenset(["advert", "notice", "form", "share"])
NAMED = {name: kind for kind, names in NAMES.items() for name in names.split()}


@dataclass
class Claim:
    """An element that by its tag or name is no content, and the nearest such element around it."""

    kind: str
    certain: bool
    around: Claim | None
    words: int = 0


@dataclass
class Block:
    """A run of text between block tags: where it stands and what came before it."""

    inside: bool
    claim: Claim | None = None
    kind: str = "content"
    parts: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    text: str = ""


def settle_kinds(blocks: list[Block], claims: list[Claim]) -> None:
    """Each block's text, and its kind: that of the outermost element around it whose claim holds.

    ``claims`` come in the order in which their elements were opened.
    """
    total = 0
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        words = len(block.text.split())
        total += words
        if block.claim:
            block.claim.words += words
    for claim in reversed(claims):
        if claim.around:
            claim.around.words += claim.words
    kinds: dict[int, str] = {}
    for claim in claims:
        kind = kinds.get(id(claim.around), "content")
        most = total * (MOST_COMMENTS if claim.kind == "comments" else MOST_WORDS)
        kinds[id(claim)] = claim.kind if kind == "content" and (claim.certain or claim.words <= most) else kind
    for block in blocks:
        block.kind = kinds.get(id(block.claim), "content")


def kind_of(tag: str, attributes: str, inside: bool) -> str | None:
    """The kind of a non-content element, or None."""
    if tag in ("html", "body", "main"):
        return None
    if tag == "header" and inside:
        return None  # an article's own heading
    if tag in ASIDE:
        return ASIDE[tag]
    for value in ATTRIBUTE.findall(attributes) if attributes else ():
        for name in value.strip("\"'").split():
            words = re.findall(r"[a-z]+|[A-Z][a-z]*", name)
            kinds = [NAMED[w.lower()] for w in words if w.lower() in NAMED]
            if not kinds or words[0].lower() in ("has", "no", "with", "without"):
                continue
            if kinds[0] != "header" or not inside:
                return kinds[0]
    return None


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order; ``inside`` tells whether an article element holds them."""
    out: list[Block] = []
    claims: list[Claim] = []
    open_tags: list[tuple[str, Claim | None, bool]] = []
    opened: Counter = Counter()
    claim, inside, at, tags = None, False, 0, []
    block = Block(inside)

    def claimed(tag: str, attributes: str) -> Claim | None:
        found = None if claim and claim.certain else kind_of(tag, attributes, inside)
        if found:
            claims.append(Claim(found, tag in CERTAIN, claim))
        return claims[-1] if found else claim

    def close() -> None:
        nonlocal tags
        if block.parts and not "".join(block.parts).isspace():
            block.tags = tags
            out.append(block)
            tags = []

    for token in TOKEN.finditer(page):
        if token.start() > at:
            block.parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        tags.append(tag)
        if tag == "br":
            block.parts.append(" ")
        if tag in PAIRED:
            close()
            if token[2]:
                while opened[tag]:
                    name, claim, inside = open_tags.pop()
                    opened[name] -= 1
                    if name == tag:
                        break
            elif not token[4].endswith("/"):
                open_tags.append((tag, claim, inside))
                opened[tag] += 1
                claim = claimed(tag, token[4])
                inside = inside or tag in ("article", "main") and not (claim and claim.certain)
            block = Block(inside, claim)
        elif tag in BLOCKS:
            close()
            block = Block(inside, claimed(tag, token[4]) if token[4] and not token[2] else claim)
    block.parts.append(page[at:])
    close()
    settle_kinds(out, claims)
    return out


@dataclass
class Weights:
    """Scores of a word by the kind of its block, and of a tag by its name."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def word(self, kind: str) -> float:
        return max(0.5, self.words.get(kind, 1.0)) if kind == "content" else min(-0.5, self.words.get(kind, -1.0))

    def tag(self, name: str) -> float:
        return min(-0.001, self.tags.get(name, 0.0) / 100)  # markup alone never outweighs a word


def learn_weights(pages: DataFrame, page_col: str = "html", id_col: str = "page_id", most: int = TRAIN_PAGES) -> Weights:
    """Log odds of words and tags between marked articles and the rest.

    Learns from at most ``most`` pages, the first by a hash of the id. Pages without an
    article element tell nothing; if none has one, the weights are plus and minus one.
    """
    chosen = pages.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["page"]:
                blocks = blocks_of(page or "")
                if not any(b.inside for b in blocks):
                    continue
                for b in blocks:
                    content = b.inside and b.kind == "content"
                    counts["word", b.kind, content] += len(b.text.split())
                    for tag in b.tags:
                        counts["tag", tag, content] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["what", "name", "content", "n"])

    rows = (pages.join(F.broadcast(chosen), id_col).select(F.col(page_col).alias("page"))
            .mapInPandas(count, "what string, name string, content boolean, n long")
            .groupBy("what", "name", "content").agg(F.sum("n").alias("n")).collect())  # kinds and tag names only
    counts = {(r["what"], r["name"], r["content"]): r["n"] for r in rows}
    totals = Counter()
    for (what, _, content), n in counts.items():
        totals[what, content] += n
    odds: dict[str, dict[str, float]] = {"word": {}, "tag": {}}
    for what, name, _ in counts:
        yes, no = ((counts.get((what, name, c), 0) + 0.5) / (totals[what, c] + 1) for c in (True, False))
        odds[what][name] = math.log(yes / no)
    return Weights(odds["word"], odds["tag"])


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of content in the best run, joined by line ends."""
    blocks = blocks_of(page or "")
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    texts = [b.text for b in blocks]
    for i, (b, text) in enumerate(zip(blocks, texts)):
        tags = sum(map(weights.tag, b.tags))
        if total + tags <= 0:
            total, start = 0.0, i  # a better run starts after these tags
        else:
            total += tags
        # what stands within articles interrupts the run but does not end it
        if b.kind not in PASSING and not (b.inside and b.kind != "content"):
            total += weights.word(b.kind) * (ARTICLE_BONUS if b.inside else 1) * len(text.split())
        if total > best:
            best, run = total, (start, i + 1)
    return "\n".join(t for b, t in zip(blocks[slice(*run)], texts[slice(*run)])
                     if t and b.kind == "content")


def extract_text(pages: DataFrame, weights: Weights, page_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text (replaced if there is such a column).

    Null and empty pages, and pages without any content, have an empty text. Pages are read
    one by one, so repeated rows and further columns make no difference.
    """
    @F.pandas_udf("string")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in values], dtype=object)

    return pages.withColumn("text", of(F.col(page_col)))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
