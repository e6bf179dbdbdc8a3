"""Personal data in texts: known forms, and identifiers known by the company they keep.

Four patterns find e-mail addresses, IP addresses, card and phone numbers. These seeds teach
lexical patterns: the words before an identifier. Spark then scores the graph between
patterns and the instances that they surround: a pattern is as good as its instances, an
instance as good as its patterns, in a few rounds of joins. Trusted patterns turn further
identifiers of unknown form into findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orchard.session import materialise
from orchard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: What may stand before the @ of an e-mail address, and what follows it.
MAILBOX = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word with a digit or an @ sign; what surrounds it is no part of it.
MARKED = re.compile(r"[0-9@]")
TRIM = " \t\n.,;:!?()[]{}<>\"'*#$%&|"

#: A pattern is the last so many words before an identifier.
PATTERN_WORDS = 2
ROUNDS = 3
#: A trusted pattern has so many different instances and at least this score.
LEAST_INSTANCES = 5
LEAST_SCORE = 0.8
#: From this score on an identifier of unknown form teaches patterns its kind; that takes two good patterns.
TEACHING_SCORE = 0.6
#: Characters with a digit or an @ sign that an identifier of unknown form has at least.
LEAST_MARKS = 4


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def byte(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) < 256


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of e-mail addresses, found outwards from each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything that has a known form, by kind and start."""
    found = []
    if "@" in text:
        found += [("email", *span) for span in addresses(text)]
    if not MARKED.search(text):
        return found
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def mentions(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[str | None, int, int, str, str]]:
    """Kind (None if unknown), place, pattern and instance of every identifier of a text.

    Identifiers are the findings, and all other words with enough digits or an @ sign.
    """
    places = [(start, end, kind) for kind, start, end in found]
    covered = sorted(places)
    at = passed = reach = 0  # findings that start before the current place, and how far they reach
    while m := MARKED.search(text, at):
        while passed < len(covered) and covered[passed][0] <= m.start():
            reach = max(reach, covered[passed][1])
            passed += 1
        if m.start() < reach:
            at = reach
            continue
        start, end = m.start(), m.end()
        while start > at and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        at = end
        word = text[start:end]
        own = word.strip(TRIM)
        start += len(word) - len(word.lstrip(TRIM)) if own else 0
        overlaps = start < reach or passed < len(covered) and covered[passed][0] < start + len(own)
        if not overlaps and sum(c.isdigit() or c == "@" for c in own) >= LEAST_MARKS:
            places.append((start, start + len(own), None))
    for start, end, kind in sorted(places, key=lambda p: p[:2]):
        before = words_before(text, start)
        if len(before) == PATTERN_WORDS:
            yield kind, start, end, " ".join(before), text[start:end]


def words_before(text: str, start: int) -> list[str]:
    """The last ``PATTERN_WORDS`` words before a place, whole and in lower case."""
    size = 80
    while True:
        words = text[max(0, start - size):start].split()
        if len(words) > PATTERN_WORDS or size >= start:
            return [w.lower() for w in words[-PATTERN_WORDS:]]
        size *= 2


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the ``found`` spans and the ``mentions`` that feed the pattern graph."""
    spans = "array<struct<kind:string,start:int,end:int>>"
    named = "array<struct<kind:string,start:int,end:int,pattern:string,instance:string>>"

    @F.pandas_udf(f"found {spans}, mentions {named}")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            found = known_forms(text)
            rows.append(([dict(zip(("kind", "start", "end"), x)) for x in found],
                         [dict(zip(("kind", "start", "end", "pattern", "instance"), x)) for x in mentions(text, found)]))
        return pd.DataFrame(rows, columns=["found", "mentions"])

    return docs.select(F.col(id_col), of(F.col(text_col)).alias("x")).select(id_col, "x.*")


def trusted_patterns(mentioned: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, kind`` of the patterns whose score and support suffice.

    ``mentioned`` has ``pattern, instance, kind`` per mention. A seed scores one. Each round
    gives a pattern the mean score of its different instances, and an instance of unknown
    form the chance that one of its patterns is right, at half their word. With a score of
    ``TEACHING_SCORE`` it takes the kind of its best pattern, so that the next round can find
    patterns that no known form has.
    """
    edges = materialise(mentioned.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")))
    scores = edges.groupBy("instance").agg(F.max("kind").alias("kind"), F.max(F.col("kind").isNotNull().cast("double")).alias("score"))
    for step in range(rounds):
        patterns = (edges.drop("kind").join(scores, "instance").groupBy("pattern")
                    .agg(F.avg("score").alias("trust"), F.count("*").alias("instances"), F.mode("kind", True).alias("kind")))
        patterns = materialise(patterns.where((F.col("instances") >= LEAST_INSTANCES) & F.col("kind").isNotNull()))
        if step + 1 < rounds:
            doubt = F.exp(F.sum(F.log1p(-0.5 * F.coalesce("trust", F.lit(0.0)))))
            best = F.max(F.struct("trust", "pattern_kind"))["pattern_kind"]
            scores = (edges.join(patterns.select("pattern", "trust", F.col("kind").alias("pattern_kind")), "pattern", "left")
                      .groupBy("instance").agg(F.max("kind").alias("kind"), best.alias("best"),
                                               F.when(F.max("kind").isNotNull(), 1.0).otherwise(1 - doubt).alias("score"))
                      .select("instance", "score", F.coalesce("kind", F.when(F.col("score") >= TEACHING_SCORE, F.col("best"))).alias("kind")))
    return patterns.where(F.col("trust") >= LEAST_SCORE).select("pattern", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``found`` (spans of known form) and ``learned`` (spans that patterns added).

    Spans are ``kind, start, end`` in code points, ends exclusive; a learned span has the kind
    that its pattern mostly surrounds. Null and empty texts have none. Ids are taken to be
    unique: rows that repeat an id share their learned spans.
    """
    scanned = materialise(scan(docs, id_col, text_col))
    mentioned = scanned.select(F.col(id_col).alias("doc"), F.explode("mentions").alias("m")).select("doc", "m.*")
    patterns = trusted_patterns(mentioned).withColumnRenamed("kind", "learned_kind")
    learned = (mentioned.where("kind is null").join(patterns, "pattern").groupBy("doc")
               .agg(F.collect_set(F.struct(F.col("learned_kind").alias("kind"), "start", "end")).alias("learned")))
    return (scanned.join(learned, F.col(id_col) == F.col("doc"), "left")
            .select(id_col, "found", F.coalesce("learned", F.slice("found", 1, 0)).alias("learned")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by kind and start, joined by commas."""
    order = F.array(*(F.lit(k) for k in KINDS))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of known forms per document, and all spans found."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.concat("found", "learned")).alias("spans"))
