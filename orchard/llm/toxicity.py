"""Toxicity score from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: case, accents, look-alike letters of other scripts and digits or
signs that stand for letters all map to plain letters, so that disguised words match. The
lexicon holds whole words and word beginnings with their log odds between toxic and clean
training documents. Exception phrases, in which a listed word is harmless, cancel its
match. The sum of weights is divided by the logarithm of the text's length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.llm.common import count_frames, held_out, training_rows
from orchard.session import materialise, text_batches
from orchard.sources.tables import read_table

#: Training documents per class.
TRAIN_ROWS = 8_000
#: Letters of a word beginning in the lexicon.
STEMS = range(4, 8)
#: An entry needs so many toxic documents, and this log odds (e^3: twenty times likelier).
LEAST_DOCS = 4
LEAST_WEIGHT = 3.0
TOXIC_FROM = 0.5

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁԛԝһαβεηικνορτυχω", "abekmhopctyxijsdqwhabenikvoptuxw"))
#: Digits and signs written for letters. "l" and "1" both stand for "i" after folding.
STAND_INS = dict(zip("013457$@l|", "oieastsaii"))


class Folding(dict):
    """Table for str.translate that works out a character when first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        plain = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        plain = "".join(STAND_INS.get(c, c) for c in (LOOK_ALIKES.get(c, c) for c in plain))
        if unicodedata.category(chr(code)) == "Cf":  # invisible characters hide nothing
            out = ""
        else:
            out = plain if plain.isalnum() else ("" if unicodedata.combining(char) else " ")
        self[code] = out
        return out


FOLDING = Folding()


def fold(text: str | None) -> str:
    """Folded words, with one space before each and one at the end."""
    return " " + " ".join((text or "").translate(FOLDING).split()) + " "


def entries(text: str | None) -> set[str]:
    """What a text could add to the lexicon: " word " and " beginning"."""
    found = set()
    for word in set(fold(text).split()):
        if len(word) > 2:
            found.add(f" {word} ")
            found.update(f" {word[:n]}" for n in STEMS if n <= len(word))
    return found


@dataclass
class Lexicon:
    """Weights of folded entries, exception phrases, and the curve from sum to score."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    middle: float = 0.0
    automaton: object = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def matches(self, folded: str) -> dict[int, float]:
        """Weight of the heaviest entry at each word start, without words in exception phrases."""
        if self.automaton is None:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self.automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self.automaton.add_word(phrase, (len(phrase), None))
            self.automaton.make_automaton()
        if not len(self.automaton):
            return {}
        found, harmless = {}, []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        spared, reach, at = {}, 0, 0
        harmless.sort()
        for start in sorted(found):
            while at < len(harmless) and harmless[at][0] <= start:
                reach = max(reach, harmless[at][1])
                at += 1
            if start >= reach:
                spared[start] = found[start]
        return spared

    def density(self, text: str | None) -> float:
        folded = fold(text)
        return sum(self.matches(folded).values()) / math.log(2 + folded.count(" "))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(min(500.0, -self.slope * (self.density(text) - self.middle))))


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (),
                  per_class: int = TRAIN_ROWS) -> Lexicon:
    """Learn from at most ``per_class`` toxic and clean documents that are not held out.

    Entries are counted in toxic documents first; only those seen often enough are counted
    in clean ones. Unless both classes are there the lexicon is empty and every score is
    below one half. ``exceptions`` are given phrases; others are learned: pairs of words with
    a listed word that several clean documents and no toxic one have.
    """
    rows = materialise(training_rows(docs, labels, "toxic", per_class).dropDuplicates(["text"]))  # copies prove nothing
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    given = {" " + " ".join(fold(p).split()) + " " for p in exceptions}
    if not toxic or not clean:
        return Lexicon({}, given, middle=1.0)

    def count(batches: Iterator[pd.DataFrame], wanted: set[str] | None = None) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = entries(text)
                counts.update(found if wanted is None else found & wanted)
        yield from count_frames(counts, "entry")

    def counted(label: int, wanted: set[str] | None = None) -> DataFrame:
        return (rows.where(F.col("label") == label).mapInPandas(lambda b: count(b, wanted), "entry string, docs long")
                .groupBy("entry").agg(F.sum("docs").alias("docs")))

    bad = dict(map(tuple, counted(1).where(F.col("docs") >= LEAST_DOCS).collect()))
    good = dict(map(tuple, counted(0, set(bad)).collect()))
    weights = {e: math.log((n + 0.5) / (toxic + 1)) - math.log((good.get(e, 0) + 0.5) / (clean + 1))
               for e, n in bad.items()}
    proof = 2 * math.log(len(bad) + 1) + 10  # the more entries are tried, the more look toxic by chance
    lexicon = Lexicon({e: w for e, w in weights.items()
                       if w >= LEAST_WEIGHT and evidence(bad[e], good.get(e, 0), toxic, clean) >= proof}, given)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phrases = []
            for text in batch["text"]:
                folded = fold(text)
                around = set()
                for start in lexicon.matches(folded):
                    end = folded.find(" ", start + 1)
                    around.add(folded[start:folded.find(" ", end + 1) + 1])
                    around.add(folded[folded.rfind(" ", 0, start):end + 1] if start else "")
                phrases.append([p for p in around if p.count(" ") == 3])
            yield pd.DataFrame({"label": batch["label"], "phrases": phrases})

    said = (rows.mapInPandas(describe, "label int, phrases array<string>")
            .select("label", F.explode("phrases").alias("phrase")).groupBy("phrase")
            .agg(F.sum("label").alias("toxic"), F.count("*").alias("docs"))
            .where((F.col("toxic") == 0) & (F.col("docs") >= LEAST_DOCS)).select("phrase").collect())
    lexicon = Lexicon(lexicon.weights, given | {r["phrase"] for r in said})

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.density(t) for t in texts], dtype="float64")

    points = rows.select("label", density("text").alias("x")).toPandas()
    lexicon.slope, lexicon.middle = fit_curve(points["x"].to_numpy(), points["label"].to_numpy())
    return lexicon


def evidence(bad: int, good: int, toxic: int, clean: int) -> float:
    """Likelihood-ratio statistic against an entry being as frequent in both classes."""
    share = toxic / (toxic + clean)
    return 2 * (bad * math.log(bad / ((bad + good) * share))
                + (good * math.log(good / ((bad + good) * (1 - share))) if good else 0.0))


def fit_curve(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve whose middle parts the classes best.

    Among equally good middles it takes the centre of the widest gap, so that densities
    between clean and toxic ones fall to the nearer side.
    """
    values = np.unique(np.append(x, 0.0))
    if len(values) == 1:
        return 1.0, 1.0
    cuts = (values[1:] + values[:-1]) / 2
    bad, good = np.sort(x[label == 1]), np.sort(x[label == 0])
    wrong = (np.searchsorted(bad, cuts) / max(1, len(bad))
             + (len(good) - np.searchsorted(good, cuts)) / max(1, len(good)))
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    at = best[np.argmax(np.diff(values)[best])]
    return 4.0 / max(cuts[at], 1e-6), float(cuts[at])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (replaced if there is such a column).

    Null, empty and wordless texts score as low as any. Rows are scored one by one, so
    repeated rows, ties and further columns make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by the training rows

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return text_batches(docs).withColumn("score", score(F.col(text_col)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
