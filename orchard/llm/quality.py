"""Quality score of documents by a factorisation machine.

The model sees hashed words, statistics of a text's structure and its recorded length. It
sums a weight per feature and, for every pair of features, the product of two short vectors.
All pairs are summed in linear time: half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.llm.common import held_out, training_rows
from orchard.sources.tables import read_table

#: Labelled documents per class to learn from.
TRAIN_ROWS = 3_000
BUCKETS = 1 << 15
RANK = 6
GOOD_FROM = 0.3
STATISTICS = ("length", "recorded_length", "words", "word_length", "distinct", "repeats", "upper", "digits", "signs",
              "spaces", "lines", "signed_words")


def describe(text: str | None, recorded: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's distinct words, and its structure statistics."""
    from xxhash import xxh32_intdigest

    raw = (text or "").encode()
    words = raw.split()
    distinct = set(words)
    n, size = max(1, len(words)), max(1, len(raw))
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, digits, letters = chars[65:91].sum(), chars[48:58].sum(), chars[97:123].sum() + chars[128:].sum()
    spaces = chars[32] + chars[9:14].sum()
    signs = size - upper - digits - letters - spaces
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    endings = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words)
    length = len(text or "")
    recorded = length if recorded is None or not np.isfinite(recorded) or recorded < 0 else recorded
    statistics = np.array([np.log1p(length), np.log1p(recorded), np.log1p(len(words)), np.log(size / n),
                           len(distinct) / n, repeats / n, upper / size, digits / size, signs / size, spaces / size,
                           chars[10] / n, endings / n])
    buckets = np.fromiter((xxh32_intdigest(w.lower()) % BUCKETS for w in distinct), np.int64, len(distinct))
    return buckets, statistics


@dataclass
class FactorisationMachine:
    """Weights and vectors: rows for the word buckets, then one for each statistic."""

    weights: np.ndarray
    vectors: np.ndarray
    bias: float
    mean: np.ndarray
    deviation: np.ndarray

    def values(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.deviation, -4, 4)

    def score(self, text: str | None, recorded: float | None) -> float:
        buckets, statistics = describe(text, recorded)
        value = 1 / np.sqrt(max(1, len(buckets)))
        own = self.values(statistics)
        weights, vectors = self.weights[BUCKETS:], self.vectors[BUCKETS:]
        words = self.vectors[buckets]
        total = value * words.sum(axis=0) + own @ vectors
        squares = value ** 2 * (words ** 2).sum(axis=0) + own ** 2 @ vectors ** 2
        margin = (self.bias + value * self.weights[buckets].sum() + own @ weights + 0.5 * (total ** 2 - squares).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 30, batch: int = 64,
        rate: float = 0.05, penalty: float = 1e-4) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss; both classes weigh the same."""
    random = np.random.default_rng(7)
    size = BUCKETS + len(STATISTICS)
    statistics = np.array([s for _, s in rows]).reshape(-1, len(STATISTICS))
    mean = statistics.mean(axis=0) if len(rows) else np.zeros(len(STATISTICS))
    deviation = statistics.std(axis=0) + 1e-3 if len(rows) else np.ones(len(STATISTICS))
    model = FactorisationMachine(np.zeros(size), random.normal(0, 0.01, (size, RANK)), 0.0, mean, deviation)
    if len(np.unique(labels)) < 2:  # nothing to tell apart: the class seen, or an even chance
        model.bias, model.vectors[:] = (0.0 if not len(labels) else 3.0 if labels[0] else -3.0), 0.0
        return model
    own = model.values(statistics)
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, RANK), 1e-2), 1e-2
    fixed = np.arange(BUCKETS, size)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for chosen in np.split(order, range(batch, len(order), batch)):
            at = np.concatenate([np.append(rows[i][0], fixed) for i in chosen])
            value = np.concatenate([np.append(np.full(len(rows[i][0]), 1 / np.sqrt(max(1, len(rows[i][0])))), own[i])
                                    for i in chosen])
            counts = np.array([len(rows[i][0]) + len(fixed) for i in chosen])
            starts, row = np.cumsum(counts) - counts, np.repeat(np.arange(len(chosen)), counts)
            scaled = model.vectors[at] * value[:, None]
            total = np.add.reduceat(scaled, starts)
            pairs = 0.5 * (total ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1)
            margin = model.bias + np.add.reduceat(model.weights[at] * value, starts) + pairs
            error = share[chosen] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            touched, place = np.unique(at, return_inverse=True)
            step = error[row] * value
            slope_w = np.bincount(place, step, len(touched)) + penalty * model.weights[touched]
            slope_v = np.stack([np.bincount(place, step * (total[row, k] - scaled[:, k]), len(touched))
                                for k in range(RANK)], axis=1) + penalty * model.vectors[touched]
            seen_w[touched] += slope_w ** 2
            seen_v[touched] += slope_v ** 2
            seen_b += error.sum() ** 2
            model.weights[touched] -= rate * slope_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= rate * slope_v / np.sqrt(seen_v[touched])
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_ROWS) -> FactorisationMachine:
    """Fit on at most ``per_class`` good and bad documents that are not held out.

    Texts are described inside tasks; the driver gets numbers only. ``docs`` may have
    ``n_chars``, the recorded length. Rows with other labels than 0 and 1 are passed over.
    """
    sample = training_rows(with_recorded(docs), labels, "quality", per_class, ("text", "recorded"))

    @F.pandas_udf("buckets array<long>, statistics array<double>")
    def of(texts: pd.Series, recorded: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t, r) for t, r in zip(texts, recorded)], columns=["buckets", "statistics"])

    rows = sample.select("label", of("text", "recorded").alias("x")).select("label", "x.*").toPandas()
    order = rows["statistics"].map(tuple).argsort(kind="stable") if len(rows) else []  # the same fit on every run
    rows = rows.iloc[order]
    return fit([(np.asarray(b, np.int64), np.asarray(s)) for b, s in zip(rows["buckets"], rows["statistics"])],
               rows["label"].to_numpy(np.int64))


def with_recorded(docs: DataFrame) -> DataFrame:
    recorded = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return docs.withColumn("recorded", recorded)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (replaced if there is such a column).

    Null and empty texts are scored by their statistics, all zero. Rows are scored one by
    one, so repeated rows, ties and further columns make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two megabytes

    @F.pandas_udf("double")
    def score(texts: pd.Series, recorded: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t, r) for t, r in zip(texts, recorded)], dtype="float64")

    return with_recorded(docs).withColumn("score", score("text", "recorded")).drop("recorded")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
