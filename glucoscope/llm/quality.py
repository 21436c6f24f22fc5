"""Document quality by Bradley-Terry ranking.

Each text becomes a vector of its make-up: kinds of characters and how they follow each
other, repeated words and lines, length.  From labelled documents, pairs of a good and a bad
one are drawn; the probability that the good one wins is the logistic function of the
difference of their scores, which are linear in the features, and the weights maximise the
likelihood of all drawn preferences.  The cut between bad and good is the quantile of the
scores of all labelled documents at which the share of bad labels lies.

Every labelled document takes part: a hash of the key deals them out to groups of bounded size, each
group fits weights to preferences among its own documents, and the mean over the groups counts.
Every document is scored, each in its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from glucoscope.llm.store import fold, stored, table, unused
from glucoscope.llm.texts import as_bytes, slices

THRESHOLD = 0.3
#: Labelled documents of a group, on average, and the bins in which their scores are counted to find the cut.
GROUP = 8000
BINS = 1 << 16

#: Coarse kind of each byte: small letter, capital, digit, space, line end, punctuation, start and rest of other characters.
COARSE = np.full(256, 5, np.int64)
COARSE[97:123], COARSE[65:91], COARSE[48:58] = 0, 1, 2
COARSE[[9, 11, 12, 32]], COARSE[[10, 13]] = 3, 4
COARSE[0xC0:], COARSE[0x80:0xC0] = 6, 7
#: Fine kind: as coarse, but every punctuation mark is a kind of its own.
FINE = COARSE.copy()
MARKS = np.flatnonzero(COARSE == 5)
FINE[MARKS] = 8 + np.arange(len(MARKS))
N_FINE = int(FINE.max()) + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; null counts as empty."""
    data, at = as_bytes(texts)
    n, sizes = len(at) - 1, np.diff(at)
    row = np.repeat(np.arange(n), sizes)
    marks = np.bincount(row * N_FINE + FINE[data], minlength=n * N_FINE).reshape(n, N_FINE)
    kind = COARSE[data]
    same = row[1:] == row[:-1]
    steps = np.bincount((row[1:] * 64 + kind[:-1] * 8 + kind[1:])[same], minlength=n * 64).reshape(n, 64)
    length = np.maximum(sizes, 1)[:, None]
    # Square roots keep a rare kind from vanishing beside small letters.
    shares = np.sqrt(np.hstack([marks, steps]) / length)
    raw, repeats = data.tobytes(), np.zeros((n, 4))
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        words, lines = raw[a:b].split(), raw[a:b].split(b"\n")
        if words:
            repeats[i] = (
                len(set(words)) / len(words),
                sum(map(bytes.__eq__, words, words[1:])) / len(words),
                1 - len(set(lines)) / len(lines),
                len(words) / (b - a),
            )
    return np.hstack([shares, repeats, np.log1p(sizes)[:, None] / 10, (repeats[:, 0] * np.log1p(sizes) / 10)[:, None]])


@dataclass
class Ranking:
    """Weights of a fitted ranking; ``cut`` is the raw score that maps to the threshold."""

    centre: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, ``THRESHOLD`` exactly at the cut; higher is better."""
        z = ((x - self.centre) @ self.weights - self.cut) / self.spread
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)) * (1 / THRESHOLD - 1))


def fit(x: np.ndarray, good: np.ndarray, pairs: int = 20_000, steps: int = 400, decay: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Weights fitted to ``pairs`` preferences of a good over a bad row, or more if there are more rows; both kinds must occur."""
    rng, pairs = np.random.default_rng(seed), max(pairs, len(x))
    # Every row is in as many pairs as any other of its kind, or in one more.
    up, down = (rng.permutation(np.resize(rng.permutation(np.flatnonzero(kind)), pairs)) for kind in (good, ~good))
    scale = x.std(axis=0) + 1e-3
    diff = (x[up] - x[down]) / scale
    weights = np.zeros(x.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        lost = 1 / (1 + np.exp(np.clip(diff @ weights, -30, 30)))
        slope = decay * weights - lost @ diff / pairs
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return weights / scale


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``good`` and the features ``x`` of every labelled text, stored."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = features(part.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(x), pa.list_(pa.float32()))], ["doc_id", "x"])

    # Features are smaller than texts, so they are what the join may have to shuffle.
    rows = texts.select("doc_id", "text").mapInArrow(run, StructType([texts.schema["doc_id"], StructField("x", ArrayType(FloatType()))]))
    return stored(rows.join(known, "doc_id").select("doc_id", "good", "x"), "labelled")


def _cut(rows: DataFrame, weights: np.ndarray, bad: int) -> tuple[float, float]:
    """Raw score that parts the lowest ``bad`` of the rows from the others, and the deviation of all raw scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.array(part.column("x").to_pylist(), float).reshape(-1, len(weights)) @ weights)], ["raw"])

    raw = rows.select("x").mapInArrow(run, "raw double").checkpoint()
    low, high, spread = raw.agg(F.min("raw"), F.max("raw"), F.stddev_pop("raw")).first()
    place = F.floor((F.col("raw") - low) * (BINS / max(high - low, 1e-300)))
    bins = raw.groupBy(place.alias("bin")).agg(F.count("raw").alias("n"), F.min("raw").alias("low"), F.max("raw").alias("high")).toPandas().sort_values("bin")
    last = int(np.searchsorted(bins["n"].cumsum(), bad))
    return float(bins["high"].iloc[last] + bins["low"].iloc[min(last + 1, len(bins) - 1)]) / 2, spread


def learn(texts: DataFrame, labels: DataFrame, group: int = GROUP) -> Ranking:
    """Fit to all texts of ``labels`` (``doc_id``, ``quality`` 0 or 1), about ``group`` of them at a time.

    Rows with a null label or key are left out.  With one kind of label alone there is no preference to
    learn: every score is then on the side of that label.
    """
    rows = _labelled(texts, labels)
    n, good = rows.agg(F.count("good"), F.count_if("good")).first()
    none = np.zeros(features(pa.array([""])).shape[1])
    if good in (0, n):
        return Ranking(none, none, 1.0 if n > good else -1.0, 1.0)

    def weigh(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("doc_id")
        kind = part["good"].to_numpy(dtype=bool)
        found = [] if kind.all() or not kind.any() else fit(np.stack(part["x"]).astype(float), kind)
        return pd.DataFrame({"feature": np.arange(len(found)), "weight": np.asarray(found, float)})

    dealt = rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(-(-n // group))).alias("_group")).applyInPandas(weigh, "feature int, weight double")
    # One row for each feature.
    found = dealt.groupBy("feature").agg(F.avg("weight").alias("weight")).toPandas().sort_values("feature")
    weights = found["weight"].to_numpy() if len(found) else none
    cut, spread = _cut(rows, weights, n - good)
    return Ranking(none, weights, cut, max(spread / 4, 1e-6))


def with_scores(texts: DataFrame, ranking: Ranking, text: str = "text", out: str = "score") -> DataFrame:
    """Every row with its score; an empty or null text is scored like any other.

    A column already called ``out`` is replaced.
    """
    kept = [f for f in texts.schema if f.name != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            score = pa.array(ranking.score(features(part.column(text))))
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [score], [f.name for f in kept] + [out])

    return texts.mapInArrow(run, StructType([*kept, StructField(out, DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    labels = table(spark, tables_dir, "labels", "doc_id", "quality").where(fold("doc_id", 5) != 0)
    return with_scores(docs, learn(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) that score at least ``THRESHOLD``."""
    score = unused(docs, "score")
    return with_scores(docs, learn(docs, labels), out=score).where(F.col(score) >= THRESHOLD).drop(score)
