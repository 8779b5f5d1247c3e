"""Text quality from heuristic labellers that are weighed against each other.

Each labeller votes good or bad, or abstains.  Expectation-maximisation over
the counts of all vote patterns estimates how reliable each labeller is, and
gives every pattern a probability of good text.  These probabilities are the
labels on which a linear scorer of hashed features is trained; the scorer then
rates every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.codepoints import DIGIT, LOWER, SPACE, STOP, SYMBOL, UPPER, kinds, points
from flowlens.llm.common import documents, in_small_batches, whole_text

DIMENSIONS = 1 << 10
TRAINING_DOCS = 4_000  # the scorer is fitted on about so many documents
LABELLERS = ["symbols", "shouting", "repeated words", "sentences", "letters", "word length"]


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points and kinds, the start of each word, and a hash of each word."""
    raw = points(text)
    kind = kinds()[raw]
    inside = kind != SPACE
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return raw, kind, starts, starts
    sizes = np.diff(starts, append=len(raw))
    place = np.arange(len(raw)) - np.concatenate([np.zeros(starts[0], np.int64), np.repeat(starts, sizes)])
    mixed = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return raw, kind, starts, np.add.reduceat(np.where(inside, mixed ^ (mixed >> np.uint64(32)), 0).astype(np.uint64), starts)


def votes(kind: np.ndarray, starts: np.ndarray, words: np.ndarray) -> list[int]:
    """Vote of each labeller: 1 good, 0 none, -1 bad."""
    n = np.bincount(kind, minlength=6)
    visible, letters, count = n.sum() - n[SPACE], n[LOWER] + n[UPPER], len(words)
    if not count:
        return [-1] * len(LABELLERS)
    again = float(np.mean(words[1:] == words[:-1])) if count > 1 else 0.0

    def vote(value: float, good: float, bad: float, sure: bool = True) -> int:
        """Good up to one bound, bad from the other; no vote in between or on too little text."""
        return 0 if not sure else 1 if value <= good else -1 if value >= bad else 0

    return [
        vote(n[SYMBOL] / visible, 0.02, 0.08),
        vote(n[UPPER] / max(letters, 1), 0.25, 0.6, letters >= 20),
        vote(again, 0.05, 0.25, count >= 8),
        vote(-n[STOP] / count, -0.03, -0.005, count >= 60),
        vote(1 - letters / visible, 0.2, 0.5),
        vote(abs(visible / count - 7), 4, 12, count >= 8),
    ]


def features(raw: np.ndarray, kind: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashed frequencies of four signs in a row, letters and digits taken by kind; the first entry counts repeats."""
    signs = np.where(kind >= STOP, raw + 8, kind).astype(np.uint32)
    hashed = np.zeros(max(len(signs) - 3, 0), np.uint32)
    for i in range(4):
        hashed = hashed * np.uint32(0x9E3779B1) + signs[i : len(signs) - 3 + i]
    hashed = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(22)
    found = np.bincount(hashed, minlength=DIMENSIONS) / max(len(hashed), 1)
    found[0] = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
    return np.sqrt(found)


def weigh_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good text for each pattern of votes, by expectation-maximisation.

    Each labeller has one accuracy on good and one on bad texts; abstaining
    tells nothing.  A labeller looks for one fault only, so it may miss most
    bad texts, but it must be right on at least 999 in 1000 good ones.
    """
    right = np.array([[0.999], [0.4]]).repeat(patterns.shape[1], axis=1)  # on good, on bad
    prior = 0.8
    up, down = patterns == 1, patterns == -1
    for _ in range(rounds):
        good = np.log(prior) + up @ np.log(right[0]) + down @ np.log(1 - right[0])
        bad = np.log(1 - prior) + down @ np.log(right[1]) + up @ np.log(1 - right[1])
        posterior = 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))
        g, b = counts * posterior, counts * (1 - posterior)
        prior = np.clip(g.sum() / counts.sum(), 0.5, 0.99)
        right = np.stack([(g @ up + 999) / (g @ (up | down) + 1000), (b @ down + 4) / (b @ (up | down) + 10)])
        right = right.clip([[0.999], [0.05]], [[0.9999], [0.95]])
    return posterior


@dataclass
class QualityModel:
    """Weights of the hashed features and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, text: str) -> float:
        """Probability of good text; 0 for a text without words."""
        raw, kind, _, words = _words(text)
        if not len(words):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(raw, kind, words) @ self.weights + self.constant, -500, 500))))


def _fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 400) -> QualityModel:
    """Logistic regression on probabilities as labels, by gradient steps with momentum."""
    weights, constant, speed, push = np.zeros(rows.shape[1]), 0.0, np.zeros(rows.shape[1]), 0.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(rows @ weights + constant))) - labels
        speed = 0.9 * speed - 1.0 * (rows.T @ error / len(rows) + 1e-4 * weights)
        push = 0.9 * push - 1.0 * error.mean()
        weights, constant = weights + speed, constant + push
    return QualityModel(weights, constant)


def learn_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Weigh the labellers on the votes over all documents, then fit the scorer.

    The driver gets a count for each pattern of votes, and hashed features of
    about ``training_docs`` documents taken by a hash of ``doc_id`` and text.
    """

    @F.arrow_udf("array<int>")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([votes(*_words(t.as_py())[1:]) for t in texts], pa.list_(pa.int32()))

    @F.arrow_udf("struct<votes: array<int>, features: array<float>>")
    def example(texts: pa.Array) -> pa.Array:
        ballots, rows = [], []
        for text in texts:
            raw, kind, starts, words = _words(text.as_py())
            ballots.append(votes(kind, starts, words))
            rows.append(features(raw, kind, words).astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(ballots, pa.list_(pa.int32())), pa.array(rows, pa.list_(pa.float32()))], ["votes", "features"]
        )

    texts = in_small_batches(docs).select(whole_text().alias("text"), F.xxhash64("doc_id", "text").alias("draw"))
    counts = texts.select(voted("text").alias("votes")).groupBy("votes").count().collect()
    if not counts:
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    patterns = np.array([r["votes"] for r in counts])
    number = np.array([r["count"] for r in counts], float)
    posterior = {tuple(p): v for p, v in zip(patterns.tolist(), weigh_labellers(patterns, number))}
    share = training_docs / number.sum()
    drawn = texts.filter(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30)).select(example("text").alias("e")).select("e.*").collect()
    if not drawn:
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    return _fit(np.array([r["features"] for r in drawn]), np.array([posterior[tuple(r["votes"])] for r in drawn]))


def rated(model: QualityModel) -> Column:
    """Score of each whole text of the column ``text``, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(whole_text())


def rate_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Quality of each whole text: ``doc_id, quality, kept``, one row per input row.

    ``kept`` is true from a score of ``least`` on.  A null or empty text and
    one without words score 0.  Other columns are not read.
    """
    return docs.select("doc_id", rated(learn_quality(docs)).alias("quality")).withColumn("kept", F.col("quality") >= least)


def drop_low_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that :func:`rate_quality` keeps, with all their columns."""
    found = docs.select(F.struct("*").alias("row"), rated(learn_quality(docs)).alias("quality"))
    return found.filter(F.col("quality") >= least).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all stored documents."""
    return rate_quality(documents(spark, data_dir))
