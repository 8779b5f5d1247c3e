"""Language identification for whole and mixed-language texts.

A word's score for a language is the log-probability of its letter trigrams
there.  The script of a word narrows down the languages that come into
question, and a Viterbi pass with a penalty for each switch labels spans of
words, so that a stray foreign word doesn't start a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.codepoints import SCRIPTS, lowered, marks, points, scripts
from flowlens.llm.common import documents, in_small_batches, whole_text

DIMENSIONS = 1 << 14
DOCS_PER_LANGUAGE = 2_000  # the model is fitted on about so many labelled documents of each language
SWITCH = 20.0  # log-odds that a change of language must win
FOREIGN = 50.0  # log-odds that a word loses in a language not written in its script
UNKNOWN = "und"


def _letters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram around each letter, places of the letters, and for each word its first letter and script."""
    raw = points(text)
    padded = np.concatenate([[32], lowered()[raw], [32]]).astype(np.uint32)
    hashed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(18)
    places = np.flatnonzero(padded[1:-1] != 32)
    if marks()[raw[places]].all():
        places = places[:0]  # marks alone, as in emoji, are no letters
    first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    return hashed[places], places, first, scripts()[raw[places[first]]]


@dataclass
class LanguageModel:
    """Languages, trigram log-probabilities (trigram by language), and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (word by language), letters and places of a text's words."""
        hashed, places, first, script = _letters(text)
        if not len(first):
            return np.zeros((0, len(self.languages))), first, first
        scores = np.add.reduceat(self.scores[hashed], first, axis=0)
        known = self.scripts[script]
        if not known.all():
            scores = scores - FOREIGN * (~known & known.any(axis=1, keepdims=True))
        return scores, np.diff(first, append=len(places)), places[first]

    def labels(self, scores: np.ndarray) -> np.ndarray:
        """Best language of each word under the switching penalty."""
        best = int(scores.sum(axis=0).argmax())
        # Leaving the best single language pays only where some run of words gains more than a switch costs.
        gain = np.concatenate([[0], (scores.max(axis=1) - scores[:, best]).cumsum()])
        others = np.delete(scores, best, axis=1)
        if gain[-1] > SWITCH and others.shape[1]:
            gain = np.concatenate([[0], (others.max(axis=1) - scores[:, best]).cumsum()])
            if (gain - np.minimum.accumulate(gain)).max() > SWITCH:
                return self._viterbi(scores)
        return np.full(len(scores), best)

    @staticmethod
    def _viterbi(scores: np.ndarray) -> np.ndarray:
        total, back = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(total)
            leader, bar = total.index(top), top - SWITCH
            back.append([i if t >= bar else leader for i, t in enumerate(total)])
            total = [max(t, bar) + r for t, r in zip(total, row)]
        path = [total.index(max(total))]
        for came in reversed(back):
            path.append(came[path[-1]])
        return np.array(path[::-1])

    def spans(self, text: str) -> tuple[str, float, list[dict]]:
        """Main language, its share of all letters, and the spans of each language in code points."""
        scores, letters, places = self.words(text)
        if not len(scores) or not self.languages:
            return UNKNOWN, 0.0, []
        labels = self.labels(scores)
        share = np.bincount(labels, weights=letters, minlength=len(self.languages)) / letters.sum()
        starts = np.flatnonzero(np.diff(labels, prepend=-1))
        bounds = [0, *places[starts[1:]].tolist(), len(text)]
        spans = [
            {"start": a, "end": b, "lang": self.languages[labels[i]]} for a, b, i in zip(bounds, bounds[1:], starts.tolist())
        ]
        return self.languages[share.argmax()], float(share.max()), spans


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on rows of ``doc_id, text, lang``.

    Of a language with more than ``docs_per_language`` documents, a part of
    about that size is taken by a hash of ``doc_id``; nulls in ``lang`` are
    left out.  What reaches the driver is one count for each language and
    trigram number.
    """
    labelled = in_small_batches(labelled).filter(F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], np.zeros((DIMENSIONS, 0)), np.zeros((len(SCRIPTS) + 1, 0), bool))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], docs_per_language / r["count"])])
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                hashed, _, _, script = _letters(text.as_py())
                count = totals.setdefault(lang, np.zeros(DIMENSIONS + len(SCRIPTS) + 1, np.int64))
                count += np.bincount(hashed, minlength=len(count))
                count[DIMENSIONS:] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        for lang, count in totals.items():
            number = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(number)), pa.array(number), pa.array(count[number])], ["lang", "number", "n"])

    counts = sample.select("lang", whole_text().alias("text")).mapInArrow(counted, "lang string, number bigint, n bigint")
    found = counts.groupBy("lang", "number").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((DIMENSIONS + len(SCRIPTS) + 1, len(languages)))
    table[found["number"], np.searchsorted(languages, found["lang"])] = found["n"]
    grams, used = table[:DIMENSIONS] + 0.5, table[DIMENSIONS:]
    scores = np.log(grams / grams.sum(axis=0))
    scores -= scores.mean(axis=1, keepdims=True)
    return LanguageModel(languages, scores.astype(np.float32), used >= 0.01 * np.maximum(used.sum(axis=0), 1))


def identify_languages(docs: DataFrame, model: LanguageModel, text: Column | None = None) -> Column:
    """Column with ``lang_pred``, ``score`` and ``spans`` of each whole text.

    ``score`` is the share of letters in spans of the predicted language.  A
    text that is null or has no letter is ``und`` with score 0 and no spans.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>")
    def identified(texts: pa.Array) -> pa.Array:
        langs, scores, spans = zip(*(model.spans(t.as_py()) for t in texts)) if len(texts) else ((), (), ())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)], ["lang_pred", "score", "spans"]
        )

    return identified(whole_text())


def _fold() -> Column:
    """Fold of a document, 0 to 4; fold 0 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside fold 0 and predict the language of every document.

    Returns ``doc_id, held_out, lang_pred, score, spans``, one row per input
    row.  A document without a ``doc_id`` is neither learnt from nor held out.
    """
    model = learn_languages(docs.filter(_fold() != 0))
    found = docs.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), identify_languages(docs, model).alias("l"))
    return found.select("doc_id", "held_out", "l.*")


def drop_unidentified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents with letters of which at least the share ``least`` is in one language, with all their columns.

    Where no labelled document teaches a language, none can be told from
    another, and every document with letters stays.
    """
    model = learn_languages(docs.filter(_fold() != 0))

    @F.arrow_udf("boolean")
    def has_letters(texts: pa.Array) -> pa.Array:
        return pa.array([len(_letters(t.as_py())[1]) > 0 for t in texts], pa.bool_())

    if not model.languages:
        return docs.filter(has_letters(whole_text()))
    found = docs.select(F.struct("*").alias("row"), identify_languages(docs, model).alias("l"))
    return found.filter((F.col("l.lang_pred") != UNKNOWN) & (F.col("l.score") >= least)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all stored documents."""
    return predict_languages(documents(spark, data_dir))
