"""Text quality from simple counts and from likeness to trusted text.

Two multinomials over hashed word n-grams are compared: one of trusted
documents, one of the whole corpus.  A text's score is the mean logarithm of
their ratio over its n-grams, so long texts are judged like short ones.  Junk
stands out because its n-grams are hardly ever found in trusted text.

The corpus is reduced to one count for each of ``BUCKETS`` hashes, and the
weights made of them reach every task as one small array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import documents, whole_text
from flowlens.sources.tables import read_table

BUCKETS = 1 << 14
TRUSTED_DOCS = 20_000  # the trusted multinomial is fitted on at most so many documents
PRIOR = 30  # n-grams added to both counts of a bucket, so that rare ones say little
LEAST = -0.07  # a text is kept unless the corpus explains its n-grams better than trusted text by more than this
SPACE = r"\x20\x09-\x0D"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hash of each word, a maximal run of anything but ASCII white space."""
    return F.transform(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), lambda w: F.xxhash64(w))


def ngram_buckets(hashes: Column, buckets: int = BUCKETS) -> Column:
    """Bucket of each word and of each pair of neighbouring words."""
    following = F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0)))
    pairs = F.transform(following, lambda h, i: F.xxhash64(F.get(hashes, i), h))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def repeated_words(hashes: Column) -> Column:
    """Number of words within windows of three words that the text has at least twice."""
    first = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    windows = F.transform(first, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def places(windows: Column) -> Column:
        """Where repeated windows start, in order; sorting puts equal windows side by side."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bound(
            placed,
            lambda s: F.filter(
                s, lambda w, j: w["h"].eqNullSafe(F.get(s, j - 1)["h"]) | w["h"].eqNullSafe(F.get(s, j + 1)["h"])
            ),
        )
        return F.sort_array(F.transform(again, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda p, j: F.coalesce(F.least(F.get(starts, j + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return _bound(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_bound(places(w), covered)),
    )


def text_counts(text: Column, hashes: Column) -> dict[str, Column]:
    """Counts that the plain rules read, from a text and the hashes of its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = {
        "n_words": F.size(hashes),
        "word_chars": F.char_length(F.regexp_replace(text, f"[{SPACE}]+", "")),
        "n_symbols": F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(hashes),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def target_weights(docs: DataFrame, trusted: DataFrame, trusted_docs: int = TRUSTED_DOCS, buckets: int = BUCKETS) -> Column:
    """Log ratio of trusted to corpus frequency for each bucket, as one array.

    ``trusted`` names trusted documents by ``doc_id``.  Of more than
    ``trusted_docs`` those with the smallest hashes are taken; the corpus
    counts cover every text.  Without trusted documents every ratio is 1.
    """
    some = trusted.select(F.col("doc_id").alias("trusted_id")).filter("trusted_id is not null").distinct()
    some = F.broadcast(some.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(trusted_docs))
    texts = docs.select("doc_id", whole_text().alias("text")).join(some, F.col("doc_id") == F.col("trusted_id"), "left")
    buckets_of = _bound(word_hashes(F.col("text")), lambda h: ngram_buckets(h, buckets))
    grams = texts.select(F.explode(buckets_of).alias("bucket"), F.lit(1).alias("seen"), "trusted_id")
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int"), F.lit(None), F.lit(None))
    counts = grams.union(every).groupBy("bucket").agg(F.count("seen").alias("corpus"), F.count("trusted_id").alias("target"))
    totals = counts.agg(
        F.sum("corpus").alias("corpus"),
        F.sum("target").alias("target"),
        F.sort_array(F.collect_list(F.struct("bucket", "corpus", "target"))).alias("counts"),
    )

    def weight(count: Column) -> Column:
        expected = F.coalesce(F.col("target") * F.try_divide(count["corpus"], F.col("corpus")), F.lit(0.0))
        return F.ln((count["target"] + PRIOR) / (expected + PRIOR))

    return totals.select(F.transform("counts", weight)).scalar()


def rate_likeness(docs: DataFrame, trusted: DataFrame, least: float = LEAST, trusted_docs: int = TRUSTED_DOCS) -> DataFrame:
    """Counts, likeness to trusted text and verdict for each whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, likeness``, one row per input row.
    Texts of fewer than 50 words, and those of which over half the words lie
    in repeated windows of three, fail at once; others are kept from a
    likeness of ``least`` on.  A null text counts as one without words; its
    likeness is 0.  Other columns are not read.
    """
    text, weights = F.col("text"), F.col("weights")

    def row(hashes: Column) -> Column:
        likeness = F.aggregate(ngram_buckets(hashes), F.lit(0.0), lambda total, b: total + F.get(weights, b))
        likeness = F.coalesce(F.try_divide(likeness, 2 * F.size(hashes) - 1), F.lit(0.0))
        return F.struct(*[c.alias(n) for n, c in text_counts(text, hashes).items()], likeness.alias("likeness"))

    rows = docs.select("doc_id", whole_text().alias("text"), target_weights(docs, trusted, trusted_docs).alias("weights"))
    found = rows.select("doc_id", _bound(word_hashes(text), row).alias("r"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        found.select("doc_id", "r.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= least))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").filter("quality = 1 and not toxic <=> 1").select("doc_id")


def document_target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all stored documents, with the labelled good ones as the trusted text."""
    return rate_likeness(documents(spark, data_dir), trusted_documents(spark, data_dir))
