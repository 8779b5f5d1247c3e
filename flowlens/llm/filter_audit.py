"""How text filters act together, in every order they could run in.

Each document becomes a 32-bit word with one bit for each subset of the five
filters: the bit is set if the document survives that subset.  The survivors
of every subset are then the column sums of these words, taken with carry-save
adders: three words of one weight become one of that weight and one of twice
the weight, until a single word of each weight is left.

From the survivors of all subsets follows what each filter removes at each
step of each order, without running any of them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import documents, whole_text
from flowlens.sources.tables import read_table

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
SPACE = r"\x20\x09-\x0D"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 100 words.  B: under 80 % of its words are distinct.  C: over
    10 % of its characters are capitals A to Z.  D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    fails = F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) < 100, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < 80 * F.size(w), 2).otherwise(0),
    )[0]
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (
        fails
        + F.when(100 * capitals > 10 * F.char_length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )


def survival_words(fails: np.ndarray) -> np.ndarray:
    """For each set of failed filters the word of the subsets that let the document pass."""
    subsets = np.arange(SUBSETS)
    passes = (fails[:, None] & subsets) == 0
    return (passes.astype(np.uint32) << subsets.astype(np.uint32)).sum(axis=1, dtype=np.uint32)


def column_sums(words: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set, by carry-save addition.

    A word that counts ``times`` times enters at every weight that is a binary digit of ``times``.
    """
    totals, bits = np.zeros(SUBSETS, np.int64), np.arange(SUBSETS, dtype=np.uint32)
    carried = words[:0]
    for place in range(64):
        row = np.concatenate([carried, words[(times >> place) & 1 == 1]])
        carries = [row[:0]]
        while len(row) > 1:
            third = -(-len(row) // 3)
            a, b, c = np.concatenate([row, np.zeros(3 * third - len(row), np.uint32)]).reshape(3, third)
            row = a ^ b ^ c
            carries.append((a & b) | (c & (a ^ b)))
        if len(row):
            totals += ((row[0] >> bits) & np.uint32(1)).astype(np.int64) << place
        carried = np.concatenate(carries)
        carried = carried[carried != 0]
        if not len(carried) and not (times >> place).any():
            break
    return totals


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset in each batch, by part and label."""
    for batch in batches:
        if not batch.num_rows:
            continue
        coded = batch["part"].dictionary_encode()
        group = coded.indices.to_numpy().astype(np.int64) * 4 + batch["good"].to_numpy(False) * 2 + batch["toxic"].to_numpy(False)
        order = np.argsort(group, kind="stable")
        words, times = survival_words(batch["fails"].to_numpy())[order], batch["times"].to_numpy()[order]
        found, starts = np.unique(group[order], return_index=True)
        sums = np.array([column_sums(w, t) for w, t in zip(np.split(words, starts[1:]), np.split(times, starts[1:]))])
        yield pa.RecordBatch.from_pydict(
            {
                "part": coded.dictionary.take(pa.array(np.repeat(found // 4, SUBSETS))),
                "good": np.repeat(found // 2 % 2 == 1, SUBSETS),
                "toxic": np.repeat(found % 2 == 1, SUBSETS),
                "subset": np.tile(np.arange(SUBSETS, dtype=np.int32), len(found)),
                "n": sums.ravel(),
            }
        )


def steps() -> list[tuple[str, int, int, int]]:
    """Every step of every order: the order, the step from 1, the filters before it and its own, as bits."""
    found = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            found.append((order, step, before, 1 << FILTERS.index(name)))
            before |= found[-1][3]
    return found


def order_report(survivors: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The columns ``COUNTS`` for all steps, from the survivors of each subset: all, good and toxic ones."""
    _, _, before, own = (np.array(x) for x in zip(*steps()))
    after, every = before | own, SUBSETS - 1
    removed = survivors[before] - survivors[after]
    shapley = np.zeros(SUBSETS, np.int64)
    for bit in (1 << i for i in range(len(FILTERS))):
        for subset in (s for s in range(SUBSETS) if not s & bit):
            n = subset.bit_count()
            orders = factorial(n) * factorial(len(FILTERS) - 1 - n)
            shapley[bit] += orders * (survivors[subset] - survivors[subset | bit])
    return np.stack(
        [
            survivors[after],
            removed,
            survivors[0] - survivors[own] - removed,
            survivors[every ^ own] - survivors[every],
            good[before] - good[after],
            toxic[before] - toxic[after],
            shapley[own],
        ]
    )


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All steps of all orders for each part."""
    orders, numbers, _, _ = zip(*steps())
    for batch in batches:
        for part, *sums in zip(*(c.to_pylist() for c in batch.columns)):
            columns = dict(zip(COUNTS, order_report(*(np.array(s, np.int64) for s in sums))))
            head = {"part": [part] * len(orders), "filter_order": orders, "step": pa.array(numbers, pa.int32())}
            yield pa.RecordBatch.from_pydict(head | columns)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Failed filters, part and labels of all documents: ``part, good, toxic, fails, times``.

    Filter E fails a text that some smaller ``doc_id`` has, too.  Copies with
    the same part and labels become one row that counts ``times`` times, before
    they meet the others, so that a text with very many copies is a few rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.col("content")
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), whole_text().alias("content"))
    slim = texts.select("doc_id", "part", F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("fails"))
    kind = ["digest", "part", "good", "toxic", "fails"]
    labelled = slim.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    by_id = labelled.groupBy(F.struct("doc_id").alias("id"), *kind).agg(F.count("*").alias("n"))
    copies = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min("id").alias("id"), F.min_by("n", "id").alias("first"))
    first = F.when(F.col("id") == F.min("id").over(Window.partitionBy("digest")), F.col("first")).otherwise(0)
    counted = copies.withColumn("first", first)
    both = F.array(
        F.struct("fails", F.col("first").alias("times")),
        F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("first")).alias("times")),
    )
    return counted.select("part", "good", "toxic", F.explode(both).alias("f")).select("part", "good", "toxic", "f.*").filter("times > 0")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each part of the documents.

    Returns ``part, filter_order, step`` and the ``COUNTS``, 600 rows for
    each value of ``lang``; null counts as an empty string there.  A null text
    is an empty one, a null ``doc_id`` the smallest, and rows that repeat a
    ``doc_id`` with the same text are no copies of each other.  ``labels``
    holds ``doc_id, quality, toxic``; documents without one are neither good
    nor toxic, and of several labels the highest counts.
    """
    sums = document_failures(docs, labels).mapInArrow(_survivors, "part string, good boolean, toxic boolean, subset int, n bigint")
    n = F.col("n")
    found = sums.groupBy("part", "subset").agg(
        F.sum("n").alias("every"),
        F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"),
    )
    subsets = found.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "every", "good", "toxic"))).alias("s"))
    columns = ", ".join(f"{c} bigint" for c in COUNTS)
    return subsets.select("part", "s.every", "s.good", "s.toxic").mapInArrow(_reports, f"part string, filter_order string, step int, {columns}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the text filters over all stored documents, by language."""
    return audit_filters(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
