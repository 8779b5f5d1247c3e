"""Exact deduplication by sorting whole contents.

Normalised texts are range-partitioned by sampled splitters and sorted, which
puts equal texts next to each other; the sort spills to disk where it must.
Spark's window operator then compares each text in full with its neighbour.

Texts that begin alike are told apart by a hash within the sort key, so that a
common beginning does not fill one range.  A text with very many copies would
still do so.  The sort key therefore ends with one of ``PARTS`` numbers drawn from the identifier, so that such
copies form up to ``PARTS`` runs in different ranges.  Each run keeps the row
with its largest identifier, and these few rows are compared by the digest of
their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import ascii_lower, documents, saved, whole_text

PARTS = 32
LEAD = 32  # characters that splitters hold, so that sampling them stays small; equal texts start equally


def _runs(docs: DataFrame) -> DataFrame:
    """Rows with ``doc_id`` and ``content``, in content order, by the digest of their content.

    Adds ``number``, the place within the run of equal rows, and ``more``,
    false for the last row of a run, which has its largest ``doc_id``.
    """
    part, order = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)), ["lead", "mixed", "part"]
    keys = {"part": part, "lead": F.substring("content", 1, LEAD), "mixed": F.xxhash64("content")}
    content = docs.withColumns(keys).repartitionByRange(*order)
    run = Window.partitionBy(*order, "content").orderBy("doc_id")
    return content.select(
        *[c for c in docs.columns if c != "content"],
        "part",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(run).alias("number"),
        F.lead(F.lit(True), 1, False).over(run).alias("more"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A to Z.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Of each group the row with the largest ``doc_id`` is kept; of
    rows that repeat that ``doc_id`` with the same text, one.  A null text
    equals an empty one, a null ``doc_id`` counts as the smallest.  Other
    columns are not read.
    """
    runs = saved(_runs(docs.select("doc_id", ascii_lower(whole_text()).alias("content"))))
    group = Window.partitionBy("text_sha256")  # at most PARTS rows, one from each run
    groups = runs.filter(~F.col("more")).select(
        "text_sha256",
        "part",
        F.max("doc_id").over(group).alias("keep_id"),
        F.sum("number").over(group).cast("long").alias("group_size"),
    )
    return runs.join(groups, ["text_sha256", "part"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (~F.col("more") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that :func:`exact_duplicates` keeps, with all their columns.

    Each run keeps one row, so at most ``PARTS`` rows of a text meet in the second comparison.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"), ascii_lower(whole_text()).alias("content"))
    copies = Window.partitionBy("text_sha256").orderBy(F.desc("doc_id"))
    ends = _runs(rows).filter(~F.col("more")).withColumn("place", F.row_number().over(copies))
    return ends.filter(F.col("place") == 1).select("row.*")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts among all stored documents."""
    return exact_duplicates(documents(spark, data_dir))
