"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, and writes its own
before the next one starts, so that a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm.common import documents
from flowlens.llm.exact_dedup import drop_exact_duplicates
from flowlens.llm.language_id import drop_unidentified
from flowlens.llm.near_dedup import drop_near_duplicates
from flowlens.llm.packing import pack_documents
from flowlens.llm.quality import drop_low_quality
from flowlens.session import checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs)


def keep_identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in one identified language."""
    return drop_unidentified(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents that are left, with the ids of each piece.

    Python workers still hold memory of the earlier stages, so each encodes fewer texts at once.
    """
    return pack_documents(docs, batch_bytes=6 << 20, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_identified_language),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near-duplicate removal", keep_one_of_similar_texts),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is a Parquet table in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid4()}"
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
