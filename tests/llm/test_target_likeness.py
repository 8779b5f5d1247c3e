"""Counts of the plain rules against plain Python, and likeness to trusted text on labelled documents."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowlens.llm import target_likeness
from flowlens.sources.tables import read_table

# Texts made up for the test: null, empty, odd white space, repeats that overlap, symbols, and a long text.
TEXTS = [
    None, "", " \n\t ", "one", "a b", "a a a a", "a b c a b c", "a b c d a b c", "x\x0by\x0cz q é漢",
    "same line\nsame line\n\n \n\nother\nsame line", "# $ <b> | *%&", "p q r s " * 30, " ".join(map(str, range(60))), "many words here " * 30_000,
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (3, "one")], "doc_id bigint, text string")
    return rows.withColumns({c: F.lit("clash") for c in ("bucket", "weights", "trusted_id", "seen", "r")})


def test_counts(texts):
    trusted = texts.filter("doc_id > 9")
    found = target_likeness.rate_likeness(texts, trusted)
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r["doc_id"]: tuple(r[1:7]) for r in rows if r["doc_id"] is not None} == {i: counted(t) for i, t in enumerate(TEXTS)}
    assert not any(r["kept"] and r["base_failed"] for r in rows)
    assert target_likeness.rate_likeness(texts.filter("false"), trusted).collect() == []


def test_without_trusted_documents_all_ratios_are_one(texts):
    assert {r["likeness"] for r in target_likeness.rate_likeness(texts, texts.filter("false")).collect()} == {0.0}


def test_likeness_is_the_mean_log_ratio(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id bigint, text string")
    found = {r["doc_id"]: r["likeness"] for r in target_likeness.rate_likeness(docs, docs.filter("doc_id = 1")).collect()}
    prior = target_likeness.PRIOR  # three n-grams are trusted, and by the corpus each would be half a time among them
    assert math.isclose(found[1], math.log((1 + prior) / (0.5 + prior)), rel_tol=1e-9)
    assert math.isclose(found[2], math.log(prior / (0.5 + prior)), rel_tol=1e-9)


def test_labelled_documents(spark, data_root):
    """Half of the good documents are trusted; the verdict on the others is compared with their labels."""
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    trusted = labels.filter("quality = 1").filter(fold == 0)
    found = target_likeness.rate_likeness(read_table(spark, folder, "documents"), trusted).filter("not base_failed")
    shares = found.join(labels.filter(fold == 1), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r["quality"]: r["kept"] for r in shares}
    assert kept[1] > 0.99 and kept[0] < 0.1
