"""Deduplication and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import string
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowlens.llm import exact_dedup, fingerprints, near_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_groups(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.range(5000, 5400).select("id", F.lit("One text with VERY many copies: É")))
    groups = defaultdict(list)
    for row in docs.collect():
        groups[hashlib.sha256((row["text"] or "").translate(LOWER).encode()).hexdigest()].append(row["doc_id"])
    want = [(i, max((j for j in ids if j is not None), default=None), len(ids), key) for key, ids in groups.items() for i in ids]
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in found)
    assert sum(r["kept"] for r in found) == len(groups) == exact_dedup.drop_exact_duplicates(docs).count()


def test_simhash_by_its_definition():
    for text in ["", "one", "One TWO three", "a b c d e f g a b c d", "É É x \x0b y  z w " * 9]:
        words = text.encode().lower().split()
        parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_dedup.simhash(text) == want


@pytest.fixture(scope="module")
def values():
    """Fingerprints around a few centres, one of them with very many neighbours."""
    draw = random.Random(11)
    made = {draw.getrandbits(64) for _ in range(1500)}
    for centre, size in ((draw.getrandbits(64), 2500), (draw.getrandbits(64), 40), ((1 << 64) - 1, 30)):
        made |= {centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}) for _ in range(size)}
    return np.array(sorted(made), np.uint64)


def test_trie_finds_every_pair(values):
    some = values[::4]
    left, right = near_dedup.trie_pairs(some, np.array([0]), np.array([len(some)]), 4)
    found = {(min(a, b), max(a, b)) for a, b in zip(left.tolist(), right.tolist())}
    near = np.bitwise_count(some[:, None] ^ some[None, :]) <= 4
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b}


def test_components_of_fingerprints(spark, values):
    root = np.arange(len(values))
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    while (root[left] != root[right]).any():
        np.minimum.at(root, left, root[right])
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")
    links = near_dedup.components(near_dedup.close_fingerprints(rows)).collect()
    found = {r["node"]: r["root"] for r in links}
    parts = defaultdict(set)
    for v in values.view(np.int64).tolist():
        parts[found.get(v, v)].add(v)
    want = defaultdict(set)
    for v, r in zip(values.view(np.int64).tolist(), root.tolist()):
        want[r].add(v)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = near_dedup.components(chain).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(1, 301)}


def test_components_that_share_a_doc_id_stay_apart(spark):
    # Texts made up for the test: unrelated ones under one number or none, and a near copy of the first.
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(300)) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[4]), (3, texts[0].upper())]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_winnowing_by_its_definition():
    text = "".join(random.Random(2).choices("ab ", k=700)) + "abcdef" * 60
    hashes, places = fingerprints.winnow(text)
    grams = [text[i : i + fingerprints.GRAM] for i in range(len(text) - fingerprints.GRAM + 1)]
    value = {g: int(fingerprints.winnow(g)[0][0]) for g in set(grams)}
    want = set()
    for start in range(len(grams) - fingerprints.WINDOW + 1):
        window = range(start, start + fingerprints.WINDOW)
        want.add(min(window, key=lambda i: (value[grams[i]], -i)))
    assert places.tolist() == sorted(want)
    assert hashes.tolist() == [value[grams[i]] for i in sorted(want)]


def test_shared_passage_shares_a_hash():
    draw = random.Random(4)
    passage, *around = ("".join(draw.choices(string.ascii_letters, k=n)) for n in (fingerprints.GRAM + fingerprints.WINDOW - 1, 99, 80, 300, 7))
    a, b = (fingerprints.winnow(x + passage + y)[0] for x, y in (around[:2], around[2:]))
    assert set(a.tolist()) & set(b.tolist())


def test_edited_text_takes_the_next_document(spark):
    texts = ["abcdefgh", "XY", "", "0123456789" * 40]
    rows = [(10 * i, t) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert found[10 * i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[10 * i]["n_chars"] == len(text)
