"""The manifest against a tree built step by step in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flowlens.llm import manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, marked):
    """Top of a tree and, for each marked node, the digests beside its way up."""
    beside = {m: [] for m in marked}
    at = {m: m for m in marked}
    while len(nodes) > 1:
        for m, i in at.items():
            start = i - i % 3
            beside[m].append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 3])))
            at[m] = i // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    """``(doc_id, leaf) -> subroot, root, proof`` for rows of doc_id, source, lang, n_chars, text."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([n[2] for n in sorted(trees[s])], range(len(trees[s]))) for s in names}
    root, upper = climb([tops[s][0] for s in names], range(len(names)))
    found = {}
    for i, s in enumerate(names):
        for j, (known, doc_id, node) in enumerate(sorted(trees[s])):
            proof = digest(*(side for pair in tops[s][1][j] + upper[i] for side in pair))
            found.setdefault((doc_id if known else None, node), []).append((tops[s][0], root, proof))
    return {k: sorted(v) for k, v in found.items()}


# Rows made up for the test: sources of very different sizes, ids far apart or negative, nulls and repeated rows.
ROWS = (
    [(i * i, "big", "en", i, f"text {i}\nend") for i in range(800)]
    + [(-(1 << 40) + i, None, None, None, None) for i in range(4)]
    + [(i, f"s{i % 30}", "é", 1, "x\n") for i in range(100, 200)]
    + [(7, "lone", "en", 3, ""), (None, "odd", "en", 3, "no id"), (None, "odd", "en", 3, "none"), (5, "odd", "en", 3, "a"), (5, "odd", "en", 3, "a"), (5, "odd", "en", 3, "b")]
)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[-6:]], ids=["all", "one", "few"])
def test_manifest_equals_plain_tree(spark, rows):
    docs = table(spark, rows).repartition(5).withColumns({c: F.lit("clash") for c in ("tree", "place", "node", "word", "size")})
    found = {}
    for r in manifest.verify_documents(docs).collect():
        assert r["verified"] and r["folded_root"] == r["root"]
        found.setdefault((r["doc_id"], r["leaf"]), []).append((r["subroot"], r["root"], r["proof_sha256"]))
    assert {k: sorted(v) for k, v in found.items()} == expected(rows)


def test_changed_texts_do_not_verify(spark):
    docs = table(spark, ROWS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    lost = {(r[0], leaf(r)) for r in ROWS if r[0] is not None and r[0] % 2 == 0 and "\n" in (r[4] or "")}
    assert {(r["doc_id"], r["leaf"]) for r in manifest.verify_documents(docs, changed).filter("not verified").collect()} == lost


def test_empty_table(spark):
    empty = manifest.verify_documents(table(spark, []))
    assert empty.collect() == [] and empty.columns[-1] == "verified"
