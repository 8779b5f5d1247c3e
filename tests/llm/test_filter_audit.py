"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from flowlens.llm import filter_audit

PROSE = " ".join(f"w{i}" for i in range(120))
# Documents made up for the test: texts that fail different filters, copies across parts, nulls and a repeated row.
TEXTS = [None, "", "short", PROSE, PROSE + " #", "SHOUT " * 130, "word " * 200, PROSE.upper(), PROSE, "a | b", PROSE + " end"]
DOCS = [(i, TEXTS[i % len(TEXTS)], ["en", "de", None, ""][i % 4]) for i in range(90)]
DOCS += [(5, DOCS[5][1], DOCS[5][2]), (None, PROSE, "en")]
LABELS = [(i, i % 3 % 2, i % 5 % 2) for i in range(0, 90, 2)] + [(1, None, None), (None, 1, 1)]


def failures(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    first = min(-1 if d is None else d for d, t, _ in DOCS if (t or "") == text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": (-1 if doc_id is None else doc_id) > first,
    }


def simulated():
    labels = {d: (q, t) for d, q, t in LABELS if d is not None}
    rows = [(part or "", failures(d, t), *labels.get(d, (0, 0))) for d, t, part in DOCS]
    found, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                failing = [r for r in rows if r[0] == part and r[1][name]]
                found[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                )
                shapley[part, name] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_audit_equals_simulated_orders(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, lang string").selectExpr("*", "1 part", "2 fails", "3 n", "4 good").repartition(4)
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int").selectExpr("*", "1 part")
    found = filter_audit.audit_filters(docs, labels)
    assert found.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == simulated()
    assert filter_audit.audit_filters(docs.filter("false"), labels).collect() == []


def test_column_sums_count_each_bit():
    draw = np.random.default_rng(7)
    words = draw.integers(0, 1 << 32, 5000, dtype=np.uint32)
    times = draw.integers(1, 1 << 20, 5000)
    for n in (0, 1, 2, 3, 4, 5000):
        bits = (words[:n, None] >> np.arange(32, dtype=np.uint32)) & 1
        assert filter_audit.column_sums(words[:n], times[:n]).tolist() == (bits * times[:n, None]).sum(axis=0).tolist()
