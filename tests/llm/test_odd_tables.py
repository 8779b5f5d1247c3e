"""Every corpus operator on odd rows, on an empty table, and beside columns whose names it uses itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.llm import (
    byte_pairs,
    chat_format,
    exact_dedup,
    fingerprints,
    language_id,
    near_dedup,
    packing,
    page_text,
    quality,
    token_counts,
)

# Texts made up for the test: null, empty, white space only, one word, repeated rows, ties and a long text.
ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \n\t  ", "en"),
    (4, "Word", "en"),
    (5, "A plain sentence, and one more. It says little.", "en"),
    (5, "A plain sentence, and one more. It says little.", "en"),
    (5, "Another text under the same number.", "en"),
    (6, "a PLAIN sentence, and one more. it says little.", "fr"),
    (None, "No number here.", "de"),
    (7, "many words " * 20_000, "de"),
    (8, "\u0000 🙂 é́ 漢字 x", None),
]
CLASH = ["row", "content", "part", "fp", "own_id", "row_id", "p", "block", "host", "wrapper", "late", "h1", "key", "section"]

PER_DOCUMENT = {
    "counts": token_counts.count_tokens,
    "prefixes": token_counts.prefix_table,
    "digests": byte_pairs.encoding_digests,
    "ids": byte_pairs.encode,
    "fingerprints": fingerprints.fingerprint,
    "edited": fingerprints.edited_fingerprints,
    "quality": quality.rate_quality,
    "near": near_dedup.near_duplicates,
    "languages": language_id.predict_languages,
    "exact": exact_dedup.exact_duplicates,
}
FILTERS = {
    "quality": quality.drop_low_quality,
    "languages": language_id.drop_unidentified,
    "exact": exact_dedup.drop_exact_duplicates,
    "near": near_dedup.drop_near_duplicates,
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string")
    return docs.withColumns({c: F.lit("clash") for c in CLASH})


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_for_each_document(odd, name):
    assert sorted(str(r["doc_id"]) for r in PER_DOCUMENT[name](odd).collect()) == sorted(str(r[0]) for r in ROWS)


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_empty_table(odd, name):
    assert PER_DOCUMENT[name](odd.filter("false")).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns(odd, name):
    kept = FILTERS[name](odd)
    assert kept.columns == odd.columns
    assert 0 < kept.count() < len(ROWS)
    assert FILTERS[name](odd.filter("false")).collect() == []


def test_packing_and_empty_table(odd):
    packed = packing.pack_documents(odd).collect()
    assert len({r["doc_id"] for r in packed}) == len({r[0] for r in ROWS})
    assert packing.pack_documents(odd.filter("false")).collect() == []


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (None, "http://a.example/x", "<p>One<p>Two"), (3, "no url", "a < b &am")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumns({c: F.lit(1) for c in CLASH})
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert found == {1: "", 2: "", None: "One\nTwo", 3: "a < b &am"}
    assert page_text.extract_main_text(pages.filter("false")).collect() == []


def test_odd_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, None, None, None), (None, 1, "user", "<|im_end|> x"), (2, 0, "user", "Hi")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumns({c: F.lit(1) for c in CLASH})
    found = {r["conv_id"]: r["text"] for r in chat_format.format_chats(chats).collect()}
    assert found == {
        1: "<|im_start|>user\nHi<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n",
        None: "<|im_start|>user\n<im_end> x<|im_end|>\n",
    }
    assert chat_format.format_chats(chats.filter("false")).collect() == []
