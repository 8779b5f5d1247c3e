"""Chat formatting, page texts, languages and quality."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from flowlens.llm import chat_format, language_id, page_text, quality


def test_snapshots_collapse(spark):
    # Chat turns made up for the test: 1 grows into 2 and then 3; 4 repeats 3; 5 only begins alike.
    turns = ["Hello", "Hi, how can I help?", "Tell me more", "Gladly"]
    chats = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: [turns[0], "Yes?"], 6: turns[1:]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, said in chats.items() for i, t in enumerate(said)]
    found = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert {c: (r["n_turns"], r["n_copies"]) for c, r in found.items()} == {3: (4, 2), 5: (2, 1), 6: (3, 1)}
    assert found[5]["text"] == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"


def test_collapse_equals_comparing_every_two_conversations(spark):
    draw = random.Random(3)  # chats made up for the test, of few different turns, so that many begin alike
    chats = {c: [draw.choice("ab") for _ in range(draw.randint(1, 6))] for c in range(150)}
    rows = [(c, i, "user", t) for c, said in chats.items() for i, t in enumerate(said)]
    found = chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    kept = {
        c: (len(a), sum(a == b for b in chats.values())) for c, a in chats.items()
        if not any(len(b) > len(a) and b[: len(a)] == a or b == a and d < c for d, b in chats.items())
    }
    assert {r["conv_id"]: (r["n_turns"], r["n_copies"]) for r in found} == kept and len(kept) < 100


def test_long_conversations_come_in_parts(spark):
    # Chat turns made up for the test; those without a conversation belong to none together.
    rows = [(1, i, "user", f"Turn {i}") for i in range(300)] + [(2, i, "user", f"Turn {i}") for i in range(200)]
    rows += [(None, 0, "user", "Alone"), (None, 1, "user", "Alone"), (None, 1, "user", "Also alone"), (None, 0, "user", "Turn 0")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = chat_format.format_chats(chats, part_chars=500).orderBy("conv_id", "part", "text").collect()
    turn = "<|im_start|>user\n{}<|im_end|>\n".format
    assert [(r["text"], r["n_copies"]) for r in found if r["conv_id"] is None] == [(turn("Alone"), 2), (turn("Also alone"), 1)]
    parts = [r for r in found if r["conv_id"] is not None]
    assert {(r["conv_id"], r["n_turns"]) for r in parts} == {(1, 300)}
    assert [r["part"] for r in parts] == list(range(len(parts)))
    assert max(len(r["text"]) for r in parts) < 500 + len(turn("Turn 299"))
    assert "".join(r["text"] for r in parts) == "".join(turn(f"Turn {i}") for i in range(300))


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><div id=content><p>Share this page</p><h1>Title {n} &amp; more</h1>
<p>First&nbsp; text {n}<br>goes   on.<p><b>Second {n}</p></div><div class="comments"><p>Nice one</p></div>
<form><p>Name</p></form><footer>&copy; site</footer>"""


def test_template_texts_are_learnt(spark):
    rows = [(n, "http://a.example/p", PAGE.replace("{n}", "x" * n)) for n in range(1, 9)]
    rows += [(n, "http://b.example/p", "<article><h1>Same</h1><p>copy</p></article>") for n in range(20, 27)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "Title xxx & more\nFirst text xxx goes on.\nSecond xxx"  # without "Share this page"
    assert found[25] == "Same\ncopy"


def _texts(spark, pages):
    """Main text of each page of one host."""
    rows = spark.createDataFrame([(n, "http://a.example/p", p) for n, p in enumerate(pages)], "page_id bigint, url string, html string")
    return [r["text"] for r in page_text.extract_main_text(rows).orderBy("page_id").collect()]


def test_copies_of_an_article_are_no_template(spark):
    near = [f"<article><p>Shared paragraph</p><p>Line {n}</p></article>" for n in range(8)]
    assert _texts(spark, near) == [f"Shared paragraph\nLine {n}" for n in range(8)]
    copies = ["<p>Shared paragraph</p><p>End</p>"] * 8 + ["<p>Shared paragraph</p><p>Another end</p>"]
    assert _texts(spark, copies)[-1] == "Shared paragraph\nAnother end"


def test_names_around_the_article_do_not_hide_it():
    text = "<article><p>Story</p></article>"
    for start in ('<body class="single has-sidebar">', '<body class="sidebar">', '<div class="post comments-open">', '<div class="widget"><div id=banner>'):
        assert page_text.main_text(start + text) == "Story"
    comments = '<div class="comments"><article><p>Nice one</p></article></div>'
    assert page_text.main_text(text + comments) == "Story"
    assert page_text.main_text('<p>Story</p><div class="big ad">Buy</div>') == "Story"


def test_empty_pages_leave_a_host_its_template(spark):
    pages = [f"<div><p>Please log in</p><p>Story {'x' * n}</p></div>" for n in range(1, 9)]
    assert _texts(spark, [None, "", "<p></p>", *pages]) == ["", "", "", *(f"Story {'x' * n}" for n in range(1, 9))]


def test_hidden_is_an_attribute_and_not_a_word():
    for shown in ('title="The hidden cost"', 'class="mt-2 hidden md:block"', "data-x='display: none'"):
        assert page_text.main_text(f"<article {shown}><p>Story</p></article>") == "Story"
    for gone in ("hidden", 'hidden=""', "aria-hidden = TRUE", 'style="color: red; DISPLAY : none"'):
        assert page_text.main_text(f"<article><p>Story</p><p {gone}>Gone</p></article>") == "Story"


def test_a_teaser_is_not_the_article():
    page = "<div><p>A long story in a plain block.</p><p>Its second part.</p></div><article><p>Read more</p></article>"
    assert page_text.main_text(page) == "A long story in a plain block.\nIts second part.\nRead more"


def test_pages_of_very_many_blocks_align():
    """Template at both ends of 20,000 blocks is still found."""
    frame = "<div><p>Menu</p>{}<p>Imprint</p></div>"
    page, texts = page_text.parse(frame.format("".join(f"<p>{i}</p>" for i in range(20_000))))
    wrapper, fixed = page_text.parse(frame.format("<p>x</p>" * 15_000))
    same = [texts[i] for i, j in page_text.align(page, wrapper) if texts[i] == fixed[j]]
    assert same == ["Menu", "Imprint"] or sorted(same) == ["Imprint", "Menu"]


def test_alignment_is_the_same_for_few_and_very_many_blocks():
    """A notice between the paragraphs, behind a block that only the page has, is found at any length."""
    for n in (5, 1_000):
        page, texts = page_text.parse("<div><p>Menu</p><h2>New</h2>" + "<p>a</p>" * n + "<ul><li>Notice</li></ul>" + "<p>b</p>" * n + "<h3>End</h3></div>")
        wrapper, fixed = page_text.parse("<div><p>Menu</p>" + "<p>c</p>" * n + "<ul><li>Notice</li></ul>" + "<p>d</p>" * n + "</div>")
        pairs = page_text.align(page, wrapper)
        assert sorted(texts[i] for i, j in pairs if texts[i] == fixed[j]) == ["Menu", "Notice"]
        assert len(pairs) == 2 * n + 2
        page, texts = page_text.parse("<p>Menu</p>" + "".join(f"<p>{i}</p>" for i in range(n + 5)) + "<p>Imprint</p>")
        wrapper, fixed = page_text.parse("<p>Menu</p>" + "<p>x</p>" * n + "<p>Imprint</p>")
        assert sorted(texts[i] for i, j in page_text.align(page, wrapper) if texts[i] == fixed[j]) == ["Imprint", "Menu"]


def test_deep_nesting_closes_its_own_blocks():
    deep = "<div>" * 100 + "deep" + "</div>" * 100
    page = f"<div><article><div><p>Start</p>{deep}<p>Rest</p></div></article></div><p>Outside</p>"
    assert page_text.main_text(page) == "Start\ndeep\nRest"


def test_tree_matching_skips_what_is_new():
    page, texts = page_text.parse("<div><p>a</p><ul><li>x</li></ul><p>b</p></div>")
    wrapper, fixed = page_text.parse("<div><p>c</p><p>d</p></div>")
    assert sorted((texts[i], fixed[j]) for i, j in page_text.align(page, wrapper)) == [("a", "c"), ("b", "d")]


def test_language_labels_equal_the_best_of_all_paths():
    draw = np.random.default_rng(4)
    switched = 0
    for _ in range(400):
        scores = draw.normal(0, 20, (draw.integers(1, 7), 3))

        def value(path):
            changes = sum(a != b for a, b in itertools.pairwise(path))
            return scores[range(len(path)), path].sum() - language_id.SWITCH * changes

        labels = language_id.LanguageModel(["a", "b", "c"], scores, scores > 0).labels(scores).tolist()
        best = max(map(value, map(list, itertools.product(range(3), repeat=len(scores)))))
        assert abs(value(labels) - best) < 1e-6
        switched += len(set(labels)) > 1
    assert 50 < switched < 400


def test_marks_are_no_letters():
    letters = language_id._letters
    assert len(letters("❤\ufe0f ❤\ufe0f")[1]) == 0 and len(letters("e\u0301 \u0301")[1]) == 3


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found) > 0


def test_mixed_text_has_spans(spark):
    french, english = "la maison est dans la rue avec les enfants. ", "the house is in the street with the children. "
    cyrillic = "дом стоит на улице. "
    rows = [(i, t * 5, lang) for i, (t, lang) in enumerate([(french, "fr"), (english, "en"), (cyrillic, "ru")] * 10)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    lang, share, spans = model.spans(french * 3 + english * 5 + cyrillic)
    assert lang == "en" and 0.4 < share < 0.8
    assert [s["lang"] for s in spans] == ["fr", "en", "ru"]
    assert abs(spans[1]["start"] - 3 * len(french)) < 12
    assert model.spans("12 !?") == ("und", 0.0, [])


def test_documents_stay_where_no_language_is_learnt(spark):
    rows = [(1, "Some words", None), (2, "слова", None), (3, "12 !?", None), (4, None, None)]
    unlabelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    held_out = unlabelled.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, "en"))
    for docs in (unlabelled, held_out):
        assert sorted(r["doc_id"] for r in language_id.drop_unidentified(docs).collect()) == [1, 2]


def test_quality_agrees_with_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality.rate_quality(docs).join(labels.withColumnRenamed("quality", "label"), "doc_id").collect()
    good, bad = ([r["kept"] for r in found if r["label"] == label] for label in (1, 0))
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.1 * len(bad)
