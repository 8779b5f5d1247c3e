"""Token operators against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from flowlens.llm import byte_pairs, packing, token_counts
from flowlens.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def texts():
    """Random texts, rich in white space, contractions and special strings."""
    draw = random.Random(7)
    parts = [" ", "  ", "\n", "\t", "\xa0", "'s", "'ll", "the", "aaaa", "Über", "12", "!!", "<|endoftext|>", "<|ENDOFTEXT|>", "->.", "A&#", "ΣΑΣ", "你好", "é", "\x1c", "<"]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1500)]
    return [*made, "", " ", "a" * 5000]


def test_prefix_counts_equal_the_library(texts):
    model = token_counts.PrefixCounts(tokenizer_file(None, token_counts.TOKENIZER))
    for text, (ends, counts) in zip(texts, model.tables(pa.array(texts))):
        assert counts[-1] == len(model.tokenizer.encode(text, add_special_tokens=False))
        for end, count in list(zip(ends, counts))[:: max(1, len(ends) // 3)]:
            assert count == len(model.tokenizer.encode(text[:end], add_special_tokens=False))


def test_longest_prefix_within_a_budget(texts):
    model = token_counts.PrefixCounts(tokenizer_file(None, token_counts.TOKENIZER))
    for text, (ends, counts) in list(zip(texts, model.tables(pa.array(texts))))[:300]:
        fits = [i for i in range(len(text) + 1) if len(model.tokenizer.encode(text[:i], add_special_tokens=False)) <= 9]
        assert model.within(text, ends, counts, 9) == fits[-1]


@pytest.mark.parametrize("word", ["漢字仮名交じり文", "ab", "x1-", "a", "é", "\n\n!"])
def test_budget_within_a_text_without_spaces(word):
    """A million characters in bounded memory; the answer is the last of all prefixes that fit."""
    model = token_counts.PrefixCounts(tokenizer_file(None, token_counts.TOKENIZER))
    text = "Start " + word * (1_000_000 // len(word))
    (ends, counts), = model.tables(pa.array([text]))
    for limit in (3, 100):
        found = model.within(text, ends, counts, limit)
        tokens = model.encoded([text[:i] for i in range(found + 2 * model.longest)])
        assert found == max(i for i, n in enumerate(tokens) if n <= limit)


def test_merge_replay_equals_the_library(texts):
    model = byte_pairs.MergeReplay(tokenizer_file(None, byte_pairs.RANKS))
    ranks = {model.bytes[o : o + s].tobytes(): i for i, (o, s) in enumerate(zip(model.offsets, model.sizes))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, ids in zip(texts, model.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert model.decode(ids) == text.encode()


def test_decode_restores_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    back = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert {r["doc_id"]: bytes(r["text"]).decode() for r in back} == dict(enumerate(texts))


def test_packing_is_whole_gapless_and_tight(spark, texts):
    draw = random.Random(3)
    docs = [(i, draw.choice(["hello there ", "naïve café, "]) * int(draw.expovariate(1 / 250))) for i in range(600)]
    docs += [(1000 + i, t) for i, t in enumerate(texts[:1200])]
    library = Tokenizer.from_file(tokenizer_file(None, packing.TOKENIZER))
    packed = packing.pack_documents(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for number, text in docs:
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        want = {i: ids[a : a + 2048] for i, a in enumerate(range(0, len(ids), 2048))}
        assert pieces[number] == {i: (i * 2048, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for i, p in want.items()}
    total = 0
    for rows in bins.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 2048
        total += at
    assert len(bins) <= -(-total // 2048) + 1


def test_children_keep_every_item():
    chance = np.random.default_rng(5)
    lengths = chance.integers(1, 1500, 400)
    parents = [packing.best_fit(lengths, chance.permutation(400), 2048) for _ in range(2)]
    child = packing.crossed(lengths, *parents, 2048, chance)
    assert (child >= 0).all() and np.bincount(child, weights=lengths).max() <= 2048
    assert child.max() <= max(p.max() for p in parents)
