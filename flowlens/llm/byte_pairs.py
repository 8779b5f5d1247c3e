"""Byte-level BPE encoding by replaying merges over a whole vocabulary of words, and decoding.

All new words of a batch are laid out as one sequence of symbols.  An index
from merge rank to word positions lists where each known pair stands; the
merges are applied to all words together in rank order, and each merge looks
only at the two neighbours it touches.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import documents, gather, joined_ids, tokenizer_file, vocabulary, whole_text

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_CHUNKS = 600_000  # distinct chunks whose ids a Python worker remembers


class MergeReplay:
    """Encoder and decoder for one file of token ranks."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        # All tokens' bytes in one row, for decoding.
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.offsets = self.sizes.cumsum() - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols; -1 where there is none, as beside a gap."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def replay(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        raw = pa.array(words, pa.large_binary())
        starts = np.frombuffer(raw.buffers()[1], np.int64)[: len(words) + 1]
        text = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[: starts[-1]]
        # A gap of -1 stands before each word and at the end; symbols that merged away are -1, too.
        symbols = np.full(len(text) + len(words) + 1, -1, np.int64)
        symbols[np.arange(len(text)) + np.repeat(np.arange(1, len(words) + 1), np.diff(starts))] = self.byte[text]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        ranks = self.rank(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        found, first = np.unique(ranks[at], return_index=True)
        places = {r: p.tolist() for r, p in zip(found.tolist(), np.split(at, first[1:]))}
        heap = list(places)
        heapify(heap)
        while heap:
            rank = heappop(heap)
            at = np.unique(places.pop(rank))
            at = at[self.rank(symbols[at], symbols[after[at]]) == rank]  # others lost a symbol to an earlier merge
            joined = np.concatenate([[False], at[1:] == after[at[:-1]]]) if len(at) else at
            if joined.any():
                # In a run such as "aaaa" every second pair begins with a symbol that the pair before has taken.
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(joined, 0, number))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = rank, -1
            after[at] = beyond = after[gone]
            before[np.minimum(beyond, len(before) - 1)] = at
            left, right = np.concatenate([before[at], at]), np.concatenate([at, after[at]])
            ranks = self.rank(symbols[left], symbols[right])
            near = ranks >= 0
            for next_rank, place in zip(ranks[near].tolist(), left[near].tolist()):
                if next_rank in places:
                    places[next_rank].append(place)
                else:
                    places[next_rank] = [place]
                    heappush(heap, next_rank)

        kept = symbols >= 0
        ends = np.concatenate([[0], kept.cumsum()])[starts + np.arange(len(words) + 1)] * 4
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        distinct, codes, starts = vocabulary(texts)
        chunks = distinct.to_pylist()
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = {c: self.words.findall(c) for c in chunks if c not in self.known}
        words = list(set().union(*new.values()))
        ids = dict(zip(words, self.replay(words)))
        self.known.update((c, b"".join(map(ids.__getitem__, found))) for c, found in new.items())
        return joined_ids(list(map(self.known.__getitem__, chunks)), codes, starts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return gather(self.bytes, self.offsets, self.sizes, np.frombuffer(ids, "<u4")).tobytes()


@lru_cache(maxsize=2)
def _merge_replay(path: str) -> MergeReplay:
    return MergeReplay(path)


def encode(docs: DataFrame, tokenizer_dir: str | None = None, ranks: str = RANKS) -> DataFrame:
    """Ids of each whole text: ``doc_id, ids`` (binary, little-endian unsigned 32-bit integers).

    One row per input row.  A null text counts as empty and has no ids;
    special tokens are ordinary text; other columns are not read.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_merge_replay(tokenizer_file(tokenizer_dir, ranks)).encode(texts), pa.binary())

    return docs.select("doc_id", ids(whole_text()).alias("ids"))


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, ranks: str = RANKS) -> DataFrame:
    """The text behind each row's ids: ``doc_id, text`` (binary UTF-8); null ids decode to nothing."""

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        model = _merge_replay(tokenizer_file(tokenizer_dir, ranks))
        return pa.array([model.decode(i.as_py() or b"") for i in ids], pa.binary())

    return encoded.select("doc_id", text("ids").alias("text"))


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None, ranks: str = RANKS) -> DataFrame:
    """Encode each whole text, decode the ids again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per
    input row.  Equal digests of text and decoded text prove the round trip.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        model = _merge_replay(tokenizer_file(tokenizer_dir, ranks))
        ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(model.decode(i)).hexdigest() for i in ids], pa.string()),
            ],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return docs.select("doc_id", digests(whole_text()).alias("d")).select("doc_id", "d.*")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding digests of all stored documents."""
    return encoding_digests(documents(spark, data_dir))
