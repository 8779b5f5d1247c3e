"""Exact token counts for every prefix of a text.

The count of a prefix that ends with chunk ``j`` is the count of the prefix
before it plus the tokens of chunk ``j``.  The stored table of these counts
answers how long a text is, and where to cut it for a token budget, without
encoding the text again: only where a budget runs out within a chunk, the
prefixes around that place are counted one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.common import documents, tokenizer_file, vocabulary, whole_text

TOKENIZER = "byte_bpe_50k.json"
KNOWN_CHUNKS = 600_000  # distinct chunks whose counts a Python worker remembers


class PrefixCounts:
    """Token counts of text prefixes under one byte-level tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}
        self.longest = max(map(len, self.tokenizer.get_vocab()))  # bytes of the longest token

    def encoded(self, texts: list[str]) -> list[int]:
        """Token count of each text; the tokenizer's large result objects live for one part at a time."""
        parts = (texts[i : i + 20_000] for i in range(0, len(texts), 20_000))
        return [len(e) for p in parts for e in self.tokenizer.encode_batch_fast(p, add_special_tokens=False)]

    def tables(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the prefix lengths in code points at which its chunks end, and their token counts."""
        distinct, codes, starts = vocabulary(texts)
        words = distinct.to_pylist()
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.encoded(new)))
        tokens = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[codes]
        lengths = pc.utf8_length(distinct).to_numpy()[codes]
        return [(lengths[a:b].cumsum(), tokens[a:b].cumsum()) for a, b in zip(starts, starts[1:])]

    def within(self, text: str, ends: np.ndarray, counts: np.ndarray, limit: int) -> int:
        """Code points of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        at = int(np.searchsorted(counts, limit, "right"))
        if at == len(ends):
            return len(text)
        # White space before the cut may join white space after it, so the chunk before is counted again.
        start, base = (int(ends[at - 2]), int(counts[at - 2])) if at > 1 else (0, 0)
        low, high, room = int(ends[at - 1]) if at else 0, int(ends[at]), limit - base
        best = first = low
        if high - low > 2 * self.longest:
            # In a long chunk the limit falls near the place that the tokens of its beginning reach.
            part = text[start : min(high, start + (room + 1) * self.longest)]
            reached = self.tokenizer.encode(part, add_special_tokens=False).offsets[:room]
            first = max(low, start + (reached[-1][1] if reached else 0) - self.longest)
        for cut in range(first, high, self.longest):
            cuts = range(cut + 1, min(cut + self.longest, high) + 1)
            fits = [c for c, n in zip(cuts, self.encoded([text[start:c] for c in cuts])) if n <= room]
            if not fits and cut >= first + self.longest:
                break  # any longer prefix adds a token to one of these
            best = max([best, *fits])
        return best


@lru_cache(maxsize=2)
def _prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def count_tokens(
    docs: DataFrame, limit: int = 512, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Token count of each whole text, and how much of it fits into ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit, fit_chars``, one row per
    input row; ``fit_chars`` is the length in code points of the longest
    prefix of at most ``limit`` tokens.  A null text counts as empty and has
    no tokens; repeated rows are counted each; other columns are not read.
    """

    @F.arrow_udf("struct<n_tokens: bigint, fit_chars: bigint>")
    def measured(texts: pa.Array) -> pa.Array:
        model = _prefix_counts(tokenizer_file(tokenizer_dir, tokenizer))
        totals, fits = [], []
        for text, (ends, counts) in zip(texts, model.tables(texts)):
            totals.append(int(counts[-1]))
            fits.append(int(ends[-1]) if totals[-1] <= limit else model.within(text.as_py(), ends, counts, limit))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(fits, pa.int64())], ["n_tokens", "fit_chars"]
        )

    text = whole_text()
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), measured(text).alias("m"))
    return rows.select(
        "doc_id", "n_bytes", "m.n_tokens", (F.col("m.n_tokens") > limit).alias("over_limit"), "m.fit_chars"
    )


def prefix_table(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER) -> DataFrame:
    """The stored table itself: ``doc_id, ends, counts``.

    ``counts[i]`` is the exact token count of the first ``ends[i]`` code
    points, for every prefix that ends before a word or at the end of the text.
    """

    @F.arrow_udf("struct<ends: array<bigint>, counts: array<bigint>>")
    def table(texts: pa.Array) -> pa.Array:
        rows = _prefix_counts(tokenizer_file(tokenizer_dir, tokenizer)).tables(texts)
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i in (0, 1)], ["ends", "counts"])

    return docs.select("doc_id", table(whole_text()).alias("t")).select("doc_id", "t.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all stored documents against a limit of 512 tokens."""
    return count_tokens(documents(spark, data_dir))
