"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root
from flowlens.sources.tables import read_table

# White space of any kind, as members of a character class.
_SPACE = r"\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


BATCH_BYTES = 16 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def whole_text(column: str = "text") -> Column:
    """The whole text of a column as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later readers see one fixed set of rows, and a lost executor costs no
    recomputation of what came before.
    """
    context = df.sparkSession.sparkContext
    folder = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after setting the session to hand Python at most ``BATCH_BYTES`` of texts at once.

    By default a batch may hold 64 MB, which an executor has several copies of.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: pa.Array, size: int = BATCH_BYTES) -> list[pa.Array]:
    """Consecutive parts of a batch of texts of about ``size`` bytes, which bound the memory of work on them."""
    number = pc.binary_length(texts).to_numpy(zero_copy_only=False).cumsum() // size
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]


def gather(flat: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Join the parts ``flat[offsets[c] : offsets[c] + sizes[c]]`` of all codes in turn."""
    lengths = sizes[codes]
    shift = offsets[codes] - (lengths.cumsum() - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def joined_ids(values: list[bytes], codes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Token ids of each text from the ids of its chunks, as little-endian unsigned 32-bit integers."""
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    ids = gather(np.frombuffer(b"".join(values), "<u4"), sizes.cumsum() - sizes, sizes, codes)
    ends = np.concatenate([[0], sizes[codes].cumsum()])[starts].tolist()
    return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct chunks of a batch of texts, the number of each chunk in turn, and where each text's chunks begin.

    Texts are cut before each space that a word follows.  Byte-level
    tokenizers always start a new word there, so the tokens of a text are
    those of its chunks in turn, and each distinct chunk is encoded once.
    """
    mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
    cut = pc.replace_substring(texts, " ", f"{mark} ")
    runs = pc.match_substring_regex(texts, f" [{_SPACE}]")
    if pc.any(runs).as_py():
        # A run of white space stays together, also before a special token.
        cut = pc.replace_with_mask(
            cut, runs, pc.replace_substring_regex(texts.filter(runs), f" ([^<{_SPACE}])", f"{mark} \\1")
        )
    parts = pc.split_pattern(cut, mark)
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), parts.offsets.to_numpy() - parts.offsets[0].as_py()


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    upper = "".join(map(chr, range(65, 91)))
    plain = F.octet_length(text) == F.char_length(text)  # all ASCII, where the faster lower() does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
