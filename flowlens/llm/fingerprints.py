"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points has a rolling hash.  Of each window of
``WINDOW`` such hashes the smallest is selected, the rightmost of equal ones,
and its position is kept.  Two texts that share a passage of
``GRAM + WINDOW - 1`` code points therefore share a selected hash, and the
positions tell where.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import documents, whole_text

GRAM, WINDOW = 16, 32
_BLOCK = 1 << 20  # code points hashed at once; positions in a block take the low 20 bits of a key
_LOW = np.uint64(_BLOCK - 1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(_BLOCK, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors, dtype=np.uint64))
    return tuple(found)


def _smallest(points: np.ndarray) -> np.ndarray:
    """Selected keys of one block: the hash in the high 44 bits, the distance to the block's end in the low 20."""
    up, down = _powers()
    gram = min(GRAM, len(points))
    sums = np.cumsum(points.astype(np.uint64) * up[: len(points)], dtype=np.uint64)
    hashes = sums[gram - 1 :].copy()
    hashes[1:] -= sums[:-gram]
    hashes *= down[: len(hashes)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    keys = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    if len(keys) <= WINDOW:
        return keys.min(keepdims=True)
    step = 1
    while step < WINDOW:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of a text and their positions in code points, in order; an empty text has none."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(points):
        return np.array([], np.uint64), np.array([], np.int64)
    hashes, places, overlap = [], [], GRAM + WINDOW - 2
    for start in range(0, max(1, len(points) - overlap), _BLOCK - overlap):
        keys = _smallest(points[start : start + _BLOCK])
        hashes.append(keys >> np.uint64(20))
        places.append((_LOW - (keys & _LOW)).astype(np.int64) + start)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two fingerprints' distinct hashes that have a partner in the other one, 0 to 1."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def written(hashes: np.ndarray, places: np.ndarray) -> str:
    """A fingerprint as text: base64 of 32 bits of each hash, then 32 bits of its position."""
    return b64encode(((hashes >> np.uint64(12)) << np.uint64(32) | places.astype(np.uint64)).astype("<u8").tobytes()).decode()


def fingerprint(docs: DataFrame) -> DataFrame:
    """Fingerprint of each whole text: ``doc_id, hashes, positions``; a null text counts as empty and has neither."""

    @F.arrow_udf("struct<hashes: array<bigint>, positions: array<bigint>>")
    def selected(texts: pa.Array) -> pa.Array:
        found = [winnow(t.as_py()) for t in texts]
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array([h.astype(np.int64) for h, _ in found], kind), pa.array([p for _, p in found], kind)],
            ["hashes", "positions"],
        )

    return docs.select("doc_id", selected(whole_text()).alias("f")).select("doc_id", "f.*")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in ranges of ascending ``doc_id``, each followed by the first document after it.

    Splitters are identifiers of the table itself, so the document after a
    range is one that starts another, and is copied there (``extra``).  The
    first document of all follows the last.  Columns ``section, extra, doc_id,
    text``, partitioned by section and sorted.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long").alias("key"), "doc_id", whole_text().alias("text"))
    sections = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.min("key"), F.percentile_approx("key", [i / sections for i in range(1, sections)], 10 * sections)).first()
    starts = np.unique([found[0], *found[1]]) if found[0] is not None else np.array([0])

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        """The document's own section and, where it starts one, the section before."""
        values = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(starts, values, "right") - 1
        first = starts[own] == values
        return pa.array([[a, (a - 1) % len(starts)] if f else [a] for a, f in zip(own.tolist(), first)], pa.list_(pa.int32()))

    dealt = rows.select("key", "doc_id", "text", F.posexplode(places("key")).alias("extra", "section"))
    return dealt.repartition("section").sortWithinPartitions("section", "extra", "key", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each text with an edited form of itself and with the next document.

    The edited text has its last quarter replaced by as many code points from
    the start of the next document in order of ``doc_id``; the first follows
    the last.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per input row.  A
    null text counts as empty; empty texts are alike, and unlike any other.
    Rows with the same ``doc_id`` follow each other in order of their text,
    a null ``doc_id`` comes first, and other columns are not read.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for section, extra, doc_id, text in zip(*(batch.column(c) for c in ("section", "extra", "doc_id", "text"))):
                section, extra, doc_id, text = section.as_py(), extra.as_py(), doc_id.as_py(), text.as_py()
                if before and extra and before[0] != section:
                    before = None
                now = winnow(text)
                if before and before[0] == section:
                    _, last_id, last_text, last = before
                    quarter = len(last_text) // 4
                    edited = last_text[: len(last_text) - quarter] + text[:quarter]
                    changed = winnow(edited)
                    rows.append(
                        {
                            "doc_id": last_id,
                            "n_chars": len(last_text),
                            "edited_sha256": sha256(edited.encode()).hexdigest(),
                            "fingerprint": written(*last),
                            "edited_fingerprint": written(*changed),
                            "near_edited": likeness(last[0], changed[0]),
                            "near_next": likeness(last[0], now[0]),
                        }
                    )
                before = None if extra else (section, doc_id, text, now)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
        + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    kinds = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).select("section", "extra", "doc_id", "text").mapInArrow(compared, kinds)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all stored documents, their edited texts and their successors."""
    return edited_fingerprints(documents(spark, data_dir))
