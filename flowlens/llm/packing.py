"""Packing token sequences of limited length by a grouping genetic algorithm.

Documents are dealt at random into blocks of bounded size.  Every block is
packed on several islands, each with a population of its own.  A child
inherits whole well-filled bins from one parent and the other parent's bins as
far as they share no document with those; the displaced documents are put
where they fit best.  After an epoch each island's best packing moves on to the
next island, and at the end the best packing of each block counts.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.common import BATCH_BYTES, documents, in_small_batches, joined_ids, saved, slices, tokenizer_file, vocabulary, whole_text

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
END = b"\0\0\0\0"  # id 0 ends each document
BLOCK = 16_384  # pieces packed together
ISLANDS, EPOCHS, POPULATION, CHILDREN = 3, 2, 3, 6
KNOWN_WORDS = 200_000  # distinct words whose ids a Python worker remembers


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The tokenizer ignores case and white space, and parts words from marks.
    Chunks are therefore encoded without spaces and without the ``MARKS`` that
    follow a word, ASCII ones in lower case, which leaves fewer different ones.
    Special tokens are known by their case, so chunks with ``<|`` stay as they are.
    """

    MARKS = ".,;:!?*#$%&"

    def __init__(self, path: str):
        # A task has one core; the library's own threads would each keep memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encoded(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, found in parts, as the tokenizer's result objects are large."""
        ids = {}
        for i in range(0, len(words), 4_000):
            part = words[i : i + 4_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, found))
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        distinct, codes, starts = vocabulary(texts)
        chunks = [c.strip(" ") for c in distinct.to_pylist()]
        chunks = [c.lower() if c.isascii() and "<|" not in c else c for c in chunks]
        words = [w if (w := c.rstrip(self.MARKS))[-1:].isalnum() else c for c in chunks]
        marks = [c[len(w) :] for c, w in zip(chunks, words)]
        ids = self.encoded([w for w in {*words, *marks} if w not in self.known])
        values = [(self.known.get(w) or ids.get(w, b"")) + (self.known.get(m) or ids.get(m, b"")) for w, m in zip(words, marks)]
        if len(self.known) < KNOWN_WORDS:
            # Only words seen again are worth the memory that they take between batches.
            again = np.bincount(codes, minlength=len(words)) > 1
            self.known.update((w, ids[w]) for w, often in zip(words, again.tolist()) if often and w in ids)
        return joined_ids(values, codes, starts)


@lru_cache(maxsize=2)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def token_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    batch_bytes: int = BATCH_BYTES,
    with_ids: bool = False,
) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``capacity``: ``doc_id, piece, start, length, ids_crc32``.

    ``with_ids`` adds the token ids themselves as ``ids``, little-endian unsigned 32-bit integers.

    A task encodes about ``batch_bytes`` of texts at once; fewer take less memory and a little more time.
    """

    kind = "start: bigint, length: bigint, ids_crc32: bigint" + ", ids: binary" * with_ids

    @F.arrow_udf(f"array<struct<{kind}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        model = _token_ids(tokenizer_file(tokenizer_dir, tokenizer))
        for ids in (i for part in slices(texts, batch_bytes) for i in model.encode(part)):
            ids += END
            cuts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
            rows.append([{"start": i * capacity, "length": len(c) // 4, "ids_crc32": zlib.crc32(c), "ids": c} for i, c in enumerate(cuts)])
        row = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())][: 3 + with_ids])
        return pa.array(rows, pa.list_(row))

    return in_small_batches(docs).select("doc_id", F.posexplode(pieces(whole_text())).alias("piece", "p")).select("doc_id", "piece", "p.*")


class Bins:
    """Open bins by the room they have left; the best fit is found with one bit operation."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms, self.mask, self.count = capacity, [[] for _ in range(capacity + 1)], 0, 0

    def open(self, number: int, room: int) -> None:
        self.rooms[room].append(number)
        self.mask |= 1 << room

    def put(self, length: int) -> int:
        """Number of the fullest bin with room for ``length``, or of a new one."""
        fits = self.mask >> length
        if not fits:
            number, room = self.count, self.capacity
            self.count += 1
        else:
            room = length + (fits & -fits).bit_length() - 1
            number = self.rooms[room].pop()
            if not self.rooms[room]:
                self.mask ^= 1 << room
        if room > length:
            self.open(number, room - length)
        return number


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int, packed: np.ndarray | None = None) -> np.ndarray:
    """Bin of each item, after putting those in ``order`` where they fit best beside what is ``packed`` already (else -1)."""
    packed = np.full(len(lengths), -1) if packed is None else packed.copy()
    bins, inside = Bins(capacity), packed >= 0
    if inside.any():
        numbers, packed[inside] = np.unique(packed[inside], return_inverse=True)
        bins.count = len(numbers)
        room = capacity - np.bincount(packed[inside], weights=lengths[inside]).astype(int)
        for number in np.flatnonzero(room > 0).tolist():
            bins.open(number, int(room[number]))
    packed[order] = [bins.put(n) for n in lengths[order].tolist()]
    return packed


def crossed(lengths: np.ndarray, giver: np.ndarray, other: np.ndarray, capacity: int, chance: np.random.Generator) -> np.ndarray:
    """Child with well-filled bins of ``giver``, the bins of ``other`` without these documents, and the rest fitted in."""
    fill = np.bincount(giver, weights=lengths)
    chosen = (fill >= np.quantile(fill, 0.3)) & (chance.random(len(fill)) < 0.5)
    injected = chosen[giver]
    broken = np.zeros(other.max() + 1, bool)
    broken[other[injected]] = True
    # Half-empty bins of the other parent are broken up, too, or the child could not come out shorter.
    broken |= np.bincount(other, weights=lengths) < capacity * 0.98
    loose = ~injected & broken[other]
    child = np.where(injected, giver, np.where(loose, -1, other + len(fill)))
    order = np.flatnonzero(loose)
    return best_fit(lengths, order[np.argsort(-lengths[order], kind="stable")], capacity, child)


def evolve(lengths: np.ndarray, capacity: int, seed: int, elites: list[np.ndarray]) -> np.ndarray:
    """Best packing of a population that starts from ``elites`` and best fits in slightly different orders."""
    chance = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)

    def worth(packed: np.ndarray) -> tuple[int, float]:
        fill = np.bincount(packed, weights=lengths)
        return -len(fill), float((fill**2).mean())

    people = list(elites)
    while len(people) < POPULATION:
        noise = chance.normal(0, 0.02 * capacity * bool(seed or people), len(lengths))
        people.append(best_fit(lengths, np.argsort(noise - lengths, kind="stable"), capacity))
    people.sort(key=worth)
    for _ in range(CHILDREN):
        if -worth(people[-1])[0] == least:
            break
        giver, other = chance.choice(len(people), 2, replace=False)
        people[0] = crossed(lengths, people[giver], people[other], capacity, chance)
        people.sort(key=worth)
    return people[-1]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows with a column ``length`` (1 to ``capacity``) into few sequences.

    Adds ``sequence_id`` and ``offset``, the place in the sequence, without
    gaps from 0.  A row that fills a sequence gets its own; the others are
    dealt into blocks of about ``BLOCK`` rows, each packed for itself.
    """
    pieces = saved(pieces.withColumn("row_id", F.monotonically_increasing_id()))
    part = pieces.filter(F.col("length") < capacity)
    blocks = part.count() // BLOCK + 1
    dealt = part.groupBy(F.pmod(F.xxhash64("row_id"), F.lit(blocks)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("row_id", F.col("length").cast("int").alias("length")))).alias("items")
    )

    @F.arrow_udf("struct<bins: array<int>, count: int>")
    def epoch(lengths: pa.Array, island: pa.Array, own: pa.Array, guest: pa.Array) -> pa.Array:
        found = []
        for sizes, seed, *elites in zip(lengths, island.to_pylist(), own, guest):
            known = [e.values.to_numpy().astype(np.int64) for e in elites if e.is_valid]
            found.append(evolve(sizes.values.to_numpy().astype(np.int64), capacity, seed, known))
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.list_(pa.int32())), pa.array([int(f.max()) + 1 for f in found], pa.int32())], ["bins", "count"]
        )

    @F.arrow_udf("array<int>")
    def offsets(lengths: pa.Array, bins: pa.Array) -> pa.Array:
        found = []
        for sizes, numbers in zip(lengths, bins):
            sizes, numbers = sizes.values.to_numpy(), numbers.values.to_numpy()
            order = np.argsort(numbers, kind="stable")
            before = sizes[order].cumsum() - sizes[order]
            first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
            places = np.empty(len(sizes), np.int32)
            places[order] = before - np.repeat(before[first], np.diff(first, append=len(sizes)))
            found.append(places)
        return pa.array(found, pa.list_(pa.int32()))

    nobody = F.lit(None).cast("array<int>")
    islands = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS))))).repartition("block", "island")
    islands = islands.withColumn("best", epoch("items.length", "island", nobody, nobody))
    for number in range(1, EPOCHS):
        islands = saved(islands)
        guests = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best.bins").alias("guest"))
        islands = islands.join(guests, ["block", "island"]).withColumn(
            "best", epoch("items.length", F.col("island") + number * ISLANDS, "best.bins", "guest")
        )
        islands = islands.drop("guest")
    best = islands.groupBy("block").agg(F.min_by(F.struct("items", "best.bins"), F.struct("best.count", "island")).alias("b"))
    placed = best.select("block", F.explode(F.arrays_zip("b.items", "b.bins", offsets("b.items.length", "b.bins").alias("offset"))).alias("p"))
    placed = placed.select(
        F.col("p.items.row_id").alias("row_id"),
        (F.col("block") * (2 * BLOCK + capacity) + F.col("p.bins")).alias("sequence_id"),
        F.col("p.offset").cast("long").alias("offset"),
    )
    own = F.when(F.col("length") == capacity, -1 - F.col("row_id"))
    return (
        pieces.join(placed, "row_id", "left")
        .withColumns({"sequence_id": F.coalesce(own, "sequence_id"), "offset": F.coalesce("offset", F.lit(0).cast("long"))})
        .drop("row_id")
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    batch_bytes: int = BATCH_BYTES,
    with_ids: bool = False,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and a final id 0; only a longer one is cut.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece.  A null text counts as empty and is its final id
    alone; repeated rows are packed each; other columns are not read.
    ``batch_bytes`` bounds the texts that a task encodes at once, and
    ``with_ids`` adds the token ids of each piece as :func:`token_pieces` does.
    """
    return pack(token_pieces(docs, capacity, tokenizer_dir, tokenizer, batch_bytes, with_ids), capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir))
