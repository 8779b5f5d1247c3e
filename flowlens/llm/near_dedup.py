"""Near-duplicate detection by SimHash and a binary trie self-join.

Each text has a 64-bit fingerprint from the hashes of its word shingles.  Two
texts are linked when their fingerprints differ in at most ``MAX_BITS`` bits,
and components of linked texts are the groups of near-duplicates.

Finding the links is one trie self-join, dealt out to many tasks.  With the 64
bits in ``BLOCKS`` blocks, two linked fingerprints agree in full in at least
``BLOCKS - MAX_BITS`` of them.  For every choice of that many blocks, the
fingerprints that agree there are the leaves below one node of a trie that
reads those blocks first.  Below it, pairs of nodes are followed together bit
by bit, and a pair is left as soon as it has more differing bits than allowed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import documents, in_small_batches, saved, whole_text

SHINGLE, MAX_BITS, BLOCKS = 4, 4, 6
PLACES = 32  # tasks that the members of one component are spread over
UNIT = 1024  # fingerprints of a larger trie node are dealt out to several tasks


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of a text; 0 if it has no words."""
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist() or [len(joined)])],
        "<u8",
    )
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def trie_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group that differ in at most ``budget`` bits.

    ``values`` are unsigned 64-bit integers, sorted and distinct within each
    group ``[start, end)``.  A trie node is a range of values that share their
    high bits; all pairs of nodes on one level are split together.
    """
    a0, a1 = starts, ends
    b0, b1, used = a0, a1, np.zeros(len(a0), np.int8)
    left, right = [], []
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64).cumsum()])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        two = a0 != b0  # a node paired with itself has its mixed children once only
        a0, a1, b0, b1, used = (
            np.concatenate(x)
            for x in (
                (a0, am, a0, am[two]),
                (am, a1, am, a1[two]),
                (b0, bm, bm, b0[two]),
                (bm, b1, b1, bm[two]),
                (used, used, used + 1, used[two] + 1),
            )
        )
        na, nb = a1 - a0, b1 - b0
        alive = (na > 0) & (nb > 0) & (used <= budget) & ((a0 != b0) | (na > 1))
        single = alive & (na == 1) & (nb == 1)
        near = np.bitwise_count(values[a0[single]] ^ values[b0[single]]) <= budget
        left.append(a0[single][near])
        right.append(b0[single][near])
        alive &= ~single
        a0, a1, b0, b1, used = a0[alive], a1[alive], b0[alive], b1[alive], used[alive]
        if not len(a0):
            break
    return np.concatenate(left), np.concatenate(right)


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For n values the first one that links lead to."""
    root = np.arange(n)
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a, b`` that join all distinct values of column ``fp`` that differ in at most ``max_bits`` bits.

    Within a task, values that others already join get one link only, so a
    dense group gives about as many links as it has members.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    chosen = [signed(reduce(int.__or__, c)) for c in combinations(masks, blocks - max_bits)]
    below = prints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in chosen])).alias("choice", "node")
    )
    # Nodes with many values: every pair of their parts is a unit of work of its own.
    parts = F.ceil(F.count("*") / UNIT).cast("int")
    large = below.groupBy("choice", "node").agg(parts.alias("parts")).filter("parts > 1")
    dealt = below.join(large, ["choice", "node"], "left").withColumn("part", F.pmod(F.xxhash64("fp"), "parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1), lambda p: p != F.col("part"))
    pairs = F.transform(others, lambda p: F.struct(F.least(p, "part").alias("i"), F.greatest(p, "part").alias("j")))
    units = dealt.select(
        "fp", "choice", "node", F.explode(F.coalesce(pairs, F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))))).alias("unit")
    )
    groups = units.groupBy("choice", "node", "unit").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def linked(groups: pa.Array) -> pa.Array:
        values = groups.flatten().to_numpy().view(np.uint64)
        bounds = groups.offsets.to_numpy() - groups.offsets[0].as_py()
        sizes = np.diff(bounds)
        values = values[np.lexsort((values, np.repeat(np.arange(len(sizes)), sizes)))]
        root = np.arange(len(values))
        work = np.cumsum(sizes.astype(np.int64) ** 2) // (4 * UNIT**2)  # bounds the pairs of nodes held at once
        for some in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(work)) + 1):
            low, high = bounds[some[0]], bounds[some[-1] + 1]
            part = values[low:high]
            pairs = trie_pairs(part, bounds[some] - low, bounds[some + 1] - low, max_bits)
            root[low:high] = _roots(len(part), *pairs) + low
        member = np.flatnonzero(root != np.arange(len(values)))
        ends = np.searchsorted(member, bounds).astype(np.int32)
        found = [pa.array(values[i].view(np.int64)) for i in (member, root[member])]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(found, ["a", "b"]))

    return groups.select(F.explode(linked("fps")).alias("link")).select("link.*").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a, b``: ``node, root`` for every node but the smallest of each component.

    Neighbours of a node are pointed at its smallest neighbour, in turn for
    larger and smaller ones, until nothing changes.  Only counts and a
    checksum reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = saved(links)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*").filter("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """SimHash fingerprint and component of near-duplicates of each whole text.

    Returns ``doc_id, fingerprint, component_id, text_hash, root``, one row
    per input row; ``component_id`` is the smallest ``doc_id`` of the
    component, ``text_hash`` the xxHash64 of the text, and ``root`` the
    fingerprint that names the component, also where a ``doc_id`` is null or
    stands in several components.  A text without words, also a null one, has
    fingerprint 0 and is linked like any other.  Other columns are not read.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    prints = saved(in_small_batches(docs).select("doc_id", hashed(whole_text()).alias("fp"), F.xxhash64(whole_text()).alias("text_hash")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    roots = components(close_fingerprints(distinct.select("fp"), max_bits))
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "n", "first_id", F.coalesce("root", "fp").alias("root"))
    # A component may have very many members, so each finds it in one of several places.
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")).filter("members > 1")
    smallest = smallest.select("root", "component_id", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))).alias("place"))
    place = F.pmod(F.xxhash64("fp"), F.lit(PLACES)).cast("int")
    found = placed.withColumn("place", place).join(smallest, ["root", "place"], "left")
    found = saved(found.select("fp", "n", F.coalesce("component_id", "first_id").alias("component_id"), "root"))
    # Fewer than 1000 fingerprints can each belong to over a thousandth of all texts; these go to every task.
    common = F.broadcast(found.filter(F.col("n") * 1000 > prints.count()).drop("n"))
    rest = prints.join(common, "fp", "left_anti").join(found.drop("n"), "fp")
    return prints.join(common, "fp").unionByName(rest).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_hash", "root"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest ``doc_id``.

    Of different texts with that ``doc_id`` the one with the smallest hash
    stays.  Rows repeated in full are exact duplicates and are left to that step.
    """
    found = near_duplicates(docs, shingle, max_bits)
    kept = found.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.*")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64(whole_text()).alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(kept, same, "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(documents(spark, data_dir)).drop("text_hash", "root")
