"""Merkle manifest of a dataset: one digest that vouches for every document.

The documents of each source form a tree of digests in the order of their
``doc_id``; the roots of all sources form another one on top.  A document is
checked with the digests beside its path to the root and nothing else.

No sort is needed to place the leaves.  Each source has a bitmap of its ids,
stored as its non-zero 64-bit words, and a directory with the number of ids
before each word; a document's place is that number plus the bits below its
own.  ``WIDTH`` neighbouring places are the slots of one array, in which a task
builds ``DEPTH`` levels of the tree at once, so that a few small shuffles reach
the root.  On the way down the same arrays hand each document its proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowlens.llm.common import documents, in_small_batches, saved

FANOUT, DEPTH = 3, 5
WIDTH = FANOUT**DEPTH
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
BLOCK_WORDS = 4096  # words of a directory block, on average
NO_ID = -(1 << 60)  # word of rows without doc_id, before all others


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def id_directory(leaves: DataFrame) -> DataFrame:
    """The ids of each source as bitmap words with the number of ids before: ``tree, word, bits, n, before, size``.

    ``n`` exceeds the number of bits where ids repeat; ``size`` is the number of leaves of the source.
    """
    bit = F.coalesce(F.expr("shiftleft(1L, int(pmod(doc_id, 64)))"), F.lit(1))
    words = saved(leaves.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n")))
    seen = words.filter(F.col("word") != NO_ID).agg(F.min("word"), F.max("word"), F.count("*")).first()
    width = min(max(1, (seen[1] - seen[0]) * BLOCK_WORDS // seen[2]), 1 << 60) if seen[2] else 1
    words = words.withColumn("block", F.floor(F.col("word") / width))
    earlier = Window.partitionBy("tree").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("tree", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    blocks = words.groupBy("tree", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select(
        "tree", "block", F.coalesce(F.sum("n").over(earlier), none).alias("start"), F.sum("n").over(Window.partitionBy("tree")).alias("size")
    )
    counted = words.withColumn("before", F.coalesce(F.sum("n").over(within), none)).join(blocks, ["tree", "block"])
    return counted.select("tree", "word", "bits", "n", (F.col("before") + F.col("start")).alias("before"), "size")


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in the tree of their source, from 0, and its ``size``.

    Rows that share a ``doc_id`` are told apart by their digest; only words that hold such rows are sorted.
    """
    found = leaves.join(id_directory(leaves), ["tree", "word"])
    below = F.expr("~shiftleft(-1L, int(pmod(doc_id, 64)))")
    plain = F.col("n") == F.bit_count("bits")
    rank = found.filter(plain).withColumn("place", F.col("before") + F.coalesce(F.bit_count(F.col("bits").bitwiseAND(below)), F.lit(0)))
    ties = Window.partitionBy("tree", "word").orderBy("doc_id", "node")
    sort = found.filter(~plain).withColumn("place", F.col("before") + F.row_number().over(ties) - 1)
    return rank.union(sort).drop("word", "bits", "n", "before")


def _digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """Levels of a tree from its lowest nodes up to one node; ``DEPTH`` levels if it is not the whole tree."""
    found = [nodes]
    while len(found[-1]) > 1 if whole else len(found) <= DEPTH:
        found.append([_digest(found[-1][i : i + FANOUT]) for i in range(0, len(found[-1]), FANOUT)])
    return found


def siblings(tree: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """For each level below the top the digests left and right of the path from ``slot``."""
    found = []
    for row in tree[:-1]:
        start = slot - slot % FANOUT
        found.append(("".join(row[start:slot]), "".join(row[slot + 1 : start + FANOUT])))
        slot //= FANOUT
    return found


def _trees(batch: pa.RecordBatch) -> Iterator[tuple[dict, list[dict], list[list[str]]]]:
    """Each row of a batch with its slots in order and the levels above them."""
    for i in range(batch.num_rows):
        row = {name: batch[name][i].as_py() for name in batch.schema.names}
        slots = [None] * len(row["slots"])
        for slot in row["slots"]:
            slots[slot["slot"]] = slot
        yield row, slots, levels([s["node"] for s in slots], row["size"] <= WIDTH)


@F.arrow_udf(StringType())
def _top(slots: pa.Array, size: pa.Array) -> pa.Array:
    """Digest over each array of slots."""
    batch = pa.RecordBatch.from_arrays([slots, size], ["slots", "size"])
    return pa.array([tree[-1][0] for _, _, tree in _trees(batch)], pa.string())


PATH = "array<struct<left: string, right: string>>"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from each slot to the root, from the way of the array."""
    pairs = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        for row, slots, tree in _trees(batch):
            above = [(p["left"], p["right"]) for p in row["above"]]
            found = [[dict(left=a, right=b) for a, b in siblings(tree, i) + above] for i in range(len(slots))]
            places = [row["place"] * WIDTH + i for i in range(len(slots))]
            yield pa.RecordBatch.from_pydict(
                {
                    "source": pa.array([row["source"]] * len(slots), pa.string()),
                    "place": places,
                    "above": pa.array(found, pairs),
                    "subroot": pa.array([row["subroot"]] * len(slots), pa.string()),
                }
            )


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof of each document, and the root that its present text leads to."""
    for batch in batches:
        for row, slots, tree in _trees(batch):
            above = [(p["left"], p["right"]) for p in row["above"]]
            proofs, roots = [], []
            for i, slot in enumerate(slots):
                path = siblings(tree, i) + above
                proofs.append(_digest([side for pair in path for side in pair]))
                node = slot["now"]
                for left, right in path:
                    node = _digest([left, node, right])
                roots.append(node)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([s["doc_id"] for s in slots], pa.int64()),
                    "leaf": tree[0],
                    "subroot": [row["subroot"]] * len(slots),
                    "proof_sha256": proofs,
                    "folded_root": roots,
                }
            )


def _climb(nodes: DataFrame, largest: int, extra: tuple[str, ...] = ()) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees of at most ``largest`` nodes to one node each; also returns the slot arrays of each stage."""
    stages = []
    while True:
        slot = F.struct(F.pmod("place", F.lit(WIDTH)).cast("int").alias("slot"), "node", *extra)
        group = F.floor(F.col("place") / WIDTH).alias("place")
        stages.append(saved(nodes.groupBy("tree", "size", group).agg(F.collect_list(slot).alias("slots"))))
        size = F.ceil(F.col("size") / WIDTH).alias("size")
        nodes, extra = stages[-1].select("tree", size, "place", _top("slots", "size").alias("node")), ()
        largest = -(-largest // WIDTH)
        if largest == 1:
            return stages, nodes


def _descend(stages: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Ways to the root of the lowest nodes of ``stages``, from those of the highest."""
    for stage in reversed(stages):
        rows = stage.join(paths, ["tree", "place"]).select("tree.source", "place", "size", "slots", "above", "subroot")
        found = rows.mapInArrow(_paths, f"source string, place bigint, above {PATH}, subroot string")
        paths = found.select(F.struct("source").alias("tree"), "place", "above", "subroot")
    return paths


def _numbered(tops: DataFrame) -> DataFrame:
    """Sources in order with their ``place`` from 0, by a distributed sort."""
    rows = saved(tops.select("tree", "node").orderBy("tree").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = rows.groupBy(part.alias("part")).count()
    starts = starts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").select("tree", "node", place.alias("place"))


def verify_documents(docs: DataFrame, now: Column | None = None) -> DataFrame:
    """Manifest of ``docs``, and whether each document still has the text that the manifest vouches for.

    ``now`` is the present text, by default the stored one.  Returns ``doc_id,
    leaf, subroot, root, proof_sha256, folded_root, verified``, one row per
    input row.  Nulls have a digest form of their own; rows without a source
    form the first tree.  Rows without ``doc_id`` come first in their tree, and
    rows that repeat one stand side by side in the order of their digests.
    """
    rows = docs.select(*FIELDS, (F.col("text") if now is None else now).alias("now"))
    fields = [F.col(c) for c in FIELDS]
    leaves = saved(
        rows.select(
            F.struct(F.col("source").cast("string").alias("source")).alias("tree"),
            F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)).alias("word"),
            F.col("doc_id").cast("long").alias("doc_id"),
            leaf_digest(fields).alias("node"),
            leaf_digest([*fields[:-1], F.col("now")]).alias("now"),
        )
    )
    placed = placed_leaves(leaves)
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    largest = leaves.groupBy("tree").count().agg(F.max("count"), F.count("*")).first()
    if not largest[0]:
        return leaves.select("doc_id", *[F.lit("").alias(c) for c in columns[1:-1]], F.lit(True).alias("verified"))
    stages, tops = _climb(placed, largest[0], ("doc_id", "now"))
    sources = _numbered(tops)
    every = F.struct(F.lit(None).cast("string").alias("source")).alias("tree")
    upper, top = _climb(sources.select(every, "place", "node", F.lit(largest[1]).cast("long").alias("size")), largest[1])
    root = top.first()["node"]
    ways = _descend(upper, top.select("tree", "place", F.array().cast(PATH).alias("above"), F.lit("").alias("subroot")))
    ways = ways.select("place", "above").join(sources, "place")
    ways = ways.select("tree", F.lit(0).cast("long").alias("place"), "above", F.col("node").alias("subroot"))
    last = stages[0].join(_descend(stages[1:], ways), ["tree", "place"]).select("size", "slots", "above", "subroot")
    found = in_small_batches(last).mapInArrow(
        _proofs, "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return found.withColumns({"root": F.lit(root), "verified": F.col("folded_root") == root}).select(*columns)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all stored documents, checked against texts of which every second has lost its line ends."""
    docs = documents(spark, data_dir)
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return verify_documents(docs, F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
