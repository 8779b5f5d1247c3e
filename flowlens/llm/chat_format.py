"""Training text from logged conversations.

Chat logs often hold the same conversation several times, as snapshots that
grow by a turn each.  A rolling hash over the turns so far gives every prefix
of a conversation a name of its own.  A conversation whose own name is that of
a shorter prefix of another one is a snapshot of it; an anti-join leaves only
the others, the maximal conversations, to be rendered.

Turns are dealt out in order by range, so that a conversation of any length
is spread over many tasks; what runs along it is carried from piece to piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import saved
from flowlens.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
PART_CHARS = 1 << 20  # a part of a conversation takes turns until it has so many characters
PLACE = ["conv_id", "lone", "late", "turn", "h1", "h2"]


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with text and role filled in, and the ``place`` that tells them apart and orders them.

    ``h1`` and ``h2`` stand for a turn's content; ``lone`` names a turn without ``conv_id`` by it.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    h1, h2 = F.xxhash64(role, text), F.xxhash64(text, F.lit(1), role)
    known = F.col("conv_id").isNotNull()
    place = F.struct(
        "conv_id",
        F.when(known, "").otherwise(F.concat_ws(" ", h1, h2)).alias("lone"),
        (known & F.col("turn").isNull()).alias("late"),
        F.when(known, F.col("turn")).alias("turn"),
        h1.alias("h1"),
        h2.alias("h2"),
    )
    return conversations.select(place.alias("place"), role.alias("role"), text.alias("text"))


def _running(turns: DataFrame, total: Callable, add: Callable, values: dict[str, Column]) -> DataFrame:
    """Add running totals of ``values`` along each conversation, across its pieces."""
    along = Window.partitionBy("piece", "conv_id", "lone").orderBy(*PLACE[2:]).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.filter("conv_id is not null").groupBy("piece", "conv_id").agg(*[total(v).alias(n) for n, v in values.items()])
    earlier = pieces.select("piece", "conv_id", *[total(n).over(before).alias(f"{n}_before") for n in values])
    earlier = earlier.filter(F.col(f"{next(iter(values))}_before").isNotNull())  # at most one row for each piece
    found = turns.withColumns({n: total(v).over(along) for n, v in values.items()}).join(F.broadcast(earlier), ["piece", "conv_id"], "left")
    sums = {n: add(F.col(n), F.coalesce(f"{n}_before", F.lit(0).cast("long"))) for n in values}
    return found.withColumns(sums).drop(*[f"{n}_before" for n in values])


def turn_hashes() -> dict[str, Column]:
    """Hashes of a turn and its number; those of all turns so far, combined by XOR, name a prefix."""
    return {"p1": F.xxhash64("n", "h1", "h2"), "p2": F.xxhash64("h2", "n", "h1")}


def _maximal(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id, lone, n_turns, n_copies``.

    Of conversations with the same turns the smallest ``conv_id`` stays, and
    ``n_copies`` tells how many there were.
    """
    name = ["n", "p1", "p2"]
    last = turns.groupBy("conv_id", "lone").agg(F.max(F.struct(*name)).alias("last"), F.max("rows").alias("rows"))
    copies = F.sum(F.when(F.col("conv_id").isNull(), F.col("rows")).otherwise(1)).alias("n_copies")
    whole = last.select("conv_id", "lone", "rows", "last.*").groupBy(*name)
    whole = whole.agg(F.min("conv_id").alias("conv_id"), F.min("lone").alias("lone"), copies)
    # Taking a turn's own hash out of a name leaves the name of the prefix before it.
    before = [F.col(p).bitwiseXOR(h).alias(p) for p, h in turn_hashes().items()]
    continued = turns.filter("n > 1").select((F.col("n") - 1).alias("n"), *before).distinct()
    return whole.join(continued, name, "left_anti").select("conv_id", "lone", F.col("n").alias("n_turns"), "n_copies")


def _rendered(turn: Column) -> Column:
    """One turn between its markers; markers inside the text lose their bars, so that no text can end its turn."""
    text = turn["text"]
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", "")))
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n"))


def format_chats(conversations: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Render every maximal conversation as training text, long ones in parts.

    Returns ``conv_id, part, n_turns, n_copies, text``; the parts of a
    conversation in order of ``part`` make up its text.  A part holds whole
    turns, of which the last begins within ``part_chars`` characters; numbers
    start at 0 and skip some after a turn longer than that.  Turns come in
    order of ``turn``, those without a number last; of rows repeated in full
    one counts, and different rows with the same number all stay.  A null role
    becomes ``unknown``, a null text an empty turn, and each row without a
    ``conv_id`` is a conversation of its own.  Other columns are not read.
    """
    turns = _turns(conversations)
    size = F.char_length("role") + F.char_length("text") + len(TURN_START + TURN_END) + 2
    placed = turns.groupBy("place").agg(F.count("*").alias("rows"), F.max(size).cast("long").alias("size")).select("place.*", "rows", "size")
    placed = saved(placed.repartitionByRange(*PLACE).withColumn("piece", F.spark_partition_id()))
    placed = _running(placed, F.sum, lambda a, b: a + b, {"n": F.lit(1).cast("long"), "end": F.col("size")})
    placed = saved(_running(placed, F.bit_xor, lambda a, b: a.bitwiseXOR(b), turn_hashes()))

    # Joined by piece, so that no task gets all turns of a long conversation.
    key = F.struct("conv_id", "lone").alias("key")
    pieces = placed.select("piece", key).distinct().join(_maximal(placed).select(key, "n_turns", "n_copies"), "key")
    part = F.floor((F.col("end") - F.col("size")) / part_chars).alias("part")
    kept = placed.select("piece", key, F.struct(*PLACE).alias("place"), "n", part).join(pieces, ["piece", "key"])
    texts = turns.groupBy("place").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    said = texts.join(kept.drop("piece"), "place").groupBy("key", "part", "n_turns", "n_copies")
    chats = said.agg(F.array_sort(F.collect_list(F.struct("n", "role", "text"))).alias("turns"))
    return chats.select("key.conv_id", "part", "n_turns", "n_copies", F.array_join(F.transform("turns", _rendered), "").alias("text"))


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all stored conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))
