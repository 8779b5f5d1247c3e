"""Windows anchored at packets: each starts at the first packet at least ``width`` after the start before it.

Every start depends on the last, but a stretch of time can be solved without
knowing what came before it.  The last start before the stretch only decides
which packet opens its first window, and that one lies within ``width`` of the
beginning of the stretch or is the first packet after.  For each such *entry*
the last start within the stretch, its *exit*, is found at once.

So each ``BUCKET_US`` of a conversation is reduced to a table from entries to
exits.  The tables of ``FAN`` neighbouring buckets combine into one of the same
kind, and a short pass over these gives the start that is valid before each
bucket.  With it, all buckets are cut into windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from flowlens.operators.scan import materialize

BUCKET_US = 10_000_000
FAN = 1024
NEVER = -(1 << 62)  # the start before the first packet

Table = tuple[np.ndarray, np.ndarray]
_LONGS = ArrayType(LongType())
_TABLE = StructType().add("entries", _LONGS).add("exits", _LONGS)
_STATES = ArrayType(StructType().add("bucket", LongType()).add("state", LongType()))


def bucket_table(times: np.ndarray, begin: int, width: int) -> Table:
    """Entries and exits of one bucket that begins at ``begin``, from its packet times in order."""
    following = np.searchsorted(times, times + width)
    at = np.arange(min(int(np.searchsorted(times, begin + width)) + 1, len(times)))
    entries = times[at]
    while (going := following[at] < len(times)).any():
        at = np.where(going, following[at], at)
    return entries, times[at]


def follow(state: np.ndarray, table: Table, width: int) -> np.ndarray:
    """The last starts after a stretch, from the last ones before it."""
    entries, exits = table
    place = np.searchsorted(entries, state + width)
    return np.where(place < len(entries), exits[np.minimum(place, len(entries) - 1)], state)


def combined_table(tables: list[Table], begin: int, width: int) -> Table:
    """Entries and exits of neighbouring stretches taken as one that begins at ``begin``."""
    every = np.concatenate([entries for entries, _ in tables])
    entries = every[: int(np.searchsorted(every, begin + width)) + 1]
    exits, done = entries[:0], 0
    for own, own_exits in tables:
        fresh = own_exits[: len(entries) - done]
        exits, done = np.append(follow(exits, (own, own_exits), width), fresh), min(done + len(own), len(entries))
    return entries, exits


def window_starts_from(state: int, times: np.ndarray, width: int) -> np.ndarray:
    """Starts within a bucket, from the last start before it."""
    found = []
    while (place := int(np.searchsorted(times, state + width))) < len(times):
        state = int(times[place])
        found.append(state)
    return np.array(found, np.int64)


def _longs(lists: list[np.ndarray]) -> pa.Array:
    return pa.array(lists, pa.list_(pa.int64()))


def _numbers(column: pa.Array) -> Iterator[np.ndarray]:
    """Each list of a column as an array."""
    flat, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
    return (flat[a:b] for a, b in zip(ends, ends[1:]))


def _parts(column: pa.Array) -> Iterator[tuple[np.ndarray, list[Table]]]:
    """Each list of ``bucket, table`` in order of the buckets."""
    for row in column:
        parts = row.values
        buckets, table = parts.field("bucket").to_numpy(), parts.field("table")
        tables = list(zip(_numbers(table.field("entries")), _numbers(table.field("exits"))))
        order = np.argsort(buckets)
        yield buckets[order], [tables[i] for i in order]


def anchored_starts(packets: DataFrame, width: int, bucket_us: int = BUCKET_US, fan: int = FAN) -> DataFrame:
    """One row per window of every key ``k``: ``k, window_no, start_us, next_start_us``, from packet times ``t``.

    ``width`` must not exceed ``bucket_us``.  No task holds more than one
    bucket of packet times, or one table per bucket of ``fan`` buckets.
    """

    @F.arrow_udf(_TABLE)
    def table(times: pa.Array, bucket: pa.Array) -> pa.Array:
        found = [bucket_table(t, b * bucket_us, width) for t, b in zip(_numbers(times), bucket.to_pylist())]
        return pa.StructArray.from_arrays([_longs([f[0] for f in found]), _longs([f[1] for f in found])], ["entries", "exits"])

    @F.arrow_udf(_TABLE)
    def combined(parts: pa.Array, group: pa.Array) -> pa.Array:
        found = [combined_table(t, g * fan * bucket_us, width) for (_, t), g in zip(_parts(parts), group.to_pylist())]
        return pa.StructArray.from_arrays([_longs([f[0] for f in found]), _longs([f[1] for f in found])], ["entries", "exits"])

    @F.arrow_udf(_STATES)
    def states(parts: pa.Array, before: pa.Array) -> pa.Array:
        """The last start before each part."""
        found = []
        for (buckets, tables), state in zip(_parts(parts), before.to_pylist()):
            row = []
            for bucket, one in zip(buckets.tolist(), tables):
                row.append({"bucket": bucket, "state": state})
                state = int(follow(np.array([state]), one, width)[0])
            found.append(row)
        return pa.array(found, pa.list_(pa.struct([("bucket", pa.int64()), ("state", pa.int64())])))

    @F.arrow_udf(_LONGS)
    def starts(state: pa.Array, times: pa.Array) -> pa.Array:
        return _longs([window_starts_from(s, t, width) for s, t in zip(state.to_pylist(), _numbers(times))])

    part = F.collect_list(F.struct("bucket", "table")).alias("parts")
    bucket, group = F.floor(F.col("t") / bucket_us), F.floor(F.col("bucket") / fan)
    times = packets.groupBy("k", bucket.alias("bucket")).agg(F.sort_array(F.collect_set("t")).alias("times"))
    times = materialize(times.withColumn("table", table("times", "bucket")))
    groups = times.groupBy("k", group.alias("group")).agg(part)
    whole = groups.select("k", F.col("group").alias("bucket"), combined("parts", "group").alias("table")).groupBy("k").agg(part)
    before = whole.select("k", F.explode(states("parts", F.lit(NEVER))).alias("s")).select("k", F.col("s.bucket").alias("group"), "s.state")
    before = groups.join(before, ["k", "group"]).select("k", F.explode(states("parts", "state")).alias("s")).select("k", "s.*")
    cut = times.select("k", "bucket", "times").join(before, ["k", "bucket"]).select("k", "bucket", starts("state", "times").alias("starts"))

    order = Window.partitionBy("k").orderBy("bucket")  # one row for each bucket with a start
    earlier = F.sum(F.size("starts")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    cut = cut.filter(F.size("starts") > 0).select(
        "k", "starts", F.coalesce(earlier, F.lit(0)).alias("before"), F.lead(F.col("starts")[0]).over(order).alias("next")
    )
    return cut.select("k", "starts", "before", "next", F.posexplode("starts").alias("i", "start_us")).select(
        "k", (F.col("before") + F.col("i") + 1).alias("window_no"), "start_us",
        F.coalesce(F.get("starts", F.col("i") + 1), "next").alias("next_start_us"),
    )
