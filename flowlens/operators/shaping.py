"""Traffic shaping: the delay a token bucket would add to traffic that was already recorded.

The backlog of a bucket depends on every earlier packet, but it has a closed
form: bits sent so far, less bits drained since the start of the busy period,
where that start is the one which leaves most waiting.  So it needs a running
sum and a running maximum.  Both are taken within one time bucket of a host at
a time; totals of the earlier time buckets are carried in, and a busy host is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.keys import with_time_us
from flowlens.functions.net import is_private
from flowlens.operators.scan import time_bucket


def bucket_backlog(packets: DataFrame, mbit: int, bucket_us: int = 10_000_000) -> DataFrame:
    """Bits waiting right after each packet of every ``k``, drained at ``mbit`` megabits a second.

    ``packets`` has a key struct ``k``, integer microseconds ``t`` and ``bits``.  All sums are exact integers for
    rates up to 5,000 Mbit/s.
    """
    local = Window.partitionBy("k", "part").orderBy("t", "bits").rowsBetween(Window.unboundedPreceding, 0)
    sent = packets.select("k", "t", "bits", time_bucket("t", bucket_us).alias("part")).withColumn("sent", F.sum("bits").over(local))
    drained = F.col("t") * mbit  # bits that a never idle link would have sent since the epoch
    busy = sent.withColumn("start", F.max(drained - F.col("sent") + F.col("bits")).over(local))
    earlier = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = busy.groupBy("k", "part").agg(F.sum("bits").alias("total"), F.max("start").alias("start"))
    parts = parts.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    parts = parts.select("k", "part", "before", F.max(F.col("start") - F.col("before")).over(earlier).alias("carried"))
    start = F.greatest(F.col("start") - F.col("before"), F.col("carried"))
    return busy.join(parts, ["k", "part"]).select("k", "t", "bits", (F.col("before") + F.col("sent") - drained + start).alias("backlog"))


def replay_shaper(pkts: DataFrame, mbit: int = 25, depth: int = 100_000, bucket_us: int = 10_000_000) -> DataFrame:
    """Delay that a token bucket of ``mbit`` and ``depth`` bytes adds to what each private address received.

    Every host has a bucket of its own, full at first.  Packets keep their
    order and none is dropped.  ``needed_depth`` is the smallest depth in
    bytes that delays nothing.
    """
    received = with_time_us(pkts.filter(is_private("dIP"))).select(
        F.struct("capture_id", F.col("dIP").alias("host")).alias("k"), "t", (F.col("ip_len").cast("long") * 8).alias("bits")
    )
    late = F.greatest(F.col("backlog") - depth * 8, F.lit(0))
    per_ms = F.lit(mbit * 1000.0)
    return bucket_backlog(received, mbit, bucket_us).groupBy("k").agg(
        F.count(F.lit(1)).alias("packets"),
        (F.sum("bits") / 8).cast("long").alias("bytes"),
        F.count_if(late > 0).alias("delayed"),
        (F.avg(late) / per_ms).alias("mean_delay_ms"),
        (F.max(late) / per_ms).alias("max_delay_ms"),
        (F.max("backlog") / F.lit(8.0)).alias("needed_depth"),
    ).select("k.*", "packets", "bytes", "delayed", "mean_delay_ms", "max_delay_ms", "needed_depth")
