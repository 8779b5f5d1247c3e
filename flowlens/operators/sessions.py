"""Viewing sessions: how long the player stalled and how often it changed resolution, beside its video chunks.

Stalls and changes of resolution are both *runs*: stretches of consecutive
samples in the same state.  A run may last for hours, so it is not looked for
in one window over a session.  Each time bucket is scanned on its own, and the
last state before it is carried in from a summary of the earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, orient_conversation, with_time_us
from flowlens.operators.scan import materialize, ordered_scan, time_bucket
from flowlens.operators.video import detect_chunks

BUCKET_US = 600_000_000
SAMPLE_TIES = ["buffer_health", "current_res"]


def state_runs(samples: DataFrame, keys: list[str], state: Column, ties: list[str], bucket_us: int = BUCKET_US) -> DataFrame:
    """Maximal runs of consecutive samples of each key in the same ``state``.

    Samples are in order of their integer time ``t``, then of the columns
    ``ties``, nulls first; null is a state of its own.  Returns the keys,
    ``run_no`` from 1, ``state``, ``samples``, ``start_us``, ``last_us`` and
    ``until_us``: the time of the first sample after the run, or of its own
    last one where none follows.
    """
    order = [F.col(c).asc_nulls_first() for c in ["t", *ties]]
    held = samples.select(*keys, "t", *ties, F.struct(state.alias("v")).alias("_state"))
    bucket = time_bucket("t", bucket_us)
    seen = ordered_scan(held, keys, order, bucket, prev_last={"_before": F.col("_state")}, next_first={"_next": F.col("t")})
    opens = F.col("_before").isNull() | (F.col("_before") != F.col("_state"))
    numbered = ordered_scan(seen, keys, order, bucket, sums={"run_no": opens.cast("long")})
    return numbered.groupBy(*keys, "run_no").agg(
        F.first("_state.v").alias("state"),
        F.count(F.lit(1)).alias("samples"),
        F.min("t").alias("start_us"),
        F.max("t").alias("last_us"),
        F.max(F.coalesce("_next", "t")).alias("until_us"),
    )


def player_samples(stats: DataFrame) -> DataFrame:
    """Player samples with a time, repeated ones once, with integer microseconds ``t``."""
    return with_time_us(stats.filter(F.col("ts").isNotNull()).distinct())


def buffer_runs(samples: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Runs of samples with a buffer value; ``state`` is true while the player stalls, at 0 or below."""
    return state_runs(samples.filter("buffer_health is not null"), ["session"], F.col("buffer_health") <= 0, SAMPLE_TIES, bucket_us)


def viewing_sessions(stats: DataFrame, pkts: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """One row per viewing session: stalls, buffer, changes of resolution, and the video chunks of its capture.

    ``stats`` are typed player samples.  The player stalls while its buffer is
    at 0 or below; samples without a buffer value neither start nor end a
    stall, and those without a resolution do not count as a change.
    """
    samples = player_samples(stats)
    totals = samples.groupBy("session").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("t").alias("start_us"),
        ((F.max("t") - F.min("t")) / F.lit(1e6)).alias("watch_s"),
        F.avg("buffer_health").alias("mean_buffer_s"),
    )
    stalls = buffer_runs(samples, bucket_us).filter("state").groupBy("session").agg(
        F.count(F.lit(1)).alias("stalls"), (F.sum(F.col("until_us") - F.col("start_us")) / F.lit(1e6)).alias("stall_s")
    )
    shown = state_runs(samples.filter("current_res is not null"), ["session"], F.col("current_res"), SAMPLE_TIES, bucket_us)
    switches = shown.groupBy("session").agg((F.count(F.lit(1)) - 1).alias("switches"))
    watched = pkts.join(totals.select(F.col("session").alias("capture_id")), "capture_id", "left_semi")
    chunks = detect_chunks(watched).groupBy(F.col("capture_id").alias("session")).agg(
        F.count(F.lit(1)).alias("chunks"), F.sum("size").alias("chunk_bytes"), (F.avg("ttfb_us") / F.lit(1e3)).alias("mean_ttfb_ms")
    )
    out = totals.join(stalls, "session", "left").join(switches, "session", "left").join(chunks, "session", "left")
    none = F.lit(0).cast("long")
    return out.select(
        "session", "samples", "start_us", "watch_s",
        F.coalesce("stalls", none).alias("stalls"), F.coalesce("stall_s", F.lit(0.0)).alias("stall_s"), "mean_buffer_s",
        F.coalesce("switches", none).alias("switches"), F.coalesce("chunks", none).alias("chunks"),
        F.coalesce("chunk_bytes", none).alias("chunk_bytes"), "mean_ttfb_ms",
    )


def stall_causes(stats: DataFrame, pkts: DataFrame, lead_us: int = 10_000_000, bucket_us: int = BUCKET_US) -> DataFrame:
    """Every stall of the player with the video traffic of its session in the ``lead_us`` before it.

    Only conversations that carried video chunks count.  ``silence_ms`` is the
    longest time in which the client received nothing, and ``chunk_bytes`` the
    size of the chunk requested last.
    """
    numbered = Window.partitionBy("session").orderBy("run_no")
    stalls = buffer_runs(player_samples(stats), bucket_us).filter("state").select(
        "session", F.row_number().over(numbered).cast("long").alias("stall_no"), "start_us",
        ((F.col("until_us") - F.col("start_us")) / F.lit(1e6)).alias("stall_s"),
    )
    stalls = materialize(stalls)
    watched = pkts.join(stalls.select(F.col("session").alias("capture_id")), "capture_id", "left_semi")
    chunks = materialize(detect_chunks(watched).select(F.struct(*CONV_KEY).alias("k"), "request_us", "size"))

    # A stall looks back over at most two stretches of the length of the lead.
    stretch = time_bucket("t", lead_us)
    video = with_time_us(orient_conversation(watched.withColumn("ip_proto", F.col("ip_proto").cast("int"))))
    video = video.withColumn("k", F.struct(*CONV_KEY)).join(chunks.select("k"), "k", "left_semi").select(
        F.col("capture_id").alias("session"), stretch.alias("stretch"), "t", "is_up", "ip_len", F.col("tcp_retransmission").isNotNull().alias("resent")
    )
    last = time_bucket(F.col("start_us") - 1, lead_us)
    reach = stalls.select("session", "stall_no", "start_us", F.explode(F.sequence(time_bucket(F.col("start_us") - lead_us, lead_us), last)).alias("stretch"))
    before = video.join(reach, ["session", "stretch"]).filter((F.col("t") >= F.col("start_us") - lead_us) & (F.col("t") < F.col("start_us")))
    stall = ["session", "stall_no", "start_us"]
    earlier = F.max(F.when(~F.col("is_up"), F.col("t"))).over(Window.partitionBy(*stall).orderBy("t", "is_up").rowsBetween(Window.unboundedPreceding, -1))
    received, began = F.when(~F.col("is_up"), F.col("t")), F.col("start_us") - lead_us
    traffic = before.withColumn("gap", received - F.coalesce(earlier, began)).groupBy(*stall).agg(
        F.sum(F.when(~F.col("is_up"), F.col("ip_len").cast("long"))).alias("bytes_down"), F.count_if("resent").alias("retransmissions"),
        F.greatest(F.max("gap"), F.col("start_us") - F.max(received)).alias("silence_us"),
    )

    requests = chunks.select(F.col("k.capture_id").alias("session"), F.col("request_us").alias("t"), "size")
    both = requests.unionByName(stalls.withColumn("t", F.col("start_us")), allowMissingColumns=True)
    order = [F.col("t"), F.col("stall_no").asc_nulls_first(), F.col("size")]
    under_way = ordered_scan(both, ["session"], order, time_bucket("t", bucket_us), prev_last={"chunk_bytes": F.col("size")}).filter("stall_no is not null")
    return under_way.join(traffic.drop("start_us"), ["session", "stall_no"], "left").select(
        *stall, "stall_s", F.coalesce("bytes_down", F.lit(0)).alias("bytes_down"), F.coalesce("retransmissions", F.lit(0)).alias("retransmissions"),
        (F.coalesce("silence_us", F.lit(lead_us)) / F.lit(1e3)).alias("silence_ms"), "chunk_bytes",
    )
