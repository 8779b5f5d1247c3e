"""Real-time media quality from RTP headers: streams, frames, rates, clocks and jitter.

A *stream* is a capture, a directed UDP four-tuple and an SSRC.  RTP
timestamps and sequence numbers wrap, so both are unwrapped per stream in
arrival order (two-level scan) before anything is ordered by them.  A
*frame* is a stream plus an unwrapped RTP timestamp.  Frame-level windows
(frame rate, clock span, jitter) run on the frame table, which is already
reduced to one row per media frame.  Frames are numbered and compared with the
frame before by two-level scans, and the one-second frame windows are split by
second, so that no task holds a whole stream.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from flowlens.functions.net import TWO_16, TWO_32
from flowlens.operators.scan import ordered_scan, time_bucket, unwrap_scan
from flowlens.sources.rtp import DIRECTION_KEY, STREAM_KEY, rtp_payload_bytes, rtp_rows

# Standard RTP clock rates in Hz that a measured one-second clock advance is snapped to.
STANDARD_CLOCKS = (8000, 16000, 48000, 90000)
# Payload types of the example calls: 96 is video (90 kHz clock), 111 is audio (48 kHz clock).
VIDEO_PT, AUDIO_PT = "96", "111"
VIDEO_CLOCK, AUDIO_CLOCK = 90000, 48000
JITTER_GAIN = 1.0 / 16.0
JITTER_TERMS = 512
SECOND_US = 1_000_000


def _arrival_order() -> list[Column]:
    return [F.col("t").asc(), F.col("rtp_seq_num").asc_nulls_first()]


def unwrapped_rows(rtp: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """RTP rows with ``ts_u`` (unwrapped RTP timestamp) and ``seq_u`` (unwrapped sequence number)."""
    rows = rtp_rows(rtp.drop("rtp_extensions"))  # the scan keeps its rows, so wide columns go first
    bucket = time_bucket("t", bucket_us)
    return unwrap_scan(
        rows, STREAM_KEY, _arrival_order(), bucket, "rtp_timestamp", TWO_32, "ts_u",
        more=[("rtp_seq_num", TWO_16, "seq_u")],
    )


def select_media(rtp: DataFrame, payload_types: list[str] | None = None, ssrcs: list[str] | None = None) -> DataFrame:
    """RTP rows of the given payload types (text as stored) and/or SSRCs (any case)."""
    out = rtp
    if payload_types:
        out = out.filter(F.trim("rtp_payload_type").isin(*payload_types))
    if ssrcs:
        out = out.filter(F.lower(F.trim("rtp_ssrc_id")).isin(*[s.lower() for s in ssrcs]))
    return out


def rtp_streams(rtp: DataFrame) -> DataFrame:
    """Every stream with packets and bytes, and the number of streams sharing its direction."""
    streams = rtp_rows(rtp).groupBy(*STREAM_KEY).agg(
        F.count(F.lit(1)).alias("num_pkts"), F.sum("udp_len").alias("total_bytes")
    )
    per_dir = streams.groupBy(*DIRECTION_KEY).agg(F.count(F.lit(1)).alias("streams_in_direction"))
    return streams.join(per_dir, DIRECTION_KEY)


def rtp_payload_types(rtp: DataFrame) -> DataFrame:
    """Distinct directed flow and payload-type text pairs, with row counts."""
    rows = rtp.filter(F.col("rtp_payload_type").isNotNull())
    return rows.groupBy(*DIRECTION_KEY, "rtp_payload_type").agg(F.count(F.lit(1)).alias("rows"))


def frames_per_stream(rtp: DataFrame) -> DataFrame:
    """Distinct raw RTP timestamps per stream."""
    return rtp_rows(rtp).groupBy(*STREAM_KEY).agg(F.count_distinct("rtp_timestamp").alias("frames"))


def _frame_times() -> Column:
    return F.struct("end_us", "rtp_ts_unwrapped")


def rtp_frames(rows: DataFrame, bucket: int = 90_000 * 60) -> DataFrame:
    """One row per media frame: raw and unwrapped timestamp, start, end, packets, size, ``frame_no``.

    ``previous`` holds the end and unwrapped timestamp of the frame before.
    Frames are numbered by stretches of ``bucket`` clock ticks.
    """
    frames = rows.groupBy(*STREAM_KEY, "ts_u").agg(
        F.min_by("rtp_timestamp", F.struct("t", "rtp_seq_num")).alias("rtp_ts"),
        F.min("t").alias("start_us"),
        F.max("t").alias("end_us"),
        F.count(F.lit(1)).alias("packets"),
        F.sum("udp_len").alias("frame_size"),
    ).withColumnRenamed("ts_u", "rtp_ts_unwrapped")
    ticks = F.col("rtp_ts_unwrapped")
    return ordered_scan(
        frames, STREAM_KEY, [ticks], F.floor(ticks / bucket), position="frame_no", prev_last={"previous": _frame_times()}
    )


def frame_windows(frames: DataFrame) -> DataFrame:
    """Per frame: ``fps`` and ``span`` over frames of its stream ending in the second up to its end.

    Frames ending in ``[e - 1 s, e]`` lie in the one-second bucket of ``e`` or
    the bucket before.  The part in the own bucket is a running window
    inside ``(stream, bucket)``; the part in the previous bucket is read by a
    query row placed at ``e - 1 s`` in that bucket, from a descending window
    over its frames.  No window spans a whole stream.
    """
    second = F.floor(F.col("end_us") / F.lit(SECOND_US)).cast("long")
    f = frames.withColumn("_b", second)
    own = Window.partitionBy(*STREAM_KEY, "_b").orderBy("end_us").rangeBetween(Window.unboundedPreceding, 0)
    f = f.withColumns(
        {
            "_n1": F.count(F.lit(1)).over(own),
            "_hi1": F.max("rtp_ts_unwrapped").over(own),
            "_lo1": F.min("rtp_ts_unwrapped").over(own),
        }
    )
    probes = frames.select(
        *STREAM_KEY, (second - 1).alias("_b"), (F.col("end_us") - SECOND_US).alias("_v"), F.lit(1).alias("_q"),
        F.col("frame_no").alias("_for"), F.lit(None).cast("long").alias("rtp_ts_unwrapped"),
    )
    points = frames.select(
        *STREAM_KEY, second.alias("_b"), F.col("end_us").alias("_v"), F.lit(0).alias("_q"),
        F.lit(None).cast("long").alias("_for"), "rtp_ts_unwrapped",
    )
    desc = Window.partitionBy(*STREAM_KEY, "_b").orderBy(F.desc("_v"), F.asc("_q")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    earlier = points.unionByName(probes).withColumns(
        {
            "_n2": F.count("rtp_ts_unwrapped").over(desc),
            "_hi2": F.max("rtp_ts_unwrapped").over(desc),
            "_lo2": F.min("rtp_ts_unwrapped").over(desc),
        }
    ).filter(F.col("_q") == 1).select(*STREAM_KEY, F.col("_for").alias("frame_no"), "_n2", "_hi2", "_lo2")
    key = F.struct(*STREAM_KEY)
    out = f.withColumn("_k", key).join(earlier.withColumn("_k", key).drop(*STREAM_KEY), ["_k", "frame_no"], "left")
    hi = F.greatest(F.col("_hi1"), F.col("_hi2"))
    lo = F.least(F.col("_lo1"), F.col("_lo2"))
    return out.withColumns(
        {"fps": F.col("_n1") + F.coalesce(F.col("_n2"), F.lit(0)), "span": hi - lo}
    ).drop("_k", "_b", "_n1", "_hi1", "_lo1", "_n2", "_hi2", "_lo2")


def nearest_clock(value: Column) -> Column:
    """The standard clock rate nearest to ``value``, ties to the smaller."""
    best = F.lit(STANDARD_CLOCKS[0])
    best_d = F.abs(value - F.lit(STANDARD_CLOCKS[0]))
    for hz in STANDARD_CLOCKS[1:]:
        d = F.abs(value - F.lit(hz))
        best = F.when(d < best_d, F.lit(hz)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


def infer_clock_rate(windows: DataFrame) -> DataFrame:
    """Exact lower median and mean one-second clock advance per stream, and the nearest standard clock."""
    out = windows.groupBy(*STREAM_KEY).agg(
        F.count(F.lit(1)).alias("frames"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY span)").cast("long").alias("median_span"),
        F.avg("span").alias("mean_span"),
    )
    return out.withColumn("clock_hz", nearest_clock(F.col("median_span")))


def approx_clock_rate(windows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Clock rate per stream from an approximate median of the one-second clock advance."""
    out = windows.groupBy(*STREAM_KEY).agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx("span", 0.5, accuracy).cast("long").alias("median_span"),
    )
    return out.withColumn("clock_hz", nearest_clock(F.col("median_span")))


def stream_clocks(rtp: DataFrame) -> DataFrame:
    """Clock of each stream from its payload types: 90 kHz with any 96, else 48 kHz with any 111."""
    pt = F.trim(F.col("rtp_payload_type"))
    per = rtp_rows(rtp).groupBy(*STREAM_KEY).agg(
        F.max(F.coalesce(pt == VIDEO_PT, F.lit(False))).alias("_v"),
        F.max(F.coalesce(pt == AUDIO_PT, F.lit(False))).alias("_a"),
    )
    clock = F.when(F.col("_v"), F.lit(VIDEO_CLOCK)).when(F.col("_a"), F.lit(AUDIO_CLOCK))
    return per.select(*STREAM_KEY, clock.cast("int").alias("clock_hz")).filter(F.col("clock_hz").isNotNull())


def frame_deltas(frames: DataFrame, clocks: DataFrame) -> DataFrame:
    """Frames with ``delta_s``, the absolute change of transit time from the frame before."""
    if "previous" not in frames.columns:  # numbered frames from elsewhere
        number = F.col("frame_no")
        frames = ordered_scan(frames, STREAM_KEY, [number], F.floor(number / 4096), prev_last={"previous": _frame_times()})
    passed = (F.col("end_us") - F.col("previous.end_us")) / F.lit(1e6)
    played = (F.col("rtp_ts_unwrapped") - F.col("previous.rtp_ts_unwrapped")) / F.col("clock_hz")
    return frames.join(clocks, STREAM_KEY).withColumn("delta_s", F.abs(passed - played)).drop("previous")


def transit_deltas(frames: DataFrame, clocks: DataFrame) -> DataFrame:
    """Relative transit time of every frame and its absolute change from the previous frame."""
    f = frame_deltas(frames, clocks)
    first = f.groupBy(*STREAM_KEY).agg(
        F.min_by("end_us", "frame_no").alias("_e1"), F.min_by("rtp_ts_unwrapped", "frame_no").alias("_r1")
    )
    transit = (F.col("end_us") - F.col("_e1")) / F.lit(1e6) - (
        F.col("rtp_ts_unwrapped") - F.col("_r1")
    ) / F.col("clock_hz")
    return f.join(first, STREAM_KEY).withColumn("transit_s", transit).drop("_e1", "_r1")


def frame_jitter(deltas: DataFrame, block: int = JITTER_TERMS) -> DataFrame:
    """Running jitter ``J += (delta - J) / 16`` from ``J = 0`` at frame 1, per stream in frame order.

    With ``a = 15/16`` the recurrence is ``J_n = sum_i (1 - a) a^(n-i) d_i``.
    Frames are cut into blocks of ``block`` consecutive numbers; inside a
    block the sum is a plain running sum of ``d_i a^-(i - start)`` scaled by
    ``a^(n - start)`` (exponents stay below ``block``, so nothing overflows),
    and the value carried into a block comes from the two previous block
    ends.  Older blocks weigh less than ``a^(2 block)`` (about 1e-29 for
    512), far below double precision, so the result equals the sequential
    recurrence while every block is computed in parallel.
    """
    a = 1.0 - JITTER_GAIN
    pos = F.col("frame_no") - 1
    d = deltas.withColumns({"_blk": F.floor(pos / F.lit(block)), "_off": F.pmod(pos, F.lit(block))})
    weighted = F.coalesce(F.col("delta_s"), F.lit(0.0)) * F.lit(JITTER_GAIN) * F.pow(F.lit(1.0 / a), F.col("_off"))
    local_w = Window.partitionBy(*STREAM_KEY, "_blk").orderBy("frame_no").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.pow(F.lit(a), F.col("_off")) * F.sum(weighted).over(local_w))
    ends = d.groupBy(*STREAM_KEY, "_blk").agg(F.max_by("_local", "frame_no").alias("_end"))
    by_block = Window.partitionBy(*STREAM_KEY).orderBy("_blk")
    carry = ends.select(
        *STREAM_KEY,
        "_blk",
        (
            F.coalesce(F.lag("_end", 1).over(by_block), F.lit(0.0))
            + F.lit(a**block) * F.coalesce(F.lag("_end", 2).over(by_block), F.lit(0.0))
        ).alias("_in"),
    )
    out = d.join(carry, STREAM_KEY + ["_blk"])
    jitter = F.pow(F.lit(a), F.col("_off") + 1) * F.col("_in") + F.col("_local")
    return out.withColumn("jitter_s", jitter).drop("_blk", "_off", "_local", "_in")


def media_bytes_per_second(rows: DataFrame, clocks: DataFrame) -> DataFrame:
    """Payload bytes per second of media time per stream, and the number of such seconds."""
    r = rows.join(clocks, STREAM_KEY)
    lo = r.groupBy(*STREAM_KEY).agg(F.min("ts_u").alias("_lo"))
    r = r.join(lo, STREAM_KEY).withColumn(
        "media_second", F.floor((F.col("ts_u") - F.col("_lo")) / F.col("clock_hz")).cast("long")
    )
    per = r.groupBy(*STREAM_KEY, "media_second").agg(F.sum(rtp_payload_bytes()).cast("long").alias("bytes"))
    seconds = per.groupBy(*STREAM_KEY).agg(F.count(F.lit(1)).alias("seconds"))
    return per.join(seconds, STREAM_KEY)


def classify_media(frames: DataFrame, threshold: float = 400.0) -> DataFrame:
    """Audio or video per stream by mean frame size."""
    out = frames.groupBy(*STREAM_KEY).agg(
        F.count(F.lit(1)).alias("frames"), F.avg("frame_size").alias("mean_frame_size")
    )
    return out.withColumn(
        "media", F.when(F.col("mean_frame_size") >= threshold, "video").otherwise("audio")
    )


def marker_frames(rows: DataFrame, bucket: int = 4096) -> DataFrame:
    """Frame number of every RTP row: distinct smaller unwrapped sequence numbers carrying a marker."""
    marks = rows.filter(F.coalesce(F.col("rtp_marker"), F.lit(False))).select(*STREAM_KEY, "seq_u").distinct()
    both = rows.select(*STREAM_KEY, "rtp_seq_num", "seq_u", F.lit(0).alias("_kind")).unionByName(
        marks.select(*STREAM_KEY, F.lit(None).cast("int").alias("rtp_seq_num"), "seq_u", F.lit(1).alias("_kind"))
    )
    scanned = ordered_scan(
        both, STREAM_KEY, [F.col("seq_u").asc(), F.col("_kind").asc()], F.floor(F.col("seq_u") / F.lit(bucket)),
        sums={"frame_no": F.col("_kind").cast("long")},
    )
    return scanned.filter(F.col("_kind") == 0).select(*STREAM_KEY, "rtp_seq_num", "seq_u", "frame_no")


@F.arrow_udf(IntegerType())
def _extension_step(before: pa.Array, now: pa.Array) -> pa.Array:
    """Step between two big-endian values of any length, modulo the length of the later one.

    1 for a step of one, 2 for another one below half the modulus, 0 for the
    rest, null without two values.  Values may be longer than any number type of Spark.
    """
    steps = []
    for a, b in zip(before.to_pylist(), now.to_pylist()):
        if a is None or b is None:
            steps.append(None)
            continue
        modulus = 1 << 8 * len(b)
        step = (int.from_bytes(b) - int.from_bytes(a)) % modulus
        steps.append(1 if step == 1 else 2 if 0 < step < modulus // 2 else 0)
    return pa.array(steps, pa.int32())


def extension_profile(rtp: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Per flow and header-extension id: whether values step like a sequence number or a timestamp."""
    rows = rtp.filter(F.col("rtp_ssrc_id").isNotNull()).withColumn("t", F.round(F.col("pkt_timestamp") * 1e6).cast("long"))
    el = rows.select(*DIRECTION_KEY, "t", "rtp_seq_num", F.explode("rtp_extensions").alias("e")).select(
        *DIRECTION_KEY, "t", "rtp_seq_num", F.col("e.id").alias("id"), F.col("e.value").alias("value")
    )
    el = el.withColumn("_v", F.when(F.octet_length("value") > 0, F.col("value")))
    keys = DIRECTION_KEY + ["id"]
    scanned = ordered_scan(el, keys, _arrival_order(), time_bucket("t", bucket_us), prev_last={"_prev": F.col("_v")})
    scanned = scanned.withColumn("_step", _extension_step("_prev", "_v"))
    prof = scanned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count("_step").alias("steps"),
        F.count_if(F.col("_step") == 1).alias("_ones"),
        F.count_if(F.col("_step") > 0).alias("_pos"),
    )
    share_one = F.when(F.col("steps") > 0, F.col("_ones") / F.col("steps"))
    share_pos = F.when(F.col("steps") > 0, F.col("_pos") / F.col("steps"))
    prof = prof.withColumns({"share_one": share_one, "share_positive": share_pos})
    kind = (
        F.when(F.col("share_one") >= 0.9, "sequence").when(F.col("share_positive") >= 0.9, "timestamp").otherwise("other")
    )
    return prof.select(*keys, "elements", "steps", "share_one", "share_positive", F.coalesce(kind, F.lit("other")).alias("kind"))
