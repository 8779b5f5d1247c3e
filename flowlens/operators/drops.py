"""Packet-drop timing from retransmitted TCP segments, and retransmission rates.

Data packets collapse to one row per directed flow and sequence number.  A
marked (retransmitted) segment was dropped some time between its nearest
clean neighbours in *sequence* order; the estimate is the midpoint of their
first arrival times.  Neighbour search, unwrapping and drop ordering are
two-level ordered scans, so a long flow is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import with_time_us
from flowlens.functions.net import TWO_32
from flowlens.operators.scan import materialize, ordered_scan, shared, time_bucket, unwrap_scan

FLOW = ["capture_id", "sIP", "sPort", "dIP", "dPort"]
SEQ_BUCKET = 1 << 24
NEAR = 1 << 14  # bytes of a stretch that is kept whole if it has a drop


def _payload() -> Column:
    return F.col("ip_len") - F.col("ip_hdr_len") - F.col("tcp_hdr_len")


def tcp_only(pkts: DataFrame) -> DataFrame:
    return pkts.filter(F.col("ip_proto") == 6)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def retransmission_rate(pkts: DataFrame) -> DataFrame:
    """Share of TCP packets, and of distinct data segments, marked as retransmissions, per capture."""
    tcp = tcp_only(pkts)
    marked = F.col("tcp_retransmission").isNotNull()
    per_packet = tcp.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("packets"), F.count_if(marked).alias("marked")
    )
    segs = (
        tcp.filter(_payload() > 0)
        .groupBy(*FLOW, "tcp_seq")
        .agg(F.max(marked).alias("_m"))
        .groupBy("capture_id")
        .agg(F.count(F.lit(1)).alias("segments"), F.count_if("_m").alias("marked_segments"))
    )
    out = per_packet.join(segs, "capture_id", "left").withColumns(
        {
            "segments": F.coalesce(F.col("segments"), F.lit(0)).cast("long"),
            "marked_segments": F.coalesce(F.col("marked_segments"), F.lit(0)).cast("long"),
        }
    )
    return out.select(
        "capture_id", "packets", "marked", _ratio("marked", "packets").alias("packet_ratio"),
        "segments", "marked_segments", _ratio("marked_segments", "segments").alias("segment_ratio"),
    )


def select_segments(pkts: DataFrame, data_only: bool = True, retransmitted: bool | None = None) -> DataFrame:
    """TCP packets with payload, optionally only the marked (or only the unmarked) retransmissions."""
    out = tcp_only(pkts)
    if data_only:
        out = out.filter(_payload() > 0)
    if retransmitted is not None:
        marked = F.col("tcp_retransmission").isNotNull()
        out = out.filter(marked if retransmitted else ~marked)
    return out


def sequence_repeats(pkts: DataFrame) -> DataFrame:
    """Packets and marked packets per TCP sequence number of each directed flow, empty packets included."""
    return tcp_only(pkts).groupBy(*FLOW, "tcp_seq").agg(
        F.count(F.lit(1)).alias("packets"), F.count("tcp_retransmission").alias("marked")
    )


def infer_retransmissions(pkts: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Data packets with ``tcp_retransmission`` set to 1 where they start below the highest byte sent before in their flow.

    For captures without a dissector's marks.  A reordered packet is marked,
    too, as the sequence numbers alone do not tell it from a repeated one.
    A packet without a sequence number is never marked.
    """
    data = with_time_us(tcp_only(pkts).filter(_payload() > 0)).select(
        *FLOW, "ts", "t", "ip_proto", "ip_len", "ip_hdr_len", "tcp_hdr_len", "tcp_seq", "tcp_ack"
    )
    order = [F.col(c).asc_nulls_first() for c in ("t", "tcp_seq", "tcp_ack", "ip_len")]
    bucket = time_bucket("t", bucket_us)
    seq = unwrap_scan(data, FLOW, order, bucket, "tcp_seq", TWO_32, "_start")
    scanned = ordered_scan(seq, FLOW, order, bucket, prev_max={"_high": F.col("_start") + _payload()})
    mark = F.when(F.col("_start") < F.col("_high"), F.lit(1).cast("tinyint"))
    return scanned.withColumn("tcp_retransmission", mark).drop("t", "_start", "_high")


def collapse_segments(pkts: DataFrame) -> DataFrame:
    """One row per data sequence number of each directed flow: earliest time, copies, marked."""
    data = with_time_us(tcp_only(pkts).filter(_payload() > 0))
    return data.groupBy(*FLOW, "tcp_seq").agg(
        F.min("t").alias("first_us"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("tcp_retransmission").isNotNull()).alias("marked"),
    )


def _near_drops(seq: DataFrame) -> DataFrame:
    """Segments that can be the nearest clean neighbour of a drop, and the drops.

    Of a short stretch of sequence numbers without drops, only the first and
    the last clean segment can be one.  Needs ``_flow, seq_u, tcp_seq, first_us, marked``.
    """
    seq = seq.withColumn("_part", F.struct("_flow", F.floor(F.col("seq_u") / NEAR).alias("b")))
    with_drops = seq.filter("marked").select("_part").distinct()
    ends = seq.filter("not marked and seq_u is not null").groupBy("_part").agg(
        F.min("seq_u").alias("a"), F.min_by("first_us", "seq_u").alias("a_us"), F.max("seq_u").alias("z"), F.max_by("first_us", "seq_u").alias("z_us")
    )
    both = F.array_distinct(F.array(*[F.struct(F.col(e).alias("seq_u"), F.col(f"{e}_us").alias("first_us")) for e in "az"]))
    ends = ends.join(with_drops, "_part", "left_anti").select(F.col("_part._flow").alias("_flow"), F.explode(both).alias("e"))
    ends = ends.select("_flow", "e.seq_u", F.lit(None).cast("long").alias("tcp_seq"), "e.first_us", F.lit(False).alias("marked"))
    return seq.join(with_drops, "_part", "left_semi").select(*ends.columns).unionByName(ends)


def drop_timing(segments: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Drop time of every marked segment: midpoint of its nearest unmarked neighbours by sequence.

    A segment without a sequence number has no place in sequence order: it
    is nobody's neighbour and, when marked, its drop time is null.  Flows
    without drops are left out at once; the others are numbered, so that the
    scans sort short rows.
    """
    segments = shared(segments.select(*FLOW, "tcp_seq", "first_us", "marked")).withColumn("_key", F.struct(*FLOW))
    flows = segments.filter("marked").select("_key").distinct().withColumn("_flow", F.monotonically_increasing_id())
    flows = materialize(flows, reliable=True)
    lossy = segments.join(flows, "_key").select("_flow", "tcp_seq", "first_us", "marked")
    order = [F.col("first_us").asc(), F.col("tcp_seq").asc_nulls_first()]
    seq = unwrap_scan(lossy, ["_flow"], order, time_bucket("first_us", bucket_us), "tcp_seq", TWO_32, "seq_u")
    clean_t = F.when(~F.col("marked") & F.col("seq_u").isNotNull(), F.col("first_us"))
    both = ordered_scan(
        _near_drops(seq), ["_flow"], [F.col("seq_u").asc_nulls_first()], F.floor(F.col("seq_u") / SEQ_BUCKET),
        prev_last={"_before": clean_t}, next_first={"_after": clean_t},
    )
    drops = both.filter(F.col("marked")).join(flows, "_flow")
    return drops.select(
        "_key.*", "tcp_seq", "seq_u", ((F.col("_before") + F.col("_after")) / F.lit(2.0)).alias("drop_us")
    )


def drop_gaps(drops: DataFrame, bucket_us: int = 60_000_000) -> DataFrame:
    """Ordinal of each drop in its flow (null times first) and the time since the previous drop."""
    order = [F.col("drop_us").asc_nulls_first(), F.col("seq_u").asc_nulls_first()]
    scanned = ordered_scan(
        drops, FLOW, order, time_bucket("drop_us", bucket_us), position="ordinal", prev_last={"_before": F.col("drop_us")}
    )
    return scanned.select(*FLOW, "tcp_seq", "drop_us", "ordinal", (F.col("drop_us") - F.col("_before")).alias("gap_us"))


def marked_packets(pkts: DataFrame) -> DataFrame:
    """Every data packet with a sequence number, and whether that lies below the highest byte sent before in its flow."""
    marked = with_time_us(infer_retransmissions(pkts).filter(F.col("tcp_seq").isNotNull()))
    return marked.select(
        *FLOW, "tcp_seq", F.col("t").alias("t_us"), _payload().cast("int").alias("payload"),
        F.col("tcp_retransmission").isNotNull().alias("retransmitted"),
    )


def loss_report(pkts: DataFrame) -> DataFrame:
    """How often and how regularly each directed flow lost packets, from ``pkts`` without retransmission marks."""
    data = infer_retransmissions(pkts).filter(F.col("tcp_seq").isNotNull())
    segments = shared(collapse_segments(data))
    volume = with_time_us(data).groupBy(*FLOW).agg(
        F.sum(_payload().cast("long")).alias("payload_bytes"), ((F.max("t") - F.min("t")) / F.lit(1e6)).alias("duration_s")
    )
    counts = segments.groupBy(*FLOW).agg(F.count(F.lit(1)).alias("segments"), F.count_if("marked").alias("drops"))
    gaps = drop_gaps(drop_timing(segments)).groupBy(*FLOW).agg(
        F.count("gap_us").alias("gaps"),
        (F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_us)") / F.lit(1e3)).alias("median_gap_ms"),
        (F.avg("gap_us") / F.lit(1e3)).alias("mean_gap_ms"),
    )
    keyed = [df.withColumn("_flow", F.struct(*FLOW)) for df in (volume, counts, gaps)]
    out = keyed[0].join(keyed[1].drop(*FLOW), "_flow").join(keyed[2].drop(*FLOW), "_flow", "left")
    return out.select(
        *FLOW, "segments", "payload_bytes", "duration_s", "drops", (F.col("drops") / F.col("segments")).alias("drop_ratio"),
        F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), "median_gap_ms", "mean_gap_ms",
    )
