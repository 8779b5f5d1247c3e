"""TCP quality of service per packet-anchored window of every conversation.

A window starts at a conversation's first packet; the first packet at least
``width`` after the current start opens the next window at its own time.
Each boundary depends on the previous one; ``operators.anchors`` finds them
for all time buckets of a conversation side by side.

Everything else is native and parallel:

* a window spans less than ``width``, so at most one window starts in any
  ``width``-long time bucket and a packet's window starts in its own bucket
  or the one before; packets find their window by an equi-join on
  ``(conversation, bucket)``;
* sequence unwrapping and the last-byte retransmission rule are two-level
  ordered scans;
* RTT samples are an as-of lookup: the latest earlier send expecting the
  ACK's number, by a window over ``(conversation, ACK number)``;
* sizes, windows, goodput and duplicate ACKs are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, orient_conversation, packet_order, with_time_us
from flowlens.functions.net import TWO_32, flag_is
from flowlens.operators.anchors import anchored_starts
from flowlens.operators.scan import materialize, ordered_scan, time_bucket, unwrap_scan

WIDTH_US = 500_000
KEY_OUT = ["capture_id", "client_ip", "client_port", "server_ip", "server_port"]
_ACK_FLAGS = (16, 18, 24)


def tcp_packets(pkts: DataFrame) -> DataFrame:
    """TCP packets with orientation, integer time, lengths and the conversation key struct ``k``."""
    cols = [
        "capture_id", "ts", "sIP", "sPort", "dIP", "dPort", "ip_proto", "ip_len", "ip_hdr_len", "tcp_flags",
        "tcp_seq", "tcp_ack", "tcp_hdr_len", "tcp_rwnd", "tcp_retransmission",
    ]
    p = pkts.filter(F.col("ip_proto") == 6).select(*cols).withColumn("ip_proto", F.col("ip_proto").cast("int"))
    p = orient_conversation(with_time_us(p))
    segment = F.col("ip_len") - F.col("ip_hdr_len")
    return p.withColumns(
        {
            "segment_len": segment,
            "payload_len": segment - F.col("tcp_hdr_len"),
            "k": F.struct(*CONV_KEY),
        }
    )


def window_starts(tp: DataFrame, width: int = WIDTH_US) -> DataFrame:
    """One row per anchored window: conversation key, ``window_no`` from 1, ``start_us`` and ``next_start_us``.

    ``window`` tells the windows of all conversations apart by one number, so
    that whatever is counted per window need not carry the conversation.  The
    table is read by several branches, so it is computed once and checkpointed.
    """
    starts = anchored_starts(tp.select("k", "t"), width)
    numbered = starts.withColumn("window", F.monotonically_increasing_id())
    return materialize(numbered.select("k.*", "k", "window", "window_no", "start_us", "next_start_us"), reliable=True)


def assign_windows(tp: DataFrame, starts: DataFrame, width: int = WIDTH_US) -> DataFrame:
    """Give every packet its ``window`` by an equi-join on ``(k, width bucket)``.

    There are far fewer windows than packets, so they are hashed and the packets need no sorting.
    """
    here = starts.select(
        "k", F.floor(F.col("start_us") / width).alias("_b"), F.col("start_us").alias("_hs"),
        F.col("window").alias("_hn"),
    )
    prev = starts.select(
        "k", (F.floor(F.col("start_us") / width) + 1).alias("_b"), F.col("window").alias("_pn"),
    )
    lookup = here.join(prev, ["k", "_b"], "full")
    p = tp.withColumn("_b", F.floor(F.col("t") / width))
    joined = p.join(lookup.hint("shuffle_hash"), ["k", "_b"], "left")
    no = F.when(F.col("_hs") <= F.col("t"), F.col("_hn")).otherwise(F.col("_pn"))
    return joined.withColumn("window", no).drop("_b", "_hs", "_hn", "_pn")


def windows_with_keys(starts: DataFrame) -> DataFrame:
    """Window rows with their conversation columns."""
    return starts.select("window", *CONV_KEY, "window_no", "start_us", "next_start_us")


def anchored_windows(pkts: DataFrame, width: int = WIDTH_US) -> DataFrame:
    """Packet-anchored windows of every TCP conversation with packets, bytes and completeness."""
    tp = tcp_packets(pkts)
    starts = window_starts(tp, width)
    assigned = assign_windows(tp, starts, width)
    counts = assigned.groupBy("window").agg(
        F.count(F.lit(1)).alias("packets"), F.sum(F.col("ip_len").cast("long")).alias("bytes")
    )
    w = windows_with_keys(starts).join(counts, "window", "left")
    return w.select(
        *KEY_OUT, "window_no", "start_us", "next_start_us", "packets", "bytes",
        F.col("next_start_us").isNotNull().alias("is_complete"),
    )


# The metrics that come from one aggregate over a window's packets, and those that need a branch of their own.
MEAN_METRICS = ["rwnd_up", "rwnd_down", "size_up", "size_down", "goodput_up", "goodput_down"]
RTT_METRICS, RETRANSMISSION_METRICS = ["rtt_ms", "samples"], ["retransmissions"]
DUPLICATE_METRICS = ["dup_acks_up", "dup_acks_down"]
QOS_METRICS = [*MEAN_METRICS, "rtt_ms", *RETRANSMISSION_METRICS, *DUPLICATE_METRICS]


def _window_means(assigned: DataFrame, metrics: list[str]) -> DataFrame:
    up = F.col("is_up")
    pay = F.col("payload_len").cast("long")
    means = {
        "rwnd_up": F.avg(F.when(up, F.col("tcp_rwnd"))),
        "rwnd_down": F.avg(F.when(~up, F.col("tcp_rwnd"))),
        "size_up": F.avg(F.when(up, F.col("segment_len"))),
        "size_down": F.avg(F.when(~up, F.col("segment_len"))),
        "goodput_up": F.coalesce(F.sum(F.when(up, pay)), F.lit(0)),  # bytes, until the window's length is known
        "goodput_down": F.coalesce(F.sum(F.when(~up, pay)), F.lit(0)),
    }
    return assigned.groupBy("window").agg(*[means[m].alias(m) for m in metrics])


def _duplicate_acks(assigned: DataFrame) -> DataFrame:
    acks = assigned.filter(F.col("tcp_flags").isin(*_ACK_FLAGS) & F.col("tcp_ack").isNotNull())
    per_value = acks.groupBy("window", "is_up", "tcp_ack").agg(F.count(F.lit(1)).alias("n"))
    dup = per_value.filter(F.col("n") >= 3)
    return dup.groupBy("window").agg(
        F.count_if(F.col("is_up")).alias("dup_acks_up"), F.count_if(~F.col("is_up")).alias("dup_acks_down")
    )


def rtt_samples(assigned: DataFrame) -> DataFrame:
    """One sample per downstream ACK (flags 16, 18, 24) matching an earlier upstream send's expected ACK."""
    syn = flag_is("tcp_flags", 2)
    expect = F.when(syn, F.pmod(F.col("tcp_seq") + 1, F.lit(TWO_32))).when(
        F.col("payload_len") > 0, F.pmod(F.col("tcp_seq") + F.col("payload_len"), F.lit(TWO_32))
    )
    order_cols = ["t", "tcp_seq", "tcp_ack", "ip_len", "sIP"]
    sends = assigned.filter(F.col("is_up")).withColumn("_v", expect).filter(F.col("_v").isNotNull()).select(
        "k", "_v", *order_cols, F.lit(None).cast("long").alias("window"), F.col("t").alias("_send_t"),
    )
    acks = assigned.filter(~F.col("is_up") & F.col("tcp_flags").isin(*_ACK_FLAGS) & F.col("tcp_ack").isNotNull())
    acks = acks.select(
        "k", F.col("tcp_ack").alias("_v"), *order_cols, "window", F.lit(None).cast("long").alias("_send_t")
    )
    both = sends.unionByName(acks)
    w = Window.partitionBy("k", "_v").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    latest = F.last("_send_t", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    matched = both.withColumn("_last_send", latest).filter(
        F.col("window").isNotNull() & F.col("_last_send").isNotNull()
    )
    return matched.select("k", "window", (F.col("t") - F.col("_last_send")).alias("rtt_us"))


def upstream_retransmissions(assigned: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Upstream packets marked by the last-byte rule, with their window.

    ``last_byte`` becomes 0 at a SYN and is set to ``seq + payload - 1`` (on
    the unwrapped sequence) by every data packet; any other upstream packet
    whose unwrapped sequence is below the last byte before it is a
    retransmission.
    """
    up = assigned.filter(F.col("is_up")).select(
        "k", "window", "t", "tcp_seq", "tcp_ack", "ip_len", "sIP", "tcp_flags", "payload_len"
    )
    order = packet_order()
    bucket = time_bucket("t", bucket_us)
    unwrapped = unwrap_scan(up, ["k"], order, bucket, "tcp_seq", TWO_32, "seq_u")
    syn = flag_is("tcp_flags", 2)
    setter = F.when(syn, F.lit(0).cast("long")).when(
        F.col("payload_len") > 0, F.col("seq_u") + F.col("payload_len") - 1
    )
    scanned = ordered_scan(unwrapped, ["k"], order, bucket, prev_last={"last_byte": setter})
    marked = ~syn & F.coalesce(F.col("seq_u") < F.col("last_byte"), F.lit(False))
    return scanned.filter(marked).select("window")


def tcp_qos(pkts: DataFrame, metrics: list[str] | None = None, width: int = WIDTH_US, bucket_us: int = 10_000_000) -> DataFrame:
    """Quality metrics per anchored window of every TCP conversation, by default all.

    Only what ``metrics`` ask for is computed; ``samples`` is the number of round-trip times behind ``rtt_ms``.
    """
    metrics = list(metrics or [*MEAN_METRICS, *RTT_METRICS, *RETRANSMISSION_METRICS, *DUPLICATE_METRICS])
    tp = tcp_packets(pkts)
    starts = window_starts(tp, width)
    assigned = assign_windows(tp, starts, width)
    kinds = [MEAN_METRICS, RTT_METRICS, RETRANSMISSION_METRICS, DUPLICATE_METRICS]
    wanted = [[m for m in kind if m in metrics] for kind in kinds]
    if sum(map(bool, wanted)) > 1:
        assigned = materialize(assigned)
    found = windows_with_keys(starts)
    if wanted[0]:
        found = found.join(_window_means(assigned, wanted[0]), "window", "left")
    if wanted[1]:
        rtt = rtt_samples(assigned).groupBy("window").agg(
            (F.avg("rtt_us") / F.lit(1000.0)).alias("rtt_ms"), F.count(F.lit(1)).alias("samples")
        )
        found = found.join(rtt, "window", "left")
    if wanted[2]:
        marked = upstream_retransmissions(assigned, bucket_us).groupBy("window").agg(F.count(F.lit(1)).alias("retransmissions"))
        found = found.join(marked, "window", "left")
    if wanted[3]:
        found = found.join(_duplicate_acks(assigned), "window", "left")
    complete = F.col("next_start_us").isNotNull()
    span = (F.col("next_start_us") - F.col("start_us")) / F.lit(1_000_000.0)

    def value(metric: str) -> Column:
        if metric.startswith("goodput"):
            return F.when(complete, F.col(metric) / span).alias(metric)
        if metric in ("samples", *RETRANSMISSION_METRICS, *DUPLICATE_METRICS):
            return F.coalesce(F.col(metric), F.lit(0)).cast("long").alias(metric)
        return F.col(metric)

    return found.select(*KEY_OUT, "window_no", "start_us", complete.alias("is_complete"), *[value(m) for m in metrics])


def metric_series(qos: DataFrame) -> DataFrame:
    """Long format of the ten metrics: one row per window and metric, value as a double."""
    return qos.select(
        *KEY_OUT,
        "window_no",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in QOS_METRICS])
        ).alias("m"),
    ).select(*KEY_OUT, "window_no", "m.metric", "m.value")


def handshake_rtt(pkts: DataFrame) -> DataFrame:
    """Passive RTT from the three-way handshake of every TCP conversation that has one.

    ``server_rtt_us`` runs from the first upstream SYN to the first later
    SYN-ACK that acknowledges it; ``client_rtt_us`` from there to the first
    upstream packet that acknowledges the SYN-ACK (ACK bit set).  Where a port
    is used again, only its first connection counts.
    """
    tp = tcp_packets(pkts).select("k", "t", "tcp_seq", "tcp_ack", "tcp_flags", "is_up")
    follows = F.pmod(F.col("_seq") + 1, F.lit(TWO_32)) == F.col("tcp_ack")
    syn = tp.filter(F.col("is_up") & flag_is("tcp_flags", 2)).groupBy("k").agg(F.min(F.struct("t", "tcp_seq")).alias("_syn"))
    syn = syn.select("k", F.col("_syn.t").alias("syn_us"), F.col("_syn.tcp_seq").alias("_seq"))
    synack = tp.filter(~F.col("is_up") & flag_is("tcp_flags", 18)).join(syn, "k").filter(follows & (F.col("t") >= F.col("syn_us")))
    synack = synack.groupBy("k", "syn_us").agg(F.min(F.struct("t", "tcp_seq")).alias("_synack"))
    synack = synack.select("k", "syn_us", F.col("_synack.t").alias("synack_us"), F.col("_synack.tcp_seq").alias("_seq"))
    acks = tp.filter(F.col("is_up") & (F.col("tcp_flags").bitwiseAND(16) != 0)).select("k", "t", "tcp_ack")
    done = acks.join(synack.select("k", "synack_us", "_seq"), "k").filter(follows & (F.col("t") >= F.col("synack_us")))
    out = synack.join(done.groupBy("k").agg(F.min("t").alias("ack_us")), "k", "left")
    return out.select(
        *[F.col(f"k.{c}").alias(c) for c in KEY_OUT], "syn_us", "synack_us", "ack_us",
        (F.col("synack_us") - F.col("syn_us")).alias("server_rtt_us"),
        (F.col("ack_us") - F.col("synack_us")).alias("client_rtt_us"),
    )
