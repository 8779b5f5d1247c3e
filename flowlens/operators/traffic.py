"""Traffic summaries: flows, conversations, endpoints, top talkers and time bins.

All summaries are grouped aggregates with map-side partial aggregation, so a
hot server address costs no more than any other key.  Top-k reports rank
with ``row_number() <= k``, which Spark plans as a per-partition group limit
before the shuffle.  Positions and running sums use the two-level scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, DIR_FLOW_KEY, orient_conversation, with_time_us
from flowlens.functions.net import endpoint_text, flag_is, flag_set
from flowlens.operators.scan import ordered_scan, time_bucket
from flowlens.operators.stats import fill_bins

TCP = 6
UDP = 17


def _int_proto(df: DataFrame) -> DataFrame:
    return df.withColumn("ip_proto", F.col("ip_proto").cast("int"))


def flow_summary(pkts: DataFrame) -> DataFrame:
    """Bytes, packets and first and last time of every directed five-tuple flow."""
    return _int_proto(pkts).groupBy(*DIR_FLOW_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum(F.col("ip_len").cast("long")).alias("bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def conversations(pkts: DataFrame) -> DataFrame:
    """Packets and bytes each way, start time and duration of every conversation."""
    p = orient_conversation(with_time_us(_int_proto(pkts)))
    up = F.col("is_up")
    length = F.col("ip_len").cast("long")
    agg = p.groupBy(*CONV_KEY).agg(
        F.count_if(up).alias("packets_up"),
        F.coalesce(F.sum(F.when(up, length)), F.lit(0)).alias("bytes_up"),
        F.count_if(~up).alias("packets_down"),
        F.coalesce(F.sum(F.when(~up, length)), F.lit(0)).alias("bytes_down"),
        F.min("ts").alias("start_ts"),
        ((F.max("t") - F.min("t")) / F.lit(1_000_000.0)).alias("duration_s"),
    )
    return agg


def endpoint_stats(pkts: DataFrame) -> DataFrame:
    """Packets and bytes sent and received by every address of every capture."""
    ends = pkts.select(
        "capture_id",
        F.col("ip_len").cast("long").alias("ip_len"),
        F.explode(
            F.array(
                F.struct(F.col("sIP").alias("address"), F.lit(True).alias("sent")),
                F.struct(F.col("dIP").alias("address"), F.lit(False).alias("sent")),
            )
        ).alias("e"),
    ).select("capture_id", "ip_len", "e.address", "e.sent")
    sent = F.col("sent")
    return ends.groupBy("capture_id", "address").agg(
        F.count_if(sent).alias("packets_sent"),
        F.coalesce(F.sum(F.when(sent, F.col("ip_len"))), F.lit(0)).alias("bytes_sent"),
        F.count_if(~sent).alias("packets_received"),
        F.coalesce(F.sum(F.when(~sent, F.col("ip_len"))), F.lit(0)).alias("bytes_received"),
    )


def _flow_volumes(pkts: DataFrame) -> DataFrame:
    """Packets, bytes and first and last integer time of every directed flow."""
    p = with_time_us(_int_proto(pkts).select(*DIR_FLOW_KEY, "ts", "ip_len"))
    return p.groupBy(*DIR_FLOW_KEY).agg(
        F.count(F.lit(1)).alias("packets"), F.coalesce(F.sum(F.col("ip_len").cast("long")), F.lit(0)).alias("bytes"),
        F.min("t").alias("first_us"), F.max("t").alias("last_us"),
    )


def _side(flag: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(flag, F.col(value))), F.lit(0))


def host_conversations(pkts: DataFrame) -> DataFrame:
    """Traffic each way between every two addresses of a capture, over all ports and protocols.

    Packets are reduced to flows, flows to conversations and these to pairs of
    hosts, so conversations are counted exactly without a distinct count, and
    a busy pair never meets in one task before it is reduced.
    """
    a, b = F.struct(F.col("sIP").alias("ip"), F.col("sPort").alias("port")), F.struct(F.col("dIP").alias("ip"), F.col("dPort").alias("port"))
    hosts = ["capture_id", F.least("sIP", "dIP").alias("host_a"), F.greatest("sIP", "dIP").alias("host_b")]
    forth = F.col("sIP") <= F.col("dIP")
    conv = _flow_volumes(pkts).groupBy(*hosts, "ip_proto", F.least(a, b).alias("_a"), F.greatest(a, b).alias("_b")).agg(
        _side(forth, "packets").alias("packets_ab"), _side(forth, "bytes").alias("bytes_ab"),
        _side(~forth, "packets").alias("packets_ba"), _side(~forth, "bytes").alias("bytes_ba"),
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
    )
    volumes = ["packets_ab", "bytes_ab", "packets_ba", "bytes_ba"]
    return conv.groupBy("capture_id", "host_a", "host_b").agg(
        *[F.sum(c).alias(c) for c in volumes], F.count(F.lit(1)).alias("conversations"), F.min("first_us").alias("start_us"),
        ((F.max("last_us") - F.min("first_us")) / F.lit(1e6)).alias("duration_s"),
    )


def port_endpoints(pkts: DataFrame) -> DataFrame:
    """Packets, bytes and number of peers of every address, protocol and port of a capture.

    Each end of a flow is first counted by peer, which spreads a busy server
    over its peers, and these rows are then counted per socket.
    """
    ends = F.array(
        F.struct(F.col("sIP").alias("address"), F.col("sPort").alias("port"), F.col("dIP").alias("peer"), F.lit(True).alias("sent")),
        F.struct(F.col("dIP").alias("address"), F.col("dPort").alias("port"), F.col("sIP").alias("peer"), F.lit(False).alias("sent")),
    )
    sides = _flow_volumes(pkts).select("capture_id", "ip_proto", "packets", "bytes", F.explode(ends).alias("e"))
    sides = sides.select("capture_id", "ip_proto", "packets", "bytes", "e.*")
    sent = F.col("sent")
    socket = ["capture_id", "ip_proto", "address", "port"]
    by_peer = sides.groupBy(*socket, "peer").agg(
        _side(sent, "packets").alias("packets_sent"), _side(sent, "bytes").alias("bytes_sent"),
        _side(~sent, "packets").alias("packets_received"), _side(~sent, "bytes").alias("bytes_received"),
    )
    volumes = ["packets_sent", "bytes_sent", "packets_received", "bytes_received"]
    return by_peer.groupBy(*socket).agg(*[F.sum(c).alias(c) for c in volumes], F.count(F.lit(1)).alias("peers"))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``keys`` group in ``order``, numbered from 1.

    Without keys this is a distributed take-ordered of ``k`` rows; with keys
    Spark limits each group per partition before the shuffle.
    """
    if not keys:
        w = Window.orderBy(*order)
        return df.orderBy(*order).limit(k).withColumn(rank, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def top_talkers(pkts: DataFrame, address: str, k: int = 7) -> DataFrame:
    """The ``k`` addresses with the most IP bytes per capture in column ``address`` (sIP or dIP)."""
    agg = pkts.groupBy("capture_id", address).agg(
        F.sum(F.col("ip_len").cast("long")).alias("bytes"), F.count(F.lit(1)).alias("packets")
    )
    ranked = top_k(agg, ["capture_id"], [F.desc("bytes"), F.asc(address)], k)
    return ranked.select("capture_id", "rank", address, "bytes", "packets")


def top_flows(pkts: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` largest directed flows between each ordered pair of hosts per capture."""
    flows = _int_proto(pkts).groupBy(*DIR_FLOW_KEY).agg(
        F.sum(F.col("ip_len").cast("long")).alias("bytes"), F.count(F.lit(1)).alias("packets")
    )
    order = [F.desc("bytes"), F.asc_nulls_first("sPort"), F.asc_nulls_first("dPort"), F.asc_nulls_first("ip_proto")]
    ranked = top_k(flows, ["capture_id", "sIP", "dIP"], order, k)
    return ranked.select("capture_id", "sIP", "dIP", "rank", "sPort", "dPort", "ip_proto", "bytes", "packets")


def client_servers(pkts: DataFrame) -> DataFrame:
    """Per capture: the largest receiver, its number of servers, and its busiest and quietest server."""
    pairs = pkts.groupBy("capture_id", "sIP", "dIP").agg(F.sum(F.col("ip_len").cast("long")).alias("bytes"))
    received = pairs.groupBy("capture_id", "dIP").agg(F.sum("bytes").alias("client_bytes"))
    client = top_k(received, ["capture_id"], [F.desc("client_bytes"), F.asc("dIP")], 1).select(
        "capture_id", F.col("dIP").alias("client"), "client_bytes"
    )
    served = pairs.withColumnRenamed("dIP", "client").join(client, ["capture_id", "client"]).select(
        "capture_id", "client", "client_bytes", F.col("sIP").alias("server"), "bytes"
    )
    busiest = top_k(served, ["capture_id"], [F.desc("bytes"), F.asc("server")], 1, "_r1").select(
        "capture_id", F.col("server").alias("busiest_server"), F.col("bytes").alias("busiest_bytes")
    )
    quietest = top_k(served, ["capture_id"], [F.asc("bytes"), F.asc("server")], 1, "_r2").select(
        "capture_id", F.col("server").alias("quietest_server"), F.col("bytes").alias("quietest_bytes")
    )
    counts = served.groupBy("capture_id", "client", "client_bytes").agg(F.count(F.lit(1)).alias("servers"))
    return counts.join(busiest, "capture_id").join(quietest, "capture_id").select(
        "capture_id", "client", "client_bytes", "servers", "busiest_server", "busiest_bytes",
        "quietest_server", "quietest_bytes",
    )


def tcp_conversation_flags(pkts: DataFrame) -> DataFrame:
    """Per TCP conversation, counts of exact flag patterns and of RST and URG bits, and FIN by side."""
    p = orient_conversation(_int_proto(pkts.filter(F.col("ip_proto") == TCP)))
    fl = F.col("tcp_flags")
    fin = flag_set(fl, 1)
    return p.groupBy(*CONV_KEY).agg(
        F.count_if(flag_is(fl, 2)).alias("syn"),
        F.count_if(flag_is(fl, 18)).alias("syn_ack"),
        F.count_if(flag_is(fl, 16)).alias("ack"),
        F.count_if(flag_is(fl, 24)).alias("psh_ack"),
        F.count_if(flag_is(fl, 1)).alias("fin"),
        F.count_if(flag_is(fl, 17)).alias("fin_ack"),
        F.count_if(flag_set(fl, 4)).alias("rst"),
        F.count_if(flag_set(fl, 32)).alias("urg"),
        F.count_if(fin).alias("fin_packets"),
        F.max(fin & F.col("is_up")).alias("_fin_up"),
        F.max(fin & ~F.col("is_up")).alias("_fin_down"),
    )


def connection_teardown(pkts: DataFrame) -> DataFrame:
    """How each TCP conversation ended: ``reset``, ``graceful`` (FIN both ways) or ``incomplete``."""
    f = tcp_conversation_flags(pkts)
    teardown = (
        F.when(F.col("rst") > 0, "reset")
        .when(F.col("_fin_up") & F.col("_fin_down"), "graceful")
        .otherwise("incomplete")
    )
    return f.select(
        "capture_id", "client_ip", "client_port", "server_ip", "server_port",
        teardown.alias("teardown"), F.col("rst").alias("rst_packets"), "fin_packets",
    )


def capture_origins(pkts: DataFrame) -> DataFrame:
    """Smallest integer time ``origin`` of every capture."""
    return with_time_us(pkts.select("capture_id", "ts")).groupBy("capture_id").agg(F.min("t").alias("origin"))


def final_ack(pkts: DataFrame) -> DataFrame:
    """Capture-relative time of the client's last upstream ACK to each server."""
    p = orient_conversation(with_time_us(pkts.filter(F.col("ip_proto") == TCP)))
    acks = p.filter(F.col("is_up") & flag_set("tcp_flags", 16))
    last = acks.groupBy("capture_id", "client_ip", "server_ip").agg(F.max("t").alias("_last"))
    out = last.join(capture_origins(pkts), "capture_id")
    return out.select(
        "capture_id", "client_ip", "server_ip",
        ((F.col("_last") - F.col("origin")) / F.lit(1_000_000.0)).alias("last_ack_s"),
    )


def rebase_clock(pkts: DataFrame) -> DataFrame:
    """Arrival time of every packet relative to its capture's first packet, in seconds."""
    p = with_time_us(pkts.select("capture_id", "sIP", "dIP", "ip_len", "ts"))
    out = p.join(capture_origins(pkts), "capture_id")
    return out.select(
        "capture_id", "sIP", "dIP", "ip_len", "t",
        ((F.col("t") - F.col("origin")) / F.lit(1_000_000.0)).alias("rel_s"),
    )


def packets_per_interval(pkts: DataFrame, width_us: int = 1_000_000) -> DataFrame:
    """Packets and bytes per fixed bin from each capture's first packet, empty bins included."""
    p = with_time_us(pkts.select("capture_id", "ts", "ip_len")).join(capture_origins(pkts), "capture_id")
    binned = p.withColumn("bin", F.floor((F.col("t") - F.col("origin")) / F.lit(width_us)).cast("long"))
    counts = binned.groupBy("capture_id", "bin").agg(
        F.count(F.lit(1)).alias("packets"), F.sum(F.col("ip_len").cast("long")).alias("bytes")
    )
    filled = fill_bins(
        counts, ["capture_id"], "bin", F.lit(0).cast("long"), F.max("bin"),
        {"packets": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")},
    )
    return filled.select("capture_id", "bin", "packets", "bytes")


def length_histogram(pkts: DataFrame, bins: int = 100, value: str = "ip_len") -> DataFrame:
    """Equal-width histogram of ``value`` per capture from minimum to maximum, empty bins kept."""
    bounds = pkts.groupBy("capture_id").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(bins))
    v = F.col(value)
    idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    counted = (
        pkts.select("capture_id", value)
        .filter(v.isNotNull())
        .join(bounds, "capture_id")
        .withColumn("bin", idx.cast("int"))
        .groupBy("capture_id", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = bounds.select("capture_id", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = all_bins.join(counted, ["capture_id", "bin"], "left")
    return out.select(
        "capture_id",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def select_service(pkts: DataFrame, proto: int | None = None, src_port=None, dst_port=None, port=None) -> DataFrame:
    """Packets by protocol and by source, destination or either port."""
    cond = F.lit(True)
    if proto is not None:
        cond = cond & (F.col("ip_proto") == proto)
    if src_port is not None:
        cond = cond & (F.col("sPort") == src_port)
    if dst_port is not None:
        cond = cond & (F.col("dPort") == dst_port)
    if port is not None:
        cond = cond & ((F.col("sPort") == port) | (F.col("dPort") == port))
    return pkts.filter(cond)


def select_conversation(pkts: DataFrame, a: tuple[str, int], b: tuple[str, int], proto: int | None = None) -> DataFrame:
    """Both directions between endpoints ``a`` and ``b`` given as ``(address, port)``."""
    fwd = (F.col("sIP") == a[0]) & (F.col("sPort") == a[1]) & (F.col("dIP") == b[0]) & (F.col("dPort") == b[1])
    rev = (F.col("sIP") == b[0]) & (F.col("sPort") == b[1]) & (F.col("dIP") == a[0]) & (F.col("dPort") == a[1])
    cond = fwd | rev
    return pkts.filter(cond if proto is None else cond & (F.col("ip_proto") == proto))


def select_flow(pkts: DataFrame, src: tuple[str, int], dst: tuple[str, int], proto: int | None = None) -> DataFrame:
    """One direction only, from ``src`` to ``dst``."""
    cond = (F.col("sIP") == src[0]) & (F.col("sPort") == src[1]) & (F.col("dIP") == dst[0]) & (F.col("dPort") == dst[1])
    return pkts.filter(cond if proto is None else cond & (F.col("ip_proto") == proto))


def metric_series(df: DataFrame, metrics: list[str], keys: list[str], order: list[str], number: str = "n") -> DataFrame:
    """Numbered long series behind a line chart: one row per key, position in ``order`` and metric."""
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn(number, F.row_number().over(w))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return numbered.select(*keys, number, F.explode(pairs).alias("m")).select(*keys, number, "m.metric", "m.value")


def dns_traffic(pkts: DataFrame, protocol: int = UDP, port: int = 53) -> DataFrame:
    """DNS packets by protocol and either port, with the names and answers they carry."""
    return select_service(pkts, proto=protocol, port=port).select(
        "capture_id", "ts", "sIP", "sPort", "dIP", "dPort", "ip_len", "dns_hostname", "dns_ip",
        (F.col("sPort") == port).alias("is_response"),
    )


def running_bytes(pkts: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Cumulative bytes of every directed flow after each of its packets, in arrival order."""
    p = with_time_us(_int_proto(pkts).select(*DIR_FLOW_KEY, "ts", "ip_len", "tcp_seq", "tcp_ack"))
    order = [F.col(c).asc_nulls_first() for c in ("t", "tcp_seq", "tcp_ack", "ip_len")]
    out = ordered_scan(
        p, DIR_FLOW_KEY, order, time_bucket("t", bucket_us),
        position="position", sums={"cum_bytes": F.col("ip_len").cast("long")},
    )
    return out.select(*DIR_FLOW_KEY, "position", "t", "ip_len", "cum_bytes")


def _capture_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("ts", "tcp_seq", "tcp_ack", "ip_len", "sIP", "sPort")]


def index_packets(pkts: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Position from 1 of every packet in its conversation, in arrival order."""
    a, b = endpoint_text("sIP", "sPort"), endpoint_text("dIP", "dPort")
    p = with_time_us(_int_proto(pkts)).withColumns({"end_a": F.least(a, b), "end_b": F.greatest(a, b)})
    keys = ["capture_id", "ip_proto", "end_a", "end_b"]
    p = p.select(*keys, "t", "ts", "tcp_seq", "tcp_ack", "ip_len", "sIP", "sPort")  # the scan keeps its rows
    out = ordered_scan(p, keys, _capture_order(), time_bucket("t", bucket_us), position="position")
    return out.select(*keys, "position", F.col("t").alias("ts_us"), "ip_len")


def number_in_capture(pkts: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Every packet with its position ``number`` from 1 within its capture, in arrival order."""
    p = with_time_us(pkts)
    return ordered_scan(p, ["capture_id"], _capture_order(), time_bucket("t", bucket_us), position="number")


def segment_packets(pkts: DataFrame, size: int = 20, bucket_us: int = 10_000_000) -> DataFrame:
    """Every packet with ``piece`` = (position - 1) div ``size`` within its capture."""
    numbered = number_in_capture(pkts, bucket_us)
    return numbered.withColumn("piece", F.floor((F.col("number") - 1) / F.lit(size)).cast("long"))


def segment_summary(pieces: DataFrame) -> DataFrame:
    """One row per capture and piece: packets, first and last time, bytes."""
    return pieces.groupBy("capture_id", "piece").agg(
        F.count(F.lit(1)).alias("packets"),
        F.min_by("t", "number").alias("first_ts_us"),
        F.max_by("t", "number").alias("last_ts_us"),
        F.sum(F.col("ip_len").cast("long")).alias("bytes"),
    )


def split_by_duration(pkts: DataFrame, length_s: float = 60) -> DataFrame:
    """Every packet with the number ``piece``, from 0, of the ``length_s`` seconds of its capture that it falls in."""
    p = with_time_us(pkts).join(capture_origins(pkts), "capture_id")
    piece = F.floor((F.col("t") - F.col("origin")) / F.lit(round(length_s * 1e6))).cast("long")
    return p.withColumn("piece", piece).drop("t", "origin")


def duration_summary(pieces: DataFrame) -> DataFrame:
    """One row per capture and piece: packets, first and last integer time, bytes."""
    return with_time_us(pieces).groupBy("capture_id", "piece").agg(
        F.count(F.lit(1)).alias("packets"), F.min("t").alias("first_us"), F.max("t").alias("last_us"),
        F.sum(F.col("ip_len").cast("long")).alias("bytes"),
    )


def capture_overview(pkts: DataFrame) -> DataFrame:
    """One row per capture: span, volume, protocol mix, conversations, hosts, names and marks."""
    a, b = endpoint_text("sIP", "sPort"), endpoint_text("dIP", "dPort")
    conv = F.struct(F.col("ip_proto").cast("int"), F.least(a, b), F.greatest(a, b))
    main = pkts.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum(F.col("ip_len").cast("long")).alias("bytes"),
        F.count_if(F.col("ip_proto") == TCP).alias("tcp_packets"),
        F.count_if(F.col("ip_proto") == UDP).alias("udp_packets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(conv).alias("conversations"),
        F.count_distinct(F.lower("tls_hostname")).alias("sni_names"),
        F.count("tcp_retransmission").alias("marked"),
    )
    hosts = (
        pkts.select("capture_id", F.explode(F.array("sIP", "dIP")).alias("host"))
        .filter(F.col("host").isNotNull())
        .distinct()
        .groupBy("capture_id")
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
    out = main.join(hosts, "capture_id", "left")
    return out.select(
        "capture_id", "packets", "bytes", "tcp_packets", "udp_packets", "first_ts", "last_ts", "conversations",
        F.coalesce(F.col("hosts"), F.lit(0)).cast("long").alias("hosts"), "sni_names", "marked",
    )
