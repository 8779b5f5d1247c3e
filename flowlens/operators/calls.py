"""Call peers: who carried RTP media with whom, and which relay or STUN servers a host used.

RTP rows identify media endpoint pairs; rows on the same port pair without
an RTP header are STUN or RTCP control traffic, and a pair with only such rows
is a server or peer that the host contacted without media.  Media with a public
peer at a TURN port is relayed; other public peers are direct.  The stored packet table adds what the rest of the traffic says about each peer address:
the names DNS bound to it and how much other traffic it exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import orient_conversation, sender_is_client, with_time_us
from flowlens.functions.net import is_private
from flowlens.operators.names import dns_bindings, longest_prefix_match
from flowlens.sources.rtp import has_rtp_header

TURN_PORTS = [3478, 3479, 3480, 3481, 5349]  # registered ports, and those that call services use beside them
PAIR = ["capture_id", "host_ip", "host_port", "peer_ip", "peer_port"]


def call_peers(rtp: DataFrame, pkts: DataFrame) -> DataFrame:
    """One row per capture and endpoint pair with media or control traffic, and what is known of the peer."""
    up = sender_is_client("src_ip", "src_port", "dst_ip", "dst_port")
    oriented = rtp.withColumn("_up", up).select(
        "capture_id",
        F.when(F.col("_up"), F.col("src_ip")).otherwise(F.col("dst_ip")).alias("host_ip"),
        F.when(F.col("_up"), F.col("src_port")).otherwise(F.col("dst_port")).alias("host_port"),
        F.when(F.col("_up"), F.col("dst_ip")).otherwise(F.col("src_ip")).alias("peer_ip"),
        F.when(F.col("_up"), F.col("dst_port")).otherwise(F.col("src_port")).alias("peer_port"),
        has_rtp_header().alias("_rtp"),
        F.lower(F.trim("rtp_ssrc_id")).alias("_ssrc"),
        F.col("udp_len").cast("long").alias("_len"),
        "pkt_timestamp",
    )
    rtp_row = F.col("_rtp")
    pairs = oriented.groupBy(*PAIR).agg(
        F.count_distinct(F.when(rtp_row, F.col("_ssrc"))).alias("streams"),
        F.count_if(rtp_row).alias("media_packets"),
        F.coalesce(F.sum(F.when(rtp_row, F.col("_len"))), F.lit(0)).alias("media_bytes"),
        F.count_if(~rtp_row).alias("control_packets"),
        F.min("pkt_timestamp").alias("first_ts"),
        F.max("pkt_timestamp").alias("last_ts"),
    )
    relayed = (F.col("media_packets") > 0) & F.col("peer_port").isin(TURN_PORTS) & ~is_private(F.col("peer_ip"))
    names = dns_bindings(pkts).groupBy(F.col("address").alias("peer_ip")).agg(
        F.sort_array(F.collect_set("name")).alias("peer_names")
    )
    seen = pkts.select(F.explode(F.array("sIP", "dIP")).alias("peer_ip")).groupBy("peer_ip").agg(
        F.count(F.lit(1)).alias("peer_packets")
    )
    out = pairs.join(names, "peer_ip", "left").join(seen, "peer_ip", "left")
    return out.select(
        *PAIR,
        relayed.alias("relayed"),
        "streams", "media_packets", "media_bytes", "control_packets", "first_ts", "last_ts", "peer_names",
        F.coalesce(F.col("peer_packets"), F.lit(0)).alias("peer_packets"),
    )


CALL = ["capture_id", "client_ip", "client_port", "server_ip", "server_port"]


def _call_ends(df: DataFrame) -> DataFrame:
    return orient_conversation(df, "src_ip", "src_port", "dst_ip", "dst_port").withColumn("_call", F.struct(*CALL))


def call_report(rtp: DataFrame, quality: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One row per call: the peer and its network, and media quality in each direction.

    A call is a pair of endpoints with RTP packets; ``quality`` holds its
    streams as ``plans.rtp.stream_quality`` reports them.  ``up`` is what the
    client sent, the end with the private address.
    """
    media = F.when(has_rtp_header(), F.col("t"))
    calls = _call_ends(with_time_us(rtp.drop("rtp_extensions"), "pkt_timestamp")).groupBy("_call").agg(
        F.min(media).alias("start_us"), ((F.max(media) - F.min(media)) / F.lit(1e6)).alias("duration_s"),
        F.count_if(~has_rtp_header()).alias("control_packets"),
    ).filter(F.col("start_us").isNotNull())
    video = F.col("media") == "video"
    sides = {"up": F.col("is_up"), "down": ~F.col("is_up")}
    measures = {
        "streams": lambda side: F.count_if(side),
        "packets": lambda side: F.coalesce(F.sum(F.when(side, F.col("packets"))), F.lit(0)),
        "lost": lambda side: F.coalesce(F.sum(F.when(side, F.col("lost"))), F.lit(0)),
        "fps": lambda side: F.max(F.when(side & video, F.col("mean_fps"))),
        "jitter_ms": lambda side: F.max(F.when(side, F.col("max_jitter_ms"))),
    }
    columns = {f"{name}_{way}": measure(side) for name, measure in measures.items() for way, side in sides.items()}
    streams = _call_ends(quality).groupBy("_call").agg(*[c.alias(n) for n, c in columns.items()])
    found = calls.join(streams, "_call").withColumn("address", F.col("_call.server_ip"))
    found = found.join(longest_prefix_match(found.select("address"), prefixes), "address", "left")
    return found.select(
        "_call.capture_id", "_call.client_ip", F.col("_call.client_port").cast("long").alias("client_port"),
        F.col("_call.server_ip").alias("peer_ip"), F.col("_call.server_port").cast("long").alias("peer_port"),
        F.col("asn").alias("peer_asn"), F.col("owner").alias("peer_owner"), "start_us", "duration_s", "control_packets", *columns,
    )
