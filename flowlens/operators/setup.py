"""Connection setup: name lookup, handshake, request and first answer of every TCP conversation.

Each step is the first packet of some kind after the step before.  One ordered
scan tells for every packet whether the connection was opened before it and
when the server next sends data; the steps are then minima per conversation.
Name lookups are matched to connections by a scan over answers and openings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, packet_order, with_time_us
from flowlens.functions.net import TWO_32, split_list
from flowlens.operators.names import flow_hostnames
from flowlens.operators.scan import ordered_scan, time_bucket
from flowlens.operators.tcp import KEY_OUT, tcp_packets

BUCKET_US = 10_000_000
DNS_PORT = 53


def lookups(pkts: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """When each client got an address from DNS, and how long it waited for it.

    One row per capture, ``client_ip``, ``address`` and answer time ``t``;
    ``lookup_us`` runs from the latest earlier packet between the same sockets
    the other way, and is null if there is none.
    """
    answer = F.col("sPort") == DNS_PORT
    udp = with_time_us(pkts.filter((F.col("ip_proto") == 17) & (answer | (F.col("dPort") == DNS_PORT)))).select(
        "capture_id", "sIP", "sPort", "dIP", "dPort", "t", "dns_ip"
    )
    sockets = ["capture_id", "client_ip", "client_port", "server_ip", "server_port"]

    def towards(client: str, server: str, answered: bool) -> DataFrame:
        ends = [F.col(f"{end}{part}").alias(f"{name}_{kind}") for end, name in ((client, "client"), (server, "server"))
                for part, kind in (("IP", "ip"), ("Port", "port"))]
        return udp.filter(F.col(f"{server}Port") == DNS_PORT).select(
            "capture_id", *ends, "t", F.lit(answered).alias("answered"), F.when(F.lit(answered), F.col("dns_ip")).alias("dns_ip")
        )

    both = towards("d", "s", True).unionByName(towards("s", "d", False))
    # At the same time answers come first, so that only earlier questions count.
    order = [F.col("t"), F.desc("answered")]
    asked = ordered_scan(both, sockets, order, time_bucket("t", bucket_us), prev_last={"asked": F.when(~F.col("answered"), F.col("t"))})
    found = asked.filter(F.col("answered") & F.col("dns_ip").isNotNull()).select(
        "capture_id", "client_ip", F.explode(split_list("dns_ip")).alias("address"), "t", (F.col("t") - F.col("asked")).alias("lookup_us")
    )
    return found.groupBy("capture_id", "client_ip", "address", "t").agg(F.min("lookup_us").alias("lookup_us"))


def openings(pkts: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Times of the first SYN, its SYN-ACK, the first request and the first answer of every TCP conversation with a SYN."""
    tp = tcp_packets(pkts).withColumn("at", F.struct("t", "tcp_seq", "tcp_ack", "ip_len", "sIP"))
    syn, ack = F.col("tcp_flags").bitwiseAND(2) != 0, F.col("tcp_flags").bitwiseAND(16) != 0
    up, data = F.col("is_up"), F.coalesce(F.col("payload_len") > 0, F.lit(False))
    first = tp.filter(up & syn & ~ack).groupBy("k").agg(F.min("at").alias("opened"))
    replies = tp.filter(~up & syn & ack).select("k", "at", "tcp_ack").join(first, "k").filter(
        (F.col("at") > F.col("opened")) & (F.col("tcp_ack") == F.pmod(F.col("opened.tcp_seq") + 1, F.lit(TWO_32)))
    ).groupBy("k").agg(F.min("at.t").alias("accepted_us"))
    steps = tp.filter(data | (up & syn & ~ack)).select("k", "at", "at.*", "is_up", data.alias("data"), (up & syn & ~ack).alias("opens"))
    scanned = ordered_scan(
        steps, ["k"], packet_order(), time_bucket("t", bucket_us),
        prev_last={"opened": F.when(F.col("opens"), True)}, next_first={"answer_us": F.when(~F.col("is_up") & F.col("data"), F.col("t"))},
    )
    requests = scanned.filter(F.col("is_up") & F.col("data") & F.col("opened")).groupBy("k").agg(
        F.min(F.struct("at", "answer_us")).alias("request")
    )
    return first.join(replies, "k", "left").join(requests, "k", "left").select(
        "k", F.col("opened.t").alias("open_us"), "accepted_us", F.col("request.at.t").alias("request_us"), F.col("request.answer_us").alias("answer_us")
    )


def connection_setup(pkts: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """How long each step took until a TCP conversation delivered its first byte, in milliseconds from its first SYN.

    ``lookup_age_ms`` is the age of the latest DNS answer that gave the client
    the server's address, and ``lookup_ms`` how long that lookup took.  Steps
    that did not happen are null.
    """
    opened = openings(pkts, bucket_us).select("*", F.col("k.capture_id"), F.col("k.client_ip"), F.col("k.server_ip").alias("address"), F.col("open_us").alias("t"))
    answers = lookups(pkts, bucket_us).withColumn("answer", F.struct("t", "lookup_us"))
    both = answers.unionByName(opened, allowMissingColumns=True)
    order = [F.col("t"), F.col("open_us").asc_nulls_first()]
    matched = ordered_scan(both, ["capture_id", "client_ip", "address"], order, time_bucket("t", bucket_us), prev_last={"known": F.col("answer")})
    labels = flow_hostnames(pkts.filter((F.col("ip_proto") == 6) | F.col("dns_ip").isNotNull())).select(F.struct(*CONV_KEY).alias("k"), "label")
    since = {"connect_ms": F.col("accepted_us"), "request_ms": F.col("request_us"), "first_byte_ms": F.col("answer_us")}
    return matched.filter(F.col("open_us").isNotNull()).drop("capture_id", "client_ip").join(labels, "k", "left").select(
        *[F.col(f"k.{c}").alias(c) for c in KEY_OUT], "label", "open_us",
        (F.col("known.lookup_us") / F.lit(1e3)).alias("lookup_ms"), ((F.col("open_us") - F.col("known.t")) / F.lit(1e3)).alias("lookup_age_ms"),
        *[((t - F.col("open_us")) / F.lit(1e3)).alias(name) for name, t in since.items()],
    )
