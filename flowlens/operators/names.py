"""Hostname attribution: DNS answers, TLS server names, flow labels and network owners.

DNS messages carry comma-joined name and address lists whose positions do
not line up, so a row binds every answer address to every name of that
row.  Labels are reduced to one row per conversation or address *before*
they are joined to flows, so flows never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, orient_conversation
from flowlens.functions.net import ipv4_to_long, split_list
from flowlens.operators.scan import ordered_scan
from flowlens.operators.traffic import conversations, top_k

ROOT_NAME = "<Root>"


def dns_bindings(pkts: DataFrame) -> DataFrame:
    """Every distinct (capture, address, name) binding of DNS answers, with its first time."""
    rows = pkts.filter(F.col("dns_hostname").isNotNull() & F.col("dns_ip").isNotNull())
    names = F.filter(split_list("dns_hostname"), lambda n: n != ROOT_NAME)
    pairs = rows.select(
        "capture_id", "ts", F.explode(split_list("dns_ip")).alias("address"), names.alias("_names")
    ).select("capture_id", "ts", "address", F.explode("_names").alias("name"))
    return pairs.groupBy("capture_id", "address", "name").agg(F.min("ts").alias("first_ts"))


def resolve_ips(pkts: DataFrame) -> DataFrame:
    """For each answered address, the sorted distinct names bound to it in its capture."""
    b = dns_bindings(pkts)
    out = b.groupBy("capture_id", "address").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return out.withColumn("name_count", F.size("names"))


def sni_bindings(pkts: DataFrame) -> DataFrame:
    """TLS server name of each conversation from its earliest packet carrying one (ties to smaller text)."""
    p = orient_conversation(pkts.filter(F.col("tls_hostname").isNotNull())).withColumn(
        "ip_proto", F.col("ip_proto").cast("int")
    )
    return p.groupBy(*CONV_KEY).agg(
        F.min_by("tls_hostname", F.struct("ts", "tls_hostname")).alias("sni"),
        F.count(F.lit(1)).alias("sni_packets"),
        F.min("ts").alias("sni_ts"),
    )


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn("_ck", F.struct(*[F.col(k) for k in keys]))


def flow_hostnames(pkts: DataFrame) -> DataFrame:
    """Every conversation with its volume, TLS server name, DNS names of its server and a label."""
    conv = conversations(pkts).select(
        *CONV_KEY,
        (F.col("packets_up") + F.col("packets_down")).alias("packets"),
        (F.col("bytes_up") + F.col("bytes_down")).alias("bytes"),
    )
    sni = _keyed(sni_bindings(pkts), CONV_KEY).select("_ck", "sni")
    dns = resolve_ips(pkts).select(
        "capture_id", F.col("address").alias("server_ip"), F.col("names").alias("dns_names")
    )
    out = _keyed(conv, CONV_KEY).join(sni, "_ck", "left").join(dns, ["capture_id", "server_ip"], "left")
    label = F.coalesce(F.lower("sni"), F.lower(F.col("dns_names").getItem(0)))
    return out.select(*CONV_KEY, "packets", "bytes", "sni", "dns_names", label.alias("label"))


def label_popularity(labelled: DataFrame, label: str = "label", k: int = 15) -> DataFrame:
    """Flows and bytes per label; the top ``k`` by each measure, ranked from 1."""
    agg = labelled.filter(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")
    )
    by_flows = top_k(agg, [], [F.desc("flows"), F.asc(label)], k).withColumn("measure", F.lit("flows"))
    by_bytes = top_k(agg, [], [F.desc("bytes"), F.asc(label)], k).withColumn("measure", F.lit("bytes"))
    cols = ["measure", "rank", label, "flows", "bytes"]
    return by_flows.select(*cols).unionByName(by_bytes.select(*cols))


def search_dns(pkts: DataFrame, name_part: str, address: str) -> DataFrame:
    """Distinct DNS answers whose names contain ``name_part`` or whose addresses include ``address``."""
    rows = pkts.filter(F.col("dns_hostname").isNotNull()).withColumns(
        {
            "match_name": F.exists(F.split("dns_hostname", ","), lambda n: n.contains(name_part)),
            "match_address": F.coalesce(F.array_contains(F.split("dns_ip", ","), address), F.lit(False)),
        }
    )
    hits = rows.filter(F.col("match_name") | F.col("match_address"))
    return hits.groupBy("capture_id", "dns_hostname", "dns_ip", "match_name", "match_address").agg(
        F.count(F.lit(1)).alias("hits")
    )


def search_sni(pkts: DataFrame, name_part: str) -> DataFrame:
    """Packets whose TLS server name contains ``name_part``, with their flow; not de-duplicated."""
    return pkts.filter(F.col("tls_hostname").contains(name_part)).select(
        "capture_id", "ts", "sIP", "sPort", "dIP", "dPort", F.col("ip_proto").cast("int").alias("ip_proto"),
        "tls_hostname",
    )


def distinct_names(pkts: DataFrame, fields=("dns_hostname", "dns_ip", "tls_hostname")) -> DataFrame:
    """Distinct stored values of the name columns with their row counts; null is a value."""
    long = pkts.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("x")
    ).select("x.field", "x.value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def _mask(value: str, length: str) -> Column:
    """Keep the top ``length`` bits of a 32-bit address held in a long."""
    block = F.pow(F.lit(2.0), F.lit(32) - F.col(length)).cast("long")
    return F.col(value) - F.pmod(F.col(value), block)


def flatten_prefixes(prefixes: DataFrame) -> DataFrame:
    """Nested prefixes as ranges without overlap: ``start`` and the prefix ``m`` that holds from there to the next start.

    Ranges can only change where a prefix begins or has just ended.  At each
    of these points the longest covering prefix holds, of equal ones that with
    the smallest ASN; it is found by masking the point once for every length.
    """
    p = prefixes.select(
        "network", F.col("prefix_len").cast("int").alias("prefix_len"), "asn", F.trim("owner").alias("owner")
    ).filter((F.col("prefix_len") >= 0) & (F.col("prefix_len") <= 32))
    p = p.withColumn("_net", _mask("network", "prefix_len")).withColumn("_len", F.col("prefix_len"))
    after = F.col("_net") + F.pow(F.lit(2.0), F.lit(32) - F.col("_len")).cast("long")
    points = p.select(F.explode(F.array("_net", after)).alias("start")).distinct()
    masked = points.select("start", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("_len"))
    hits = masked.withColumn("_net", _mask("start", "_len")).join(p, ["_net", "_len"])
    best = hits.groupBy("start").agg(
        F.min_by(
            F.struct("network", "prefix_len", "asn", "owner"),
            F.struct(-F.col("prefix_len"), F.col("asn"), F.col("network"), F.col("owner")),
        ).alias("m")
    )
    return points.join(best, "start", "left")


def longest_prefix_match(addresses: DataFrame, prefixes: DataFrame, address_col: str = "address") -> DataFrame:
    """Map dotted addresses to the covering prefix with the largest length (ties to the smallest ASN).

    Prefixes are flattened to disjoint ranges first, so one ordered scan over
    range starts and addresses tells each address the range it lies in.
    Addresses that nothing covers keep null match columns.
    """
    a = addresses.select(address_col).filter(F.col(address_col).isNotNull()).distinct()
    a = a.withColumn("_v", ipv4_to_long(address_col))
    starts = flatten_prefixes(prefixes).select(F.lit(None).cast("string").alias(address_col), F.col("start").alias("_v"), F.struct("m").alias("_range"))
    both = a.filter(F.col("_v").isNotNull()).unionByName(starts, allowMissingColumns=True)
    order = [F.col("_v"), F.col(address_col).asc_nulls_first()]  # a range start comes before an equal address
    found = ordered_scan(both, [], order, F.floor(F.col("_v") / (1 << 16)), prev_last={"_in": F.col("_range")})
    found = found.filter(F.col(address_col).isNotNull())
    return found.select(address_col, *[F.col(f"_in.m.{c}").alias(c) for c in ("network", "prefix_len", "asn", "owner")])


def packet_addresses(pkts: DataFrame) -> DataFrame:
    """Distinct addresses appearing as sender or receiver."""
    return pkts.select(F.explode(F.array("sIP", "dIP")).alias("address")).distinct()


def peer_traffic(pkts: DataFrame, servers: DataFrame) -> DataFrame:
    """Traffic each way between every host and a per-capture set of ``servers(capture_id, server)``."""
    s = servers.select("capture_id", "server").distinct()
    length = F.col("ip_len").cast("long")
    to_side = pkts.join(s.withColumnRenamed("server", "dIP"), ["capture_id", "dIP"], "left_semi").select(
        "capture_id", F.col("sIP").alias("host"), F.lit(True).alias("to"), length.alias("len")
    )
    from_side = pkts.join(s.withColumnRenamed("server", "sIP"), ["capture_id", "sIP"], "left_semi").select(
        "capture_id", F.col("dIP").alias("host"), F.lit(False).alias("to"), length.alias("len")
    )
    both = to_side.unionByName(from_side)
    to = F.col("to")
    return both.groupBy("capture_id", "host").agg(
        F.count_if(to).alias("packets_to"),
        F.coalesce(F.sum(F.when(to, F.col("len"))), F.lit(0)).alias("bytes_to"),
        F.count_if(~to).alias("packets_from"),
        F.coalesce(F.sum(F.when(~to, F.col("len"))), F.lit(0)).alias("bytes_from"),
    )


def servers_by_name(pkts: DataFrame, suffix: str, fixed: list[str]) -> DataFrame:
    """Per capture, the fixed server addresses plus every address DNS binds to a name ending in ``suffix``."""
    bound = dns_bindings(pkts).filter(F.lower("name").endswith(suffix.lower())).select(
        "capture_id", F.col("address").alias("server")
    )
    captures = pkts.select("capture_id").distinct()
    pinned = captures.select("capture_id", F.explode(F.array(*[F.lit(a) for a in fixed])).alias("server"))
    return bound.unionByName(pinned).distinct()
