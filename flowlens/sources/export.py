"""Raw packet-field exports: reading, typing, quarantine and per-file totals.

An export is tab-separated text with a header, one line per frame, with
separate TCP and UDP port columns.  It is read with an explicit all-text
schema (never inferred) and typed in one ``select`` of guarded casts, so a
malformed value gives null instead of failing the job.  Only frames whose
protocol is exactly TCP (6) or UDP (17) become packets; every other row is
listed, with a reason, by :func:`quarantine_export`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.net import hex_to_int, parse_int

# Column order of the field export after the capture file name.
EXPORT_FIELDS = [
    "ts",
    "sIP",
    "tcp_sPort",
    "udp_sPort",
    "dIP",
    "tcp_dPort",
    "udp_dPort",
    "ip_len",
    "ip_hdr_len",
    "ip_proto",
    "tcp_flags",
    "tcp_seq",
    "tcp_ack",
    "tcp_hdr_len",
    "tcp_rwnd",
    "tls_hostname",
    "dns_hostname",
    "dns_ip",
]
EXPORT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_FIELDS)

PACKET_COLUMNS = [
    "capture_id", "ts_ns", "src_ip", "src_port", "dst_ip", "dst_port", "ip_proto", "ip_len", "ip_hdr_len",
    "tcp_flags", "tcp_seq", "tcp_ack", "tcp_hdr_len", "tcp_rwnd", "sni", "dns_names", "dns_ips",
]

_INT_FIELDS = {
    "tcp_sPort": "int", "udp_sPort": "int", "tcp_dPort": "int", "udp_dPort": "int", "ip_len": "int",
    "ip_hdr_len": "int", "tcp_seq": "bigint", "tcp_ack": "bigint", "tcp_hdr_len": "int", "tcp_rwnd": "int",
}


def epoch_text_to_ns(text) -> Column:
    """Decimal epoch-seconds text as integer nanoseconds, truncated; null unless plain decimal."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    pattern = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?$"
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    sign = F.when(F.regexp_extract(t, pattern, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    whole = F.regexp_extract(t, pattern, 2)
    frac = F.rpad(F.substring(F.regexp_extract(t, pattern, 3), 1, 9), 9, "0")
    whole_n = F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("bigint"))
    value = F.try_add(F.try_multiply(whole_n, F.lit(1_000_000_000)), frac.try_cast("bigint"))
    return F.when(ok, sign * value)


def _proto_text() -> Column:
    return F.trim(F.col("ip_proto"))


def is_header_row() -> Column:
    """Repeated header lines whose values equal their column names."""
    return F.coalesce(_proto_text() == "ip_proto", F.lit(False))


def is_tcp_udp_row() -> Column:
    """Rows whose trimmed protocol is exactly 6 or 17."""
    return F.coalesce(_proto_text().isin("6", "17"), F.lit(False))


def parse_field_export(raw: DataFrame) -> DataFrame:
    """Typed TCP and UDP packets of a raw export; every other row is dropped, repeats stay."""
    kept = raw.filter(is_tcp_udp_row())
    proto = _proto_text().cast("int")
    tcp = proto == 6
    return kept.select(
        F.col("capture_file").alias("capture_id"),
        epoch_text_to_ns("ts").alias("ts_ns"),
        F.trim("sIP").alias("src_ip"),
        F.when(tcp, parse_int("tcp_sPort")).otherwise(parse_int("udp_sPort")).alias("src_port"),
        F.trim("dIP").alias("dst_ip"),
        F.when(tcp, parse_int("tcp_dPort")).otherwise(parse_int("udp_dPort")).alias("dst_port"),
        proto.alias("ip_proto"),
        parse_int("ip_len").alias("ip_len"),
        parse_int("ip_hdr_len").alias("ip_hdr_len"),
        hex_to_int("tcp_flags").alias("tcp_flags"),
        parse_int("tcp_seq", "bigint").alias("tcp_seq"),
        parse_int("tcp_ack", "bigint").alias("tcp_ack"),
        parse_int("tcp_hdr_len").alias("tcp_hdr_len"),
        parse_int("tcp_rwnd").alias("tcp_rwnd"),
        F.col("tls_hostname").alias("sni"),
        F.split("dns_hostname", ",").alias("dns_names"),
        F.split("dns_ip", ",").alias("dns_ips"),
    )


def stored_packets(converted: DataFrame) -> DataFrame:
    """Converted export rows in the layout of the stored packet table, which all packet analyses read.

    Times are rounded down to microseconds.  Rows without a time, an address
    or a port belong to no conversation and are left out.  An export has no
    retransmission marks; see ``operators.drops.infer_retransmissions``.
    """
    whole = converted.dropna(subset=["ts_ns", "src_ip", "src_port", "dst_ip", "dst_port"])
    return whole.select(
        "capture_id",
        (F.expr("(ts_ns - pmod(ts_ns, 1000)) div 1000") / F.lit(1e6)).alias("ts"),
        F.col("src_ip").alias("sIP"), F.col("src_port").alias("sPort"), F.col("dst_ip").alias("dIP"), F.col("dst_port").alias("dPort"),
        "ip_len", "ip_hdr_len", "ip_proto", "tcp_flags", "tcp_seq", "tcp_ack", "tcp_hdr_len", "tcp_rwnd",
        F.lit(None).cast("tinyint").alias("tcp_retransmission"), F.lit(None).cast("int").alias("udp_len"),
        F.col("sni").alias("tls_hostname"), F.array_join("dns_names", ",").alias("dns_hostname"), F.array_join("dns_ips", ",").alias("dns_ip"),
    )


def _bad(text: str, parsed: Column) -> Column:
    return F.col(text).isNotNull() & parsed.isNull()


def quarantine_export(raw: DataFrame) -> DataFrame:
    """Raw rows the conversion drops or cannot fully parse, each with the first reason that applies."""
    proto = _proto_text()
    bad_field = _bad("ts", epoch_text_to_ns("ts")) | _bad("tcp_flags", hex_to_int("tcp_flags"))
    for c, kind in _INT_FIELDS.items():
        bad_field = bad_field | _bad(c, parse_int(c, kind))
    reason = (
        F.when(is_header_row(), "header")
        .when(F.col("ip_proto").isNull(), "non_ip")
        .when(proto.contains(","), "multi_valued")
        .when(~proto.isin("6", "17"), "other_protocol")
        .when(bad_field, "bad_field")
    )
    out = raw.select("capture_file", "ts", reason.alias("reason"))
    return out.filter(F.col("reason").isNotNull())


def export_capture_totals(raw: DataFrame) -> DataFrame:
    """Frames and IP bytes per capture file, counted before protocol filtering."""
    frames = raw.filter(~is_header_row())
    return frames.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count("ip_proto").alias("ip_frames"),
        F.coalesce(F.sum(parse_int("ip_len", "bigint")), F.lit(0)).cast("long").alias("ip_bytes"),
        F.count_if(is_tcp_udp_row()).alias("tcp_udp_frames"),
    )


def protocol_hierarchy(raw: DataFrame) -> DataFrame:
    """Frames and IP bytes per protocol layer with subtotals: total, network, transport, application."""
    frames = raw.filter(~is_header_row())
    ip = F.col("ip_proto").isNotNull()
    first = F.split(_proto_text(), ",").getItem(0)
    transport = (
        F.when(first == "6", "tcp").when(first == "17", "udp").when(first == "1", "icmp").otherwise("other")
    )
    application = (
        F.when(F.col("dns_hostname").isNotNull(), "dns")
        .when(F.col("tls_hostname").isNotNull(), "tls")
        .otherwise("none")
    )
    layered = frames.select(
        F.when(ip, "ipv4").otherwise("non_ip").alias("network"),
        F.when(ip, transport).alias("transport"),
        F.when(ip, application).alias("application"),
        parse_int("ip_len", "bigint").alias("len"),
    )
    agg = layered.rollup("network", "transport", "application").agg(
        F.count(F.lit(1)).alias("frames"),
        F.coalesce(F.sum("len"), F.lit(0)).cast("long").alias("bytes"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "network", "transport", "application", "frames", "bytes")


def capture_name_from_path(path_col: Column, suffixes=(".tsv", ".txt", ".csv")) -> Column:
    """Capture file name of an export file: its base name without the export suffix."""
    base = F.regexp_extract(path_col, r"([^/]+)$", 1)
    pattern = "(" + "|".join(s.replace(".", r"\.") for s in suffixes) + ")$"
    return F.regexp_replace(base, pattern, "")


def read_packet_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read tab-separated field exports with a header as all-text rows plus ``capture_file``.

    Every file of ``paths`` (files, folders or globs) is read in one scan.
    Having no input file is an error.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.schema(EXPORT_SCHEMA)
        .option("sep", "\t")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    if not raw.inputFiles():
        raise FileNotFoundError(f"no export files under {paths}")
    return raw.select(capture_name_from_path(F.col("_metadata.file_path")).alias("capture_file"), *EXPORT_FIELDS)


def write_export(raw: DataFrame, out: str, merge: bool = False, quarantine_out: str | None = None) -> None:
    """Write the typed packets as Parquet partitioned by capture (or merged); fail if ``out`` exists.

    The quarantined rows go to ``quarantine_out``, by default ``<out>_quarantine`` next to the table.
    """
    packets = parse_field_export(raw)
    writer = packets.write.mode("errorifexists")
    if merge:
        writer.parquet(out)
    else:
        writer.partitionBy("capture_id").parquet(out)
    q_out = quarantine_out or quarantine_folder(out)
    quarantine_export(raw).write.mode("errorifexists").parquet(q_out)


def quarantine_folder(out: str) -> str:
    """Folder that holds the quarantined rows of a packet table written to ``out``."""
    return os.path.normpath(out) + "_quarantine"
