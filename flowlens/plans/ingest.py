"""Ingest jobs: raw field exports, RTP exports, flow records, telemetry, merged tables and text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.sources import export as E
from flowlens.sources.netflow import parse_flow_records
from flowlens.sources.player import parse_player_stats
from flowlens.sources.rtp import type_rtp_export
from flowlens.sources.sinks import merge_captures as _merge
from flowlens.sources.sinks import packet_tsv_lines, write_packet_tsv, write_packets
from flowlens.sources.tables import (
    FIELD_EXPORT,
    FLOW_RECORDS,
    PACKETS,
    PLAYER_STATS,
    RTP_PACKETS,
    read_table,
)


def export_to_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed TCP and UDP packets of the raw field export."""
    return E.parse_field_export(read_table(spark, data_dir, FIELD_EXPORT))


def write_export_packets(spark: SparkSession, data_dir: str, out: str, merge: bool = False) -> None:
    """Convert the raw export and write packets (per capture, or merged) plus the quarantine beside them."""
    E.write_export(read_table(spark, data_dir, FIELD_EXPORT), out, merge)


def convert_export_files(spark: SparkSession, paths, out: str, merge: bool = False) -> None:
    """Read tab-separated export files with the all-text schema and write the packet table."""
    E.write_export(E.read_packet_export(spark, paths), out, merge)


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows that the conversion drops or cannot fully parse, with a reason each."""
    return E.quarantine_export(read_table(spark, data_dir, FIELD_EXPORT))


def export_capture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and IP bytes per capture file of the raw export."""
    return E.export_capture_totals(read_table(spark, data_dir, FIELD_EXPORT))


def protocol_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and IP bytes per protocol layer of the raw export."""
    return E.protocol_hierarchy(read_table(spark, data_dir, FIELD_EXPORT))


def packets_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-joined text line of every stored packet."""
    return packet_tsv_lines(read_table(spark, data_dir, PACKETS))


def write_packets_tsv(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the stored packets as tab-separated text with a header; fails if ``out`` exists."""
    write_packet_tsv(read_table(spark, data_dir, PACKETS), out)


def rtp_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical RTP packets, STUN and RTCP rows removed."""
    return type_rtp_export(read_table(spark, data_dir, RTP_PACKETS))


def write_rtp_packets(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the typed RTP table as Parquet partitioned by capture."""
    write_packets(rtp_export_ingest(spark, data_dir), out)


def netflow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed router flow records."""
    return parse_flow_records(read_table(spark, data_dir, FLOW_RECORDS))


def write_flow_records(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the typed flow table as Parquet; fails if ``out`` exists."""
    netflow_ingest(spark, data_dir).write.mode("errorifexists").parquet(out)


def player_stats_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player telemetry."""
    return parse_player_stats(read_table(spark, data_dir, PLAYER_STATS))


def merge_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored packet table and the RTP packet table as one packet table."""
    return _merge(read_table(spark, data_dir, PACKETS), read_table(spark, data_dir, RTP_PACKETS))


_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"
_HEX = (
    "CASE WHEN regexp_full_match(trim({c}), '(0[xX])?[0-9a-fA-F]{{1,15}}') "
    "THEN TRY_CAST(('0x' || regexp_replace(trim({c}), '^0[xX]', '')) AS BIGINT) END"
)
_TS_OK = "regexp_full_match(trim(ts), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
_TS_NS = (
    f"CASE WHEN {_TS_OK} THEN CAST(trunc(CAST(trim(ts) AS DECIMAL(38,12)) * 1000000000) AS BIGINT) END"
)


def _i(c: str, t: str = "INTEGER") -> str:
    return _INT.format(c=c, t=t)


# Same result in DuckDB SQL: typed TCP and UDP packets of the raw export.
EXPORT_TO_PACKETS_SQL = f"""
SELECT capture_file AS capture_id, {_TS_NS} AS ts_ns, trim(sIP) AS src_ip,
  CASE WHEN trim(ip_proto) = '6' THEN {_i('tcp_sPort')} ELSE {_i('udp_sPort')} END AS src_port,
  trim(dIP) AS dst_ip,
  CASE WHEN trim(ip_proto) = '6' THEN {_i('tcp_dPort')} ELSE {_i('udp_dPort')} END AS dst_port,
  CAST(trim(ip_proto) AS INTEGER) AS ip_proto, {_i('ip_len')} AS ip_len, {_i('ip_hdr_len')} AS ip_hdr_len,
  CAST({_HEX.format(c='tcp_flags')} AS INTEGER) AS tcp_flags,
  {_i('tcp_seq', 'BIGINT')} AS tcp_seq, {_i('tcp_ack', 'BIGINT')} AS tcp_ack,
  {_i('tcp_hdr_len')} AS tcp_hdr_len, {_i('tcp_rwnd')} AS tcp_rwnd, tls_hostname AS sni,
  string_split(dns_hostname, ',') AS dns_names, string_split(dns_ip, ',') AS dns_ips
FROM field_export WHERE trim(ip_proto) IN ('6', '17')"""

_BAD = " OR ".join(
    [f"(ts IS NOT NULL AND NOT {_TS_OK})", f"(tcp_flags IS NOT NULL AND {_HEX.format(c='tcp_flags')} IS NULL)"]
    + [
        f"({c} IS NOT NULL AND {_i(c, t)} IS NULL)"
        for c, t in [
            ("tcp_sPort", "INTEGER"), ("udp_sPort", "INTEGER"), ("tcp_dPort", "INTEGER"), ("udp_dPort", "INTEGER"),
            ("ip_len", "INTEGER"), ("ip_hdr_len", "INTEGER"), ("tcp_seq", "BIGINT"), ("tcp_ack", "BIGINT"),
            ("tcp_hdr_len", "INTEGER"), ("tcp_rwnd", "INTEGER"),
        ]
    ]
)

# Same result in DuckDB SQL: quarantined export rows with their reason.
EXPORT_QUARANTINE_SQL = f"""
SELECT capture_file, ts, reason FROM (
  SELECT capture_file, ts,
    CASE WHEN trim(ip_proto) = 'ip_proto' THEN 'header'
         WHEN ip_proto IS NULL THEN 'non_ip'
         WHEN contains(trim(ip_proto), ',') THEN 'multi_valued'
         WHEN trim(ip_proto) NOT IN ('6', '17') THEN 'other_protocol'
         WHEN {_BAD} THEN 'bad_field' END AS reason
  FROM field_export
) WHERE reason IS NOT NULL"""

# Same result in DuckDB SQL: frames and bytes per export file.
EXPORT_CAPTURE_TOTALS_SQL = f"""
SELECT capture_file, count(*) AS frames, count(ip_proto) AS ip_frames,
  CAST(coalesce(sum({_i('ip_len', 'BIGINT')}), 0) AS BIGINT) AS ip_bytes,
  count(*) FILTER (WHERE trim(ip_proto) IN ('6', '17')) AS tcp_udp_frames
FROM field_export WHERE coalesce(trim(ip_proto) <> 'ip_proto', true) GROUP BY ALL"""

# Same result in DuckDB SQL: protocol layers with subtotals.
PROTOCOL_HIERARCHY_SQL = f"""
WITH f AS (
  SELECT CASE WHEN ip_proto IS NOT NULL THEN 'ipv4' ELSE 'non_ip' END AS network,
    CASE WHEN ip_proto IS NULL THEN NULL
         WHEN split_part(trim(ip_proto), ',', 1) = '6' THEN 'tcp' WHEN split_part(trim(ip_proto), ',', 1) = '17' THEN 'udp'
         WHEN split_part(trim(ip_proto), ',', 1) = '1' THEN 'icmp' ELSE 'other' END AS transport,
    CASE WHEN ip_proto IS NULL THEN NULL WHEN dns_hostname IS NOT NULL THEN 'dns'
         WHEN tls_hostname IS NOT NULL THEN 'tls' ELSE 'none' END AS application,
    {_i('ip_len', 'BIGINT')} AS len
  FROM field_export WHERE coalesce(trim(ip_proto) <> 'ip_proto', true)
)
SELECT CAST(3 - (grouping(network) + grouping(transport) + grouping(application)) AS INTEGER) AS level,
  network, transport, application, count(*) AS frames, CAST(coalesce(sum(len), 0) AS BIGINT) AS bytes
FROM f GROUP BY ROLLUP (network, transport, application)"""

_COLS = [
    "capture_id", "ts", "sIP", "sPort", "dIP", "dPort", "ip_len", "ip_hdr_len", "ip_proto", "tcp_flags", "tcp_seq",
    "tcp_ack", "tcp_hdr_len", "tcp_rwnd", "tcp_retransmission", "udp_len", "tls_hostname", "dns_hostname", "dns_ip",
]

# Same result in DuckDB SQL: tab-joined packet lines.
PACKETS_TSV_EXPORT_SQL = (
    "SELECT capture_id, concat_ws(chr(9), "
    + ", ".join(
        "coalesce(printf('%.6f', ts), '')" if c == "ts" else f"coalesce(CAST({c} AS VARCHAR), '')" for c in _COLS
    )
    + ") AS line FROM packets"
)

# Same result in DuckDB SQL: canonical RTP packets.
RTP_EXPORT_INGEST_SQL = f"""
SELECT capture_id, CAST(round(pkt_timestamp * 1000000) AS BIGINT) AS ts_us, src_ip, CAST(src_port AS INTEGER) AS src_port,
  dst_ip, CAST(dst_port AS INTEGER) AS dst_port, CAST(udp_len AS INTEGER) AS udp_len, rtp_seq_num AS rtp_seq,
  rtp_timestamp AS rtp_ts, lower(trim(rtp_ssrc_id)) AS rtp_ssrc, {_i('rtp_payload_type')} AS rtp_payload_type,
  rtp_marker, rtp_ext_flag, CAST(rtp_padding_len AS INTEGER) AS rtp_padding_len,
  CAST(udp_len - 20 - CASE WHEN coalesce(rtp_ext_flag, false) THEN 4 * (1 + coalesce(rtp_ext_len, 0)) ELSE 0 END
       - coalesce(rtp_padding_len, 0) AS INTEGER) AS payload_len
FROM rtp_packets
WHERE rtp_seq_num IS NOT NULL AND rtp_timestamp IS NOT NULL AND rtp_ssrc_id IS NOT NULL"""


def _flow_ts(d: str, t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({d}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND regexp_full_match(trim({t}), '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN try_strptime(trim({d}) || ' ' || trim({t}), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END"
    )


_DOUBLE = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)

# Same result in DuckDB SQL: typed flow records.
NETFLOW_INGEST_SQL = f"""
SELECT {_flow_ts('date_first_seen', 'time_first_seen')} AS first_seen,
  {_flow_ts('date_last_seen', 'time_last_seen')} AS last_seen,
  {_DOUBLE.format(c='duration')} AS duration, upper(trim(protocol)) AS protocol,
  trim(src_ip) AS src_ip, {_i('src_port')} AS src_port, trim(dst_ip) AS dst_ip, {_i('dst_port')} AS dst_port,
  {_i('packets', 'BIGINT')} AS packets,
  CASE WHEN regexp_full_match(trim(bytes), '[0-9]+') THEN TRY_CAST(trim(bytes) AS BIGINT)
       WHEN regexp_full_match(trim(bytes), '[0-9]+(\\.[0-9]+)?\\s*M')
       THEN CAST(round(CAST(regexp_extract(trim(bytes), '^([0-9]+(\\.[0-9]+)?)', 1) AS DECIMAL(24,6)) * 1000000) AS BIGINT)
  END AS bytes,
  trim(flags) AS flags, {_i('input_if')} AS input_if, {_i('output_if')} AS output_if
FROM flow_records"""

# Same result in DuckDB SQL: typed player telemetry.
PLAYER_STATS_INGEST_SQL = f"""
SELECT session, {_DOUBLE.format(c='timestamp')} AS ts, {_DOUBLE.format(c='buffer_health')} AS buffer_health,
  {_DOUBLE.format(c='playback_progress')} AS playback_progress, viewport_frames, current_optimal_res, state,
  CASE WHEN contains(current_optimal_res, ' / ') THEN trim(split_part(current_optimal_res, ' / ', 1)) END AS current_res,
  CASE WHEN contains(current_optimal_res, ' / ')
       THEN trim(substr(current_optimal_res, strpos(current_optimal_res, ' / ') + 3)) END AS optimal_res
FROM player_stats"""

# Same result in DuckDB SQL: the union of both packet tables by meaning.
MERGE_CAPTURES_SQL = """
SELECT 'packets' AS source, capture_id, CAST(round(ts * 1000000) AS BIGINT) AS ts_us, sIP AS src_ip,
  CAST(sPort AS INTEGER) AS src_port, dIP AS dst_ip, CAST(dPort AS INTEGER) AS dst_port,
  CAST(ip_proto AS INTEGER) AS ip_proto, ip_len, udp_len, CAST(tcp_flags AS INTEGER) AS tcp_flags, tcp_seq, tcp_ack,
  CAST(NULL AS INTEGER) AS rtp_seq, CAST(NULL AS BIGINT) AS rtp_ts, CAST(NULL AS VARCHAR) AS rtp_ssrc
FROM packets
UNION ALL
SELECT 'rtp_packets', capture_id, CAST(round(pkt_timestamp * 1000000) AS BIGINT), src_ip, CAST(src_port AS INTEGER),
  dst_ip, CAST(dst_port AS INTEGER), 17, ip_len, CAST(udp_len AS INTEGER), NULL, NULL, NULL,
  rtp_seq_num, rtp_timestamp, lower(rtp_ssrc_id)
FROM rtp_packets"""
