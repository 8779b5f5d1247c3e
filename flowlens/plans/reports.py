"""Reports that start from raw exports or join several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.calls import call_report as _call_report
from flowlens.operators.drops import loss_report
from flowlens.operators.names import flow_hostnames
from flowlens.operators.scan import materialize
from flowlens.operators.services import service_quality
from flowlens.operators.sessions import stall_causes
from flowlens.operators.setup import connection_setup
from flowlens.operators.video import chunk_report, detect_chunks
from flowlens.plans import drops, ingest, names, rtp, tcp, traffic, video
from flowlens.plans.sqlparts import CONV, T_ORDER, ipv4_value, is_private, oriented_packets
from flowlens.session import new_folder
from flowlens.sources.export import stored_packets
from flowlens.sources.player import parse_player_stats
from flowlens.sources.sinks import write_packets
from flowlens.sources.tables import NET_PREFIXES, PACKETS, PLAYER_STATS, RTP_PACKETS, read_packets, read_table


def write_stored_packets(spark: SparkSession, data_dir: str, out: str) -> None:
    """Convert the raw export and write it in the layout of the stored packet table; fails if ``out`` exists."""
    write_packets(stored_packets(ingest.export_to_packets(spark, data_dir)), out, merge=True)


def _exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets of the raw export, converted once and read back from a table."""
    out = new_folder(spark, "exported-packets")
    write_stored_packets(spark, data_dir, out)
    return read_packets(spark, out)


def export_video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw export to every video conversation: its service, chunks and download times."""
    packets = _exported(spark, data_dir)
    return chunk_report(detect_chunks(packets), flow_hostnames(packets))


def export_shaping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw export to how often and how regularly each TCP flow lost packets."""
    return loss_report(_exported(spark, data_dir))


def call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call: the peer, its network, and media quality in each direction."""
    packets = read_table(spark, data_dir, RTP_PACKETS)
    return _call_report(packets, materialize(rtp.stream_quality(packets)), read_table(spark, data_dir, NET_PREFIXES))


def service_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which services perform badly over TCP, and whether delay, loss or resets are to blame."""
    return service_quality(read_table(spark, data_dir, PACKETS))


def connection_setup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the time goes before a TCP connection delivers its first byte."""
    return connection_setup(read_table(spark, data_dir, PACKETS))


def stall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stall of the video player with the traffic of the ten seconds before it."""
    return stall_causes(parse_player_stats(read_table(spark, data_dir, PLAYER_STATS)), read_table(spark, data_dir, PACKETS))


_STORED = f"""
  SELECT capture_id, (ts_ns // 1000) / 1e6 AS ts, src_ip AS sIP, src_port AS sPort, dst_ip AS dIP, dst_port AS dPort,
    ip_len, ip_hdr_len, ip_proto, tcp_flags, tcp_seq, tcp_ack, tcp_hdr_len, tcp_rwnd, NULL::TINYINT AS tcp_retransmission,
    sni AS tls_hostname, array_to_string(dns_names, ',') AS dns_hostname, array_to_string(dns_ips, ',') AS dns_ip
  FROM ({ingest.EXPORT_TO_PACKETS_SQL})
  WHERE ts_ns IS NOT NULL AND src_ip IS NOT NULL AND src_port IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL"""
_CONV = "capture_id, ip_proto, client_ip, client_port, server_ip, server_port"
_SOCKETS = "capture_id, client_ip, client_port, server_ip, server_port"

_ROW_KEY = f"({_SOCKETS}) AS k"  # rows compare equal where both lack a port


def _same_sockets(a: str, b: str) -> str:
    """DuckDB condition: rows of ``a`` and ``b`` are of the same conversation, whatever the protocol."""
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in _SOCKETS.split(", "))

# Same result in DuckDB SQL: the chunk and name queries over the converted export.
EXPORT_VIDEO_REPORT_SQL = f"""
WITH packets AS ({_STORED}), c AS ({video.VIDEO_CHUNKS_SQL}), h AS ({names.FLOW_HOSTNAMES_SQL}),
t AS (
  SELECT {_CONV}, min(request_us) AS first_request_us, count(*) AS chunks, CAST(sum(size) AS BIGINT) AS bytes,
    CAST(sum(packets) AS BIGINT) AS packets, avg(ttfb_us) / 1e3 AS mean_ttfb_ms, avg(download_us) / 1e3 AS mean_download_ms,
    avg(duration_us) / 1e3 AS mean_duration_ms
  FROM c GROUP BY ALL
)
SELECT t.*, h.label FROM t LEFT JOIN h USING ({_CONV})"""

# Same result in DuckDB SQL: the drop queries over the converted export, with inferred marks.
EXPORT_SHAPING_REPORT_SQL = f"""
WITH unmarked AS ({_STORED}), packets AS (SELECT * FROM ({drops.INFERRED_SQL.replace("FROM packets", "FROM unmarked")}) WHERE tcp_seq IS NOT NULL),
s AS ({drops.COLLAPSE_SEGMENTS_SQL}), g AS ({drops.DROP_GAPS_SQL}),
v AS (
  SELECT capture_id, sIP, sPort, dIP, dPort, CAST(sum(ip_len - ip_hdr_len - tcp_hdr_len) AS BIGINT) AS payload_bytes,
    (max(t) - min(t)) / 1e6 AS duration_s FROM packets GROUP BY ALL
), n AS (
  SELECT capture_id, sIP, sPort, dIP, dPort, count(*) AS segments, count(*) FILTER (marked) AS drops FROM s GROUP BY ALL
), q AS (
  SELECT capture_id, sIP, sPort, dIP, dPort, count(gap_us) AS gaps, quantile_disc(gap_us, 0.5) / 1e3 AS median_gap_ms,
    avg(gap_us) / 1e3 AS mean_gap_ms FROM g GROUP BY ALL
)
SELECT capture_id, sIP, sPort, dIP, dPort, segments, payload_bytes, duration_s, drops, drops / segments AS drop_ratio,
  coalesce(gaps, 0) AS gaps, median_gap_ms, mean_gap_ms
FROM v JOIN n USING (capture_id, sIP, sPort, dIP, dPort) LEFT JOIN q USING (capture_id, sIP, sPort, dIP, dPort)"""

_UP = f"""CASE WHEN {is_private('src_ip')} AND NOT {is_private('dst_ip')} THEN TRUE
  WHEN {is_private('dst_ip')} AND NOT {is_private('src_ip')} THEN FALSE
  ELSE src_port > dst_port OR (src_port = dst_port AND src_ip > dst_ip) END"""
_CALL = "capture_id, client_ip, client_port, peer_ip, peer_port"
_ENDS = """CASE WHEN up THEN src_ip ELSE dst_ip END AS client_ip, CASE WHEN up THEN src_port ELSE dst_port END AS client_port,
    CASE WHEN up THEN dst_ip ELSE src_ip END AS peer_ip, CASE WHEN up THEN dst_port ELSE src_port END AS peer_port"""

# Same result in DuckDB SQL: stream quality by endpoint pair.
CALL_REPORT_SQL = f"""
WITH q AS ({rtp.RTP_STREAM_QUALITY_SQL}),
r AS (
  SELECT *, {_ENDS} FROM (SELECT *, {_UP} AS up, rtp_seq_num IS NOT NULL AND rtp_timestamp IS NOT NULL AND rtp_ssrc_id IS NOT NULL AS media, CAST(round(pkt_timestamp * 1000000) AS BIGINT) AS t FROM rtp_packets)
), c AS (
  SELECT {_CALL}, min(t) FILTER (media) AS start_us, (max(t) FILTER (media) - min(t) FILTER (media)) / 1e6 AS duration_s,
    count(*) FILTER (NOT media) AS control_packets
  FROM r GROUP BY ALL HAVING count(*) FILTER (media) > 0
), s AS (
  SELECT {_CALL}, count(*) FILTER (up) AS streams_up, count(*) FILTER (NOT up) AS streams_down,
    CAST(coalesce(sum(packets) FILTER (up), 0) AS BIGINT) AS packets_up, CAST(coalesce(sum(packets) FILTER (NOT up), 0) AS BIGINT) AS packets_down,
    CAST(coalesce(sum(lost) FILTER (up), 0) AS BIGINT) AS lost_up, CAST(coalesce(sum(lost) FILTER (NOT up), 0) AS BIGINT) AS lost_down,
    max(mean_fps) FILTER (up AND media = 'video') AS fps_up, max(mean_fps) FILTER (NOT up AND media = 'video') AS fps_down,
    max(max_jitter_ms) FILTER (up) AS jitter_ms_up, max(max_jitter_ms) FILTER (NOT up) AS jitter_ms_down
  FROM (SELECT *, {_ENDS} FROM (SELECT *, {_UP} AS up FROM q)) GROUP BY ALL
), a AS (
  SELECT peer_ip, arg_min((p.asn, trim(p.owner)), (-p.prefix_len, p.asn, p.network, trim(p.owner))) AS best
  FROM (SELECT DISTINCT peer_ip, {ipv4_value('peer_ip')} AS v FROM c) JOIN net_prefixes p
    ON p.prefix_len BETWEEN 0 AND 32 AND (v >> (32 - p.prefix_len)) = (p.network >> (32 - p.prefix_len)) GROUP BY ALL
)
SELECT c.*, s.* EXCLUDE ({_CALL}), best[1] AS peer_asn, best[2] AS peer_owner FROM c JOIN s USING ({_CALL}) LEFT JOIN a USING (peer_ip)"""

# Same result in DuckDB SQL: names, teardown and window metrics by label.
SERVICE_QUALITY_REPORT_SQL = f"""
WITH h AS (SELECT {_ROW_KEY}, capture_id, label, bytes FROM ({names.FLOW_HOSTNAMES_SQL}) WHERE ip_proto = 6),
p AS (
  SELECT {_ROW_KEY}, count(*) FILTER (pay > 0) AS data_packets, count(*) FILTER (pay > 0 AND tcp_retransmission IS NOT NULL) AS retransmitted
  FROM (SELECT *, ip_len - ip_hdr_len - tcp_hdr_len AS pay FROM ({oriented_packets(where='ip_proto = 6')})) GROUP BY ALL
), r AS (SELECT {_ROW_KEY}, sum(rtt_ms * samples) AS total, sum(samples) AS samples FROM ({tcp.TCP_RTT_SQL}) GROUP BY ALL),
g AS (
  SELECT label, quantile_disc(goodput_down, 0.5) AS goodput_down FROM (SELECT {_ROW_KEY}, goodput_down FROM ({tcp.TCP_GOODPUT_SQL})) JOIN h USING (k) WHERE goodput_down > 0 GROUP BY ALL
), s AS (
  SELECT label, count(*) AS conversations, count(DISTINCT capture_id) AS captures, CAST(sum(bytes) AS BIGINT) AS bytes,
    CAST(sum(data_packets) AS BIGINT) AS data_packets, CAST(sum(retransmitted) AS BIGINT) AS retransmitted,
    sum(retransmitted) / nullif(sum(data_packets), 0) AS loss_ratio, count(*) FILTER (teardown = 'reset') AS resets,
    CAST(coalesce(sum(samples), 0) AS BIGINT) AS rtt_samples, sum(total) / nullif(sum(samples), 0) AS rtt_ms
  FROM h JOIN p USING (k) JOIN (SELECT {_ROW_KEY}, teardown FROM ({traffic.CONNECTION_TEARDOWN_SQL})) USING (k) LEFT JOIN r USING (k) GROUP BY ALL
)
SELECT s.*, g.goodput_down FROM s LEFT JOIN g ON s.label IS NOT DISTINCT FROM g.label"""

# Same result in DuckDB SQL: each step looked up after the one before.
CONNECTION_SETUP_REPORT_SQL = f"""
WITH p AS (
  SELECT *, ip_len - ip_hdr_len - tcp_hdr_len AS pay,
    row_number() OVER (PARTITION BY {CONV} ORDER BY {T_ORDER}) AS i
  FROM ({oriented_packets(where='ip_proto = 6')})
), o AS (
  SELECT {_SOCKETS}, min(i) AS i0, arg_min(t, i) AS open_us, arg_min(tcp_seq, i) AS seq FROM p WHERE is_up AND tcp_flags & 18 = 2 GROUP BY ALL
), q AS (
  SELECT o.*, min(i) FILTER (is_up AND pay > 0) AS i1, arg_min(t, i) FILTER (is_up AND pay > 0) AS request_us,
    arg_min(t, i) FILTER (NOT is_up AND tcp_flags & 18 = 18 AND tcp_ack = (seq + 1) % 4294967296) AS accepted_us
  FROM o LEFT JOIN p ON {_same_sockets('o', 'p')} AND i > i0 GROUP BY ALL
), b AS (
  SELECT q.*, arg_min(t, i) AS answer_us FROM q LEFT JOIN p ON {_same_sockets('q', 'p')} AND i > i1 AND NOT is_up AND pay > 0 GROUP BY ALL
), u AS (SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS t FROM packets WHERE ip_proto = 17),
d AS (
  SELECT a.capture_id, a.dIP AS client_ip, a.dns_ip, a.t, a.t - max(e.t) AS lookup_us
  FROM u a LEFT JOIN u e ON e.capture_id = a.capture_id AND e.sIP = a.dIP AND e.sPort = a.dPort AND e.dIP = a.sIP AND e.dPort = 53 AND e.t < a.t
  WHERE a.sPort = 53 AND a.dns_ip IS NOT NULL GROUP BY a.capture_id, a.dIP, a.dPort, a.sIP, a.dns_ip, a.t
), l AS (
  SELECT capture_id, client_ip, trim(x) AS server_ip, t, min(lookup_us) AS lookup_us FROM d, unnest(string_split(dns_ip, ',')) AS v(x) GROUP BY ALL
), f AS (
  SELECT b.*, max(l.t) AS known_us, arg_max(struct_pack(us := l.lookup_us), l.t) AS known
  FROM b LEFT JOIN l ON l.capture_id = b.capture_id AND l.client_ip = b.client_ip AND l.server_ip = b.server_ip AND l.t <= b.open_us GROUP BY ALL
)
SELECT f.capture_id, f.client_ip, f.client_port, f.server_ip, f.server_port, label, open_us, known.us / 1e3 AS lookup_ms,
  (open_us - known_us) / 1e3 AS lookup_age_ms, (accepted_us - open_us) / 1e3 AS connect_ms, (request_us - open_us) / 1e3 AS request_ms,
  (answer_us - open_us) / 1e3 AS first_byte_ms
FROM f JOIN ({names.FLOW_HOSTNAMES_SQL}) h ON {_same_sockets('f', 'h')} AND h.ip_proto = 6"""

# Same result in DuckDB SQL: packets of chunk conversations joined to each stall by time.
STALL_REPORT_SQL = f"""
WITH x AS (
  SELECT DISTINCT session, {video.NUMBER_SQL.format(c='timestamp')} AS ts, {video.NUMBER_SQL.format(c='buffer_health')} AS health, {video.NUMBER_SQL.format(c='playback_progress')} AS progress,
    viewport_frames, current_optimal_res, state FROM player_stats
), h AS (
  SELECT session, t, stalled, lead(t) OVER w AS next, stalled AND NOT lag(stalled, 1, FALSE) OVER w AS opens, row_number() OVER w AS i
  FROM (SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS t, health <= 0 AS stalled FROM x WHERE ts IS NOT NULL AND health IS NOT NULL)
  WINDOW w AS (PARTITION BY session ORDER BY t, NOT stalled)
), st AS (
  SELECT session, stall_no, min(t) AS start_us, sum(coalesce(next - t, 0)) / 1e6 AS stall_s
  FROM (SELECT *, CAST(count(*) FILTER (opens) OVER (PARTITION BY session ORDER BY i) AS BIGINT) AS stall_no FROM h) WHERE stalled GROUP BY ALL
), c AS (SELECT * FROM ({video.VIDEO_CHUNKS_SQL})),
v AS (
  SELECT p.* FROM ({oriented_packets()}) p SEMI JOIN c ON {_same_sockets('p', 'c')} AND p.proto = c.ip_proto
), w AS (
  SELECT session, stall_no, start_us, t, is_up, ip_len, tcp_retransmission FROM st JOIN v ON capture_id = session AND t >= start_us - 10000000 AND t < start_us
), a AS (
  SELECT session, stall_no, CAST(sum(ip_len) FILTER (NOT is_up) AS BIGINT) AS bytes_down, count(tcp_retransmission) AS retransmissions FROM w GROUP BY ALL
), m AS (
  SELECT session, stall_no, t FROM w WHERE NOT is_up
  UNION ALL SELECT session, stall_no, start_us - 10000000 FROM st UNION ALL SELECT session, stall_no, start_us FROM st
), s AS (
  SELECT session, stall_no, max(gap) / 1e3 AS silence_ms FROM (SELECT *, t - lag(t) OVER (PARTITION BY session, stall_no ORDER BY t) AS gap FROM m) GROUP BY ALL
), z AS (
  SELECT session, stall_no, arg_max(size, (request_us, size)) AS chunk_bytes FROM st JOIN c ON capture_id = session AND request_us <= start_us GROUP BY ALL
)
SELECT session, stall_no, start_us, stall_s, coalesce(bytes_down, 0) AS bytes_down, coalesce(retransmissions, 0) AS retransmissions, silence_ms, chunk_bytes
FROM st JOIN s USING (session, stall_no) LEFT JOIN a USING (session, stall_no) LEFT JOIN z USING (session, stall_no)"""
