"""Traffic summary jobs over the stored packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import traffic as T
from flowlens.operators.shaping import replay_shaper
from flowlens.plans.sqlparts import CONV, is_private, oriented_packets
from flowlens.session import new_folder
from flowlens.sources.sinks import write_balanced
from flowlens.sources.tables import PACKETS, read_table


def _pkts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PACKETS)


def flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and packets of every directed five-tuple flow."""
    return T.flow_summary(_pkts(spark, data_dir))


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets and bytes each way, start and duration of every conversation."""
    return T.conversations(_pkts(spark, data_dir))


def shaper_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay that a token bucket of 25 Mbit/s would have added to the traffic each private host received."""
    return replay_shaper(_pkts(spark, data_dir))


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets and bytes sent and received per address and capture."""
    return T.endpoint_stats(_pkts(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven senders with the most IP bytes per capture."""
    return T.top_talkers(_pkts(spark, data_dir), "sIP", k)


def top_destinations(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven receivers with the most IP bytes per capture."""
    return T.top_talkers(_pkts(spark, data_dir), "dIP", k)


def top_flows(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven largest directed flows per ordered host pair and capture."""
    return T.top_flows(_pkts(spark, data_dir), k)


def client_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main client of each capture and its busiest and quietest server."""
    return T.client_servers(_pkts(spark, data_dir))


def connection_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each TCP conversation ended."""
    return T.connection_teardown(_pkts(spark, data_dir))


def tcp_flag_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handshake, data, close and reset flag counts per TCP conversation."""
    f = T.tcp_conversation_flags(_pkts(spark, data_dir))
    return f.drop("fin_packets", "_fin_up", "_fin_down")


def final_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture-relative time of the client's last ACK to each server."""
    return T.final_ack(_pkts(spark, data_dir))


def rebase_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture-relative arrival time of every packet."""
    return T.rebase_clock(_pkts(spark, data_dir))


def packets_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets and bytes per one-second bin of each capture, empty seconds included."""
    return T.packets_per_interval(_pkts(spark, data_dir), 1_000_000)


def packet_size_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of IP packet lengths per capture in equal-width bins."""
    return T.length_histogram(_pkts(spark, data_dir), bins)


def dns_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All DNS packets with their names and answers."""
    return T.dns_traffic(_pkts(spark, data_dir))


def running_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative bytes of every directed flow after each packet."""
    return T.running_bytes(_pkts(spark, data_dir))


def index_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every packet in its conversation."""
    return T.index_packets(_pkts(spark, data_dir))


def segment_packets(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Consecutive pieces of ``size`` packets per capture, one summary row per piece."""
    return T.segment_summary(T.segment_packets(_pkts(spark, data_dir), size))


def write_segments(spark: SparkSession, data_dir: str, out: str, size: int = 20) -> None:
    """Write every piece of every capture as its own Parquet partition; fails if ``out`` exists."""
    pieces = T.segment_packets(_pkts(spark, data_dir), size).drop("t", "number")
    pieces.write.mode("errorifexists").partitionBy("capture_id", "piece").parquet(out)


def write_pieces(spark: SparkSession, data_dir: str, out: str, length_s: float = 60, rows_per_file: int = 1_000_000) -> None:
    """Write each ``length_s`` seconds of every capture as its own Parquet partition; fails if ``out`` exists."""
    write_balanced(T.split_by_duration(_pkts(spark, data_dir), length_s), out, ["capture_id", "piece"], rows_per_file)


def split_by_duration(spark: SparkSession, data_dir: str, length_s: float = 60) -> DataFrame:
    """Split each capture into pieces of one minute, written as partitions, and report each piece."""
    out = new_folder(spark, "pieces")
    write_pieces(spark, data_dir, out, length_s)
    return T.duration_summary(spark.read.schema(_pkts(spark, data_dir).schema.add("piece", "long")).parquet(out))


def host_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who talks to whom: traffic each way between every two addresses of a capture."""
    return T.host_conversations(_pkts(spark, data_dir))


def port_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets, bytes and peers of every socket of a capture."""
    return T.port_endpoints(_pkts(spark, data_dir))


def capture_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per capture."""
    return T.capture_overview(_pkts(spark, data_dir))


_ORIENTED = oriented_packets()

# Same result in DuckDB SQL: bytes and packets per directed flow.
FLOW_SUMMARY_SQL = """
SELECT capture_id, sIP, sPort, dIP, dPort, CAST(ip_proto AS INTEGER) AS ip_proto, count(*) AS packets,
       CAST(sum(ip_len) AS BIGINT) AS bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM packets GROUP BY ALL"""

# Same result in DuckDB SQL: per-conversation volume each way, start and duration.
CONVERSATION_SUMMARY_SQL = f"""
SELECT capture_id, proto AS ip_proto, client_ip, client_port, server_ip, server_port,
  count(*) FILTER (WHERE is_up) AS packets_up,
  CAST(coalesce(sum(CASE WHEN is_up THEN ip_len END), 0) AS BIGINT) AS bytes_up,
  count(*) FILTER (WHERE NOT is_up) AS packets_down,
  CAST(coalesce(sum(CASE WHEN NOT is_up THEN ip_len END), 0) AS BIGINT) AS bytes_down,
  min(ts) AS start_ts, (max(t) - min(t)) / 1000000.0 AS duration_s
FROM ({_ORIENTED}) GROUP BY {CONV}"""

# Same result in DuckDB SQL: per-address traffic sent and received.
ENDPOINT_STATS_SQL = """
WITH e AS (
  SELECT capture_id, sIP AS address, 1 AS s, ip_len FROM packets
  UNION ALL SELECT capture_id, dIP, 0, ip_len FROM packets
)
SELECT capture_id, address,
  count(*) FILTER (WHERE s = 1) AS packets_sent, CAST(coalesce(sum(ip_len) FILTER (WHERE s = 1), 0) AS BIGINT) AS bytes_sent,
  count(*) FILTER (WHERE s = 0) AS packets_received,
  CAST(coalesce(sum(ip_len) FILTER (WHERE s = 0), 0) AS BIGINT) AS bytes_received
FROM e GROUP BY ALL"""


def _top_talkers_sql(col: str) -> str:
    return f"""
SELECT * FROM (
  SELECT capture_id, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY bytes DESC, {col}) AS INTEGER) AS rank,
         {col}, bytes, packets
  FROM (SELECT capture_id, {col}, CAST(sum(ip_len) AS BIGINT) AS bytes, count(*) AS packets FROM packets GROUP BY ALL)
) WHERE rank <= 7"""


# Same result in DuckDB SQL: seven largest senders per capture.
TOP_SOURCES_SQL = _top_talkers_sql("sIP")
# Same result in DuckDB SQL: seven largest receivers per capture.
TOP_DESTINATIONS_SQL = _top_talkers_sql("dIP")

# Same result in DuckDB SQL: seven largest flows per host pair.
TOP_FLOWS_SQL = """
SELECT * FROM (
  SELECT capture_id, sIP, dIP,
    CAST(row_number() OVER (PARTITION BY capture_id, sIP, dIP
         ORDER BY bytes DESC, sPort NULLS FIRST, dPort NULLS FIRST, ip_proto NULLS FIRST) AS INTEGER) AS rank,
    sPort, dPort, ip_proto, bytes, packets
  FROM (SELECT capture_id, sIP, sPort, dIP, dPort, CAST(ip_proto AS INTEGER) AS ip_proto,
               CAST(sum(ip_len) AS BIGINT) AS bytes, count(*) AS packets FROM packets GROUP BY ALL)
) WHERE rank <= 7"""

# Same result in DuckDB SQL: main client per capture and its busiest and quietest server.
CLIENT_SERVERS_SQL = """
WITH pairs AS (SELECT capture_id, sIP, dIP, CAST(sum(ip_len) AS BIGINT) AS bytes FROM packets GROUP BY ALL),
recv AS (SELECT capture_id, dIP, CAST(sum(bytes) AS BIGINT) AS client_bytes FROM pairs GROUP BY ALL),
client AS (
  SELECT capture_id, dIP AS client, client_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY client_bytes DESC, dIP) AS r FROM recv) WHERE r = 1
),
served AS (SELECT p.capture_id, p.sIP AS server, p.bytes FROM pairs p JOIN client c ON p.capture_id = c.capture_id AND p.dIP = c.client)
SELECT c.capture_id, c.client, c.client_bytes,
  (SELECT count(*) FROM served s WHERE s.capture_id = c.capture_id) AS servers,
  (SELECT server FROM served s WHERE s.capture_id = c.capture_id ORDER BY bytes DESC, server LIMIT 1) AS busiest_server,
  (SELECT bytes FROM served s WHERE s.capture_id = c.capture_id ORDER BY bytes DESC, server LIMIT 1) AS busiest_bytes,
  (SELECT server FROM served s WHERE s.capture_id = c.capture_id ORDER BY bytes, server LIMIT 1) AS quietest_server,
  (SELECT bytes FROM served s WHERE s.capture_id = c.capture_id ORDER BY bytes, server LIMIT 1) AS quietest_bytes
FROM client c"""

_TCP_ORIENTED = oriented_packets(where="ip_proto = 6")

# Same result in DuckDB SQL: teardown kind per TCP conversation.
CONNECTION_TEARDOWN_SQL = f"""
SELECT capture_id, client_ip, client_port, server_ip, server_port,
  CASE WHEN count(*) FILTER (WHERE tcp_flags & 4 <> 0) > 0 THEN 'reset'
       WHEN bool_or(tcp_flags & 1 <> 0 AND is_up) AND bool_or(tcp_flags & 1 <> 0 AND NOT is_up) THEN 'graceful'
       ELSE 'incomplete' END AS teardown,
  count(*) FILTER (WHERE tcp_flags & 4 <> 0) AS rst_packets,
  count(*) FILTER (WHERE tcp_flags & 1 <> 0) AS fin_packets
FROM ({_TCP_ORIENTED}) GROUP BY {CONV}"""

# Same result in DuckDB SQL: flag pattern counts per TCP conversation.
TCP_FLAG_MIX_SQL = f"""
SELECT capture_id, proto AS ip_proto, client_ip, client_port, server_ip, server_port,
  count(*) FILTER (WHERE tcp_flags = 2) AS syn, count(*) FILTER (WHERE tcp_flags = 18) AS syn_ack,
  count(*) FILTER (WHERE tcp_flags = 16) AS ack, count(*) FILTER (WHERE tcp_flags = 24) AS psh_ack,
  count(*) FILTER (WHERE tcp_flags = 1) AS fin, count(*) FILTER (WHERE tcp_flags = 17) AS fin_ack,
  count(*) FILTER (WHERE tcp_flags & 4 <> 0) AS rst, count(*) FILTER (WHERE tcp_flags & 32 <> 0) AS urg
FROM ({_TCP_ORIENTED}) GROUP BY {CONV}"""

# Same result in DuckDB SQL: last upstream ACK per client and server, relative to the capture start.
FINAL_ACK_SQL = f"""
WITH o AS (SELECT capture_id, min(CAST(round(ts * 1000000) AS BIGINT)) AS origin FROM packets GROUP BY ALL)
SELECT a.capture_id, client_ip, server_ip, (max(t) - min(origin)) / 1000000.0 AS last_ack_s
FROM ({_TCP_ORIENTED}) a JOIN o USING (capture_id)
WHERE is_up AND tcp_flags & 16 <> 0
GROUP BY ALL"""

# Same result in DuckDB SQL: capture-relative time of every packet.
REBASE_CLOCK_SQL = """
SELECT capture_id, sIP, dIP, ip_len, t, (t - min(t) OVER (PARTITION BY capture_id)) / 1000000.0 AS rel_s
FROM (SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS t FROM packets)"""

# Same result in DuckDB SQL: packets and bytes per second bin, empty bins included.
PACKETS_PER_SECOND_SQL = """
WITH p AS (
  SELECT capture_id, ip_len,
    CAST(floor((CAST(round(ts * 1000000) AS BIGINT) - min(CAST(round(ts * 1000000) AS BIGINT)) OVER (PARTITION BY capture_id)) / 1000000) AS BIGINT) AS bin
  FROM packets
), c AS (SELECT capture_id, bin, count(*) AS packets, CAST(sum(ip_len) AS BIGINT) AS bytes FROM p GROUP BY ALL),
b AS (SELECT capture_id, unnest(range(0, mx + 1)) AS bin FROM (SELECT capture_id, max(bin) AS mx FROM c GROUP BY ALL))
SELECT b.capture_id, b.bin, coalesce(c.packets, 0) AS packets, coalesce(c.bytes, 0) AS bytes
FROM b LEFT JOIN c USING (capture_id, bin)"""

# Same result in DuckDB SQL: 100-bin histogram of IP lengths per capture.
PACKET_SIZE_HISTOGRAM_SQL = """
WITH b AS (SELECT capture_id, min(ip_len) AS lo, max(ip_len) AS hi, (max(ip_len) - min(ip_len)) / 100.0 AS w
           FROM packets GROUP BY ALL),
c AS (
  SELECT capture_id,
    CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((ip_len - lo) / w) AS INTEGER) + 1, 100) END AS bin, count(*) AS n
  FROM packets JOIN b USING (capture_id) WHERE ip_len IS NOT NULL GROUP BY ALL
), g AS (SELECT capture_id, lo, w, CAST(unnest(range(1, 101)) AS INTEGER) AS bin FROM b)
SELECT g.capture_id, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (capture_id, bin)"""

# Same result in DuckDB SQL: DNS packets by protocol 17 and port 53.
DNS_TRAFFIC_SQL = """
SELECT capture_id, ts, sIP, sPort, dIP, dPort, ip_len, dns_hostname, dns_ip, sPort = 53 AS is_response
FROM packets WHERE ip_proto = 17 AND (sPort = 53 OR dPort = 53)"""

# Same result in DuckDB SQL: running bytes of each directed flow.
RUNNING_BYTES_SQL = """
SELECT capture_id, sIP, sPort, dIP, dPort, ip_proto,
  row_number() OVER w AS position, t, ip_len, CAST(sum(ip_len) OVER w AS BIGINT) AS cum_bytes
FROM (SELECT *, CAST(ip_proto AS INTEGER) AS ip_proto, CAST(round(ts * 1000000) AS BIGINT) AS t FROM packets)
WINDOW w AS (PARTITION BY capture_id, sIP, sPort, dIP, dPort, ip_proto
             ORDER BY t, tcp_seq NULLS FIRST, tcp_ack NULLS FIRST, ip_len NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Same result in DuckDB SQL: position of every packet in its conversation.
INDEX_PACKETS_SQL = """
WITH p AS (
  SELECT *, CAST(ip_proto AS INTEGER) AS proto,
    sIP || ':' || coalesce(CAST(sPort AS VARCHAR), '') AS a, dIP || ':' || coalesce(CAST(dPort AS VARCHAR), '') AS b
  FROM packets
)
SELECT capture_id, proto AS ip_proto, least(a, b) AS end_a, greatest(a, b) AS end_b,
  row_number() OVER (PARTITION BY capture_id, proto, least(a, b), greatest(a, b)
    ORDER BY ts, tcp_seq NULLS FIRST, tcp_ack NULLS FIRST, ip_len NULLS FIRST, sIP NULLS FIRST, sPort NULLS FIRST) AS position,
  CAST(round(ts * 1000000) AS BIGINT) AS ts_us, ip_len
FROM p"""

# Same result in DuckDB SQL: 20-packet pieces per capture.
SEGMENT_PACKETS_SQL = """
WITH n AS (
  SELECT capture_id, ip_len, CAST(round(ts * 1000000) AS BIGINT) AS t,
    row_number() OVER (PARTITION BY capture_id
      ORDER BY ts, tcp_seq NULLS FIRST, tcp_ack NULLS FIRST, ip_len NULLS FIRST, sIP NULLS FIRST, sPort NULLS FIRST) AS num
  FROM packets
)
SELECT capture_id, CAST((num - 1) // 20 AS BIGINT) AS piece, count(*) AS packets,
  arg_min(t, num) AS first_ts_us, arg_max(t, num) AS last_ts_us, CAST(sum(ip_len) AS BIGINT) AS bytes
FROM n GROUP BY ALL"""

# Same result in DuckDB SQL: per-capture overview.
CAPTURE_OVERVIEW_SQL = """
WITH h AS (
  SELECT capture_id, count(DISTINCT host) AS hosts FROM (
    SELECT capture_id, sIP AS host FROM packets UNION ALL SELECT capture_id, dIP FROM packets)
  WHERE host IS NOT NULL GROUP BY ALL
)
SELECT capture_id, count(*) AS packets, CAST(sum(ip_len) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE ip_proto = 6) AS tcp_packets, count(*) FILTER (WHERE ip_proto = 17) AS udp_packets,
  min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT (CAST(ip_proto AS INTEGER),
      least(sIP || ':' || coalesce(CAST(sPort AS VARCHAR), ''), dIP || ':' || coalesce(CAST(dPort AS VARCHAR), '')),
      greatest(sIP || ':' || coalesce(CAST(sPort AS VARCHAR), ''), dIP || ':' || coalesce(CAST(dPort AS VARCHAR), '')))) AS conversations,
  any_value(h.hosts) AS hosts,
  count(DISTINCT lower(tls_hostname)) AS sni_names,
  count(tcp_retransmission) AS marked
FROM packets JOIN h USING (capture_id)
GROUP BY capture_id"""


# Same result in DuckDB SQL: one row per capture and minute since its first packet.
SPLIT_BY_DURATION_SQL = """
WITH p AS (SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS t FROM packets)
SELECT capture_id, (t - origin) // 60000000 AS piece, count(*) AS packets, min(t) AS first_us, max(t) AS last_us,
       CAST(sum(ip_len) AS BIGINT) AS bytes
FROM p JOIN (SELECT capture_id, min(t) AS origin FROM p GROUP BY ALL) USING (capture_id)
GROUP BY ALL"""

# Same result in DuckDB SQL: traffic between every two addresses.
HOST_CONVERSATIONS_SQL = """
WITH p AS (
  SELECT capture_id, CAST(round(ts * 1000000) AS BIGINT) AS t, ip_len, sIP <= dIP AS forth,
         least(sIP, dIP) AS host_a, greatest(sIP, dIP) AS host_b,
         coalesce(sPort, -1) AS sp, coalesce(dPort, -1) AS dp, sIP, dIP, ip_proto
  FROM packets
)
SELECT capture_id, host_a, host_b,
  count(*) FILTER (forth) AS packets_ab, CAST(coalesce(sum(ip_len) FILTER (forth), 0) AS BIGINT) AS bytes_ab,
  count(*) FILTER (NOT forth) AS packets_ba, CAST(coalesce(sum(ip_len) FILTER (NOT forth), 0) AS BIGINT) AS bytes_ba,
  count(DISTINCT CASE WHEN sIP < dIP OR (sIP = dIP AND sp <= dp) THEN (ip_proto, sp, dp) ELSE (ip_proto, dp, sp) END) AS conversations,
  min(t) AS start_us, (max(t) - min(t)) / 1e6 AS duration_s
FROM p GROUP BY ALL"""

# Same result in DuckDB SQL: traffic and distinct peers of every address, protocol and port.
PORT_ENDPOINTS_SQL = """
WITH e AS (
  SELECT capture_id, CAST(ip_proto AS INTEGER) AS ip_proto, sIP AS address, sPort AS port, dIP AS peer, TRUE AS sent, ip_len FROM packets
  UNION ALL SELECT capture_id, ip_proto, dIP, dPort, sIP, FALSE, ip_len FROM packets
)
SELECT capture_id, ip_proto, address, port,
  count(*) FILTER (sent) AS packets_sent, CAST(coalesce(sum(ip_len) FILTER (sent), 0) AS BIGINT) AS bytes_sent,
  count(*) FILTER (NOT sent) AS packets_received, CAST(coalesce(sum(ip_len) FILTER (NOT sent), 0) AS BIGINT) AS bytes_received,
  count(DISTINCT peer) AS peers
FROM e GROUP BY ALL"""

# Same result in DuckDB SQL: backlog in bits from one running sum and one running maximum per host.
SHAPER_REPLAY_SQL = f"""
WITH p AS (
  SELECT capture_id, dIP AS host, CAST(round(ts * 1000000) AS BIGINT) AS t, 8 * CAST(ip_len AS BIGINT) AS bits FROM packets WHERE {is_private('dIP')}
), s AS (
  SELECT *, sum(bits) OVER w - 25 * t AS level FROM p WINDOW w AS (PARTITION BY capture_id, host ORDER BY t, bits ROWS UNBOUNDED PRECEDING)
), b AS (
  SELECT *, level - min(level - bits) OVER (PARTITION BY capture_id, host ORDER BY t, bits ROWS UNBOUNDED PRECEDING) AS backlog FROM s
)
SELECT capture_id, host, count(*) AS packets, CAST(sum(bits) // 8 AS BIGINT) AS bytes, count(*) FILTER (backlog > 800000) AS delayed,
  avg(greatest(backlog - 800000, 0)) / 25000 AS mean_delay_ms, max(greatest(backlog - 800000, 0)) / 25000 AS max_delay_ms, max(backlog) / 8 AS needed_depth
FROM b GROUP BY ALL"""
