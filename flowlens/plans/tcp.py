"""TCP quality jobs: anchored windows and the ten per-window metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import tcp as Q
from flowlens.operators.stats import ecdf
from flowlens.plans.sqlparts import oriented_packets
from flowlens.sources.tables import PACKETS, read_table

_WINDOW_KEY = Q.KEY_OUT + ["window_no"]


def _qos(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    """Key and number of each window with the given metrics only."""
    return Q.tcp_qos(read_table(spark, data_dir, PACKETS), list(metrics)).select(*_WINDOW_KEY, *metrics)


def anchored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-second packet-anchored windows of every TCP conversation."""
    return Q.anchored_windows(read_table(spark, data_dir, PACKETS))


def tcp_qos_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten quality metrics per window."""
    return Q.tcp_qos(read_table(spark, data_dir, PACKETS), Q.QOS_METRICS)


def write_tcp_qos_windows(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the window table as Parquet partitioned by capture; fails if ``out`` exists."""
    tcp_qos_windows(spark, data_dir).write.mode("errorifexists").partitionBy("capture_id").parquet(out)


def tcp_receive_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean advertised receive window per window and direction."""
    return _qos(spark, data_dir, "rwnd_up", "rwnd_down")


def tcp_packet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean segment length per window and direction."""
    return _qos(spark, data_dir, "size_up", "size_down")


def tcp_goodput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bytes per second per window and direction."""
    return _qos(spark, data_dir, "goodput_up", "goodput_down")


def tcp_rtt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean RTT sample per window."""
    return _qos(spark, data_dir, "rtt_ms", "samples")


def tcp_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream retransmissions per window by the last-byte rule."""
    return _qos(spark, data_dir, "retransmissions")


def tcp_duplicate_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACK values seen three or more times per window and direction."""
    return _qos(spark, data_dir, "dup_acks_up", "dup_acks_down")


def tcp_handshake_rtt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server-side and client-side RTT from the handshake of every TCP conversation."""
    return Q.handshake_rtt(read_table(spark, data_dir, PACKETS))


def qos_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format numbered metric series for charting."""
    return Q.metric_series(tcp_qos_windows(spark, data_dir))


def rtt_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of per-window mean RTT."""
    return ecdf(_qos(spark, data_dir, "rtt_ms").select("rtt_ms"), "rtt_ms")


_M32 = 4294967296
_T = "t, tcp_seq NULLS FIRST, tcp_ack NULLS FIRST, ip_len NULLS FIRST, sIP NULLS FIRST"

_CHAIN = f"""
WITH RECURSIVE p AS (
  SELECT *, ip_len - ip_hdr_len AS segment_len, ip_len - ip_hdr_len - tcp_hdr_len AS payload_len,
    capture_id || '|' || client_ip || '|' || coalesce(CAST(client_port AS VARCHAR), '') || '|' || server_ip || '|'
      || coalesce(CAST(server_port AS VARCHAR), '') AS k
  FROM ({oriented_packets(where='ip_proto = 6')})
), d AS (SELECT DISTINCT k, t FROM p),
n AS (
  SELECT k, t, min(t) OVER (PARTITION BY k ORDER BY t RANGE BETWEEN 500000 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM d
), w AS (
  SELECT k, 1 AS window_no, min(t) AS start_us FROM d GROUP BY k
  UNION ALL
  SELECT w.k, w.window_no + 1, n.nxt FROM w JOIN n ON n.k = w.k AND n.t = w.start_us WHERE n.nxt IS NOT NULL
), ww AS (
  SELECT k, CAST(window_no AS BIGINT) AS window_no, start_us,
    lead(start_us) OVER (PARTITION BY k ORDER BY window_no) AS next_start_us FROM w
), keys AS (
  SELECT DISTINCT k, capture_id, client_ip, client_port, server_ip, server_port FROM p
), pw AS (
  SELECT p.*, ww.window_no FROM p ASOF LEFT JOIN ww ON p.k = ww.k AND p.t >= ww.start_us
), base AS (
  SELECT k, window_no, count(*) AS packets, CAST(sum(ip_len) AS BIGINT) AS bytes,
    avg(tcp_rwnd) FILTER (WHERE is_up) AS rwnd_up, avg(tcp_rwnd) FILTER (WHERE NOT is_up) AS rwnd_down,
    avg(segment_len) FILTER (WHERE is_up) AS size_up, avg(segment_len) FILTER (WHERE NOT is_up) AS size_down,
    coalesce(sum(payload_len) FILTER (WHERE is_up), 0) AS pay_up,
    coalesce(sum(payload_len) FILTER (WHERE NOT is_up), 0) AS pay_down
  FROM pw GROUP BY ALL
), dv AS (
  SELECT k, window_no, is_up, tcp_ack, count(*) AS c FROM pw WHERE tcp_flags IN (16, 18, 24) AND tcp_ack IS NOT NULL GROUP BY ALL
), dup AS (
  SELECT k, window_no, count(*) FILTER (WHERE is_up AND c >= 3) AS dup_acks_up,
    count(*) FILTER (WHERE NOT is_up AND c >= 3) AS dup_acks_down FROM dv GROUP BY ALL
), ev AS (
  SELECT k, CASE WHEN tcp_flags = 2 THEN (tcp_seq + 1) % {_M32} ELSE (tcp_seq + payload_len) % {_M32} END AS v,
    t, tcp_seq, tcp_ack, ip_len, sIP, NULL::BIGINT AS window_no, t AS send_t
  FROM pw WHERE is_up AND (tcp_flags = 2 OR payload_len > 0)
  UNION ALL
  SELECT k, tcp_ack, t, tcp_seq, tcp_ack, ip_len, sIP, window_no, NULL
  FROM pw WHERE NOT is_up AND tcp_flags IN (16, 18, 24) AND tcp_ack IS NOT NULL
), rs AS (
  SELECT k, window_no, t - last_value(send_t IGNORE NULLS) OVER (
      PARTITION BY k, v ORDER BY {_T} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rtt_us
  FROM ev
), rtt AS (
  SELECT k, window_no, avg(rtt_us) / 1000.0 AS rtt_ms, count(*) AS samples
  FROM rs WHERE window_no IS NOT NULL AND rtt_us IS NOT NULL GROUP BY ALL
), up AS (
  SELECT *, lag(tcp_seq) OVER (PARTITION BY k ORDER BY {_T}) AS prev_seq FROM pw WHERE is_up AND tcp_seq IS NOT NULL
), uw AS (
  SELECT *, first_value(tcp_seq) OVER (PARTITION BY k ORDER BY {_T}) + sum(
      CASE WHEN prev_seq IS NULL THEN 0
           ELSE ((tcp_seq - prev_seq + 2147483648) % {_M32} + {_M32}) % {_M32} - 2147483648 END)
    OVER (PARTITION BY k ORDER BY {_T} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq_u
  FROM up
), lb AS (
  SELECT *, last_value(CASE WHEN tcp_flags = 2 THEN 0 WHEN payload_len > 0 THEN seq_u + payload_len - 1 END IGNORE NULLS)
      OVER (PARTITION BY k ORDER BY {_T} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_byte
  FROM uw
), retx AS (
  SELECT k, window_no, count(*) AS retransmissions FROM lb
  WHERE coalesce(tcp_flags <> 2, true) AND seq_u < last_byte GROUP BY ALL
), q AS (
  SELECT keys.capture_id, keys.client_ip, keys.client_port, keys.server_ip, keys.server_port,
    ww.window_no, ww.start_us, ww.next_start_us, ww.next_start_us IS NOT NULL AS is_complete,
    base.packets, base.bytes, rwnd_up, rwnd_down, size_up, size_down,
    CASE WHEN ww.next_start_us IS NOT NULL THEN pay_up / ((ww.next_start_us - ww.start_us) / 1000000.0) END AS goodput_up,
    CASE WHEN ww.next_start_us IS NOT NULL THEN pay_down / ((ww.next_start_us - ww.start_us) / 1000000.0) END AS goodput_down,
    rtt_ms, coalesce(samples, 0) AS samples, coalesce(retransmissions, 0) AS retransmissions,
    coalesce(dup_acks_up, 0) AS dup_acks_up, coalesce(dup_acks_down, 0) AS dup_acks_down
  FROM ww JOIN keys USING (k) JOIN base USING (k, window_no) LEFT JOIN dup USING (k, window_no)
  LEFT JOIN rtt USING (k, window_no) LEFT JOIN retx USING (k, window_no)
)"""

_KEYS = "capture_id, client_ip, client_port, server_ip, server_port, window_no"

# Same result in DuckDB SQL: anchored windows.
ANCHORED_WINDOWS_SQL = _CHAIN + f" SELECT {_KEYS}, start_us, next_start_us, packets, bytes, is_complete FROM q"
# Same result in DuckDB SQL: all ten metrics per window.
TCP_QOS_WINDOWS_SQL = _CHAIN + f""" SELECT {_KEYS}, start_us, is_complete, rwnd_up, rwnd_down, size_up, size_down,
  goodput_up, goodput_down, rtt_ms, retransmissions, dup_acks_up, dup_acks_down FROM q"""
# Same result in DuckDB SQL: receive window means.
TCP_RECEIVE_WINDOW_SQL = _CHAIN + f" SELECT {_KEYS}, rwnd_up, rwnd_down FROM q"
# Same result in DuckDB SQL: segment length means.
TCP_PACKET_SIZE_SQL = _CHAIN + f" SELECT {_KEYS}, size_up, size_down FROM q"
# Same result in DuckDB SQL: goodput.
TCP_GOODPUT_SQL = _CHAIN + f" SELECT {_KEYS}, goodput_up, goodput_down FROM q"
# Same result in DuckDB SQL: RTT means.
TCP_RTT_SQL = _CHAIN + f" SELECT {_KEYS}, rtt_ms, samples FROM q"
# Same result in DuckDB SQL: retransmissions.
TCP_RETRANSMISSIONS_SQL = _CHAIN + f" SELECT {_KEYS}, retransmissions FROM q"
# Same result in DuckDB SQL: duplicate ACK values.
TCP_DUPLICATE_ACKS_SQL = _CHAIN + f" SELECT {_KEYS}, dup_acks_up, dup_acks_down FROM q"
# Same result in DuckDB SQL: long metric series.
QOS_METRIC_SERIES_SQL = _CHAIN + f""" SELECT {_KEYS}, metric, value FROM q
  UNPIVOT INCLUDE NULLS (value FOR metric IN (
    CAST(rwnd_up AS DOUBLE) AS rwnd_up, CAST(rwnd_down AS DOUBLE) AS rwnd_down, CAST(size_up AS DOUBLE) AS size_up,
    CAST(size_down AS DOUBLE) AS size_down, CAST(goodput_up AS DOUBLE) AS goodput_up,
    CAST(goodput_down AS DOUBLE) AS goodput_down, CAST(rtt_ms AS DOUBLE) AS rtt_ms,
    CAST(retransmissions AS DOUBLE) AS retransmissions, CAST(dup_acks_up AS DOUBLE) AS dup_acks_up,
    CAST(dup_acks_down AS DOUBLE) AS dup_acks_down))"""
# Same result in DuckDB SQL: RTT distribution.
RTT_CDF_SQL = _CHAIN + """, c AS (SELECT rtt_ms, count(*) AS count FROM q WHERE rtt_ms IS NOT NULL GROUP BY ALL)
  SELECT rtt_ms, count, CAST(sum(count) OVER (ORDER BY rtt_ms) AS DOUBLE) / sum(count) OVER () AS share FROM c"""


# Same result in DuckDB SQL: handshake RTT per TCP conversation.
TCP_HANDSHAKE_RTT_SQL = f"""
WITH p AS (
  SELECT *, (capture_id, client_ip, client_port, server_ip, server_port) AS k FROM ({oriented_packets(where='ip_proto = 6')})
), s AS (
  SELECT k, min((t, tcp_seq)) AS syn FROM p WHERE is_up AND tcp_flags = 2 GROUP BY k
), a AS (
  SELECT k, syn[1] AS syn_us, min((t, tcp_seq)) AS synack FROM p JOIN s USING (k)
  WHERE NOT is_up AND tcp_flags = 18 AND t >= syn[1] AND tcp_ack = (syn[2] + 1) % 4294967296 GROUP BY ALL
), d AS (
  SELECT k, min(t) AS ack_us FROM p JOIN a USING (k)
  WHERE is_up AND tcp_flags & 16 <> 0 AND t >= synack[1] AND tcp_ack = (synack[2] + 1) % 4294967296 GROUP BY k
)
SELECT k[1] AS capture_id, k[2] AS client_ip, k[3] AS client_port, k[4] AS server_ip, k[5] AS server_port, syn_us, synack[1] AS synack_us, ack_us,
  synack[1] - syn_us AS server_rtt_us, ack_us - synack[1] AS client_rtt_us
FROM a LEFT JOIN d USING (k)"""
