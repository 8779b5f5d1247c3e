"""Retransmission and drop-timing jobs over the stored packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import drops as D
from flowlens.operators.stats import ecdf
from flowlens.sources.tables import PACKETS, read_table


def _pkts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PACKETS)


def retransmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marked share of TCP packets and of data segments per capture."""
    return D.retransmission_rate(_pkts(spark, data_dir))


def sequence_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets per TCP sequence number of each directed flow."""
    return D.sequence_repeats(_pkts(spark, data_dir))


def collapse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data sequence number with earliest time and mark."""
    return D.collapse_segments(_pkts(spark, data_dir))


def drop_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated drop time of every retransmitted segment."""
    return D.drop_timing(D.collapse_segments(_pkts(spark, data_dir))).drop("seq_u")


def inferred_drop_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated drop times with retransmissions told by sequence numbers, for captures without a dissector's marks."""
    return D.drop_timing(D.collapse_segments(D.infer_retransmissions(_pkts(spark, data_dir)))).drop("seq_u")


def high_water_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TCP data packet, and whether its sequence number was sent before in its flow."""
    return D.marked_packets(_pkts(spark, data_dir))


def drop_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal and gap of every drop in its flow."""
    return D.drop_gaps(D.drop_timing(D.collapse_segments(_pkts(spark, data_dir))))


def drop_gap_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of gaps between consecutive drops."""
    return ecdf(drop_gaps(spark, data_dir).select("gap_us"), "gap_us")


_FLOW = "capture_id, sIP, sPort, dIP, dPort"
_SEGMENTS = f"""
  SELECT {_FLOW}, tcp_seq, min(CAST(round(ts * 1000000) AS BIGINT)) AS first_us, count(*) AS copies,
    bool_or(tcp_retransmission IS NOT NULL) AS marked
  FROM packets WHERE ip_proto = 6 AND ip_len - ip_hdr_len - tcp_hdr_len > 0 GROUP BY ALL
"""
_DROPS = f"""
WITH s AS ({_SEGMENTS}),
l AS (SELECT *, lag(tcp_seq) OVER (PARTITION BY {_FLOW} ORDER BY first_us, tcp_seq) AS prev FROM s WHERE tcp_seq IS NOT NULL),
u AS (
  SELECT *, first_value(tcp_seq) OVER (PARTITION BY {_FLOW} ORDER BY first_us, tcp_seq) + sum(
      CASE WHEN prev IS NULL THEN 0 ELSE ((tcp_seq - prev + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END)
    OVER (PARTITION BY {_FLOW} ORDER BY first_us, tcp_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq_u
  FROM l
  UNION ALL SELECT *, NULL, NULL FROM s WHERE tcp_seq IS NULL
), nb AS (
  SELECT *,
    last_value(CASE WHEN NOT marked AND seq_u IS NOT NULL THEN first_us END IGNORE NULLS) OVER (
      PARTITION BY {_FLOW} ORDER BY seq_u NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us,
    first_value(CASE WHEN NOT marked AND seq_u IS NOT NULL THEN first_us END IGNORE NULLS) OVER (
      PARTITION BY {_FLOW} ORDER BY seq_u NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after_us
  FROM u
), d AS (
  SELECT {_FLOW}, tcp_seq, seq_u, CASE WHEN seq_u IS NOT NULL THEN (before_us + after_us) / 2.0 END AS drop_us
  FROM nb WHERE marked
), g AS (
  SELECT {_FLOW}, tcp_seq, drop_us,
    row_number() OVER (PARTITION BY {_FLOW} ORDER BY drop_us NULLS FIRST, seq_u NULLS FIRST) AS ordinal,
    drop_us - lag(drop_us) OVER (PARTITION BY {_FLOW} ORDER BY drop_us NULLS FIRST, seq_u NULLS FIRST) AS gap_us
  FROM d
)"""

# Same result in DuckDB SQL: marked shares per capture.
RETRANSMISSION_RATE_SQL = f"""
WITH p AS (SELECT capture_id, count(*) AS packets, count(tcp_retransmission) AS marked FROM packets WHERE ip_proto = 6 GROUP BY ALL),
s AS (
  SELECT capture_id, count(*) AS segments, count(*) FILTER (WHERE m) AS marked_segments FROM (
    SELECT {_FLOW}, tcp_seq, bool_or(tcp_retransmission IS NOT NULL) AS m FROM packets
    WHERE ip_proto = 6 AND ip_len - ip_hdr_len - tcp_hdr_len > 0 GROUP BY ALL) GROUP BY ALL
)
SELECT p.capture_id, packets, marked, CASE WHEN packets > 0 THEN marked / packets END AS packet_ratio,
  coalesce(segments, 0) AS segments, coalesce(marked_segments, 0) AS marked_segments,
  CASE WHEN segments > 0 THEN marked_segments / segments END AS segment_ratio
FROM p LEFT JOIN s USING (capture_id)"""

# Same result in DuckDB SQL: packets per sequence number.
SEQUENCE_REPEATS_SQL = f"""
SELECT {_FLOW}, tcp_seq, count(*) AS packets, count(tcp_retransmission) AS marked
FROM packets WHERE ip_proto = 6 GROUP BY ALL"""

# Same result in DuckDB SQL: collapsed data segments.
COLLAPSE_SEGMENTS_SQL = _SEGMENTS

# Same result in DuckDB SQL: estimated drop times.
DROP_TIMING_SQL = _DROPS + f" SELECT {_FLOW}, tcp_seq, drop_us FROM d"

# Data packets, marked where they start below the highest byte sent before in their flow.
INFERRED_SQL = f"""
  SELECT * REPLACE (CASE WHEN start < max(start + ip_len - ip_hdr_len - tcp_hdr_len) OVER (
      PARTITION BY {_FLOW} ORDER BY t, tcp_seq NULLS FIRST, tcp_ack NULLS FIRST, ip_len ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 1 END
    AS tcp_retransmission)
  FROM (
    SELECT *, CASE WHEN tcp_seq IS NOT NULL THEN first_value(tcp_seq) OVER w + sum(
      CASE WHEN prev IS NULL THEN 0 ELSE ((tcp_seq - prev + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END)
      OVER w END AS start
    FROM (
      SELECT *, lag(tcp_seq) OVER (PARTITION BY {_FLOW}, tcp_seq IS NULL ORDER BY t, tcp_seq) AS prev
      FROM (SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS t FROM packets)
      WHERE ip_proto = 6 AND ip_len - ip_hdr_len - tcp_hdr_len > 0)
    WINDOW w AS (PARTITION BY {_FLOW}, tcp_seq IS NULL ORDER BY t, tcp_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

# Same result in DuckDB SQL: estimated drop times from inferred retransmissions.
INFERRED_DROP_TIMING_SQL = _DROPS.replace("FROM packets", f"FROM ({INFERRED_SQL})") + f" SELECT {_FLOW}, tcp_seq, drop_us FROM d"

# Same result in DuckDB SQL: data packets with inferred marks.
HIGH_WATER_RETRANSMISSIONS_SQL = f"""
SELECT {_FLOW}, tcp_seq, t AS t_us, ip_len - ip_hdr_len - tcp_hdr_len AS payload, tcp_retransmission IS NOT NULL AS retransmitted
FROM ({INFERRED_SQL}) WHERE tcp_seq IS NOT NULL"""

# Same result in DuckDB SQL: drop ordinals and gaps.
DROP_GAPS_SQL = _DROPS + " SELECT * FROM g"

# Same result in DuckDB SQL: distribution of drop gaps.
DROP_GAP_CDF_SQL = _DROPS + """, c AS (SELECT gap_us, count(*) AS count FROM g WHERE gap_us IS NOT NULL GROUP BY ALL)
SELECT gap_us, count, CAST(sum(count) OVER (ORDER BY gap_us) AS DOUBLE) / sum(count) OVER () AS share FROM c"""
