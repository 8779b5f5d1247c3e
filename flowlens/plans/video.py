"""Video jobs: chunk tables, chunk gaps, chunk distributions and player states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.recognition import recognise_service
from flowlens.operators.resolution import label_chunks, resolution_model
from flowlens.operators.sessions import viewing_sessions
from flowlens.operators.stats import ecdf_long
from flowlens.operators.video import chunk_interarrivals as _chunk_gaps
from flowlens.operators.video import detect_chunks
from flowlens.operators.video import player_states as _player_states
from flowlens.plans.names import VIDEO_DOMAIN_SUFFIX
from flowlens.plans.sqlparts import CONV, T_ORDER, oriented_packets
from flowlens.sources.player import parse_player_stats
from flowlens.sources.tables import PACKETS, PLAYER_STATS, read_table


def video_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept video chunk of every conversation, TCP or UDP."""
    return detect_chunks(read_table(spark, data_dir, PACKETS)).drop("req_idx")


def write_video_chunks(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the chunk table as Parquet, partitioned by capture; fails if ``out`` exists."""
    video_chunks(spark, data_dir).write.mode("errorifexists").partitionBy("capture_id").parquet(out)


def chunk_interarrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest gap between consecutive responses of each kept chunk."""
    return _chunk_gaps(read_table(spark, data_dir, PACKETS))


def chunk_metric_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of chunk size, first-byte delay, download time and duration."""
    chunks = detect_chunks(read_table(spark, data_dir, PACKETS))
    return ecdf_long(chunks, ["size", "ttfb_us", "download_us", "duration_us"])


def resolution_from_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution predicted for every labelled chunk by a model trained on part of the conversations."""
    chunks = detect_chunks(read_table(spark, data_dir, PACKETS))
    stats = parse_player_stats(read_table(spark, data_dir, PLAYER_STATS))
    return resolution_model(label_chunks(chunks, stats))


def player_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time each distinct player state was seen in each viewing session."""
    return _player_states(parse_player_stats(read_table(spark, data_dir, PLAYER_STATS)))


def recognise_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which conversations carry video, told from packet sizes, directions and times where names are hidden."""
    return recognise_service(read_table(spark, data_dir, PACKETS), VIDEO_DOMAIN_SUFFIX)


def viewing_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stalls, buffer and resolution of every viewing session beside the video chunks of its capture."""
    return viewing_sessions(parse_player_stats(read_table(spark, data_dir, PLAYER_STATS)), read_table(spark, data_dir, PACKETS))


_CHUNK_ROWS = f"""
WITH r AS (
  SELECT *, sum(CASE WHEN is_req THEN 1 ELSE 0 END) OVER (
           PARTITION BY {CONV} ORDER BY {T_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS req_idx
  FROM (SELECT *, is_up AND ip_len > 1000 AS is_req, NOT is_up AND ip_len > 300 AS is_resp
        FROM ({oriented_packets()}))
  WHERE is_req OR is_resp
), s AS (
  SELECT {CONV}, req_idx,
         min(CASE WHEN is_req THEN t END) AS request_us,
         count(*) FILTER (WHERE is_resp) AS packets,
         CAST(sum(CASE WHEN is_resp THEN ip_len END) AS BIGINT) AS size,
         min(CASE WHEN is_resp THEN t END) AS first_us,
         max(CASE WHEN is_resp THEN t END) AS last_us
  FROM r WHERE req_idx > 0 GROUP BY ALL
), n AS (
  SELECT *, lead(request_us) OVER (PARTITION BY {CONV} ORDER BY req_idx) AS next_us FROM s
), k AS (
  SELECT *, row_number() OVER (PARTITION BY {CONV} ORDER BY req_idx) AS chunk_no
  FROM n WHERE packets > 0 AND size >= 80000
)"""

# Same result in DuckDB SQL: every kept video chunk, per conversation, in DuckDB SQL.
VIDEO_CHUNKS_SQL = (
    _CHUNK_ROWS
    + """
SELECT capture_id, proto AS ip_proto, client_ip, client_port, server_ip, server_port, chunk_no,
       request_us, size, packets, first_us - request_us AS ttfb_us, last_us - first_us AS download_us,
       coalesce(next_us, last_us) - request_us AS duration_us
FROM k"""
)

# Same result in DuckDB SQL: gaps between consecutive responses of each kept chunk.
CHUNK_INTERARRIVALS_SQL = (
    _CHUNK_ROWS
    + f""", g AS (
  SELECT {CONV}, req_idx,
         t - lag(t) OVER (PARTITION BY {CONV}, req_idx ORDER BY {T_ORDER}) AS gap
  FROM r WHERE is_resp AND req_idx > 0
)
SELECT k.capture_id, k.proto AS ip_proto, k.client_ip, k.client_port, k.server_ip, k.server_port, k.chunk_no,
       count(g.gap) AS gaps, min(g.gap) AS min_gap_us, max(g.gap) AS max_gap_us
FROM k JOIN g USING ({CONV}, req_idx)
GROUP BY ALL"""
)

# Same result in DuckDB SQL: distribution of the four chunk metrics.
CHUNK_METRIC_CDF_SQL = (
    _CHUNK_ROWS
    + """, m AS (
  SELECT 'size' AS metric, size AS value FROM k
  UNION ALL SELECT 'ttfb_us', first_us - request_us FROM k
  UNION ALL SELECT 'download_us', last_us - first_us FROM k
  UNION ALL SELECT 'duration_us', coalesce(next_us, last_us) - request_us FROM k
), c AS (SELECT metric, value, count(*) AS count FROM m GROUP BY ALL)
SELECT metric, value, count,
       CAST(sum(count) OVER (PARTITION BY metric ORDER BY value) AS DOUBLE)
         / sum(count) OVER (PARTITION BY metric) AS share
FROM c"""
)

# Same result in DuckDB SQL: first sighting of each distinct player state.
PLAYER_STATES_SQL = """
WITH s AS (
  SELECT session, viewport_frames, current_optimal_res, state,
    CASE WHEN regexp_full_match(trim(timestamp), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(timestamp) AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(trim(buffer_health), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(buffer_health) AS DOUBLE) END AS buffer_health,
    CASE WHEN regexp_full_match(trim(playback_progress), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(playback_progress) AS DOUBLE) END AS playback_progress
  FROM player_stats
)
SELECT session, viewport_frames, current_optimal_res, buffer_health, state, playback_progress,
       min(ts) AS first_ts, count(*) AS samples
FROM s GROUP BY ALL"""


NUMBER_SQL = """CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"""

# Same result in DuckDB SQL: one row per viewing session.
VIEWING_SESSION_REPORT_SQL = (
    _CHUNK_ROWS
    + f""", d AS (
  SELECT DISTINCT session, {NUMBER_SQL.format(c='timestamp')} AS ts, {NUMBER_SQL.format(c='buffer_health')} AS health,
    {NUMBER_SQL.format(c='playback_progress')} AS progress, viewport_frames, current_optimal_res, state
  FROM player_stats
), q AS (
  SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS t,
    CASE WHEN contains(current_optimal_res, ' / ') THEN trim(split_part(current_optimal_res, ' / ', 1)) END AS res
  FROM d WHERE ts IS NOT NULL
), h AS (
  SELECT session, t, health <= 0 AS stalled, lag(health <= 0, 1, FALSE) OVER w AS before, lead(t) OVER w AS next
  FROM q WHERE health IS NOT NULL WINDOW w AS (PARTITION BY session ORDER BY t, health, res NULLS FIRST)
), st AS (
  SELECT session, count(*) FILTER (NOT before) AS stalls, sum(coalesce(next - t, 0)) / 1e6 AS stall_s FROM h WHERE stalled GROUP BY ALL
), sw AS (
  SELECT session, count(*) AS switches FROM (
    SELECT session, res, lag(res) OVER (PARTITION BY session ORDER BY t, health NULLS FIRST, res) AS before FROM q WHERE res IS NOT NULL
  ) WHERE res <> before GROUP BY ALL
), ch AS (
  SELECT capture_id AS session, count(*) AS chunks, CAST(sum(size) AS BIGINT) AS chunk_bytes, avg(first_us - request_us) / 1e3 AS mean_ttfb_ms
  FROM k GROUP BY ALL
), t AS (
  SELECT session, count(*) AS samples, min(t) AS start_us, (max(t) - min(t)) / 1e6 AS watch_s, avg(health) AS mean_buffer_s FROM q GROUP BY ALL
)
SELECT session, samples, start_us, watch_s, coalesce(stalls, 0) AS stalls, coalesce(stall_s, 0.0) AS stall_s, mean_buffer_s,
       coalesce(switches, 0) AS switches, coalesce(chunks, 0) AS chunks, coalesce(chunk_bytes, 0) AS chunk_bytes, mean_ttfb_ms
FROM t LEFT JOIN st USING (session) LEFT JOIN sw USING (session) LEFT JOIN ch USING (session)"""
)
