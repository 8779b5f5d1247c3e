"""Real-time media jobs over the RTP packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import rtp as R
from flowlens.operators.calls import call_peers as _call_peers
from flowlens.operators.scan import materialize
from flowlens.sources.rtp import STREAM_KEY, read_rtp_export
from flowlens.sources.tables import PACKETS, RTP_PACKETS, read_table

_FRAME_KEY = STREAM_KEY + ["frame_no"]


def _rtp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RTP_PACKETS)


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rtp_frames(R.unwrapped_rows(_rtp(spark, data_dir)))


def rtp_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RTP stream with packets, bytes and streams sharing its direction."""
    return R.rtp_streams(_rtp(spark, data_dir))


def rtp_payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed flow and payload-type pairs."""
    return R.rtp_payload_types(_rtp(spark, data_dir))


def frames_per_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of media frames per stream."""
    return R.frames_per_stream(_rtp(spark, data_dir))


def rtp_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, packets and size of every media frame."""
    return _frames(spark, data_dir).select(
        *_FRAME_KEY, "rtp_ts", "rtp_ts_unwrapped", "start_us", "end_us", "packets", "frame_size"
    )


def frame_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per second of every stream at each frame end."""
    return R.frame_windows(_frames(spark, data_dir)).select(*_FRAME_KEY, "end_us", "fps")


def rtp_clock_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """RTP clock advance over the second before each frame end."""
    return R.frame_windows(_frames(spark, data_dir)).select(*_FRAME_KEY, "end_us", "span")


def infer_clock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean clock advance per stream and the nearest standard clock."""
    return R.infer_clock_rate(R.frame_windows(_frames(spark, data_dir)))


def approx_clock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock rate per stream from an approximate median clock advance."""
    return R.approx_clock_rate(R.frame_windows(_frames(spark, data_dir)))


def transit_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative transit time of every frame and its change from the previous one."""
    deltas = R.transit_deltas(_frames(spark, data_dir), R.stream_clocks(_rtp(spark, data_dir)))
    return deltas.select(*_FRAME_KEY, "clock_hz", "transit_s", "delta_s")


def frame_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running interarrival jitter of every frame."""
    return R.frame_jitter(R.frame_deltas(_frames(spark, data_dir), R.stream_clocks(_rtp(spark, data_dir)))).select(*_FRAME_KEY, "delta_s", "jitter_s")


def media_bytes_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bytes per second of media time per stream."""
    rtp = _rtp(spark, data_dir)
    return R.media_bytes_per_second(R.unwrapped_rows(rtp), R.stream_clocks(rtp))


def classify_media(spark: SparkSession, data_dir: str, threshold: float = 400.0) -> DataFrame:
    """Audio or video per stream by mean frame size."""
    return R.classify_media(_frames(spark, data_dir), threshold)


def marker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame number of every RTP packet from marker bits."""
    return R.marker_frames(R.unwrapped_rows(_rtp(spark, data_dir))).withColumnRenamed("seq_u", "seq_unwrapped")


def rtp_extension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence-like or timestamp-like behaviour of each header-extension id."""
    return R.extension_profile(_rtp(spark, data_dir))


def stream_quality(rtp: DataFrame) -> DataFrame:
    """Per-stream report: packets, frames, media kind, clock, mean frame rate, jitter and losses."""
    rows = materialize(R.unwrapped_rows(rtp))
    frames = materialize(R.rtp_frames(rows))
    windows = R.frame_windows(frames)
    jitter = R.frame_jitter(R.frame_deltas(frames, R.stream_clocks(rtp)))
    pkt = rows.groupBy(*STREAM_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        (F.max("seq_u") - F.min("seq_u") + 1 - F.count_distinct("seq_u")).alias("lost"),
    )
    media = R.classify_media(frames).select(*STREAM_KEY, "frames", "media")
    clock = R.infer_clock_rate(windows).select(*STREAM_KEY, "clock_hz")
    fps = windows.groupBy(*STREAM_KEY).agg(F.avg("fps").alias("mean_fps"))
    jit = jitter.groupBy(*STREAM_KEY).agg(
        (F.max_by("jitter_s", "frame_no") * 1000.0).alias("final_jitter_ms"),
        (F.max("jitter_s") * 1000.0).alias("max_jitter_ms"),
    )
    out = pkt.join(media, STREAM_KEY).join(clock, STREAM_KEY).join(fps, STREAM_KEY).join(jit, STREAM_KEY, "left")
    return out.select(
        *STREAM_KEY, "packets", "frames", "media", "clock_hz", "mean_fps", "final_jitter_ms", "max_jitter_ms", "lost"
    )


def rtp_stream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RTP stream quality report."""
    return stream_quality(_rtp(spark, data_dir))


def write_rtp_stream_quality(spark: SparkSession, rtp_path: str, out: str) -> None:
    """Read an RTP export with its declared schema and write the quality report as Parquet."""
    stream_quality(read_rtp_export(spark, rtp_path)).write.mode("errorifexists").parquet(out)


_S = "capture_id, src_ip, src_port, dst_ip, dst_port, ssrc"
_ORD = "t, rtp_seq_num NULLS FIRST"
_P32, _H32 = 4294967296, 2147483648

RTP_BASE_SQL = f"""
WITH RECURSIVE r AS (
  SELECT *, lower(trim(rtp_ssrc_id)) AS ssrc, CAST(round(pkt_timestamp * 1000000) AS BIGINT) AS t FROM rtp_packets
  WHERE rtp_seq_num IS NOT NULL AND rtp_timestamp IS NOT NULL AND rtp_ssrc_id IS NOT NULL
), l AS (
  SELECT *, lag(rtp_timestamp) OVER (PARTITION BY {_S} ORDER BY {_ORD}) AS pts,
    lag(rtp_seq_num) OVER (PARTITION BY {_S} ORDER BY {_ORD}) AS pseq FROM r
), u AS (
  SELECT *,
    first_value(rtp_timestamp) OVER (PARTITION BY {_S} ORDER BY {_ORD}) + sum(CASE WHEN pts IS NULL THEN 0
      ELSE ((rtp_timestamp - pts + {_H32}) % {_P32} + {_P32}) % {_P32} - {_H32} END)
      OVER (PARTITION BY {_S} ORDER BY {_ORD} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_u,
    first_value(rtp_seq_num) OVER (PARTITION BY {_S} ORDER BY {_ORD}) + sum(CASE WHEN pseq IS NULL THEN 0
      ELSE ((rtp_seq_num - pseq + 32768) % 65536 + 65536) % 65536 - 32768 END)
      OVER (PARTITION BY {_S} ORDER BY {_ORD} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq_u
  FROM l
), f AS (
  SELECT {_S}, CAST(ts_u AS BIGINT) AS rtp_ts_unwrapped, arg_min(rtp_timestamp, (t, rtp_seq_num)) AS rtp_ts,
    min(t) AS start_us, max(t) AS end_us, count(*) AS packets, CAST(sum(udp_len) AS BIGINT) AS frame_size
  FROM u GROUP BY ALL
), fn AS (
  SELECT *, row_number() OVER (PARTITION BY {_S} ORDER BY rtp_ts_unwrapped) AS frame_no FROM f
), fw AS (
  SELECT *, count(*) OVER w AS fps, max(rtp_ts_unwrapped) OVER w - min(rtp_ts_unwrapped) OVER w AS span
  FROM fn WINDOW w AS (PARTITION BY {_S} ORDER BY end_us RANGE BETWEEN 1000000 PRECEDING AND CURRENT ROW)
), ck AS (
  SELECT {_S}, CAST(CASE WHEN bool_or(coalesce(trim(rtp_payload_type) = '96', false)) THEN 90000
                    WHEN bool_or(coalesce(trim(rtp_payload_type) = '111', false)) THEN 48000 END AS INTEGER) AS clock_hz
  FROM r GROUP BY ALL
), td AS (
  SELECT fn.*, ck.clock_hz,
    (end_us - first_value(end_us) OVER (PARTITION BY {_S} ORDER BY frame_no)) / 1000000.0
    - (rtp_ts_unwrapped - first_value(rtp_ts_unwrapped) OVER (PARTITION BY {_S} ORDER BY frame_no)) / ck.clock_hz AS transit_s
  FROM fn JOIN ck USING ({_S}) WHERE ck.clock_hz IS NOT NULL
), tdd AS (
  SELECT *, abs(transit_s - lag(transit_s) OVER (PARTITION BY {_S} ORDER BY frame_no)) AS delta_s,
    {_S.replace(', ', " || '|' || ").replace('src_port', 'CAST(src_port AS VARCHAR)').replace('dst_port', 'CAST(dst_port AS VARCHAR)')} AS sk
  FROM td
), jit AS (
  SELECT sk, frame_no, CAST(0.0 AS DOUBLE) AS jitter_s FROM tdd WHERE frame_no = 1
  UNION ALL
  SELECT tdd.sk, tdd.frame_no, jit.jitter_s + (tdd.delta_s - jit.jitter_s) / 16.0
  FROM jit JOIN tdd ON tdd.sk = jit.sk AND tdd.frame_no = jit.frame_no + 1
), jj AS (SELECT tdd.*, jit.jitter_s FROM tdd JOIN jit USING (sk, frame_no)),
ic AS (
  SELECT {_S}, count(*) AS frames, CAST(quantile_disc(span, 0.5) AS BIGINT) AS median_span, avg(span) AS mean_span
  FROM fw GROUP BY ALL
), icc AS (
  SELECT *, CAST(CASE
    WHEN abs(median_span - 8000) <= abs(median_span - 16000) AND abs(median_span - 8000) <= abs(median_span - 48000)
         AND abs(median_span - 8000) <= abs(median_span - 90000) THEN 8000
    WHEN abs(median_span - 16000) <= abs(median_span - 48000) AND abs(median_span - 16000) <= abs(median_span - 90000) THEN 16000
    WHEN abs(median_span - 48000) <= abs(median_span - 90000) THEN 48000 ELSE 90000 END AS INTEGER) AS clock_hz
  FROM ic
)"""

# Same result in DuckDB SQL: streams with packets and bytes.
RTP_STREAMS_SQL = RTP_BASE_SQL + f"""
SELECT {_S}, count(*) AS num_pkts, CAST(sum(udp_len) AS BIGINT) AS total_bytes,
  count(*) OVER (PARTITION BY capture_id, src_ip, src_port, dst_ip, dst_port) AS streams_in_direction
FROM r GROUP BY {_S}"""

# Same result in DuckDB SQL: distinct flow and payload-type pairs.
RTP_PAYLOAD_TYPES_SQL = """
SELECT capture_id, src_ip, src_port, dst_ip, dst_port, rtp_payload_type, count(*) AS rows
FROM rtp_packets WHERE rtp_payload_type IS NOT NULL GROUP BY ALL"""

# Same result in DuckDB SQL: frames per stream.
FRAMES_PER_STREAM_SQL = RTP_BASE_SQL + f" SELECT {_S}, count(DISTINCT rtp_timestamp) AS frames FROM r GROUP BY ALL"

# Same result in DuckDB SQL: media frames.
RTP_FRAMES_SQL = RTP_BASE_SQL + f""" SELECT {_S}, frame_no, rtp_ts, rtp_ts_unwrapped, start_us, end_us, packets, frame_size FROM fn"""

# Same result in DuckDB SQL: frame rate at each frame end.
FRAME_RATE_SQL = RTP_BASE_SQL + f" SELECT {_S}, frame_no, end_us, fps FROM fw"

# Same result in DuckDB SQL: one-second clock span at each frame end.
RTP_CLOCK_SPAN_SQL = RTP_BASE_SQL + f" SELECT {_S}, frame_no, end_us, span FROM fw"

# Same result in DuckDB SQL: clock rate inference.
INFER_CLOCK_RATE_SQL = RTP_BASE_SQL + f" SELECT {_S}, frames, median_span, mean_span, clock_hz FROM icc"

# Same result in DuckDB SQL: transit deltas.
TRANSIT_DELTAS_SQL = RTP_BASE_SQL + f" SELECT {_S}, frame_no, clock_hz, transit_s, delta_s FROM tdd"

# Same result in DuckDB SQL: running jitter.
FRAME_JITTER_SQL = RTP_BASE_SQL + f" SELECT {_S}, frame_no, delta_s, jitter_s FROM jj"

# Same result in DuckDB SQL: payload bytes per media second.
MEDIA_BYTES_PER_SECOND_SQL = RTP_BASE_SQL + f""", mb AS (
  SELECT {_S}, CAST(floor((ts_u - min(ts_u) OVER (PARTITION BY {_S})) / ck.clock_hz) AS BIGINT) AS media_second,
    udp_len - 20 - CASE WHEN coalesce(rtp_ext_flag, false) THEN 4 * (1 + coalesce(rtp_ext_len, 0)) ELSE 0 END
      - coalesce(rtp_padding_len, 0) AS payload
  FROM u JOIN ck USING ({_S}) WHERE ck.clock_hz IS NOT NULL
)
SELECT {_S}, media_second, CAST(sum(payload) AS BIGINT) AS bytes, count(*) OVER (PARTITION BY {_S}) AS seconds
FROM mb GROUP BY {_S}, media_second"""

# Same result in DuckDB SQL: audio or video per stream.
CLASSIFY_MEDIA_SQL = RTP_BASE_SQL + f""" SELECT {_S}, count(*) AS frames, avg(frame_size) AS mean_frame_size,
  CASE WHEN avg(frame_size) >= 400 THEN 'video' ELSE 'audio' END AS media FROM fn GROUP BY ALL"""

# Same result in DuckDB SQL: marker-bit frame numbers.
MARKER_FRAMES_SQL = RTP_BASE_SQL + f""", mk AS (SELECT DISTINCT {_S}, seq_u FROM u WHERE rtp_marker)
SELECT {_S}, rtp_seq_num, CAST(seq_u AS BIGINT) AS seq_unwrapped,
  (SELECT count(*) FROM mk WHERE mk.capture_id = u.capture_id AND mk.src_ip = u.src_ip AND mk.src_port = u.src_port
     AND mk.dst_ip = u.dst_ip AND mk.dst_port = u.dst_port AND mk.ssrc = u.ssrc AND mk.seq_u < u.seq_u) AS frame_no
FROM u"""

# Same result in DuckDB SQL: per-stream quality report.
RTP_STREAM_QUALITY_SQL = RTP_BASE_SQL + f"""
SELECT p.capture_id, p.src_ip, p.src_port, p.dst_ip, p.dst_port, p.ssrc, p.packets, m.frames,
  CASE WHEN m.mfs >= 400 THEN 'video' ELSE 'audio' END AS media, icc.clock_hz, m.mean_fps,
  j.final_jitter_ms, j.max_jitter_ms, p.lost
FROM (SELECT {_S}, count(*) AS packets, CAST(max(seq_u) - min(seq_u) + 1 - count(DISTINCT seq_u) AS BIGINT) AS lost
      FROM u GROUP BY ALL) p
JOIN (SELECT {_S}, count(*) AS frames, avg(frame_size) AS mfs, avg(fps) AS mean_fps FROM fw GROUP BY ALL) m USING ({_S})
JOIN icc USING ({_S})
LEFT JOIN (SELECT {_S}, arg_max(jitter_s, frame_no) * 1000.0 AS final_jitter_ms, max(jitter_s) * 1000.0 AS max_jitter_ms
           FROM jj GROUP BY ALL) j USING ({_S})"""

# Same result in DuckDB SQL: header-extension profile.
RTP_EXTENSION_PROFILE_SQL = """
WITH e AS (
  SELECT capture_id, src_ip, src_port, dst_ip, dst_port, CAST(round(pkt_timestamp * 1000000) AS BIGINT) AS t,
    rtp_seq_num, x.e.id AS id, octet_length(x.e.value) AS len,
    CASE WHEN octet_length(x.e.value) BETWEEN 1 AND 8 THEN CAST(('0x' || hex(x.e.value)) AS HUGEINT) END AS v
  FROM rtp_packets, unnest(rtp_extensions) AS x(e) WHERE rtp_ssrc_id IS NOT NULL
), s AS (
  SELECT *, lag(v) OVER (PARTITION BY capture_id, src_ip, src_port, dst_ip, dst_port, id ORDER BY t, rtp_seq_num NULLS FIRST) AS pv
  FROM e
), st AS (
  SELECT *, CASE WHEN pv IS NOT NULL AND v IS NOT NULL
    THEN ((v - pv) % (CAST(1 AS HUGEINT) << (8 * len)) + (CAST(1 AS HUGEINT) << (8 * len))) % (CAST(1 AS HUGEINT) << (8 * len)) END AS step
  FROM s
), a AS (
  SELECT capture_id, src_ip, src_port, dst_ip, dst_port, id, count(*) AS elements, count(step) AS steps,
    CASE WHEN count(step) > 0 THEN count(*) FILTER (WHERE step = 1) / count(step) END AS share_one,
    CASE WHEN count(step) > 0 THEN count(*) FILTER (WHERE step > 0 AND step < (CAST(1 AS HUGEINT) << (8 * len - 1))) / count(step) END AS share_positive
  FROM st GROUP BY ALL
)
SELECT *, CASE WHEN share_one >= 0.9 THEN 'sequence' WHEN share_positive >= 0.9 THEN 'timestamp' ELSE 'other' END AS kind FROM a"""


def call_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint pairs of calls, relays and STUN servers included, with their media, control traffic and what the packet table knows of each peer."""
    return _call_peers(_rtp(spark, data_dir), read_table(spark, data_dir, PACKETS))
