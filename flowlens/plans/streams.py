"""Streaming jobs run over a data folder's tables as they arrive, then read back as their final result.

Each run gets a new work folder under ``spark.checkpoint.dir`` holding the
stream checkpoints, the job's state and its output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans import ingest, rtp, video
from flowlens.sources.tables import FIELD_EXPORT, FLOW_RECORDS, PACKETS, RTP_PACKETS, table_path
from flowlens.streaming import aggregates, chunks, export, media
from flowlens.streaming.common import work_folder


def stream_export_to_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw export as it arrives; the packet table written exactly once."""
    work = work_folder(spark, "export-to-packets")
    out = os.path.join(work, "packets")
    export.export_stream(spark, table_path(data_dir, FIELD_EXPORT), out, work)
    packets = export.read_packet_table(spark, out)
    return packets.select("capture_id", *[c for c in packets.columns if c != "capture_id"])


def stream_packet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets and bytes per capture and one-second window, maintained as packets arrive."""
    work = work_folder(spark, "packet-rates")
    out = os.path.join(work, "rates")
    aggregates.packet_rates_stream(spark, table_path(data_dir, PACKETS), out, work)
    return aggregates.packet_rates_result(spark, out)


def stream_video_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video chunks written as they close and corrected by late packets, with the open ones at the end of input."""
    work = work_folder(spark, "video-chunks")
    chunks.chunk_stream(spark, table_path(data_dir, PACKETS), work)
    return chunks.emitted_chunks(spark, work, ended=True)


def stream_external_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per external address and hour, maintained as records arrive."""
    work = work_folder(spark, "external-volume")
    out = os.path.join(work, "volume")
    aggregates.external_volume_stream(spark, table_path(data_dir, FLOW_RECORDS), out, work)
    return aggregates.external_volume_result(spark, out)


def stream_rtp_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame rate and jitter per RTP stream and frame, revised as call packets arrive."""
    work = work_folder(spark, "rtp-quality")
    media.rtp_quality_stream(spark, table_path(data_dir, RTP_PACKETS), work)
    return media.current_quality(spark, work)


# Same result in DuckDB SQL: the streamed packet table equals the batch conversion.
STREAM_EXPORT_TO_PACKETS_SQL = ingest.EXPORT_TO_PACKETS_SQL

# Same result in DuckDB SQL: packets and bytes per capture and second.
STREAM_PACKET_RATES_SQL = """
SELECT capture_id, CAST(floor(ts) AS BIGINT) AS second, count(*) AS packets, CAST(sum(ip_len) AS BIGINT) AS bytes
FROM packets GROUP BY ALL"""

# Same result in DuckDB SQL: the streamed chunks equal the batch chunks.
STREAM_VIDEO_CHUNKS_SQL = video.VIDEO_CHUNKS_SQL

# Same result in DuckDB SQL: flows and bytes per hour and external address.
STREAM_EXTERNAL_VOLUME_SQL = """
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(date_first_seen), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND regexp_full_match(trim(time_first_seen), '[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
         THEN try_strptime(trim(date_first_seen) || ' ' || trim(time_first_seen), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
         END AS first_seen,
    trim(src_ip) AS src_ip, trim(dst_ip) AS dst_ip,
    CASE WHEN regexp_full_match(trim(bytes), '[0-9]+') THEN TRY_CAST(trim(bytes) AS BIGINT)
         WHEN regexp_full_match(trim(bytes), '[0-9]+(\\.[0-9]+)?\\s*M')
         THEN CAST(round(CAST(regexp_extract(trim(bytes), '^([0-9]+(\\.[0-9]+)?)', 1) AS DECIMAL(24,6)) * 1000000) AS BIGINT)
    END AS bytes
  FROM flow_records
), e AS (
  SELECT first_seen, src_ip AS address, bytes FROM r WHERE NOT starts_with(src_ip, '10.8.')
  UNION ALL SELECT first_seen, dst_ip, bytes FROM r WHERE NOT starts_with(dst_ip, '10.8.')
)
SELECT date_trunc('hour', first_seen) AS hour, address, count(*) AS flows, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM e WHERE first_seen IS NOT NULL GROUP BY ALL"""

# Same result in DuckDB SQL: frame rate joined with jitter per stream and frame.
STREAM_RTP_QUALITY_SQL = rtp.RTP_BASE_SQL + """
SELECT jj.capture_id, jj.src_ip, jj.src_port, jj.dst_ip, jj.dst_port, jj.ssrc, jj.frame_no, fw.fps, jj.jitter_s
FROM jj JOIN fw USING (capture_id, src_ip, src_port, dst_ip, dst_port, ssrc, frame_no)"""
