"""RTP field exports: UDP packets of real-time calls with RTP header fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.net import epoch_us, parse_int
from flowlens.sources.text import read_named_csv

# Declared schema of a stored RTP export.
RTP_SCHEMA = (
    "capture_id string, pkt_timestamp double, src_ip string, src_port bigint, dst_ip string, dst_port bigint, "
    "ip_len int, ip_hdr_len tinyint, udp_len bigint, rtp_seq_num int, rtp_timestamp bigint, rtp_ssrc_id string, "
    "rtp_payload_type string, rtp_marker boolean, rtp_ext_flag boolean, rtp_ext_len int, rtp_padding_len smallint, "
    "rtp_extensions array<struct<id:int,value:binary>>"
)
STREAM_KEY = ["capture_id", "src_ip", "src_port", "dst_ip", "dst_port", "ssrc"]
DIRECTION_KEY = ["capture_id", "src_ip", "src_port", "dst_ip", "dst_port"]


def has_rtp_header() -> Column:
    """Rows carrying an RTP header: sequence, timestamp and SSRC all present (not STUN or RTCP)."""
    return F.col("rtp_seq_num").isNotNull() & F.col("rtp_timestamp").isNotNull() & F.col("rtp_ssrc_id").isNotNull()


def ssrc_text(col="rtp_ssrc_id") -> Column:
    """SSRC hex text trimmed and lower-cased, ``0x`` prefix kept."""
    return F.lower(F.trim(F.col(col)))


def rtp_payload_bytes() -> Column:
    """UDP payload minus the RTP header, header extension and padding; null options count as 0."""
    ext = F.when(
        F.coalesce(F.col("rtp_ext_flag"), F.lit(False)),
        F.lit(4) * (F.lit(1) + F.coalesce(F.col("rtp_ext_len"), F.lit(0))),
    ).otherwise(F.lit(0))
    return F.col("udp_len") - F.lit(20) - ext - F.coalesce(F.col("rtp_padding_len"), F.lit(0))


def rtp_rows(rtp: DataFrame) -> DataFrame:
    """RTP rows of an export with the stream key columns ``ssrc`` and integer time ``t``."""
    return rtp.filter(has_rtp_header()).withColumns({"ssrc": ssrc_text(), "t": epoch_us("pkt_timestamp")})


def type_rtp_export(rtp: DataFrame) -> DataFrame:
    """Canonical RTP packet columns, keeping only rows with an RTP header."""
    return rtp.filter(has_rtp_header()).select(
        "capture_id",
        epoch_us("pkt_timestamp").alias("ts_us"),
        "src_ip",
        F.col("src_port").cast("int").alias("src_port"),
        "dst_ip",
        F.col("dst_port").cast("int").alias("dst_port"),
        F.col("udp_len").cast("int").alias("udp_len"),
        F.col("rtp_seq_num").alias("rtp_seq"),
        F.col("rtp_timestamp").alias("rtp_ts"),
        ssrc_text().alias("rtp_ssrc"),
        parse_int("rtp_payload_type").alias("rtp_payload_type"),
        "rtp_marker",
        "rtp_ext_flag",
        F.col("rtp_padding_len").cast("int").alias("rtp_padding_len"),
        rtp_payload_bytes().cast("int").alias("payload_len"),
    )


def read_rtp_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an RTP export with its declared schema: Parquet, or CSV whose header names the columns it has."""
    if fmt == "csv":
        flat, extensions = RTP_SCHEMA.split(", rtp_extensions ")
        return read_named_csv(spark, path, flat, "capture_id").withColumn("rtp_extensions", F.lit(None).cast(extensions))
    return spark.read.schema(RTP_SCHEMA).parquet(path)
