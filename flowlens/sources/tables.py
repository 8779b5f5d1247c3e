"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only name columns; Spark prunes the rest at the scan and pushes
filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PACKETS = "packets"
FIELD_EXPORT = "field_export"
FLOW_RECORDS = "flow_records"
RTP_PACKETS = "rtp_packets"
WLAN_FRAMES = "wlan_frames"
PLAYER_STATS = "player_stats"
OUI_VENDORS = "oui_vendors"
NET_PREFIXES = "net_prefixes"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_packets(spark: SparkSession, path: str) -> DataFrame:
    """Stored packet table: one row per captured TCP or UDP frame."""
    return spark.read.parquet(path)
