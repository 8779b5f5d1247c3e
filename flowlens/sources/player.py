"""Video player telemetry: one text sample per second of a viewing session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.net import parse_double
from flowlens.sources.text import read_named_csv

PLAYER_TEXT_COLS = [
    "session",
    "timestamp",
    "buffer_health",
    "playback_progress",
    "viewport_frames",
    "current_optimal_res",
    "state",
]


def parse_player_stats(raw: DataFrame) -> DataFrame:
    """Type telemetry: times, buffer health and progress as doubles, the rest as text.

    Text that is not a finite decimal number (``NaN``, ``12.3 s``, empty)
    becomes null.  ``current_optimal_res`` is also split at `` / `` into
    ``current_res`` and ``optimal_res``.
    """
    res = F.col("current_optimal_res")
    has_sep = F.instr(res, " / ") > 0
    return raw.select(
        "session",
        parse_double("timestamp").alias("ts"),
        parse_double("buffer_health").alias("buffer_health"),
        parse_double("playback_progress").alias("playback_progress"),
        "viewport_frames",
        "current_optimal_res",
        "state",
        F.when(has_sep, F.trim(F.substring_index(res, " / ", 1))).alias("current_res"),
        F.when(has_sep, F.trim(F.regexp_extract(res, r"^.*? / (.*)$", 1))).alias("optimal_res"),
    )


def read_player_stats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read telemetry stored as Parquet, or as CSV whose header names its columns, and type it.

    Each CSV file is a session of its own unless it has a column ``session``.
    """
    if fmt == "csv":
        raw = read_named_csv(spark, path, ", ".join(f"{c} string" for c in PLAYER_TEXT_COLS), "session")
    else:
        raw = spark.read.parquet(path)
    return parse_player_stats(raw)
