"""Continuous conversion of arriving raw field exports into the typed packet table.

The conversion is stateless, so it uses Spark's file sink, whose commit log
makes every input row land in the packet table exactly once across stops
and restarts.  Rejected rows go to a quarantine table by a second query on
the same source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.export import parse_field_export, quarantine_export
from flowlens.streaming.common import read_stream, run_to_end


def export_stream(
    spark: SparkSession,
    source: str,
    out: str,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the two queries (packets, quarantine); return them (finished when ``available_now``)."""
    schema = spark.read.parquet(source).schema
    raw = read_stream(spark, source, schema, files_per_batch)
    packets = (
        parse_field_export(raw)
        .writeStream.format("parquet")
        .partitionBy("capture_id")
        .option("checkpointLocation", os.path.join(work, "checkpoint-packets"))
        .option("path", out)
    )
    quarantine = (
        quarantine_export(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "checkpoint-quarantine"))
        .option("path", out.rstrip("/") + "_quarantine")
    )
    if available_now:
        packets, quarantine = packets.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    queries = [packets.start(), quarantine.start()]
    if available_now:
        for q in queries:
            run_to_end(q)
    return queries


def read_packet_table(spark: SparkSession, out: str) -> DataFrame:
    """The packet table written by the stream, as committed by its file sink."""
    return spark.read.parquet(out)
