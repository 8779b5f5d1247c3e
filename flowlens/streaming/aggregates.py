"""Running aggregates over arriving packets and flow records.

The aggregation state lives in the query checkpoint; every micro-batch
writes the groups it changed (update mode) into its own batch folder, and
the current result is the latest row per group.  No watermark is set by
default, so rows that arrive late are still counted in their own window;
pass ``lateness`` to bound the state when late data may be dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.flows import HOME_PREFIX, external_ends
from flowlens.sources.netflow import parse_flow_records
from flowlens.streaming.common import latest_per_key, read_batches, read_stream, run_to_end, write_batch


def _run_update(agg: DataFrame, out: str, work: str, available_now: bool):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", os.path.join(work, "checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        run_to_end(q)
    return q


def packet_rates_stream(spark: SparkSession, source: str, out: str, work: str, files_per_batch: int | None = None,
                        lateness: str | None = None, available_now: bool = True):
    """Packets and bytes per capture and one-second event-time window."""
    schema = spark.read.parquet(source).schema
    pk = read_stream(spark, source, schema, files_per_batch).select(
        "capture_id", "ip_len", F.timestamp_seconds(F.floor("ts")).alias("event_time")
    )
    if lateness:
        pk = pk.withWatermark("event_time", lateness)
    # Grouped by the column with the watermark, so that the state of old seconds is dropped.
    agg = pk.groupBy("capture_id", "event_time").agg(
        F.count(F.lit(1)).alias("packets"), F.sum(F.col("ip_len").cast("long")).alias("bytes")
    )
    seconds = agg.select("capture_id", F.unix_seconds("event_time").alias("second"), "packets", "bytes")
    return _run_update(seconds, out, work, available_now)


def packet_rates_result(spark: SparkSession, out: str) -> DataFrame:
    """Current packets and bytes per capture and second."""
    rows = read_batches(spark, out, "capture_id string, second long, packets long, bytes long")
    return latest_per_key(rows, ["capture_id", "second"])


def external_volume_stream(spark: SparkSession, source: str, out: str, work: str, files_per_batch: int | None = None,
                           internal_prefix: str = HOME_PREFIX, available_now: bool = True):
    """Flows and bytes per external address and hour of first sighting."""
    schema = spark.read.parquet(source).schema
    flows = parse_flow_records(read_stream(spark, source, schema, files_per_batch))
    ends = external_ends(flows.filter(F.col("first_seen").isNotNull()), internal_prefix)
    agg = ends.groupBy(F.date_trunc("hour", "first_seen").alias("hour"), "address").agg(
        F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")
    )
    return _run_update(agg, out, work, available_now)


def external_volume_result(spark: SparkSession, out: str) -> DataFrame:
    """Current flows and bytes per hour and external address."""
    rows = read_batches(spark, out, "hour timestamp, address string, flows long, bytes long")
    return latest_per_key(rows, ["hour", "address"])
