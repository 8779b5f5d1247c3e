"""Live frame rate and jitter per RTP stream while call packets stream in.

Each micro-batch appends its RTP rows to the job's row table and recomputes,
for the streams it touched, the frames, the one-second frame rate and the
jitter recurrence from all rows seen so far, with the batch operators.  The
result of a stream is the one written by the latest batch that touched it,
so late rows revise earlier frames until the input ends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import rtp as R
from flowlens.operators.scan import release_shared
from flowlens.sources.rtp import STREAM_KEY, has_rtp_header, ssrc_text
from flowlens.streaming.common import read_batches, read_stream, run_to_end, write_batch

RESULT_DDL = (
    "capture_id string, src_ip string, src_port long, dst_ip string, dst_port long, ssrc string, "
    "frame_no long, fps long, jitter_s double"
)


def stream_frames(rtp: DataFrame) -> DataFrame:
    """Frame rate and jitter of every frame of every stream that has a clock."""
    frames = R.rtp_frames(R.unwrapped_rows(rtp))
    rate = R.frame_windows(frames).select(*STREAM_KEY, "frame_no", "fps")
    jitter = R.frame_jitter(R.frame_deltas(frames, R.stream_clocks(rtp))).select(*STREAM_KEY, "frame_no", "jitter_s")
    return jitter.join(rate, STREAM_KEY + ["frame_no"]).select(*STREAM_KEY, "frame_no", "fps", "jitter_s")


def _step(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, schema) -> None:
    rows_dir, out_dir = os.path.join(folder, "rows"), os.path.join(folder, "results")
    batch.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch_id={batch_id}"))
    seen = spark.read.schema(schema).parquet(rows_dir).filter(F.col("batch_id") <= batch_id)
    touched = batch.filter(has_rtp_header()).select(
        "capture_id", "src_ip", "src_port", "dst_ip", "dst_port", ssrc_text().alias("ssrc")
    ).distinct()
    rows = seen.withColumn("ssrc", ssrc_text()).join(touched, STREAM_KEY, "left_semi").drop("ssrc", "batch_id")
    write_batch(stream_frames(rows), out_dir, batch_id)
    release_shared()


def rtp_quality_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Start the live frame-rate and jitter job over the RTP packet files of ``source``."""
    schema = spark.read.parquet(source).schema
    rows_schema = schema.add("batch_id", "long")
    stream = read_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        _step(spark, batch, batch_id, folder, rows_schema)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        run_to_end(q)
    return q


def current_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream, the frames written by the latest batch that touched it."""
    rows = read_batches(spark, os.path.join(folder, "results"), RESULT_DDL)
    newest = Window.partitionBy(*STREAM_KEY)
    latest = rows.withColumn("_m", F.max("batch_id").over(newest)).filter(F.col("batch_id") == F.col("_m"))
    return latest.drop("_m", "batch_id")
