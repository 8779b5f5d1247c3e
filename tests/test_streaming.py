"""Streaming jobs: input arriving in several files, with a stop and restart, ends equal to the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from flowlens.operators.video import CHUNK_COLS, detect_chunks
from flowlens.plans import ingest, streams, video
from flowlens.streaming import aggregates, chunks, export, media


def _split(src: str, parts: int) -> tuple[str, str]:
    """Copy a table into ``parts`` files of consecutive rows; return the folder and the file names in order."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="arrive-")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return folder, names


def _arrive(names, folder, upto):
    """Expose the first ``upto`` files in ``folder`` through hard links made for this test."""
    for n in names[:upto]:
        target = os.path.join(folder, os.path.basename(n))
        if not os.path.exists(target):
            os.link(n, target)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-work-")


def _staged(src, parts=4):
    """Split ``src`` into files and give an empty landing folder where they arrive one by one."""
    _, names = _split(src, parts)
    landing = tempfile.mkdtemp(prefix="landing-")
    return names, landing


def test_export_stream_restart_exactly_once(spark, sf_dir, work):
    names, landing = _staged(os.path.join(sf_dir, "field_export.parquet"))
    out = os.path.join(work, "packets")
    _arrive(names, landing, 2)
    export.export_stream(spark, landing, out, work, files_per_batch=1)
    _arrive(names, landing, 4)
    export.export_stream(spark, landing, out, work, files_per_batch=1)
    assert_same_rows(export.read_packet_table(spark, out), sf_dir, ingest.EXPORT_TO_PACKETS_SQL)


def test_packet_rates_stream_restart(spark, sf_dir, work):
    names, landing = _staged(os.path.join(sf_dir, "packets.parquet"))
    out = os.path.join(work, "rates")
    _arrive(names, landing, 1)
    aggregates.packet_rates_stream(spark, landing, out, work, files_per_batch=1)
    _arrive(names, landing, 4)
    aggregates.packet_rates_stream(spark, landing, out, work, files_per_batch=1)
    assert_same_rows(aggregates.packet_rates_result(spark, out), sf_dir, streams.STREAM_PACKET_RATES_SQL)


def test_external_volume_stream_restart(spark, sf_dir, work):
    names, landing = _staged(os.path.join(sf_dir, "flow_records.parquet"), 3)
    out = os.path.join(work, "volume")
    _arrive(names, landing, 2)
    aggregates.external_volume_stream(spark, landing, out, work, files_per_batch=1)
    _arrive(names, landing, 3)
    aggregates.external_volume_stream(spark, landing, out, work, files_per_batch=1)
    assert_same_rows(aggregates.external_volume_result(spark, out), sf_dir, streams.STREAM_EXTERNAL_VOLUME_SQL)


def test_video_chunk_stream_restart(spark, sf_dir, work):
    names, landing = _staged(os.path.join(sf_dir, "packets.parquet"), 5)
    _arrive(names, landing, 3)
    chunks.chunk_stream(spark, landing, work, files_per_batch=1)
    assert not chunks.emitted_chunks(spark, work).isEmpty()
    _arrive(names, landing, 5)
    chunks.chunk_stream(spark, landing, work, files_per_batch=1)
    assert_same_rows(chunks.emitted_chunks(spark, work, ended=True), sf_dir, video.VIDEO_CHUNKS_SQL)


def test_rtp_quality_stream_revises_to_batch_result(spark, sf_dir, work):
    names, landing = _staged(os.path.join(sf_dir, "rtp_packets.parquet"), 3)
    _arrive(names, landing, 1)
    media.rtp_quality_stream(spark, landing, work, files_per_batch=1)
    _arrive(names, landing, 3)
    media.rtp_quality_stream(spark, landing, work, files_per_batch=1)
    assert_same_rows(media.current_quality(spark, work), sf_dir, streams.STREAM_RTP_QUALITY_SQL)


def _video(spark, requests, responses, capture="example.pcap"):
    """A made-up video conversation: 70 responses after each of ``responses``, times in seconds."""
    from test_worked_examples import PACKET_SCHEMA, _packet

    rows = [_packet(t * 1000, True, 1200) for t in requests]
    rows += [_packet(t * 1000 + 5 + k, False, 1400) for t in responses for k in range(70)]
    return spark.createDataFrame(rows, PACKET_SCHEMA).withColumn("capture_id", F.lit(capture))


def test_late_packets_correct_written_chunks(spark, work):
    """Packets that are days late add to a chunk, split one and start one; other conversations stay as they are."""
    batches = [
        _video(spark, range(0, 60, 10), range(0, 60, 10)).union(_video(spark, [0, 9], [0], "idle.pcap")),
        _video(spark, [4 * 86_400], [4 * 86_400]),
        _video(spark, [35], [21, 36]),  # within the chunks of 20 and 30
        _video(spark, [], [200_000]),  # long after the last request before it
        _video(spark, [-50], []),
    ]
    landing, seen = tempfile.mkdtemp(prefix="landing-"), None
    for i, batch in enumerate(batches):
        batch.write.parquet(os.path.join(landing, f"part-{i}"))
        chunks.chunk_stream(spark, os.path.join(landing, "*"), work)
        seen = batch if seen is None else seen.union(batch)
        for ended in (True, False):
            found = sorted(tuple(r) for r in chunks.emitted_chunks(spark, work, ended).collect())
            whole = sorted(tuple(r) for r in detect_chunks(seen).select(*CHUNK_COLS).collect())
            last = {r[0]: max(w[7] for w in whole if w[0] == r[0]) for r in whole}
            assert found == [r for r in whole if ended or r[0] == "idle.pcap" or r[7] < last[r[0]]]
    written = spark.read.parquet(os.path.join(work, "requests")).filter("conversation like '%idle%'")
    assert [r["batch_id"] for r in written.select("batch_id").distinct().collect()] == [0]


def test_bounded_lateness_drops_old_state(spark, tmp_path):
    source = str(tmp_path / "packets")
    for hour in range(4):  # made up: one packet in each of 50 seconds, an hour apart
        rows = spark.range(50).select(F.lit("a").alias("capture_id"), (F.col("id") + 1_772_000_000 + 3600.5 * hour).alias("ts"), F.lit(100).alias("ip_len"))
        rows.coalesce(1).write.mode("append").parquet(source)
    work, out = str(tmp_path / "work"), str(tmp_path / "rates")
    query = aggregates.packet_rates_stream(spark, source, out, work, files_per_batch=1, lateness="10 seconds")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 150
    assert aggregates.packet_rates_result(spark, out).agg(F.sum("packets")).first()[0] == 200
