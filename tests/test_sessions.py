"""Viewing sessions, traffic over time and pieces of captures, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from test_worked_examples import PACKET_SCHEMA, _packet

from flowlens.operators import flows, sessions, traffic
from flowlens.sources.player import PLAYER_TEXT_COLS, parse_player_stats
from flowlens.sources.sinks import write_balanced


def _samples(spark, rows):
    """Player samples at (second, buffer, resolution)."""
    text = [("s", str(1000.0 + t), buffer, "0", None, f"{res} / best" if res else None, "1") for t, buffer, res in rows]
    return parse_player_stats(spark.createDataFrame(text, ", ".join(f"{c} string" for c in PLAYER_TEXT_COLS)))


def test_stall_that_crosses_bucket_borders(spark):
    rows = [
        (0, "5", "a"), (8, "0", "a"), (9, None, None), (12, "0", None), (31, "-1", "b"), (33, "2", "b"), (40, "0", "a"),
        (40, "0", "a"), (45, "NaN", "a"), (47, "0", None),
    ]
    empty = spark.createDataFrame([], PACKET_SCHEMA)
    for bucket in (1_000_000, 10_000_000, 10**12):
        found = sessions.viewing_sessions(_samples(spark, rows), empty, bucket).collect()
        assert [tuple(r) for r in found] == [("s", 9, 1_000_000_000, 47.0, 2, 32.0, 0.8571428571428571, 2, 0, 0, None)]


def test_runs_keep_null_as_a_state(spark):
    rows = spark.createDataFrame([(1, i, s) for i, s in enumerate("aab--bba")], "k int, t long, s string")
    state = F.when(F.col("s") != "-", F.col("s"))
    found = sessions.state_runs(rows, ["k"], state, [], bucket_us=3).orderBy("run_no").select("state", "samples", "start_us", "last_us", "until_us")
    assert [tuple(r) for r in found.collect()] == [
        ("a", 2, 0, 1, 2), ("b", 1, 2, 2, 3), (None, 2, 3, 4, 5), ("b", 2, 5, 6, 7), ("a", 1, 7, 7, 7)
    ]


def test_timeline_keeps_all_bytes(spark):
    day = 86_400_000_000
    rows = [
        (0, 600_000_000, "10.8.0.1", "x", 600),  # two whole bins
        (150_000_000, 30 * day, "10.8.0.1", "x", 10**12),  # a month
        (299_999_999, 300_000_000, "10.8.0.1", "x", 7),  # ends at the start of a bin
        (5, None, "10.8.0.1", "x", None), (5, 1, "x", "10.8.0.1", 3), (None, 9, "x", "y", 99), (9, 9, "x", "y", 1),
    ]
    f = spark.createDataFrame(rows, "s long, l long, src_ip string, dst_ip string, bytes long")
    f = f.withColumns({"first_seen": F.timestamp_micros("s"), "last_seen": F.timestamp_micros("l")})
    found = flows.volume_timeline(f).withColumn("at", F.unix_micros("bin_start") / 300_000_000).orderBy("at").collect()
    out = [r for r in found if r["direction"] == "out"]
    assert len(out) == 30 * 288 and [r["flows"] for r in out[:3]] == [4, 2, 1]
    assert sum(r["bytes"] for r in out) == pytest.approx(10**12 + 607, rel=1e-12)
    assert {(r["at"], r["direction"], r["flows"], r["bytes"]) for r in found if r not in out} == {(0, "in", 1, 3.0), (0, "external", 1, 1.0)}


def test_pieces_fill_files_evenly(spark, tmp_path):
    times = [*range(0, 3000), *range(60_000, 60_010), 59_999, 180_000]
    pkts = spark.createDataFrame([_packet(ms, True, 100) for ms in times], PACKET_SCHEMA).withColumn(
        "capture_id", F.explode(F.array(*[F.lit(f"{i}.pcap") for i in range(12)]))
    )
    pieces = traffic.split_by_duration(pkts)
    out = str(tmp_path / "pieces")
    write_balanced(pieces, out, ["capture_id", "piece"], rows_per_file=1000)
    files = [f for folder, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert 12 * 3 <= len(files) <= 12 * 3 + 37  # 36 partitions, cut at most 37 times
    stored = spark.read.parquet(out)
    sizes = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert sizes < 1300
    assert set(os.listdir(f"{out}/capture_id=3.pcap")) == {"piece=0", "piece=1", "piece=3"}
    assert stored.select(*pieces.columns).exceptAll(pieces).isEmpty() and stored.count() == pieces.count()
    with pytest.raises(Exception, match="already exists"):
        write_balanced(pieces, out, ["capture_id", "piece"])


def test_busy_server_is_counted_by_peer_first(spark):
    pkts = spark.createDataFrame([_packet(i, i % 2 == 0, 100) for i in range(4)], PACKET_SCHEMA)
    pkts = pkts.withColumn("sIP", F.when(F.col("sPort") == 443, "s").otherwise(F.concat(F.lit("c"), F.col("ts"))))
    found = {r["address"]: r for r in traffic.port_endpoints(pkts).collect()}
    assert found["s"]["peers"] == 1 and found["203.0.113.9"]["peers"] == 2
