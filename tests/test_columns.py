"""Names, types and order of result columns, and values that are longer than usual."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.functions.net import hex_to_int
from flowlens.operators.rtp import extension_profile
from flowlens.plans import rtp, traffic

STREAM = "capture_id string, src_ip string, src_port bigint, dst_ip string, dst_port bigint, ssrc string"
COLUMNS = {
    rtp.rtp_frames: "frame_no bigint, rtp_ts bigint, rtp_ts_unwrapped bigint, start_us bigint, end_us bigint, packets bigint, frame_size bigint",
    rtp.frame_rate: "frame_no bigint, end_us bigint, fps bigint",
    rtp.rtp_clock_span: "frame_no bigint, end_us bigint, span bigint",
    rtp.frame_jitter: "frame_no bigint, delta_s double, jitter_s double",
    rtp.marker_frames: "rtp_seq_num int, seq_unwrapped bigint, frame_no bigint",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda j: j.__name__)
def test_columns(spark, small_dir, job):
    found = ", ".join(f"{name} {kind}" for name, kind in job(spark, small_dir).dtypes)
    assert found == f"{STREAM}, {COLUMNS[job]}"


def test_hex_of_any_padding(spark):
    texts = {"0x" + "0" * 30 + "18": 24, "0" * 20: 0, "7fffffffffffffff": 2**63 - 1, "ffffffffffffffff": None, "0x": None, "1g": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hex_to_int("t", "long").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts


@pytest.mark.parametrize("size", [1, 8, 16, 40])
def test_long_extension_values_wrap(spark, size):
    first = (1 << 8 * size) - 5
    rows = [(i / 10, i, [(1, bytearray(((first + i) % (1 << 8 * size)).to_bytes(size)))]) for i in range(12)]
    packets = spark.createDataFrame(rows, "pkt_timestamp double, rtp_seq_num int, rtp_extensions array<struct<id: int, value: binary>>")
    flow = {"capture_id": "a", "src_ip": "10.0.0.1", "dst_ip": "10.0.0.2", "rtp_ssrc_id": "0x1", "rtp_payload_type": "96"}
    packets = packets.withColumns({k: F.lit(v) for k, v in flow.items()} | {p: F.lit(5000).cast("long") for p in ("src_port", "dst_port")})
    packets = packets.withColumns({"ip_len": F.lit(100), "rtp_timestamp": F.lit(1).cast("long")})
    found = extension_profile(packets).first()
    assert (found["elements"], found["steps"], found["share_one"], found["kind"]) == (12, 11, 1.0, "sequence")


def test_scans_leave_out_wide_columns(spark, small_dir):
    for job, column in ((rtp.rtp_frames, "rtp_extensions"), (traffic.index_packets, "dns_hostname")):
        scan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert column not in scan
