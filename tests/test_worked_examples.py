"""Worked examples with answers derived by hand from the metric definitions.

All rows here are invented for the tests; times are given in milliseconds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators import drops, tcp, video
from flowlens.operators import rtp as R
from flowlens.operators.calls import call_peers
from flowlens.sources.rtp import STREAM_KEY

PACKET_SCHEMA = (
    "capture_id string, ts double, sIP string, sPort int, dIP string, dPort int, ip_len int, ip_hdr_len tinyint, "
    "ip_proto smallint, tcp_flags smallint, tcp_seq bigint, tcp_ack bigint, tcp_hdr_len tinyint, tcp_rwnd int, "
    "tcp_retransmission tinyint, udp_len int, tls_hostname string, dns_hostname string, dns_ip string"
)
CLIENT, SERVER = ("192.168.1.10", 50000), ("203.0.113.9", 443)
BASE_TS = 1_772_000_000.0


def _packet(ms, up, ip_len, proto=17, flags=None, seq=None, ack=None, retx=None, rwnd=None):
    src, dst = (CLIENT, SERVER) if up else (SERVER, CLIENT)
    return (
        "example.pcap", BASE_TS + ms / 1000.0, src[0], src[1], dst[0], dst[1], ip_len, 20, proto, flags, seq, ack,
        20 if proto == 6 else None, rwnd, retx, None, None, None, None,
    )


def test_chunks_worked_example(spark):
    rows = [
        _packet(0, False, 1400), _packet(10, True, 1200), _packet(30, False, 1400), _packet(35, False, 300),
        _packet(40, True, 1000), _packet(50, False, 1400), _packet(100, True, 1200), _packet(120, False, 1400),
        _packet(200, True, 1200), _packet(210, True, 1200), _packet(240, False, 1250), _packet(245, False, 1250),
    ]
    pkts = spark.createDataFrame(rows, PACKET_SCHEMA)
    got = video.detect_chunks(pkts, chunk_min=2500).orderBy("chunk_no").collect()
    base = round(BASE_TS * 1e6)
    assert [(r.chunk_no, r.request_us - base, r.size, r.packets, r.ttfb_us, r.download_us, r.duration_us) for r in got] == [
        (1, 10_000, 2800, 2, 20_000, 20_000, 90_000),
        (2, 210_000, 2500, 2, 30_000, 5_000, 35_000),
    ]
    assert {(r.client_ip, r.server_ip, r.ip_proto) for r in got} == {("192.168.1.10", "203.0.113.9", 17)}


def test_tcp_qos_worked_example(spark):
    spec = [  # time, up, flags, seq, ack, payload
        (0, True, 2, 100, 0, 0), (20, False, 18, 900, 101, 0), (30, True, 24, 101, 901, 100),
        (40, True, 24, 201, 901, 100), (60, False, 16, 901, 201, 0), (70, False, 16, 901, 201, 0),
        (80, False, 16, 901, 201, 0), (90, True, 24, 201, 901, 100), (800, False, 16, 901, 301, 0),
        (1100, True, 16, 301, 901, 0), (1300, True, 17, 301, 901, 0),
    ]
    rows = [_packet(ms, up, 40 + pay, 6, fl, seq, ack, rwnd=1000) for ms, up, fl, seq, ack, pay in spec]
    q = tcp.tcp_qos(spark.createDataFrame(rows, PACKET_SCHEMA)).orderBy("window_no").collect()
    base = round(BASE_TS * 1e6)
    assert [r.start_us - base for r in q] == [0, 800_000, 1_300_000]
    assert [r.is_complete for r in q] == [True, True, False]
    first, second, last = q
    assert first.samples == 4 and first.rtt_ms == pytest.approx(35.0)
    assert first.retransmissions == 1
    assert first.goodput_up == pytest.approx(375.0)
    assert (first.dup_acks_up, first.dup_acks_down) == (1, 1)
    assert second.samples == 1 and second.rtt_ms == pytest.approx(710.0)
    assert last.goodput_up is None and last.goodput_down is None


def test_jitter_worked_example(spark):
    key = ("call.pcap", "10.0.0.1", 5000, "10.0.0.2", 6000, "0xabc")
    frames = spark.createDataFrame(
        [(*key, i + 1, ts, end * 1000) for i, (ts, end) in enumerate([(0, 0), (20, 36), (40, 56), (60, 108)])],
        "capture_id string, src_ip string, src_port long, dst_ip string, dst_port long, ssrc string, "
        "frame_no long, rtp_ts_unwrapped long, end_us long",
    )
    clocks = spark.createDataFrame([(*key, 1000)], ", ".join(
        ["capture_id string", "src_ip string", "src_port long", "dst_ip string", "dst_port long", "ssrc string",
         "clock_hz int"]))
    deltas = R.transit_deltas(frames, clocks)
    got = R.frame_jitter(deltas).orderBy("frame_no").select("delta_s", "jitter_s").collect()
    assert got[0].delta_s is None
    assert [r.delta_s for r in got[1:]] == pytest.approx([0.016, 0.0, 0.032])
    assert [r.jitter_s for r in got] == pytest.approx([0.0, 0.001, 0.0009375, 0.00287890625])
    assert set(STREAM_KEY) <= set(deltas.columns)


def test_jitter_blocks_match_sequential_recurrence(spark):
    import random

    rnd = random.Random(5)
    key = ("call.pcap", "10.0.0.1", 5000, "10.0.0.2", 6000, "0xabc")
    n = 1500
    ds = [None] + [rnd.random() for _ in range(n - 1)]
    deltas = spark.createDataFrame(
        [(*key, i + 1, d) for i, d in enumerate(ds)],
        "capture_id string, src_ip string, src_port long, dst_ip string, dst_port long, ssrc string, "
        "frame_no long, delta_s double",
    )
    got = [r.jitter_s for r in R.frame_jitter(deltas).orderBy("frame_no").collect()]
    j, want = 0.0, [0.0]
    for d in ds[1:]:
        j += (d - j) / 16
        want.append(j)
    assert got == pytest.approx(want, rel=1e-12, abs=1e-15)


def test_drop_timing_worked_example(spark):
    spec = [(100, 10, None), (200, 90, 1), (300, 95, 1), (400, 40, None), (500, 50, None), (500, 120, 1),
            (600, 60, None), (700, 150, 1)]
    rows = [_packet(ms, False, 140, 6, 24, seq, 1, retx=m) for seq, ms, m in spec]
    segs = drops.collapse_segments(spark.createDataFrame(rows, PACKET_SCHEMA))
    base = round(BASE_TS * 1e6)
    gaps = drops.drop_gaps(drops.drop_timing(segs)).orderBy("ordinal").collect()
    got = [(r.tcp_seq, None if r.drop_us is None else r.drop_us - base, r.ordinal, r.gap_us) for r in gaps]
    assert got == [(700, None, 1, None), (200, 25_000.0, 2, None), (300, 25_000.0, 3, 0.0), (500, 50_000.0, 4, 25_000.0)]


def test_few_segments_of_a_long_flow_are_sorted_by_sequence(spark):
    """Neighbours of a drop are found even in other stretches, from the ends of those without drops."""
    flow = ["'c' AS capture_id", "'s' AS sIP", "1 AS sPort", "'d' AS dIP", "CAST(NULL AS INT) AS dPort"]
    marked = "id BETWEEN 1000 AND 1029 AS marked"
    segments = spark.range(5000).selectExpr(*flow, "id * 1400 AS tcp_seq", "id * 10 AS first_us", "1L AS copies", marked)
    found = drops.drop_timing(segments).collect()
    assert sorted((r.tcp_seq, r.drop_us) for r in found) == [(i * 1400, (9990 + 10300) / 2) for i in range(1000, 1030)]
    near = drops._near_drops(segments.selectExpr("0L AS _flow", "tcp_seq AS seq_u", "tcp_seq", "first_us", "marked"))
    assert near.count() < 1000 and near.filter("marked").count() == 30


def test_sequence_wrap_is_unwrapped(spark):
    start = 2**32 - 250
    seqs = [(start + 100 * i) % 2**32 for i in range(6)]
    rows = [_packet(10 * i, False, 140, 6, 24, s, 1, retx=1 if i == 3 else None) for i, s in enumerate(seqs)]
    segs = drops.collapse_segments(spark.createDataFrame(rows, PACKET_SCHEMA))
    d = drops.drop_timing(segs).collect()
    base = round(BASE_TS * 1e6)
    assert [(r.tcp_seq, r.drop_us - base) for r in d] == [(seqs[3], 30_000.0)]


def test_retransmissions_inferred_from_sequence_numbers(spark):
    start = 2**32 - 150  # the third packet wraps
    spec = [(0, 0), (10, 100), (20, 300), (25_000, 200), (25_010, 400), (25_020, None), (25_030, 100)]
    seqs = [(ms, None if at is None else (start + at) % 2**32) for ms, at in spec]
    rows = [_packet(ms, False, 140, 6, 24, s, 1) for ms, s in seqs]
    marked = drops.infer_retransmissions(spark.createDataFrame(rows, PACKET_SCHEMA)).filter("tcp_retransmission = 1")
    assert sorted(round((r.ts - BASE_TS) * 1000) for r in marked.collect()) == [25_000, 25_030]


def test_call_contacts_and_relays(spark):
    host, relay, peer, stun = ("10.0.0.2", 5000), ("203.0.113.7", 3478), ("198.51.100.4", 6000), ("203.0.113.8", 3478)
    rows = [("call.pcap", *host, *to, ssrc, 100, 1.0) for to, ssrc in [(relay, "0x1"), (peer, "0x2"), (stun, None)]]
    packets = spark.createDataFrame(
        rows, "capture_id string, src_ip string, src_port long, dst_ip string, dst_port long, rtp_ssrc_id string, "
        "udp_len int, pkt_timestamp double",
    ).withColumns({"rtp_timestamp": F.when(F.col("rtp_ssrc_id").isNotNull(), F.lit(1)).cast("long")})
    packets = packets.withColumns({"rtp_seq_num": F.col("rtp_timestamp").cast("int"), "rtp_payload_type": F.when(F.col("rtp_timestamp") > 0, F.lit("96"))})
    found = call_peers(packets, spark.createDataFrame([], PACKET_SCHEMA)).collect()
    contacts = {{r.host_ip: r.peer_ip, r.peer_ip: r.host_ip}[host[0]]: (r.relayed, r.media_packets) for r in found}
    assert contacts == {relay[0]: (True, 1), peer[0]: (False, 1), stun[0]: (False, 0)}


def test_handshake_ignores_another_connection_on_the_same_ports(spark):
    rows = [
        _packet(0, False, 40, 6, 18, 70, 5), _packet(10, True, 40, 6, 2, 100, 0), _packet(20, False, 40, 6, 18, 80, 55),
        _packet(35, False, 40, 6, 18, 900, 101), _packet(36, True, 40, 6, 16, 101, 81), _packet(39, True, 40, 6, 16, 101, 901),
    ]
    found = tcp.handshake_rtt(spark.createDataFrame(rows, PACKET_SCHEMA)).collect()
    assert [(r["server_rtt_us"], r["client_rtt_us"]) for r in found] == [(25_000, 4_000)]
