"""CSV exports whose columns stand in any order; the rows are made up for the tests."""

from __future__ import annotations

from flowlens.operators.rtp import frames_per_stream
from flowlens.sources.player import read_player_stats
from flowlens.sources.rtp import RTP_SCHEMA, read_rtp_export


def test_rtp_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "call.csv").write_text(
        "pkt_timestamp,dst_port, src_port,src_ip,dst_ip,udp_len,note,rtp_seq_num,rtp_timestamp,rtp_ssrc_id\n"
        "12.5,9, 5000,10.0.0.1,198.51.100.7,120,x,7,3000000000,0xAB\n13.5,9,5000,10.0.0.1,198.51.100.7,?,x,8,3000000960,0xab\n"
    )
    rows = read_rtp_export(spark, str(tmp_path / "call.csv"), fmt="csv")
    assert rows.columns == [part.split()[0] for part in RTP_SCHEMA.split(", ")]
    assert rows.select("capture_id", "pkt_timestamp", "src_port", "dst_port", "udp_len", "rtp_timestamp", "ip_len").collect() == [
        ("call.csv", 12.5, 5000, 9, 120, 3_000_000_000, None), ("call.csv", 13.5, 5000, 9, None, 3_000_000_960, None)
    ]
    assert frames_per_stream(rows).count() == 1


def test_each_player_file_is_a_session(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("buffer_health,timestamp,state,current_optimal_res\n3.5,100,4,720p / 1080p\n12 s,101,4,\n")
    found = read_player_stats(spark, str(tmp_path), fmt="csv").orderBy("session", "ts")
    assert found.select("session", "ts", "buffer_health", "optimal_res").collect() == [
        (f"{name}.csv", ts, health, res) for name in "ab" for ts, health, res in ((100.0, 3.5, "1080p"), (101.0, None, None))
    ]
