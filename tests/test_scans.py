"""The two-level ordered scans equal a single window and a sequential model, with buckets of every size."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.operators.scan import ordered_scan, time_bucket, unwrap_scan


def _rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        key = rnd.choice(["a", "b", None])
        t = rnd.randrange(0, 5000)
        v = rnd.choice([None, rnd.randrange(-50, 50)])
        x = rnd.randrange(0, 1 << 16)
        out.append((key, t, rnd.randrange(0, 3), v, x))
    return out


@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
def test_ordered_scan_equals_single_window(spark, width):
    df = spark.createDataFrame(_rows(width), "k string, t long, tie long, v long, x long")
    df = df.withColumn("id", F.xxhash64("k", "t", "tie", "v", "x"))
    order = [F.col("t"), F.col("tie"), F.col("v").asc_nulls_first(), F.col("x"), F.col("id")]
    got = ordered_scan(
        df, ["k"], order, time_bucket("t", width), position="pos", sums={"run": F.col("v")},
        prev_last={"prev": F.col("v")}, next_first={"nxt": F.col("v")},
    )
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumns(
        {
            "pos": F.row_number().over(w),
            "run": F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)),
            "prev": F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
            "nxt": F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    cols = ["k", "t", "tie", "v", "x", "id", "pos", "run", "prev", "nxt"]
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))


@pytest.mark.parametrize("width", [1, 13, 1000])
def test_unwrap_scan_equals_sequential_model(spark, width):
    rnd = random.Random(width)
    rows, model = [], {}
    for key in ["a", "b"]:
        value, prev_raw, unwrapped = rnd.randrange(0, 1 << 16), None, None
        for t in range(300):
            value = (value + rnd.randrange(-20000, 25000)) % (1 << 16)
            raw = None if rnd.random() < 0.05 else value
            if raw is not None:
                if prev_raw is None:
                    unwrapped = raw
                else:
                    step = (raw - prev_raw + (1 << 15)) % (1 << 16) - (1 << 15)
                    unwrapped += step
                prev_raw = raw
            rows.append((key, t, raw))
            model[(key, t)] = unwrapped if raw is not None else None
    df = spark.createDataFrame(rows, "k string, t long, x long")
    got = unwrap_scan(df, ["k"], [F.col("t")], time_bucket("t", width), "x", 1 << 16, "u")
    assert {(r.k, r.t): r.u for r in got.collect()} == model


def test_split_frame_windows_equal_whole_stream_window(spark):
    from flowlens.operators.rtp import frame_windows
    from flowlens.sources.rtp import STREAM_KEY

    rnd = random.Random(11)
    rows = []
    for ssrc in ("0xa", "0xb"):
        end = 0
        for n in range(1, 400):
            end += rnd.choice([0, 1, 250_000, 333_333, 1_000_000, 999_999, 1_000_001, 2_000_000])
            rows.append(("cap", "10.0.0.1", 1, "10.0.0.2", 2, ssrc, n, end, rnd.randrange(0, 10**6)))
    frames = spark.createDataFrame(
        rows, "capture_id string, src_ip string, src_port long, dst_ip string, dst_port long, ssrc string, "
        "frame_no long, end_us long, rtp_ts_unwrapped long",
    )
    w = Window.partitionBy(*STREAM_KEY).orderBy("end_us").rangeBetween(-1_000_000, 0)
    want = frames.withColumns(
        {"fps": F.count(F.lit(1)).over(w), "span": F.max("rtp_ts_unwrapped").over(w) - F.min("rtp_ts_unwrapped").over(w)}
    )
    cols = ["ssrc", "frame_no", "fps", "span"]
    got = frame_windows(frames)
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))


def test_probe_matching_equals_brute_force(spark):
    from flowlens.operators.wlan import match_probes

    # Made-up 802.11 probe traffic between two stations and one access point.
    rnd = random.Random(3)
    stations = ["02:00:00:00:00:01", "02:00:00:00:00:02"]
    ssids = ["", "net-a", "net-b"]
    rows, frame_no, t = [], 0, 0
    for _ in range(300):
        frame_no += 1
        t += rnd.choice([0, 1, 5_000_000_000, 9_999_999_999, 10_000_000_000, 10_000_000_001, 3_000_000_000])
        sta, ssid = rnd.choice(stations), rnd.choice(ssids)
        if rnd.random() < 0.5:
            rows.append(("cap", frame_no, t, 100, 0, 4, "ff:ff:ff:ff:ff:ff", sta, None, None, None, ssid))
        else:
            rows.append(("cap", frame_no, t, 100, 0, 5, sta, "aa:00:00:00:00:01", None, None, None, ssid or "net-a"))
    wlan = spark.createDataFrame(
        rows, "capture_id string, frame_no long, ts_ns long, frame_len int, fc_type int, fc_subtype int, "
        "ra string, ta string, da string, sa string, bssid string, ssid string",
    )
    want = {}
    for r in rows:
        if r[5] != 4:
            continue
        hits = [s[1] for s in rows if s[5] == 5 and s[6] == r[7] and r[2] < s[2] <= r[2] + 10_000_000_000
                and (r[11] == "" or s[11] == r[11])]
        want[r[1]] = min(hits) if hits else None
    got = {x.frame_no: x.first_response_frame for x in match_probes(wlan).collect()}
    assert got == want
