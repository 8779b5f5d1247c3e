"""Shaping, connection setup, stalls, services and daily baselines, on rows made up for the tests."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F
from test_sessions import _samples
from test_worked_examples import BASE_TS, CLIENT, PACKET_SCHEMA, SERVER, _packet

from flowlens.operators import flows, services, sessions, setup, shaping

BASE = round(BASE_TS * 1e6)


def _sequential_shaper(packets, rate, depth):
    """Backlog after each packet, one at a time."""
    backlog, last, delays, deepest = 0.0, None, [], 0.0
    for t, size in sorted(packets):
        backlog = max(0.0, backlog - rate * (t - (last if last is not None else t))) + size
        last, deepest = t, max(deepest, backlog)
        delays.append(max(0.0, backlog - depth) / rate / 1000)
    return delays, deepest


@pytest.mark.parametrize("bucket_us", [1_000, 40_000, 10**9])
def test_shaper_equals_a_sequential_pass(spark, bucket_us):
    rng = random.Random(5)
    times = sorted(rng.choice([rng.randrange(0, 300), rng.randrange(0, 3000)]) for _ in range(600))
    rows = [_packet(ms, False, rng.randrange(40, 1500)) for ms in times]
    found = shaping.replay_shaper(spark.createDataFrame(rows, PACKET_SCHEMA), mbit=4, depth=20_000, bucket_us=bucket_us).first()
    delays, deepest = _sequential_shaper([(round(r[1] * 1e6), r[6]) for r in rows], 0.5, 20_000)
    assert 0 < sum(d > 0 for d in delays) < 600
    assert (found["packets"], found["bytes"], found["delayed"]) == (600, sum(r[6] for r in rows), sum(d > 0 for d in delays))
    assert found["mean_delay_ms"] == pytest.approx(sum(delays) / 600) and found["max_delay_ms"] == pytest.approx(max(delays))
    assert found["needed_depth"] == pytest.approx(deepest)


def _dns(ms, asks, addresses=None):
    """A question to a resolver, or its answer with addresses."""
    row = list(_packet(ms, True, 80))
    ends = [CLIENT[0], 5353, "192.168.1.1", 53]
    row[2:6] = ends if asks else ends[2:] + ends[:2]
    row[18] = addresses
    return tuple(row)


@pytest.mark.parametrize("bucket_us", [10_000, 10**9])
def test_connection_setup_steps(spark, bucket_us):
    rows = [
        _dns(0, True), _dns(7, False, f"198.51.100.1, {SERVER[0]}"), _dns(7, True), _dns(900, False, SERVER[0]),
        _packet(2, False, 500, 6, 24, 1, 1),  # data of an older connection on the same ports
        _packet(10, True, 40, 6, 2, 100, 0), _packet(15, True, 40, 6, 2, 100, 0),
        _packet(30, False, 40, 6, 18, 900, 77), _packet(35, False, 40, 6, 18, 900, 101), _packet(36, True, 40, 6, 16, 101, 901),
        _packet(40, False, 90, 6, 24, 901, 101), _packet(50, True, 140, 6, 24, 101, 951), _packet(95, False, 1400, 6, 24, 951, 201),
    ]
    found = setup.connection_setup(spark.createDataFrame(rows, PACKET_SCHEMA), bucket_us).collect()
    assert [tuple(r)[5:] for r in found] == [(None, BASE + 10_000, 7.0, 3.0, 25.0, 40.0, 85.0)]


def test_connection_without_an_answer(spark):
    rows = [_packet(10, True, 40, 6, 2, 2**32 - 1, 0), _packet(12, False, 40, 6, 18, 5, 0)]
    found = setup.connection_setup(spark.createDataFrame(rows, PACKET_SCHEMA)).first()
    assert tuple(found)[7:] == (None, None, 2.0, None, None)


def test_traffic_before_a_stall(spark):
    start = 1000.0 - BASE_TS  # the samples below start at second 1000

    def at(second):
        return round((start + second) * 1000)

    rows = [
        _packet(at(1), True, 1200), *[_packet(at(1.5), False, 1500)] * 60,
        _packet(at(12), True, 1200), *[_packet(at(14), False, 1500, retx=1)] * 80, _packet(at(20), False, 1400),
    ]
    pkts = spark.createDataFrame(rows, PACKET_SCHEMA).withColumn("capture_id", F.lit("s"))
    stats = _samples(spark, [(0, "5", "a"), (11, "0", "a"), (12, "3", "a"), (20, "0", "a"), (26, "1", "a"), (60, "0", "a")])
    found = [tuple(r)[1:] for r in sessions.stall_causes(stats, pkts).orderBy("stall_no").collect()]
    assert found == [
        (1, 1_011_000_000, 1.0, 90_000, 0, 9500.0, 90_000),
        (2, 1_020_000_000, 6.0, 120_000, 80, 6000.0, 121_400),
        (3, 1_060_000_000, 0.0, 0, 0, 10_000.0, 121_400),
    ]


def test_services_share_a_row_by_name(spark):
    rows = [_packet(0, True, 40, 6, 2, 1, 0), _packet(20, False, 40, 6, 18, 8, 2), _packet(30, False, 1040, 6, 24, 9, 2, retx=1),
            _packet(700, False, 2040, 6, 24, 1009, 2), _packet(1400, True, 40, 6, 4, 2, 0)]
    one = spark.createDataFrame(rows, PACKET_SCHEMA)
    named = one.withColumns({"capture_id": F.explode(F.array(F.lit("b"), F.lit("c"))), "tls_hostname": F.lit("Video.example")})
    found = {r["label"]: tuple(r)[1:] for r in services.service_quality(one.unionByName(named)).collect()}
    median = 1000 / 0.7  # the lower one of two windows; all three downstream packets acknowledge the SYN
    assert found == {
        None: (1, 1, 3200, 2, 1, 0.5, 1, 3, 250.0, pytest.approx(median)),
        "video.example": (2, 2, 6400, 4, 2, 0.5, 2, 6, 250.0, pytest.approx(median)),
    }


def test_usual_traffic_counts_silent_days(spark):
    def day(number):
        return datetime.datetime(2026, 3, number, 23, 59)

    rows = [(day(1), "10.8.0.1", "10.8.0.2", 5), (day(3), "10.8.0.1", "x", 10), (day(4), "x", "10.8.0.1", 20), (day(4), "x", "10.8.0.3", None),
            (day(5), "x", "x", 7), (day(12), "y", "x", 1), (None, "x", "y", 1)]
    found = flows.external_baseline(spark.createDataFrame(rows, "first_seen timestamp, src_ip string, dst_ip string, bytes long"))
    assert {(r[0], r[1].day): tuple(r)[2:] for r in found.collect()} == {
        ("x", 3): (1, 10, 1, True, 0.0, 0.0),
        ("x", 4): (2, 20, 2, False, 0.0, 0.0),
        ("x", 5): (2, 14, 0, False, 0.5, 5.0),
        ("x", 12): (1, 1, 0, False, 0.0, 0.0),
        ("y", 12): (1, 1, 0, True, 0.0, 0.0),
    }
