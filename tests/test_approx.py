"""Approximate queries stay within their stated error against exact answers computed here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowlens.operators import flows as W
from flowlens.plans import netflow, rtp
from flowlens.sources.netflow import parse_flow_records
from flowlens.sources.tables import FLOW_RECORDS, read_table


def _flows(spark, d):
    return parse_flow_records(read_table(spark, d, FLOW_RECORDS))


def test_distinct_externals_within_two_percent(spark, sf_dir):
    got = {r.day: (r.records, r.externals) for r in netflow.approx_distinct_externals(spark, sf_dir).collect()}
    flows = _flows(spark, sf_dir).filter(F.col("first_seen").isNotNull())
    exact = W.external_ends(flows).groupBy(F.to_date("first_seen").alias("day")).agg(
        F.count_distinct("address").alias("n")
    )
    records = flows.groupBy(F.to_date("first_seen").alias("day")).count()
    assert {r.day: r["count"] for r in records.collect()} == {d: v[0] for d, v in got.items()}
    for r in exact.collect():
        assert abs(got[r.day][1] - r.n) <= 0.05 * r.n
    within = sum(abs(got[r.day][1] - r.n) <= 0.02 * r.n for r in exact.collect())
    assert within >= 0.95 * exact.count()


def test_flow_size_quantiles_rank_within_one_percent(spark, sf_dir):
    values = {}
    for r in _flows(spark, sf_dir).filter(F.col("bytes").isNotNull()).select("protocol", "bytes").collect():
        values.setdefault(r.protocol, []).append(r.bytes)
    for r in netflow.approx_flow_size_quantiles(spark, sf_dir).collect():
        vs = sorted(values[r.protocol])
        assert r.n == len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks, "value not present"
        lo, hi = math.floor((r.q - 0.01) * r.n), math.ceil((r.q + 0.01) * r.n)
        assert min(ranks) <= hi and max(ranks) >= lo


def test_heavy_hitters_bounds(spark, sf_dir):
    ends = W.external_ends(_flows(spark, sf_dir))
    exact = {r.address: r.b or 0 for r in ends.groupBy("address").agg(F.sum("bytes").alias("b")).collect()}
    total = sum(exact.values())
    got = {r.address: r.bytes for r in netflow.approx_heavy_hitters(spark, sf_dir).collect()}
    for a, b in exact.items():
        if b >= 0.01 * total:
            assert a in got
        if b < 0.009 * total:
            assert a not in got
    for a, est in got.items():
        assert abs(est - exact[a]) <= 0.001 * total


def test_heavy_hitters_small_capacity_keeps_bounds(spark, sf_dir):
    ends_total = W.external_ends(_flows(spark, sf_dir)).agg(F.sum("bytes")).first()[0]
    got = W.approx_heavy_hitters(_flows(spark, sf_dir), share=0.05, capacity=40).collect()
    assert all(r.bytes >= (0.05 - 1 / 40) * ends_total for r in got)


def test_approx_clock_rate_matches_exact(spark, sf_dir):
    exact = {tuple(r[:6]): r.clock_hz for r in rtp.infer_clock_rate(spark, sf_dir).collect()}
    approx = {tuple(r[:6]): (r.clock_hz, r.frames) for r in rtp.approx_clock_rate(spark, sf_dir).collect()}
    assert {k: v[0] for k, v in approx.items()} == exact
