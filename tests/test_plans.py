"""Physical plans: no row-at-a-time Python UDF and no Cartesian product in any batch job."""

from __future__ import annotations

import importlib

import pytest

from flowlens.plans import tcp

MODULES = ["video", "traffic", "names", "ingest", "tcp", "drops", "rtp", "netflow", "wlan", "reports"]
PYTHON_ALLOWED = {"anchored_windows", "tcp_qos_windows", "tcp_receive_window", "tcp_packet_size", "tcp_goodput",
                  "tcp_rtt", "tcp_retransmissions", "tcp_duplicate_acks", "qos_metric_series", "rtt_cdf",
                  "approx_heavy_hitters"}


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"flowlens.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out + [("netflow", "approx_heavy_hitters"), ("rtp", "call_peers")]


@pytest.mark.parametrize("module,job", _jobs())
def test_plan_is_native(spark, sf_dir, module, job):
    df = getattr(importlib.import_module(f"flowlens.plans.{module}"), job)(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if job not in PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "PythonUDF" not in plan


def test_single_tcp_metric_has_no_other_branch(spark, small_dir):
    plan = tcp.tcp_receive_window(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "rtt" not in plan and "retransmissions" not in plan and "payload_len" not in plan


def test_packets_are_not_sorted_to_find_their_window(spark, small_dir):
    plan = tcp.tcp_duplicate_acks(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
