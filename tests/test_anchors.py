"""Anchored windows by time bucket against one sequential pass over each conversation."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.operators import anchors


def sequential(times, width):
    found = []
    for t in sorted(times):
        if not found or t >= found[-1] + width:
            found.append(t)
    return found


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 2000), min_size=1), st.integers(1, 40), st.sampled_from([40, 100]), st.sampled_from([2, 5]))
def test_tables_of_stretches_combine(times, width, bucket, fan):
    """The table of a group of buckets leads to the same last start as a pass over its packets."""
    times = np.array(sorted(times))
    groups = {}
    for b in np.unique(times // bucket).tolist():
        groups.setdefault(b // fan, []).append(anchors.bucket_table(times[times // bucket == b], b * bucket, width))
    state = np.array([anchors.NEVER])
    for g, tables in sorted(groups.items()):
        state = anchors.follow(state, anchors.combined_table(tables, g * fan * bucket, width), width)
        assert state[0] == sequential(times[times < (g + 1) * fan * bucket].tolist(), width)[-1]


def test_endless_burst_spreads_over_tasks(spark):
    """Made-up conversations: an hour without a pause, one with pauses, and one of a single packet."""
    draw = np.random.default_rng(3)
    times = {
        1: np.unique(draw.integers(0, 3_600_000, 60_000)).tolist(),
        2: [7, 7, 506, 507, 9_999, 10_000, 10_500, 900_000, 900_499, 900_500],
        3: [123],
    }
    packets = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "k int, t long")
    found = {}
    for r in anchors.anchored_starts(packets, 500, bucket_us=10_000, fan=16).orderBy("k", "window_no").collect():
        found.setdefault(r["k"], []).append((r["window_no"], r["start_us"], r["next_start_us"]))
    for k, ts in times.items():
        starts = sequential(ts, 500)
        assert found[k] == [(i + 1, s, n) for i, (s, n) in enumerate(zip(starts, [*starts[1:], None]))]
