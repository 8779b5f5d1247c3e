"""Results do not depend on row order, shuffle partition count or unrelated flows of other captures."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flowlens.plans import drops, tcp, traffic, video

JOBS = [
    (video.video_chunks, "capture_id"),
    (tcp.tcp_qos_windows, "capture_id"),
    (traffic.running_bytes, "capture_id"),
    (traffic.index_packets, "capture_id"),
    (drops.drop_gaps, "capture_id"),
    (traffic.conversation_summary, "capture_id"),
]


@pytest.fixture(scope="module")
def shuffled_dir(small_dir):
    """A copy of the packet table in another row order, plus a renamed copy of every capture."""
    table = pq.read_table(os.path.join(small_dir, "packets.parquet"))
    renamed = table.set_column(
        table.schema.get_field_index("capture_id"), "capture_id",
        pc.binary_join_element_wise(table.column("capture_id"), pa.scalar("-copy"), ""),
    )
    both = pa.concat_tables([table, renamed])
    order = pa.array(list(reversed(range(both.num_rows))))
    folder = tempfile.mkdtemp(prefix="shuffled-")
    pq.write_table(both.take(order), os.path.join(folder, "packets.parquet"), row_group_size=997)
    for name in ("net_prefixes", "player_stats"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    return folder


@pytest.mark.parametrize("job,key", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_result_in_any_order_and_partitioning(spark, small_dir, shuffled_dir, job, key):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = Counter(map(tuple, job(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = job(spark, shuffled_dir)
        kept = other.filter(~other[key].endswith("-copy"))
        assert Counter(map(tuple, kept.collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
