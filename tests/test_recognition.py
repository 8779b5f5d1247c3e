"""Recognition of video by the shape of its traffic, judged on captures that were not learnt from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from test_worked_examples import PACKET_SCHEMA, _packet

from flowlens.functions.keys import CONV_KEY
from flowlens.operators.recognition import recognise_service
from flowlens.operators.traffic import conversations
from flowlens.plans.video import recognise_video
from flowlens.sources.tables import PACKETS, read_table


def test_named_conversations_of_other_captures_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    sizes = conversations(read_table(spark, folder, PACKETS)).filter(F.col("packets_up") + F.col("packets_down") >= 20)
    judged = recognise_video(spark, folder).withColumn("k", F.struct(*CONV_KEY)).join(sizes.select(F.struct(*CONV_KEY).alias("k")), "k")
    right = {r["is_video"]: (r["n"], r["right"]) for r in judged.filter("is_video is not null").groupBy("is_video").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("is_video")).cast("int")).alias("right")).collect()}
    assert min(n for n, _ in right.values()) >= 20 and min(share for _, share in right.values()) >= 0.9


def test_own_capture_teaches_nothing(spark):
    """Packets made up for the test: capture a has both kinds, b only a hidden conversation, so a itself learns from none."""
    video = [_packet(0, True, 1400), *[_packet(i, False, 1400) for i in range(1, 40)]]
    other = [(*_packet(i, i % 2 == 0, 80, 6)[:3], 40000, *_packet(i, i % 2 == 0, 80, 6)[4:]) for i in range(0, 8, 2)]
    named = spark.createDataFrame(video, PACKET_SCHEMA).withColumn("tls_hostname", F.lit("Edge.V.example")).unionByName(
        spark.createDataFrame(other, PACKET_SCHEMA).withColumn("tls_hostname", F.lit("mail.example"))
    ).withColumn("capture_id", F.lit("a"))
    hidden = spark.createDataFrame(video, PACKET_SCHEMA).withColumn("capture_id", F.lit("b"))
    for order in (F.asc("ts"), F.desc("ts")):
        found = recognise_service(named.unionByName(hidden).orderBy(order), ".v.example").collect()
        assert {(r["capture_id"], r["is_video"], r["predicted"]) for r in found} == {("a", True, None), ("a", False, None), ("b", None, True)}
