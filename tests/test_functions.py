"""Column functions and selection helpers on rows built here (addresses are invented)."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.functions import hex_to_int, ipv4_to_long, is_private, long_to_ipv4, parse_double, parse_int
from flowlens.functions.net import epoch_to_time
from flowlens.operators.traffic import metric_series, select_conversation, select_flow


def test_address_round_trip_and_private_ranges(spark):
    rows = [("10.1.2.3",), ("172.31.255.1",), ("172.32.0.1",), ("192.168.0.1",), ("8.8.8.8",), ("010.0.0.1",),
            ("256.1.1.1",), ("1.2.3",), (None,)]
    df = spark.createDataFrame(rows, "a string").select(
        "a", ipv4_to_long("a").alias("v"), long_to_ipv4(ipv4_to_long("a")).alias("back"), is_private("a").alias("p")
    )
    got = {r.a: (r.v, r.back, r.p) for r in df.collect()}
    assert got["10.1.2.3"] == (167838211, "10.1.2.3", True)
    assert got["172.31.255.1"][2] and not got["172.32.0.1"][2] and got["192.168.0.1"][2] and not got["8.8.8.8"][2]
    assert got["010.0.0.1"] == (167772161, "10.0.0.1", True)
    assert got["256.1.1.1"][:2] == (None, None) and got["1.2.3"][:2] == (None, None)
    assert got[None] == (None, None, False)


def test_number_parsing_never_fails(spark):
    df = spark.createDataFrame([(" 42 ", "0x0018", " 1.5 "), ("1,500", "0x00g8", "NaN"), ("", "18", "12.3 s")],
                               "i string, h string, d string")
    got = df.select(parse_int("i").alias("i"), hex_to_int("h").alias("h"), parse_double("d").alias("d")).collect()
    assert [tuple(r) for r in got] == [(42, 24, 1.5), (None, None, None), (None, 24, None)]


def test_epoch_to_time(spark):
    df = spark.createDataFrame([(1772468491.524626,)], "ts double")
    r = df.select(epoch_to_time("ts", "ms").alias("ms"), epoch_to_time("ts", "clock").alias("c")).first()
    assert r.ms == 1772468491525 and r.c == "16:21:31.524"


def test_selection_helpers(spark):
    rows = [("c", "10.0.0.1", 1000, "1.1.1.1", 443, 6), ("c", "1.1.1.1", 443, "10.0.0.1", 1000, 6),
            ("c", "10.0.0.1", 1000, "1.1.1.1", 80, 6)]
    df = spark.createDataFrame(rows, "capture_id string, sIP string, sPort int, dIP string, dPort int, ip_proto int")
    assert select_conversation(df, ("10.0.0.1", 1000), ("1.1.1.1", 443), 6).count() == 2
    assert select_flow(df, ("1.1.1.1", 443), ("10.0.0.1", 1000)).count() == 1
    series = metric_series(df.withColumn("x", F.col("dPort")), ["x"], ["capture_id"], ["dPort"])
    assert [r.value for r in series.orderBy("n").collect()] == [80.0, 443.0, 1000.0]
