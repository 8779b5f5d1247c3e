"""Quality of services: loss, delay, resets and throughput of TCP by service name, over all captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY
from flowlens.operators.names import flow_hostnames
from flowlens.operators.scan import materialize
from flowlens.operators.stats import ecdf
from flowlens.operators.tcp import rtt_samples, tcp_packets, tcp_qos


def lower_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Smallest ``value`` per ``key`` whose cumulative share reaches one half; nulls are left out, a null key is a key."""
    keyed = values.select(F.struct(key).alias("_key"), value)
    return ecdf(keyed, value, ["_key"]).filter(F.col("share") >= 0.5).groupBy("_key").agg(F.min(value).alias(value))


def service_quality(pkts: DataFrame) -> DataFrame:
    """One row per service label: TCP volume, retransmitted share, resets, mean round trip and median download rate.

    Conversations without a label share a row with a null label.
    """
    names = flow_hostnames(pkts.filter((F.col("ip_proto") == 6) | F.col("dns_ip").isNotNull()))
    labels = materialize(names.filter(F.col("ip_proto") == 6).select(F.struct(*CONV_KEY).alias("k"), "label"))
    tp = tcp_packets(pkts)
    data = F.col("payload_len") > 0
    conversations = tp.groupBy("k").agg(
        F.sum(F.col("ip_len").cast("long")).alias("bytes"),
        F.count_if(data).alias("data_packets"),
        F.count_if(data & F.col("tcp_retransmission").isNotNull()).alias("retransmitted"),
        F.max(F.col("tcp_flags").bitwiseAND(4) != 0).alias("reset"),
    )
    # Every packet lies in some window, so samples over all windows need no window at all.
    round_trips = rtt_samples(tp.withColumn("window", F.lit(0).cast("long"))).groupBy("k").agg(
        F.count(F.lit(1)).alias("rtt_samples"), F.sum("rtt_us").alias("rtt_us")
    )
    services = labels.join(conversations, "k").join(round_trips, "k", "left").groupBy("label").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_distinct("k.capture_id").alias("captures"),
        *[F.sum(c).alias(c) for c in ("bytes", "data_packets", "retransmitted")],
        F.try_divide(F.sum("retransmitted"), F.sum("data_packets")).alias("loss_ratio"),
        F.count_if("reset").alias("resets"),
        F.coalesce(F.sum("rtt_samples"), F.lit(0)).alias("rtt_samples"),
        (F.sum("rtt_us") / F.sum("rtt_samples") / F.lit(1e3)).alias("rtt_ms"),
    )
    rates = tcp_qos(pkts, ["goodput_down"]).filter(F.col("goodput_down") > 0)
    rates = rates.withColumn("k", F.struct(F.col("capture_id"), F.lit(6).alias("ip_proto"), *CONV_KEY[2:])).join(labels, "k")
    typical = lower_median(rates, "label", "goodput_down")
    return services.withColumn("_key", F.struct("label")).join(typical, "_key", "left").drop("_key")
