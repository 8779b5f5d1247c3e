"""Grouping keys and orderings shared by the packet analyses.

A *conversation* is a capture, a protocol and an unordered pair of
``(address, port)`` endpoints.  Its *client* is the end with a private
address; when both or neither are private it is the end with the higher
port, then the higher address text.  Packets sent by the client are
*upstream*.  Orientation depends only on the two endpoints of a row, so it
is a per-row expression and never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.net import epoch_us, is_private

CONV_KEY = ["capture_id", "ip_proto", "client_ip", "client_port", "server_ip", "server_port"]
DIR_FLOW_KEY = ["capture_id", "sIP", "sPort", "dIP", "dPort", "ip_proto"]


def sender_is_client(src_ip="sIP", src_port="sPort", dst_ip="dIP", dst_port="dPort") -> Column:
    """True when the sending end of a row is the conversation's client."""
    s_priv, d_priv = is_private(src_ip), is_private(dst_ip)
    sp = F.coalesce(F.col(src_port).cast("long"), F.lit(-1))
    dp = F.coalesce(F.col(dst_port).cast("long"), F.lit(-1))
    by_port = (sp > dp) | ((sp == dp) & (F.coalesce(F.col(src_ip), F.lit("")) > F.coalesce(F.col(dst_ip), F.lit(""))))
    return (
        F.when(s_priv & ~d_priv, F.lit(True))
        .when(d_priv & ~s_priv, F.lit(False))
        .otherwise(by_port)
    )


def orient_conversation(
    pkts: DataFrame, src_ip="sIP", src_port="sPort", dst_ip="dIP", dst_port="dPort"
) -> DataFrame:
    """Add ``is_up`` and the client and server ends of each packet's conversation.

    Packets that have them, as those of a conversation table, stay as they are.
    """
    if {"is_up", *CONV_KEY} <= set(pkts.columns):
        return pkts
    up = sender_is_client(src_ip, src_port, dst_ip, dst_port)
    with_up = pkts.withColumn("is_up", up)
    return with_up.withColumns(
        {
            "client_ip": F.when(F.col("is_up"), F.col(src_ip)).otherwise(F.col(dst_ip)),
            "client_port": F.when(F.col("is_up"), F.col(src_port)).otherwise(F.col(dst_port)).cast("int"),
            "server_ip": F.when(F.col("is_up"), F.col(dst_ip)).otherwise(F.col(src_ip)),
            "server_port": F.when(F.col("is_up"), F.col(dst_port)).otherwise(F.col(src_port)).cast("int"),
        }
    )


def packet_order(with_port: bool = False) -> list[Column]:
    """Total packet order T after the integer time ``t``: sequence, ACK, length, sender; nulls first."""
    cols = [F.col("t"), F.col("tcp_seq"), F.col("tcp_ack"), F.col("ip_len"), F.col("sIP")]
    if with_port:
        cols.append(F.col("sPort"))
    return [c.asc_nulls_first() for c in cols]


def with_time_us(pkts: DataFrame, ts: str = "ts", name: str = "t") -> DataFrame:
    """Add integer microseconds ``t`` = round(ts x 10^6)."""
    return pkts.withColumn(name, epoch_us(ts))
