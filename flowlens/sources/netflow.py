"""Router flow records exported as text: 15 fields per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.net import parse_double, parse_int

# Field names of an exported flow record, in file order.
FLOW_FIELDS = [
    "date_first_seen", "time_first_seen", "date_last_seen", "time_last_seen", "duration", "protocol",
    "src_ip", "src_port", "dst_ip", "dst_port", "packets", "bytes", "flags", "input_if", "output_if",
]
FLOW_SCHEMA = ", ".join(f"{c} string" for c in FLOW_FIELDS)


def utc_timestamp(date_text, time_text) -> Column:
    """``YYYY-MM-DD`` and ``HH:MM:SS.mmm`` text as a UTC timestamp; null if either is missing or invalid."""
    d, t = F.trim(date_text), F.trim(time_text)
    dp = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    tp = r"^([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]{1,6})?)$"
    ok = d.rlike(dp) & t.rlike(tp)
    ts = F.try_make_timestamp(
        F.regexp_extract(d, dp, 1).cast("int"),
        F.regexp_extract(d, dp, 2).cast("int"),
        F.regexp_extract(d, dp, 3).cast("int"),
        F.regexp_extract(t, tp, 1).cast("int"),
        F.regexp_extract(t, tp, 2).cast("int"),
        F.regexp_extract(t, tp, 3).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(ok, ts)


def parse_bytes(text) -> Column:
    """Byte counts: plain digits, or ``N M`` meaning round(N x 10^6); anything else gives null."""
    t = F.trim(text)
    mega = r"^([0-9]+(\.[0-9]+)?)\s*M$"
    scaled = F.round(F.regexp_extract(t, mega, 1).try_cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint")).when(t.rlike(mega), scaled)


def parse_flow_records(raw: DataFrame) -> DataFrame:
    """Typed flow records, one per input record, repeated records included."""
    c = {f: F.trim(F.col(f)) for f in FLOW_FIELDS}
    return raw.select(
        utc_timestamp(c["date_first_seen"], c["time_first_seen"]).alias("first_seen"),
        utc_timestamp(c["date_last_seen"], c["time_last_seen"]).alias("last_seen"),
        parse_double(c["duration"]).alias("duration"),
        F.upper(c["protocol"]).alias("protocol"),
        c["src_ip"].alias("src_ip"),
        parse_int(c["src_port"]).alias("src_port"),
        c["dst_ip"].alias("dst_ip"),
        parse_int(c["dst_port"]).alias("dst_port"),
        parse_int(c["packets"], "bigint").alias("packets"),
        parse_bytes(c["bytes"]).alias("bytes"),
        c["flags"].alias("flags"),
        parse_int(c["input_if"]).alias("input_if"),
        parse_int(c["output_if"]).alias("output_if"),
    )


def read_netflow(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read exported flow-record CSV with an explicit text schema and type it."""
    raw = spark.read.schema(FLOW_SCHEMA).option("header", header).csv(path)
    return parse_flow_records(raw)
