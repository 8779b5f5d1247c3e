"""Sinks: Parquet packet tables, tab-separated text and the merged packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from flowlens.functions.keys import CONV_KEY, orient_conversation
from flowlens.functions.net import epoch_us
from flowlens.operators.scan import materialize, ordered_scan


def write_packets(df: DataFrame, out: str, merge: bool = False, partition: str = "capture_id") -> None:
    """Write a packet table as Parquet, one partition per capture unless merged; fails if ``out`` exists."""
    writer = df.write.mode("errorifexists")
    (writer.parquet(out) if merge else writer.partitionBy(partition).parquet(out))


# Columns that a conversation table is dealt out by.
CONVERSATION = [c for c in CONV_KEY if c != "ip_proto"]


def write_conversation_table(pkts: DataFrame, table: str, path: str, buckets: int = 256) -> None:
    """Save packets as the table ``table`` at ``path``, bucketed and sorted by conversation; fails if it exists.

    Summaries by conversation and joins of such tables then need no shuffle.
    Each bucket is one file, and a conversation lies in one bucket: choose
    this layout for many queries by conversation, and :func:`write_packets`
    where a few conversations hold most of the packets.
    """
    rows = orient_conversation(pkts.withColumn("ip_proto", F.col("ip_proto").cast("int"))).repartition(buckets, *CONVERSATION)
    writer = rows.write.mode("errorifexists").option("path", path)
    writer.bucketBy(buckets, CONVERSATION).sortBy([*CONVERSATION, "ts"]).saveAsTable(table)


def register_conversation_table(spark: SparkSession, table: str, path: str, buckets: int = 256) -> DataFrame:
    """Make a written conversation table known to another session by its name, buckets included."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    by = ", ".join(CONVERSATION)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}, ts) INTO {buckets} BUCKETS "
        f"LOCATION '{path}'"
    )
    return spark.table(table)


def write_balanced(df: DataFrame, out: str, keys: list[str], rows_per_file: int = 1_000_000) -> None:
    """Write one Parquet partition per value of ``keys`` from tasks of about equal size; fails if ``out`` exists.

    Laid end to end, the partitions are cut every ``rows_per_file`` rows, and
    each cut is one task.  A large partition is so spread over several files,
    while small ones share a task and get one file each, or two where a cut
    falls inside.  A row's place within its partition is drawn from its hash,
    so nothing but the sizes of the partitions is sorted.
    """
    key = F.struct(*keys)
    sizes = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.withColumn("_part", F.pmod(F.xxhash64("_key"), F.lit(1024)))
    order = [F.col("_part"), F.col("_key")]
    laid = materialize(ordered_scan(sizes, [], order, F.col("_part"), sums={"_upto": F.col("_rows")}), reliable=True)
    total = laid.agg(F.sum("_rows")).first()[0] or 0
    place = F.col("_upto") - 1 - F.pmod(F.xxhash64(*df.columns), F.col("_rows"))
    placed = df.withColumn("_key", key).join(laid.select("_key", "_rows", "_upto"), "_key")
    tasks = placed.withColumn("_task", F.floor(place / rows_per_file).cast("int")).repartitionById(max(1, -(-total // rows_per_file)), "_task")
    tasks.select(*df.columns).write.mode("errorifexists").partitionBy(*keys).parquet(out)


def tsv_fields(df: DataFrame, decimals: int = 6) -> list:
    """Every column as text: integers in base 10, doubles with fixed decimals, null as empty text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            text = F.format_string(f"%.{decimals}f", c)
        else:
            text = c.cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(f.name))
    return out


def packet_tsv_lines(df: DataFrame) -> DataFrame:
    """One tab-joined text line per row, in table column order, with the row's capture."""
    line = F.concat_ws("\t", *tsv_fields(df))
    return df.select("capture_id", line.alias("line"))


def write_packet_tsv(df: DataFrame, out: str) -> None:
    """Write rows as tab-separated text with a header line per file; fails if ``out`` exists."""
    (
        df.select(*tsv_fields(df))
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escapeQuotes", False)
        .option("emptyValue", "")
        .csv(out)
    )


# Canonical columns of the merged packet table, in order.
MERGED_COLUMNS = [
    "source", "capture_id", "ts_us", "src_ip", "src_port", "dst_ip", "dst_port", "ip_proto", "ip_len", "udp_len",
    "tcp_flags", "tcp_seq", "tcp_ack", "rtp_seq", "rtp_ts", "rtp_ssrc",
]


def merge_captures(packets: DataFrame, rtp: DataFrame) -> DataFrame:
    """Union stored packets and RTP packets by meaning into one packet table; duplicates stay."""
    a = packets.select(
        F.lit("packets").alias("source"),
        "capture_id",
        epoch_us("ts").alias("ts_us"),
        F.col("sIP").alias("src_ip"),
        F.col("sPort").cast("int").alias("src_port"),
        F.col("dIP").alias("dst_ip"),
        F.col("dPort").cast("int").alias("dst_port"),
        F.col("ip_proto").cast("int").alias("ip_proto"),
        F.col("ip_len").cast("int").alias("ip_len"),
        F.col("udp_len").cast("int").alias("udp_len"),
        F.col("tcp_flags").cast("int").alias("tcp_flags"),
        F.col("tcp_seq").cast("long").alias("tcp_seq"),
        F.col("tcp_ack").cast("long").alias("tcp_ack"),
    )
    b = rtp.select(
        F.lit("rtp_packets").alias("source"),
        "capture_id",
        epoch_us("pkt_timestamp").alias("ts_us"),
        "src_ip",
        F.col("src_port").cast("int").alias("src_port"),
        "dst_ip",
        F.col("dst_port").cast("int").alias("dst_port"),
        F.lit(17).alias("ip_proto"),
        F.col("ip_len").cast("int").alias("ip_len"),
        F.col("udp_len").cast("int").alias("udp_len"),
        F.col("rtp_seq_num").cast("int").alias("rtp_seq"),
        F.col("rtp_timestamp").cast("long").alias("rtp_ts"),
        F.lower(F.col("rtp_ssrc_id")).alias("rtp_ssrc"),
    )
    return a.unionByName(b, allowMissingColumns=True).select(*MERGED_COLUMNS)
