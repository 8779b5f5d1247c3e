"""Video chunk detection in encrypted flows, and player telemetry states.

A *request* is an upstream packet longer than ``request_min`` bytes; its
*responses* are the downstream packets longer than ``response_min`` that
follow it, up to the next request, in packet order T.  One chunk per request
with responses; chunks below ``chunk_min`` bytes are dropped after the
next-request times are taken, so a dropped chunk still ends the previous one.

Assigning packets to requests is a running count of requests in T, done
with the two-level ordered scan so that one long video connection does not
end up in one task.  The next request is found by an equi-join on the
request index, not by a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, orient_conversation, packet_order, with_time_us
from flowlens.operators.scan import ordered_scan, shared, time_bucket

PACKET_COLS = ["capture_id", "ts", "sIP", "sPort", "dIP", "dPort", "ip_proto", "ip_len", "tcp_seq", "tcp_ack"]
CHUNK_COLS = CONV_KEY + [
    "chunk_no",
    "request_us",
    "size",
    "packets",
    "ttfb_us",
    "download_us",
    "duration_us",
]


def relevant_packets(pkts: DataFrame, request_min: int = 1000, response_min: int = 300) -> DataFrame:
    """Requests and responses of every conversation, oriented, with integer time ``t``."""
    p = with_time_us(pkts.select(*PACKET_COLS))
    p = orient_conversation(p).withColumns(
        {
            "is_req": F.col("is_up") & (F.col("ip_len") > request_min),
            "is_resp": ~F.col("is_up") & (F.col("ip_len") > response_min),
        }
    )
    return p.filter(F.col("is_req") | F.col("is_resp")).withColumn("ip_proto", F.col("ip_proto").cast("int"))


RELEVANT_COLS = CONV_KEY + ["t", "tcp_seq", "tcp_ack", "ip_len", "sIP", "is_req", "is_resp"]


def index_requests(relevant: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Requests and responses with the index ``req_idx`` of the request each follows (0 before the first)."""
    return ordered_scan(
        relevant,
        CONV_KEY,
        packet_order(),
        time_bucket("t", bucket_us),
        sums={"req_idx": F.col("is_req").cast("long")},
    )


def chunk_packets(
    pkts: DataFrame,
    request_min: int = 1000,
    response_min: int = 300,
    bucket_us: int = 10_000_000,
) -> DataFrame:
    """Requests and responses of every conversation, each with its request index ``req_idx``.

    Rows before a conversation's first request belong to no chunk and are dropped.
    """
    indexed = index_requests(relevant_packets(pkts, request_min, response_min), bucket_us)
    return indexed.filter(F.col("req_idx") > 0)


def _request_stats(chunked: DataFrame) -> DataFrame:
    resp = F.col("is_resp")
    return chunked.groupBy(*CONV_KEY, "req_idx").agg(
        F.min(F.when(F.col("is_req"), F.col("t"))).alias("request_us"),
        F.count_if(resp).alias("packets"),
        F.sum(F.when(resp, F.col("ip_len").cast("long"))).alias("size"),
        F.min(F.when(resp, F.col("t"))).alias("first_us"),
        F.max(F.when(resp, F.col("t"))).alias("last_us"),
    )


def _struct_key(df: DataFrame, keys: list[str], name: str = "_ck") -> DataFrame:
    return df.withColumn(name, F.struct(*[F.col(k) for k in keys]))


def request_chunks(chunked: DataFrame, chunk_min: int = 80_000) -> DataFrame:
    """One row per request: chunk metrics, the next request's time and whether the chunk is kept."""
    stats = shared(_struct_key(_request_stats(chunked), CONV_KEY))
    nxt = stats.select(
        "_ck", (F.col("req_idx") - 1).alias("req_idx"), F.col("request_us").alias("next_request_us")
    )
    joined = stats.join(nxt, ["_ck", "req_idx"], "left").drop("_ck")
    return joined.withColumns(
        {
            "kept": (F.col("packets") > 0) & (F.col("size") >= chunk_min),
            "ttfb_us": F.col("first_us") - F.col("request_us"),
            "download_us": F.col("last_us") - F.col("first_us"),
            "duration_us": F.coalesce(F.col("next_request_us"), F.col("last_us")) - F.col("request_us"),
        }
    )


def number_chunks(kept: DataFrame, bucket_us: int = 10_000_000) -> DataFrame:
    """Number kept chunks from 1 per conversation in request order (one row per chunk, a reduced table)."""
    return kept.withColumn("chunk_no", F.row_number().over(Window.partitionBy(*CONV_KEY).orderBy("req_idx")).cast("long"))


def detect_chunks(
    pkts: DataFrame,
    request_min: int = 1000,
    response_min: int = 300,
    chunk_min: int = 80_000,
    bucket_us: int = 10_000_000,
) -> DataFrame:
    """Size, time to first byte, download time and duration of every kept video chunk.

    Times are integer microseconds.  ``chunk_no`` counts kept chunks from 1
    within each conversation in request order.
    """
    chunked = chunk_packets(pkts, request_min, response_min, bucket_us)
    kept = request_chunks(chunked, chunk_min).filter(F.col("kept"))
    return number_chunks(kept, bucket_us).select(*CHUNK_COLS, "req_idx")


def chunk_interarrivals(
    pkts: DataFrame,
    request_min: int = 1000,
    response_min: int = 300,
    chunk_min: int = 80_000,
    bucket_us: int = 10_000_000,
) -> DataFrame:
    """Smallest and largest gap between consecutive responses of every kept chunk."""
    chunked = chunk_packets(pkts, request_min, response_min, bucket_us).filter(F.col("is_resp"))
    gapped = ordered_scan(
        chunked,
        CONV_KEY + ["req_idx"],
        packet_order(),
        time_bucket("t", bucket_us),
        prev_last={"prev_t": F.col("t")},
    ).withColumn("gap", F.col("t") - F.col("prev_t"))
    gaps = gapped.groupBy(*CONV_KEY, "req_idx").agg(
        F.count("gap").alias("gaps"),
        F.min("gap").alias("min_gap_us"),
        F.max("gap").alias("max_gap_us"),
    )
    chunks = detect_chunks(pkts, request_min, response_min, chunk_min, bucket_us)
    out = _struct_key(chunks, CONV_KEY).join(
        _struct_key(gaps, CONV_KEY).select("_ck", "req_idx", "gaps", "min_gap_us", "max_gap_us"),
        ["_ck", "req_idx"],
        "inner",
    )
    return out.select(*CONV_KEY, "chunk_no", "gaps", "min_gap_us", "max_gap_us")


def chunk_report(chunks: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per conversation with chunks: its service, volume and mean times.

    ``labels`` has one ``label`` per conversation.
    """
    means = [(F.avg(f"{m}_us") / F.lit(1e3)).alias(f"mean_{m}_ms") for m in ("ttfb", "download", "duration")]
    totals = chunks.groupBy(*CONV_KEY).agg(
        F.min("request_us").alias("first_request_us"), F.count(F.lit(1)).alias("chunks"), F.sum("size").alias("bytes"),
        F.sum("packets").alias("packets"), *means,
    )
    named = _struct_key(totals, CONV_KEY).join(_struct_key(labels, CONV_KEY).select("_ck", "label"), "_ck", "left")
    return named.select(*CONV_KEY, "label", *totals.columns[len(CONV_KEY):])


def player_states(stats: DataFrame) -> DataFrame:
    """First time and sample count of each distinct player state per session.

    Grouping is on the five state columns with nulls grouping together; a
    state that returns later joins its earlier group.
    """
    keys = ["session", "viewport_frames", "current_optimal_res", "buffer_health", "state", "playback_progress"]
    return stats.groupBy(*keys).agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("samples"))
