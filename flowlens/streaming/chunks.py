"""Video chunks as packets stream in, corrected when late packets arrive.

Each conversation keeps its requests and responses in the stream's state,
packed by ``BUCKET_US`` of their own time.  A batch loads only the buckets that
its packets fall in, and those up to the requests around them: a packet that is
days late costs no more than a recent one, and idle conversations are not
touched.

What a batch changes is written as one row per request, with the responses it
has so far and the time of the next request, which closes it.  The newest row
of a request replaces earlier ones, so chunks that were written too early are
corrected; they are numbered as they are read.  A batch that is run again after
a failure overwrites its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from flowlens.functions.keys import CONV_KEY
from flowlens.operators.video import CHUNK_COLS, number_chunks, relevant_packets
from flowlens.streaming.common import latest_per_key, read_batches, read_stream, run_to_end, write_batch

BUCKET_US = 10_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
CONV_DDL = "capture_id string, ip_proto int, client_ip string, client_port int, server_ip string, server_port int"
# A packet in the state; its first columns are the packet order, with -1 for null.
PACKED = ["t", "tcp_seq", "tcp_ack", "ip_len", "from_higher", "is_req"]
REQUEST = ["request_us", "tcp_seq", "tcp_ack", "ip_len"]
REQUEST_DDL = (
    "conversation string, request_us long, tcp_seq long, tcp_ack long, ip_len long, "
    "packets long, size long, first_us long, last_us long, next_request_us long"
)


def requests(packets: np.ndarray, count: int) -> pd.DataFrame:
    """The first ``count`` requests among the given packets, each with the responses up to the next request."""
    packets = packets[np.lexsort(packets.T[len(PACKED) - 2 :: -1])]
    starts = np.flatnonzero(packets[:, 5])
    ends = np.append(starts[1:], len(packets))
    sizes = np.append(0, np.where(packets[:, 5], 0, packets[:, 3]).cumsum())
    found = pd.DataFrame(packets[starts, :4], columns=REQUEST)
    found["packets"] = ends - starts - 1
    found["size"] = sizes[ends] - sizes[starts]
    answered = found["packets"] > 0
    found["first_us"] = pd.Series(packets[np.minimum(starts + 1, len(packets) - 1), 0], dtype="Int64").where(answered)
    found["last_us"] = pd.Series(packets[ends - 1, 0], dtype="Int64").where(answered)
    found["next_request_us"] = found["request_us"].shift(-1).astype("Int64")
    return found[:count].drop_duplicates(REQUEST, keep="last")  # of a repeated request only the last has responses


class ChunkState(StatefulProcessor):
    """Packets of one conversation by time bucket, and the number of requests in each bucket."""

    def init(self, handle) -> None:
        self.packets = handle.getMapState("packets", "bucket long", "rows binary")
        self.buckets = handle.getValueState("buckets", "counts binary")

    def close(self) -> None:
        pass

    def _load(self, bucket: int) -> np.ndarray:
        known = self.packets.containsKey((bucket,))
        rows = self.packets.getValue((bucket,))[0] if known else b""
        return np.frombuffer(rows, np.int64).reshape(-1, len(PACKED))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = np.concatenate([r[PACKED].to_numpy(np.int64) for r in rows])
        counts = dict(np.frombuffer(self.buckets.get()[0], np.int64).reshape(-1, 2).tolist()) if self.buckets.exists() else {}
        at, loaded = new[:, 0] // BUCKET_US, {}
        order = np.argsort(at, kind="stable")
        touched, first = np.unique(at[order], return_index=True)
        for bucket, part in zip(touched.tolist(), np.split(new[order], first[1:])):
            loaded[bucket] = np.concatenate([self._load(bucket), part])
            self.packets.updateValue((bucket,), (loaded[bucket].tobytes(),))
            counts[bucket] = int(loaded[bucket][:, 5].sum())
        every = np.array(sorted(counts.items()), np.int64)
        self.buckets.update((every.tobytes(),))

        # Requests change in touched buckets, and in the last bucket with a request before each of them.
        asked = every[every[:, 1] > 0, 0]
        before = np.searchsorted(asked, touched) - 1
        changed = np.union1d(asked[before[before >= 0]], np.intersect1d(asked, touched))
        found = []
        for bucket in changed.tolist():
            place = np.searchsorted(asked, bucket) + 1
            until = asked[place] if place < len(asked) else every[-1, 0]
            span = every[np.searchsorted(every[:, 0], bucket) : np.searchsorted(every[:, 0], until) + 1, 0]
            found.append(requests(np.concatenate([loaded[b] if b in loaded else self._load(b) for b in span.tolist()]), counts[bucket]))
        if found:
            yield pd.concat(found).assign(conversation=key[0])[[c.split()[0] for c in REQUEST_DDL.split(", ")]]


def chunk_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the chunk detector over the packet files of ``source``; state and results are kept in ``folder``."""
    packets = relevant_packets(read_stream(spark, source, spark.read.parquet(source).schema, files_per_batch))
    higher = F.when(F.col("is_up"), F.col("client_ip") > F.col("server_ip")).otherwise(F.col("server_ip") > F.col("client_ip"))
    packed = packets.select(
        F.to_json(F.struct(*CONV_KEY)).alias("conversation"), "t",
        *[F.coalesce(F.col(c).cast("long"), F.lit(-1)).alias(c) for c in ("tcp_seq", "tcp_ack", "ip_len")],
        F.coalesce(higher, F.lit(False)).cast("long").alias("from_higher"), F.col("is_req").cast("long").alias("is_req"),
    )
    changed = packed.groupBy("conversation").transformWithStateInPandas(ChunkState(), REQUEST_DDL, "Update", "None")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(folder, "requests"), batch_id)

    writer = changed.writeStream.outputMode("update").foreachBatch(each)
    writer = writer.option("checkpointLocation", os.path.join(folder, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    own = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the query keeps the setting it was started with
    try:
        query = writer.start()
    finally:
        spark.conf.set(PROVIDER, own)
    if available_now:
        run_to_end(query)
    return query


def emitted_chunks(spark: SparkSession, folder: str, ended: bool = False, chunk_min: int = 80_000) -> DataFrame:
    """Every chunk that a next request has closed so far; with ``ended`` input the open ones, too."""
    written = read_batches(spark, os.path.join(folder, "requests"), REQUEST_DDL)
    newest = latest_per_key(written, ["conversation", *REQUEST])
    kept = newest.filter((F.col("packets") > 0) & (F.col("size") >= chunk_min))
    chunks = kept.select(
        F.from_json("conversation", CONV_DDL).alias("c"), "request_us", "size", "packets", "next_request_us",
        F.struct(*REQUEST).alias("req_idx"), (F.col("first_us") - F.col("request_us")).alias("ttfb_us"),
        (F.col("last_us") - F.col("first_us")).alias("download_us"),
        (F.coalesce("next_request_us", "last_us") - F.col("request_us")).alias("duration_us"),
    ).select("c.*", "*")
    chunks = number_chunks(chunks)
    return (chunks if ended else chunks.filter("next_request_us is not null")).select(*CHUNK_COLS)
