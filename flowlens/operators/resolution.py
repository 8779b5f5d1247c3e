"""Video resolution inferred from encrypted chunk sizes and timing, with player telemetry as labels.

Chunks come from the chunk detector; each chunk takes the player's current
resolution at its request time (the latest telemetry sample of the same
session at or before the request, found by a two-level ordered scan, not a
per-session window).  A Spark ML random forest learns the resolution from
chunk size, first-byte delay, download time, duration and throughput.
Conversations are split into training and held-out sets by a hash of their
key, so no conversation is on both sides and the split is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY
from flowlens.operators.scan import ordered_scan, shared, time_bucket

FEATURES = ["size", "ttfb_us", "download_us", "duration_us", "throughput"]


def label_chunks(chunks: DataFrame, stats: DataFrame, bucket_us: int = 60_000_000) -> DataFrame:
    """Chunks with ``resolution``: the player's current resolution when the chunk was requested."""
    samples = stats.filter(F.col("ts").isNotNull() & F.col("current_res").isNotNull()).select(
        F.col("session").alias("capture_id"),
        F.round(F.col("ts") * 1e6).cast("long").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("current_res").alias("_res"),
    )
    probes = chunks.withColumns({"_t": F.col("request_us"), "_kind": F.lit(1), "_res": F.lit(None).cast("string")})
    both = probes.unionByName(samples, allowMissingColumns=True)
    scanned = ordered_scan(
        both, ["capture_id"], [F.col("_t"), F.col("_kind")], time_bucket("_t", bucket_us),
        prev_last={"resolution": F.col("_res")},
    )
    return scanned.filter(F.col("_kind") == 1).drop("_t", "_kind", "_res")


def resolution_model(labelled: DataFrame, held_out_share: float = 0.3, seed: int = 7) -> DataFrame:
    """Train on part of the conversations and predict every chunk; ``held_out`` marks the test side."""
    data = labelled.filter(F.col("resolution").isNotNull()).withColumn(
        "throughput", F.when(F.col("download_us") > 0, F.col("size") / F.col("download_us")).otherwise(F.lit(0.0))
    )
    split = F.pmod(F.xxhash64(*CONV_KEY), F.lit(1000)) < F.lit(int(held_out_share * 1000))
    data = shared(data.withColumn("held_out", split))
    indexer = StringIndexer(inputCol="resolution", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=seed)
    train = data.filter(~F.col("held_out"))
    if train.isEmpty():
        scored = data.withColumn("predicted", F.lit(None).cast("string"))
    else:
        fitted_indexer = indexer.fit(data)
        model = Pipeline(stages=[fitted_indexer, assembler, forest]).fit(train)
        back = IndexToString(inputCol="prediction", outputCol="predicted", labels=fitted_indexer.labels)
        scored = back.transform(model.transform(data))
    return scored.select(
        *CONV_KEY, "chunk_no", "request_us", *FEATURES, "resolution", "predicted", "held_out",
        (F.col("predicted") == F.col("resolution")).alias("correct"),
    )
