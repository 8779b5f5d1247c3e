"""Shared pieces of the streaming jobs: sources, work folders and batch-keyed sinks.

Every stateful job keeps its progress in a Structured Streaming checkpoint
and its results in folders keyed by micro-batch id
(``<folder>/batch_id=<n>``).  A batch that is re-run after a failure
overwrites its own folder, so results are never duplicated; the final view
reads, for each key, the row of the latest batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root

GLOB_CHARS = set("*?[]{}")


def source_glob(path: str) -> str:
    """A path the file stream source accepts even when ``path`` names a single file."""
    path = path.rstrip("/")
    if any(c in GLOB_CHARS for c in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` in order, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_glob(path))


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the cluster's checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "flowlens-streams", f"{job}-{uuid.uuid4().hex[:12]}")


def batch_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch_id={batch_id}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own batch folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, ddl: str, upto: int | None = None) -> DataFrame:
    """All batch folders written so far (optionally up to ``upto``) with columns ``ddl`` and ``batch_id``."""
    names = [part.strip().split(" ")[0] for part in ddl.split(",")]
    if not _exists(spark, folder):
        return spark.createDataFrame([], f"{ddl}, batch_id long")
    df = spark.read.option("basePath", folder).parquet(folder)
    df = df.select(*names, F.col("batch_id").cast("long").alias("batch_id"))
    return df if upto is None else df.filter(F.col("batch_id") <= upto)


def latest_batch(spark: SparkSession, folder: str, ddl: str, before: int) -> DataFrame:
    """Rows of the newest batch folder written before batch ``before``; empty if none."""
    rows = read_batches(spark, folder, ddl, before - 1)
    newest = rows.agg(F.max("batch_id").alias("_m"))
    return rows.join(newest, rows.batch_id == newest._m, "left_semi").drop("batch_id")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
