"""Spark session settings suited to the packet analyses."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew handling, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "flowlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the default settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables, from ``spark.checkpoint.dir``.

    The cluster names this folder.  Only a local-mode session, where every
    executor runs on this machine, gets a new temporary folder when none is
    set; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def new_folder(spark: SparkSession, job: str) -> str:
    """Path of a new folder for the tables of one run of ``job``, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid4()}"
