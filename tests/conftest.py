"""Shared fixtures: a local Spark session, the test-data folder and DuckDB runs of the same results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "packets",
    "field_export",
    "flow_records",
    "rtp_packets",
    "wlan_frames",
    "player_stats",
    "oui_vendors",
    "net_prefixes",
]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="flowlens-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flowlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def duck_rows(data_dir: str, sql: str):
    """Run DuckDB SQL over the stored tables of ``data_dir``; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _is_float(v):
    return isinstance(v, float)


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _split(row):
    """Non-float values of a row (exact part) and its float values (compared with tolerance)."""
    exact, floats = [], []
    for v in row:
        if _is_float(v) and not math.isnan(v):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append("nan" if _is_float(v) else _plain(v))
    return tuple(exact), tuple(floats)


def _grouped(rows):
    out = {}
    for r in rows:
        k, f = _split(r)
        out.setdefault(k, []).append(f)
    return {k: sorted(v) for k, v in out.items()}


def _close(a, b, rel):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9, min_rows: int = 1):
    """The DataFrame and the DuckDB SQL give the same multiset of rows in the same columns.

    Non-float values must be equal; floats must agree within ``rel`` (relative or absolute).
    """
    names, expected = duck_rows(data_dir, sql)
    got = df.select(*names).collect()
    assert len(got) >= min_rows, "query returned too few rows"
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a, b = _grouped(got), _grouped(expected)
    missing = [k for k in b if k not in a or len(a[k]) != len(b[k])]
    extra = [k for k in a if k not in b]
    assert not missing and not extra, f"missing {missing[:3]}; extra {extra[:3]}"
    bad = [k for k in b if not all(_close(x, y, rel) for x, y in zip(a[k], b[k]))]
    assert not bad, f"float values differ for {bad[:3]}: {[(a[k][:2], b[k][:2]) for k in bad[:2]]}"
