"""Round trips through the text and Parquet sinks and the export reader."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens.operators.names import flatten_prefixes, longest_prefix_match
from flowlens.operators.traffic import conversations
from flowlens.plans import ingest
from flowlens.sources import export as E
from flowlens.sources.netflow import FLOW_SCHEMA, read_netflow
from flowlens.sources.sinks import (
    packet_tsv_lines,
    register_conversation_table,
    write_conversation_table,
    write_packet_tsv,
)
from flowlens.sources.tables import FIELD_EXPORT, FLOW_RECORDS, PACKETS, read_table


def test_packet_tsv_round_trip(spark, small_dir):
    pk = read_table(spark, small_dir, PACKETS)
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "packets")
    write_packet_tsv(pk, out)
    text = spark.read.text(out)
    header = "\t".join(pk.columns)
    lines = [r.value for r in text.collect()]
    assert header in lines
    body = sorted(v for v in lines if v != header)
    assert body == sorted(r.line for r in packet_tsv_lines(pk).collect())
    with pytest.raises(Exception):
        write_packet_tsv(pk, out)


def test_export_files_round_trip_and_conversion(spark, odd_dir):
    raw = read_table(spark, odd_dir, FIELD_EXPORT)
    folder = tempfile.mkdtemp(prefix="exports-")
    for row in raw.select("capture_file").distinct().collect():
        part = raw.filter(F.col("capture_file") == row.capture_file).drop("capture_file").toPandas()
        part.to_csv(os.path.join(folder, row.capture_file + ".tsv"), sep="\t", index=False, na_rep="")
    back = E.read_packet_export(spark, folder)
    norm = [F.coalesce(F.col(c), F.lit("")) for c in back.columns]
    want = raw.select(*[F.coalesce(F.col(c), F.lit("")) for c in back.columns])
    assert sorted(map(tuple, back.select(*norm).collect())) == sorted(map(tuple, want.collect()))
    out = os.path.join(tempfile.mkdtemp(prefix="conv-"), "packets")
    ingest.convert_export_files(spark, folder, out)
    assert spark.read.parquet(out).count() == E.parse_field_export(raw).count()
    assert spark.read.parquet(out + "_quarantine").count() == E.quarantine_export(raw).count()
    with pytest.raises(Exception):
        ingest.convert_export_files(spark, folder, out)


def test_export_reader_rejects_empty_input(spark):
    with pytest.raises(Exception):
        E.read_packet_export(spark, tempfile.mkdtemp(prefix="empty-"))


def test_flow_record_csv_reader(spark, small_dir):
    raw = read_table(spark, small_dir, FLOW_RECORDS)
    path = os.path.join(tempfile.mkdtemp(prefix="flows-"), "flows.csv")
    raw.toPandas().to_csv(path, index=False, na_rep="")
    got = read_netflow(spark, path)
    assert got.count() == raw.count()
    assert len(FLOW_SCHEMA.split(",")) == 15
    assert got.filter(F.col("first_seen").isNotNull()).count() > 0


def test_text_readers(spark):
    from flowlens.sources.text import read_field_series, read_inferred

    folder = tempfile.mkdtemp(prefix="text-")
    table = os.path.join(folder, "table.csv")
    with open(table, "w") as f:
        f.write('id, label, value\n1, "a", 10\n2, "b", -3\n3, "a", 10\n')
    got = read_inferred(spark, table)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["int", "string", "int"]
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(1, "a", 10), (2, "b", -3), (3, "a", 10)]
    series = os.path.join(folder, "times.txt")
    with open(series, "w") as f:
        f.write("frame.time_relative\n0.0\n0.5\n1.25\n")
    got = read_field_series(spark, series, "rel_s", header=True)
    assert got.columns == ["rel_s"] and [r.rel_s for r in got.collect()] == [0.0, 0.5, 1.25]


def test_conversation_table_needs_no_shuffle(spark, small_dir, tmp_path):
    """Summaries by conversation read the buckets as they lie, also where another session finds the files."""
    pkts, path = read_table(spark, small_dir, "packets"), str(tmp_path / "conversations")
    write_conversation_table(pkts, "by_conversation", path, buckets=8)
    expected = conversations(pkts)
    try:
        for table in (spark.table("by_conversation"), register_conversation_table(spark, "found_again", path, buckets=8)):
            found = conversations(table)
            assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
            assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()
    finally:
        for table in ("by_conversation", "found_again"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_prefixes_flatten_to_ranges(spark):
    """Made-up prefixes: nested three deep, one announced twice, one that ends with the address space."""
    rows = [(10 << 24, 8, 1, "a"), (10 << 24, 16, 2, "b"), ((10 << 24) + 256, 24, 3, "c "), (10 << 24, 16, 1, "d"), (255 << 24, 8, 4, "e")]
    prefixes = spark.createDataFrame(rows, "network long, prefix_len int, asn long, owner string")
    ranges = {r["start"] - (10 << 24): r["m"] and r["m"]["owner"] for r in flatten_prefixes(prefixes).collect()}
    assert ranges == {0: "d", 256: "c", 512: "d", 1 << 16: "a", 1 << 24: None, 245 << 24: "e", 246 << 24: None}
    texts = ["10.0.0.0", "10.0.1.255", "10.0.2.0", "10.1.0.0", "11.0.0.0", "255.255.255.255", "9.9.9.9", "x"]
    found = longest_prefix_match(spark.createDataFrame([(t,) for t in texts], "address string"), prefixes)
    assert {r["address"]: r["owner"] for r in found.collect()} == dict(zip(texts, ["d", "c", "d", "a", None, "e", None]))  # not "x"
