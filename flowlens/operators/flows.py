"""Passive measurement over router flow records: external peers, ports, networks, sketches.

Every analysis starts from typed records (see ``sources.netflow``).  An end
of a record is *external* when its address is outside the home network,
tested on the trimmed text prefix.  Counting per external end explodes the
two ends of each record and aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.net import ipv4_to_long, long_to_ipv4
from flowlens.operators.names import longest_prefix_match
from flowlens.operators.traffic import top_k

HOME_PREFIX = "10.8."


def external_ends(flows: DataFrame, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """One row per external end of every record: ``address``, ``bytes``, ``first_seen``, ``protocol``."""
    ends = flows.select(
        "bytes", "first_seen", "protocol", F.explode(F.array("src_ip", "dst_ip")).alias("address")
    )
    return ends.filter(F.col("address").isNotNull() & ~F.col("address").startswith(internal_prefix))


def external_ips_by_flows(flows: DataFrame, k: int = 15, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """The ``k`` external addresses appearing in the most flow records."""
    agg = external_ends(flows, internal_prefix).groupBy("address").agg(F.count(F.lit(1)).alias("flows"))
    return top_k(agg, [], [F.desc("flows"), F.asc("address")], k).select("rank", "address", "flows")


def external_ips_by_volume(flows: DataFrame, k: int = 15, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """The ``k`` external addresses with the most bytes."""
    agg = external_ends(flows, internal_prefix).groupBy("address").agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")
    )
    return top_k(agg, [], [F.desc("bytes"), F.asc("address")], k).select("rank", "address", "bytes")


def _two_rankings(agg: DataFrame, ties: list[str], cols: list[str], k: int) -> DataFrame:
    by_flows = top_k(agg, [], [F.desc("flows")] + [F.asc(c) for c in ties], k).withColumn("measure", F.lit("flows"))
    by_bytes = top_k(agg, [], [F.desc("bytes")] + [F.asc(c) for c in ties], k).withColumn("measure", F.lit("bytes"))
    out = ["measure", "rank"] + cols
    return by_flows.select(*out).unionByName(by_bytes.select(*out))


def port_popularity(flows: DataFrame, k: int = 15, below: int = 1024) -> DataFrame:
    """Flows and bytes per protocol and well-known port; the top ``k`` by each measure."""
    ports = F.array_distinct(F.filter(F.array("src_port", "dst_port"), lambda p: p.isNotNull() & (p < below)))
    per = flows.select("protocol", "bytes", F.explode(ports).alias("port"))
    agg = per.groupBy("protocol", "port").agg(
        F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")
    )
    return _two_rankings(agg, ["protocol", "port"], ["protocol", "port", "flows", "bytes"], k)


def as_popularity(flows: DataFrame, prefixes: DataFrame, k: int = 15, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """Flows and bytes per autonomous system of external ends; the top ``k`` by each measure.

    Ends are first reduced to one row per distinct address, so the prefix
    lookup runs once per address however many records mention it.
    """
    per_addr = external_ends(flows, internal_prefix).groupBy("address").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")
    )
    labelled = per_addr.join(longest_prefix_match(per_addr.select("address"), prefixes), "address")
    agg = labelled.filter(F.col("asn").isNotNull()).groupBy("asn").agg(
        F.min("owner").alias("owner"),
        F.sum("flows").alias("flows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    return _two_rankings(agg, ["asn"], ["asn", "owner", "flows", "bytes"], k)


def volume_timeline(flows: DataFrame, width_s: int = 300, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """Records and bytes per time bin and direction, each record's bytes spread evenly over its lifetime.

    A record is not copied into every bin it lasts through.  It leaves at most
    four marks: its shares of its first and last bin, and where the bins lie
    that it fills entirely.  Running sums of these marks over the bins give
    each bin its records and bytes.  The share of a filled bin is a decimal,
    so what is added at one mark is taken away exactly at the other.
    """
    width = width_s * 1_000_000
    inside = [F.coalesce(F.col(c).startswith(internal_prefix), F.lit(False)) for c in ("src_ip", "dst_ip")]
    direction = (
        F.when(inside[0] & inside[1], "internal").when(inside[0], "out").when(inside[1], "in").otherwise("external")
    )
    start, end, size = F.col("_start"), F.col("_end"), F.col("_bytes")
    f = flows.filter(F.col("first_seen").isNotNull()).select(
        direction.alias("direction"), F.unix_micros("first_seen").alias("_start"), F.unix_micros("last_seen").alias("_end"),
        F.coalesce("bytes", F.lit(0)).cast("double").alias("_bytes"),
    )
    f = f.withColumn("_end", F.when(end > start, end).otherwise(start + 1))
    f = f.withColumns({"_first": F.floor(start / width), "_last": F.floor((end - 1) / width)})
    first, last, per_us = F.col("_first"), F.col("_last"), size / (end - start)
    nothing, exact = F.lit(0).cast("decimal(28,12)"), (per_us * width).cast("decimal(28,12)")

    def mark(bin_no: Column, flows: int, share: Column, filled: Column) -> Column:
        return F.struct(
            bin_no.alias("bin"), F.lit(flows).alias("flows"), share.cast("double").alias("share"), filled.alias("filled")
        )

    short = F.array(mark(first, 1, size, nothing), mark(first + 1, -1, F.lit(0), nothing))
    long = F.array(
        mark(first, 1, per_us * ((first + 1) * width - start), nothing),
        mark(first + 1, 0, F.lit(0), exact),
        mark(last, 0, per_us * (end - last * width), -exact),
        mark(last + 1, -1, F.lit(0), nothing),
    )
    marks = f.select("direction", F.explode(F.when(first == last, short).otherwise(long)).alias("m")).select("direction", "m.*")
    bins = marks.groupBy("direction", "bin").agg(*[F.sum(c).alias(c) for c in ("flows", "share", "filled")])
    order = Window.partitionBy("direction").orderBy("bin")  # one row for each bin, however many records
    running = bins.select(
        "direction", "bin", "share", F.sum("flows").over(order).alias("flows"), F.sum("filled").over(order).cast("double").alias("filled"),
        F.lead("bin").over(order).alias("_next"),
    ).filter(F.col("flows") > 0)
    every = running.select("*", F.explode(F.sequence("bin", F.col("_next") - 1)).alias("at"))
    share = F.when(F.col("at") == F.col("bin"), F.col("share")).otherwise(0.0)
    return every.select(
        F.timestamp_micros(F.col("at") * width).alias("bin_start"), "direction", "flows", (F.col("filled") + share).alias("bytes")
    )


def _middle(values: Column) -> Column:
    """Median of an array of numbers, null if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / F.lit(2.0)


def external_baseline(flows: DataFrame, days: int = 7, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """Traffic of every external address per UTC day beside its median over the ``days`` days before.

    A record counts once for each of its external ends.  Days on which the
    address was not seen count as 0 from the first day of all records on;
    ``usual_flows`` and ``usual_bytes`` are null on that first day.
    """
    dated = flows.filter(F.col("first_seen").isNotNull()).withColumn("day", F.to_date("first_seen"))
    ends = F.array(*[F.struct(F.col(a).alias("address"), F.col(b).alias("peer")) for a, b in (("src_ip", "dst_ip"), ("dst_ip", "src_ip"))])
    seen = dated.select("day", F.coalesce("bytes", F.lit(0)).alias("bytes"), F.explode(ends).alias("end")).select("day", "bytes", "end.*")
    seen = seen.filter(F.col("address").isNotNull() & ~F.col("address").startswith(internal_prefix))
    # One row per pair of addresses first, so that a busy address is counted by many tasks.
    pairs = seen.groupBy("address", "day", "peer").agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
    daily = pairs.groupBy("address", "day").agg(
        F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"),
        F.count_if(F.col("peer").startswith(internal_prefix)).alias("campus_hosts"),
    ).withColumn("_no", F.unix_date("day"))
    known = Window.partitionBy("address").orderBy("_no")
    week = known.rangeBetween(-days, -1)
    recorded = F.least(F.lit(days), F.col("_no") - F.unix_date(dated.agg(F.min("day")).scalar()))

    def usual(measure: str) -> Column:
        found = F.collect_list(measure).over(week)
        return F.concat(found, F.array_repeat(F.lit(0).cast("long"), recorded - F.size(found)))

    listed = daily.withColumns({"_f": usual("flows"), "_b": usual("bytes"), "is_new": F.row_number().over(known) == 1})
    return listed.select(
        "address", "day", "flows", "bytes", "campus_hosts", "is_new", _middle(F.col("_f")).alias("usual_flows"), _middle(F.col("_b")).alias("usual_bytes")
    )


def address_integers(flows: DataFrame) -> DataFrame:
    """Every distinct record address as an unsigned integer and back to canonical dotted text."""
    addrs = flows.select(F.explode(F.array("src_ip", "dst_ip")).alias("address")).filter(
        F.col("address").isNotNull()
    ).distinct()
    with_value = addrs.withColumn("value", ipv4_to_long("address"))
    return with_value.withColumn("canonical", long_to_ipv4("value"))


def approx_distinct_externals(flows: DataFrame, rsd: float = 0.005, internal_prefix: str = HOME_PREFIX) -> DataFrame:
    """Records per UTC day (exact) and distinct external addresses per day (HyperLogLog++)."""
    day = F.to_date("first_seen")
    records = flows.filter(F.col("first_seen").isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("records")
    )
    ext = external_ends(flows.filter(F.col("first_seen").isNotNull()), internal_prefix)
    distinct = ext.groupBy(day.alias("day")).agg(F.approx_count_distinct("address", rsd).alias("externals"))
    out = records.join(distinct, "day", "left")
    return out.select("day", "records", F.coalesce(F.col("externals"), F.lit(0)).cast("long").alias("externals"))


def approx_size_quantiles(flows: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of record bytes per protocol; rank error at most ``n / accuracy``."""
    per = flows.filter(F.col("bytes").isNotNull()).groupBy("protocol").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("bytes", list(qs), accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return per.select("protocol", "n", F.explode(pairs).alias("p")).select(
        "protocol", F.col("p.q").alias("q"), "n", F.col("p.value").cast("long").alias("value")
    )


def _misra_gries(capacity: int):
    """Per-partition pass: sums by address, cut to ``capacity`` counters after each batch by the Misra-Gries rule."""

    def run(batches):
        sums = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            pdf = pdf.dropna(subset=["bytes"])
            total += int(pdf["bytes"].sum())
            sums = pd.concat([sums, pdf.groupby("address", sort=False)["bytes"].sum()]).groupby(level=0).sum()
            if len(sums) > capacity:
                sums = sums.sort_values(ascending=False)
                sums = sums.iloc[:capacity] - int(sums.iloc[capacity])
                sums = sums[sums > 0]
        yield pd.DataFrame({"address": sums.index.astype(object), "bytes": sums.values.astype("int64"), "total": 0})
        yield pd.DataFrame({"address": pd.Series([None], dtype=object), "bytes": [0], "total": [total]})

    return run


def approx_heavy_hitters(
    flows: DataFrame, share: float = 0.01, capacity: int = 2000, internal_prefix: str = HOME_PREFIX
) -> DataFrame:
    """External addresses carrying at least ``share`` of all external bytes, from mergeable sketches.

    Each partition keeps at most ``capacity`` Misra-Gries counters, so the
    shuffle carries ``capacity`` rows per partition whatever the number of
    addresses.  Counters underestimate by at most ``B / (capacity + 1)``;
    addresses whose estimate reaches ``share - 1 / capacity`` of the total
    ``B`` are reported, which includes every address at or above ``share``.
    """
    ends = external_ends(flows, internal_prefix).select("address", F.col("bytes").cast("long").alias("bytes"))
    sketches = ends.mapInPandas(_misra_gries(capacity), "address string, bytes long, total long")
    merged = sketches.groupBy("address").agg(F.sum("bytes").alias("bytes"), F.sum("total").alias("total"))
    total = merged.agg(F.sum("total")).scalar()
    counters = merged.filter(F.col("address").isNotNull())
    cut = top_k(counters, [], [F.desc("bytes"), F.asc("address")], capacity + 1).agg(
        F.when(F.count(F.lit(1)) > capacity, F.min("bytes")).otherwise(F.lit(0))
    ).scalar()
    est = counters.withColumns({"bytes": F.col("bytes") - cut, "_B": total})
    floor_share = share - 1.0 / capacity
    return est.filter(F.col("bytes") >= F.lit(floor_share) * F.col("_B")).select("address", "bytes")
