"""Distributions: empirical CDFs, equal-width histograms and filled time bins.

None of these needs a single global sort.  The ECDF counts each distinct
value, then runs a two-level ordered scan over value buckets; totals come
from a grouped aggregate joined back.  Bin filling generates the bin
numbers in blocks so that a long capture spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.scan import ordered_scan


def value_bucket(value) -> Column:
    """Coarse bucket that never decreases as ``value`` grows: 16 per power of two, signed."""
    v = F.col(value) if isinstance(value, str) else value
    mag = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * F.lit(16.0)).cast("long")
    return F.when(v < 0, -mag).otherwise(mag)


def ecdf(df: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """Distinct values of ``value`` per ``keys`` with their count and cumulative share.

    ``share`` is the number of rows with a value at most this one, divided
    by the number of non-null rows of the group.  Nulls are excluded.
    """
    keys = list(keys or [])
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count"))
    scanned = ordered_scan(counted, keys, [F.col(value)], value_bucket(value), sums={"_cum": F.col("count")})
    if keys:
        totals = counted.groupBy(*keys).agg(F.sum("count").alias("_total"))
        out = scanned.join(totals, keys, "inner")
    else:
        out = scanned.withColumn("_total", counted.agg(F.sum("count")).scalar())
    out = out.withColumn("share", F.col("_cum").cast("double") / F.col("_total"))
    return out.select(*keys, value, "count", "share")


def ecdf_long(df: DataFrame, metrics: list[str], value_type: str = "long") -> DataFrame:
    """ECDF of several metric columns at once, as ``(metric, value, count, share)`` rows."""
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast(value_type).alias("value"))
                    for m in metrics
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    return ecdf(long, "value", ["metric"])


def fill_bins(counts: DataFrame, keys: list[str], bin_col: str, first: Column, last: Column,
              values: dict[str, Column], block: int = 4096) -> DataFrame:
    """Every bin from ``first`` to ``last`` per key, with ``values`` defaulted where a bin is empty.

    ``counts`` has one row per key and non-empty bin.  Bin numbers are
    generated in blocks of ``block`` so that one long range is exploded by
    many tasks rather than one.
    """
    ranges = counts.groupBy(*keys).agg(first.alias("_lo"), last.alias("_hi"))
    blocks = ranges.select(
        *keys,
        "_lo",
        "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") / block), F.floor(F.col("_hi") / block))).alias("_blk"),
    ).repartition(*keys, "_blk")
    bins = blocks.select(
        *keys,
        F.explode(
            F.sequence(
                F.greatest(F.col("_lo"), F.col("_blk") * block),
                F.least(F.col("_hi"), F.col("_blk") * block + (block - 1)),
            )
        ).alias(bin_col),
    )
    joined = bins.join(counts, keys + [bin_col], "left")
    return joined.withColumns({k: F.coalesce(F.col(k), v) for k, v in values.items()})
