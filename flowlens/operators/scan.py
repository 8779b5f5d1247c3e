"""Skew-safe ordered scans: positions, running sums and carried values.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key
to one task.  Packet keys are heavily skewed (one video connection can hold
a large share of a capture), so scans over packets are split in two levels:

1. rows are bucketed by a column that never decreases in the scan order
   (usually a coarse time bucket) and scanned locally inside each
   ``(key, bucket)``, which spreads one hot key over many tasks;
2. one summary row per bucket (count, totals, last value) is scanned per
   key, which is small, and its exclusive prefix is joined back on
   ``(key, bucket)`` to turn local results into global ones.

The result equals the single-window answer for any bucket width; the width
only trades summary size against the size of one bucket.  Keys and buckets
travel as structs, so null key fields and null buckets join like values.

The locally scanned rows feed both the summary and the final join.  They are
persisted (memory, then local disk) so that chained scans compute each
level once instead of once per reader; lost blocks are recomputed from
lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_K = "_scan_key"
_B = "_scan_bucket"
_RN = "_scan_rn"


_SHARED: list[DataFrame] = []


def shared(df: DataFrame) -> DataFrame:
    """Keep an intermediate that several branches of one plan read, so it is computed once."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _SHARED.append(kept)
    return kept


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Compute ``df`` once, now, before several concurrent branches read it.

    With ``reliable`` and a checkpoint folder set, the rows are written to
    that shared folder and the lineage is cut (a lost executor costs
    nothing); otherwise they are kept like :func:`shared`.  Either way the
    branches that follow never race to build the same intermediate.
    """
    spark = df.sparkSession
    kept = shared(df)
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if reliable and folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return kept.checkpoint(eager=True)
    kept.count()
    return kept


def release_shared() -> None:
    """Drop every intermediate kept by :func:`shared` once the plans that read them have run."""
    while _SHARED:
        _SHARED.pop().unpersist()


def time_bucket(t, width: int) -> Column:
    """Bucket number ``floor(t / width)`` of an integer time column."""
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / F.lit(width)).cast("long")


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    *,
    position: str | None = None,
    sums: dict[str, Column] | None = None,
    prev_last: dict[str, Column] | None = None,
    next_first: dict[str, Column] | None = None,
    prev_max: dict[str, Column] | None = None,
) -> DataFrame:
    """Scan ``df`` within ``keys`` in ``order`` and add the requested columns.

    ``position`` is the 1-based row number; each ``sums`` entry is the
    inclusive running sum of its column (nulls count as 0); each
    ``prev_last`` entry is the last non-null value of its column strictly
    before the row, and each ``next_first`` entry the first non-null value
    strictly after it; each ``prev_max`` entry is the largest value of its
    column strictly before the row.  ``bucket`` must be non-decreasing along ``order``.
    """
    sums = sums or {}
    prev_last = prev_last or {}
    next_first = next_first or {}
    prev_max = prev_max or {}
    d = df.withColumns({_K: F.struct(*[F.col(k) for k in keys]), _B: F.struct(bucket.alias("b"))})
    local = Window.partitionBy(_K, _B).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)

    cols: dict[str, Column] = {_RN: F.row_number().over(local)}
    for name, c in sums.items():
        cols[f"_scan_s_{name}"] = F.coalesce(F.sum(c).over(upto), F.lit(0))
    for name, c in prev_last.items():
        cols[f"_scan_p_{name}"] = F.last(c, ignorenulls=True).over(before)
    for name, c in prev_max.items():
        cols[f"_scan_v_{name}"] = c
        cols[f"_scan_m_{name}"] = F.max(c).over(before)
    d = d.withColumns(cols)
    if next_first:
        backwards = Window.partitionBy(_K, _B).orderBy(F.desc(_RN)).rowsBetween(Window.unboundedPreceding, -1)
        d = d.withColumns(
            {f"_scan_q_{n}": F.last(c, ignorenulls=True).over(backwards) for n, c in next_first.items()}
        )
    incl = {f"_scan_i_{n}": F.coalesce(c, F.col(f"_scan_p_{n}")) for n, c in prev_last.items()}
    incl.update({f"_scan_h_{n}": F.coalesce(c, F.col(f"_scan_q_{n}")) for n, c in next_first.items()})
    d = shared(d.withColumns(incl) if incl else d)

    tail_fields = [F.col(f"_scan_s_{n}").alias(f"s_{n}") for n in sums] + [
        F.col(f"_scan_i_{n}").alias(f"i_{n}") for n in prev_last
    ]
    head_fields = [F.col(f"_scan_h_{n}").alias(f"h_{n}") for n in next_first]
    summary = d.groupBy(_K, _B).agg(
        F.max(_RN).alias("_scan_n"),
        *[F.max(f"_scan_v_{n}").alias(f"_scan_t_{n}") for n in prev_max],
        *([F.max_by(F.struct(*tail_fields), F.col(_RN)).alias("_scan_tail")] if tail_fields else []),
        *([F.min_by(F.struct(*head_fields), F.col(_RN)).alias("_scan_head")] if head_fields else []),
    )
    over_keys = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry: dict[str, Column] = {"_scan_off": F.coalesce(F.sum("_scan_n").over(over_keys), F.lit(0))}
    for n in sums:
        carry[f"_scan_os_{n}"] = F.coalesce(F.sum(f"_scan_tail.s_{n}").over(over_keys), F.lit(0))
    for n in prev_last:
        carry[f"_scan_c_{n}"] = F.last(f"_scan_tail.i_{n}", ignorenulls=True).over(over_keys)
    for n in prev_max:
        carry[f"_scan_u_{n}"] = F.max(f"_scan_t_{n}").over(over_keys)
    later = Window.partitionBy(_K).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    for n in next_first:
        carry[f"_scan_r_{n}"] = F.last(f"_scan_head.h_{n}", ignorenulls=True).over(later)
    summary = summary.select(_K, _B, *[v.alias(k) for k, v in carry.items()])

    out = d.join(summary, [_K, _B], "inner")
    final: dict[str, Column] = {}
    if position:
        final[position] = (F.col("_scan_off") + F.col(_RN)).cast("long")
    for n in sums:
        final[n] = F.col(f"_scan_os_{n}") + F.col(f"_scan_s_{n}")
    for n in prev_last:
        final[n] = F.coalesce(F.col(f"_scan_p_{n}"), F.col(f"_scan_c_{n}"))
    for n in next_first:
        final[n] = F.coalesce(F.col(f"_scan_q_{n}"), F.col(f"_scan_r_{n}"))
    for n in prev_max:
        final[n] = F.greatest(f"_scan_m_{n}", f"_scan_u_{n}")
    out = out.withColumns(final)
    drop = [c for c in out.columns if c.startswith("_scan_")]
    return out.drop(*drop)


def unwrap_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    value: str,
    modulus: int,
    out: str,
    more: list[tuple[str, int, str]] | None = None,
) -> DataFrame:
    """Unwrap counters that wrap at ``modulus`` within ``keys`` in ``order``.

    Each non-null value adds its signed step ``pmod(x - prev + M/2, M) - M/2``
    to the previous unwrapped value, starting from the first raw value.  The
    unwrapped value is ``x + M * wraps`` where ``wraps`` is a running sum, so
    the same two-level plan as :func:`ordered_scan` applies: wraps inside a
    bucket are counted locally and the wraps of earlier buckets, including the
    step across each bucket boundary, are carried in from a per-bucket summary.
    Rows whose value is null get null and do not affect others.  ``more``
    lists further ``(value, modulus, out)`` counters unwrapped in the same pass.
    """
    specs = [(value, modulus, out)] + list(more or [])

    def wrap(prev: Column, cur: Column, m: int) -> Column:
        half = m // 2
        step = F.pmod(cur - prev + F.lit(half), F.lit(m)) - F.lit(half)
        return F.when(cur.isNotNull() & prev.isNotNull(), F.floor((prev + step - cur) / F.lit(m))).otherwise(0)

    d = df.withColumns({_K: F.struct(*[F.col(k) for k in keys]), _B: F.struct(bucket.alias("b"))})
    local = Window.partitionBy(_K, _B).orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols: dict[str, Column] = {_RN: F.row_number().over(local)}
    for i, (v, _, _) in enumerate(specs):
        cols[f"_uw_prev{i}"] = F.last(F.col(v), ignorenulls=True).over(before)
    d = d.withColumns(cols)
    d = d.withColumns({f"_uw_w{i}": wrap(F.col(f"_uw_prev{i}"), F.col(v), m).cast("long") for i, (v, m, _) in enumerate(specs)})
    d = shared(d.withColumns({f"_uw_cum{i}": F.sum(f"_uw_w{i}").over(upto) for i in range(len(specs))}))
    aggs = []
    for i, (v, _, _) in enumerate(specs):
        rn_if = F.when(F.col(v).isNotNull(), F.col(_RN))
        aggs += [
            F.min_by(F.col(v), rn_if).alias(f"_uw_first{i}"),
            F.max_by(F.col(v), rn_if).alias(f"_uw_last{i}"),
            F.sum(f"_uw_w{i}").alias(f"_uw_tot{i}"),
        ]
    summary = d.groupBy(_K, _B).agg(*aggs)
    preceding = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns(
        {f"_uw_pl{i}": F.last(f"_uw_last{i}", ignorenulls=True).over(preceding) for i in range(len(specs))}
    )
    summary = summary.withColumns(
        {f"_uw_bw{i}": wrap(F.col(f"_uw_pl{i}"), F.col(f"_uw_first{i}"), m).cast("long") for i, (_, m, _) in enumerate(specs)}
    )
    summary = summary.select(
        _K,
        _B,
        *[
            (
                F.coalesce(F.sum(F.col(f"_uw_tot{i}") + F.col(f"_uw_bw{i}")).over(preceding), F.lit(0))
                + F.col(f"_uw_bw{i}")
            ).alias(f"_uw_off{i}")
            for i in range(len(specs))
        ],
    )
    joined = d.join(summary, [_K, _B], "inner")
    joined = joined.withColumns(
        {
            o: F.when(F.col(v).isNotNull(), F.col(v) + F.lit(m) * (F.col(f"_uw_off{i}") + F.col(f"_uw_cum{i}"))).cast("long")
            for i, (v, m, o) in enumerate(specs)
        }
    )
    return joined.drop(*[c for c in joined.columns if c.startswith("_uw_") or c.startswith("_scan_")])
