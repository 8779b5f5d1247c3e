"""Recognising a kind of service from the shape of its traffic, where names are hidden.

Conversations with a name are the labels of a naive Bayes model over a few
binned sizes, directions and times.  The model is nothing but counts, so the
model for one capture is that of all captures less the capture's own counts:
every conversation is judged without its own capture, at the cost of one model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.keys import CONV_KEY, orient_conversation, with_time_us
from flowlens.operators.names import flow_hostnames

BINS = 16  # bins of a feature that may hold rows, for smoothing
MICRO = 1_000_000


def traffic_shape(pkts: DataFrame) -> DataFrame:
    """Binned features of every conversation, one small integer each, from packet sizes, directions and times alone."""
    p = with_time_us(orient_conversation(pkts.withColumn("ip_proto", F.col("ip_proto").cast("int"))))
    up, size = F.col("is_up"), F.col("ip_len").cast("long")

    def fourfold(count: Column) -> Column:
        return F.floor(F.log2(F.coalesce(count, F.lit(0)) + 1.0) / 2).cast("int")

    def mean(which: Column, step: int) -> Column:
        return F.coalesce(F.floor(F.avg(F.when(which, size)) / step), F.lit(-1)).cast("int")

    return p.groupBy(*CONV_KEY).agg(
        F.first("ip_proto").alias("protocol"),
        fourfold(F.count_if(up & (size > 1000))).alias("large_requests"),
        fourfold(F.sum(F.when(~up, size))).alias("bytes_down"),
        mean(up, 128).alias("size_up"),
        mean(~up, 256).alias("size_down"),
        fourfold(F.max("t") - F.min("t")).alias("duration"),
    )


def recognise_service(pkts: DataFrame, domain: str) -> DataFrame:
    """How likely every conversation is one with a server below ``domain``, learnt from named conversations of other captures.

    ``is_video`` is the known answer, null where a conversation has no name.
    ``score`` and ``predicted`` are null where the other captures lack
    examples of either kind.
    """
    shape = traffic_shape(pkts)
    features = shape.columns[len(CONV_KEY):]
    names = F.array_compact(F.concat(F.array("sni"), F.coalesce("dns_names", F.array().cast("array<string>"))))
    known = F.when(F.size(names) > 0, F.exists(names, lambda n: F.lower(n).endswith(domain)))
    labelled = flow_hostnames(pkts).select(F.struct(*CONV_KEY).alias("k"), known.alias("is_video"))
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in features])
    # A cell that every conversation has carries the number of examples of each kind.
    every = F.array(F.struct(F.lit("all").alias("feature"), F.lit(0).alias("bin")))
    rows = shape.select(F.struct(*CONV_KEY).alias("k"), F.concat(every, cells).alias("cells")).join(labelled, "k")
    rows = rows.select("k", F.col("k.capture_id").alias("capture_id"), "is_video", F.explode("cells").alias("cell"))

    kinds = [F.count_if("is_video").alias("yes"), F.count_if(~F.col("is_video")).alias("no")]
    own = rows.groupBy("cell", "capture_id").agg(*kinds)
    total = own.groupBy("cell").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    others = own.join(total, "cell").select("cell", "capture_id", (F.col("all_yes") - F.col("yes")).alias("yes"), (F.col("all_no") - F.col("no")).alias("no"))
    examples = others.filter("cell.feature = 'all'").select("capture_id", F.col("yes").alias("n_yes"), F.col("no").alias("n_no"))
    share = F.log((F.col("yes") + 1.0) / (F.col("n_yes") + BINS)) - F.log((F.col("no") + 1.0) / (F.col("n_no") + BINS))
    # Both kinds are equally likely at first, as hidden traffic need not be mixed like the named.  Whole millionths
    # add up to the same sum in any order.
    evidence = F.round(F.when(F.col("cell.feature") == "all", 0.0).otherwise(share) * MICRO).cast("long")
    weights = others.join(examples, "capture_id").filter("n_yes > 0 and n_no > 0").select("cell", "capture_id", evidence.alias("evidence"))
    judged = rows.join(weights, ["cell", "capture_id"], "left").groupBy("k").agg(F.first("is_video").alias("is_video"), F.sum("evidence").alias("evidence"))
    score = 1.0 / (1.0 + F.exp(-F.col("evidence") / F.lit(float(MICRO))))
    return judged.select("k.*", "is_video", (score >= 0.5).alias("predicted"), score.alias("score"))
