"""802.11 monitor-mode analysis: frame mix, probing, networks, stations and attachment.

MAC text is compared trimmed and lower-cased; empty text counts as absent.
Management frames have type 0 (subtype 4 probe request, 5 probe response,
8 beacon), control frames type 1 and data frames type 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.net import mac_norm
from flowlens.operators.traffic import top_k

BROADCAST = "ff:ff:ff:ff:ff:ff"
# Frame type numbers and their names.
FRAME_TYPES = {0: "management", 1: "control", 2: "data"}
PROBE_REQUEST, PROBE_RESPONSE, BEACON = 4, 5, 8
PROBE_WINDOW_NS = 10_000_000_000


def normalized(wlan: DataFrame) -> DataFrame:
    """Frames with every address column trimmed and lower-cased."""
    return wlan.withColumns({c: mac_norm(c) for c in ("ra", "ta", "da", "sa", "bssid")})


def _is(fc_type: int, subtype: int | None = None) -> Column:
    cond = F.col("fc_type") == fc_type
    return cond & (F.col("fc_subtype") == subtype) if subtype is not None else cond


def frame_mix(wlan: DataFrame) -> DataFrame:
    """Count and share of each frame type per capture."""
    per = wlan.groupBy("capture_id", "fc_type").agg(F.count(F.lit(1)).alias("frames"))
    totals = wlan.groupBy("capture_id").agg(F.count(F.lit(1)).alias("_all"))
    name = F.lit("other")
    for t, n in FRAME_TYPES.items():
        name = F.when(F.col("fc_type") == t, n).otherwise(name)
    return per.join(totals, "capture_id").select(
        "capture_id", "fc_type", name.alias("name"), "frames", (F.col("frames") / F.col("_all")).alias("share")
    )


def probe_counts(wlan: DataFrame) -> DataFrame:
    """Probe requests and responses per transmitter and receiver."""
    w = normalized(wlan).filter(_is(0, PROBE_REQUEST) | _is(0, PROBE_RESPONSE))
    kind = F.when(F.col("fc_subtype") == PROBE_REQUEST, "request").otherwise("response")
    return w.groupBy("capture_id", kind.alias("kind"), "ta", "ra").agg(F.count(F.lit(1)).alias("frames"))


def ssids(wlan: DataFrame) -> DataFrame:
    """Distinct non-empty network names per capture with frames, BSSIDs and the capture's name count."""
    w = normalized(wlan).filter(F.col("ssid").isNotNull() & (F.col("ssid") != ""))
    per = w.groupBy("capture_id", "ssid").agg(
        F.count(F.lit(1)).alias("frames"), F.count_distinct("bssid").alias("bssids")
    )
    n = per.groupBy("capture_id").agg(F.count(F.lit(1)).alias("ssid_count"))
    return per.join(n, "capture_id")


def relayed(wlan: DataFrame) -> DataFrame:
    """Frames whose receiver differs from the destination, overall and without broadcast."""
    w = normalized(wlan)
    rel = F.col("ra").isNotNull() & F.col("da").isNotNull() & (F.col("ra") != F.col("da"))
    unicast = rel & (F.col("ra") != BROADCAST) & (F.col("da") != BROADCAST)
    return w.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(rel).alias("relayed"), F.count_if(unicast).alias("relayed_unicast")
    )


def top_endpoints(wlan: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` stations with the most frames sent plus received per capture, with bytes."""
    w = normalized(wlan)
    ends = w.select(
        "capture_id", "frame_len", F.explode(F.array("sa", "da")).alias("station")
    ).filter(F.col("station").isNotNull() & (F.col("station") != BROADCAST))
    agg = ends.groupBy("capture_id", "station").agg(
        F.count(F.lit(1)).alias("frames"), F.sum(F.col("frame_len").cast("long")).alias("bytes")
    )
    ranked = top_k(agg, ["capture_id"], [F.desc("frames"), F.desc("bytes"), F.asc("station")], k)
    return ranked.select("capture_id", "rank", "station", "frames", "bytes")


def _first_response(req: DataFrame, resp: DataFrame, keys: list[str], within_ns: int) -> DataFrame:
    """Smallest response frame number in ``(t, t + within_ns]`` per request, keyed by ``keys``.

    A response in range lies in the request's ``within_ns`` bucket or the
    next one.  The own-bucket part is a descending window over requests and
    responses of that bucket (responses strictly later); the next-bucket part
    is a query row at ``t + within_ns`` in the next bucket (responses at or
    before it).  Windows never span more than one bucket of one key.
    """
    bucket = F.floor(F.col("ts_ns") / F.lit(within_ns)).cast("long")
    r = resp.select(*keys, "ts_ns", F.col("frame_no").alias("_resp"), F.lit(1).alias("_kind"))
    q_own = req.select(*keys, "ts_ns", F.lit(None).cast("long").alias("_resp"), F.lit(0).alias("_kind"),
                       F.col("frame_no").alias("_for"))
    q_next = req.select(*keys, (F.col("ts_ns") + within_ns).alias("ts_ns"), F.lit(None).cast("long").alias("_resp"),
                        F.lit(2).alias("_kind"), F.col("frame_no").alias("_for"))
    r = r.withColumn("_for", F.lit(None).cast("long"))
    rows = r.unionByName(q_own).unionByName(q_next).withColumn("_b", bucket)
    own = Window.partitionBy(*keys, "_b").orderBy(F.desc("ts_ns"), F.asc("_kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    nxt = Window.partitionBy(*keys, "_b").orderBy(F.asc("ts_ns"), F.asc("_kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    own_rows = rows.filter(F.col("_kind") != 2).withColumn("_m", F.min("_resp").over(own)).filter(F.col("_kind") == 0)
    next_rows = rows.filter(F.col("_kind") != 0).withColumn("_m", F.min("_resp").over(nxt)).filter(F.col("_kind") == 2)
    both = own_rows.select("capture_id", "_for", "_m").unionByName(next_rows.select("capture_id", "_for", "_m"))
    return both.groupBy("capture_id", F.col("_for").alias("frame_no")).agg(F.min("_m").alias("first_response_frame"))


def match_probes(wlan: DataFrame, within_ns: int = PROBE_WINDOW_NS) -> DataFrame:
    """Each probe request with whether a matching response followed, and the first such response frame.

    A response matches when it is addressed to the requester, arrives
    strictly after the request and at most ``within_ns`` later, and carries
    the requested SSID (any SSID for a wildcard request).  Named requests
    are keyed by capture, requester and SSID, wildcard ones by capture and
    requester; no request-response pairs are formed.
    """
    w = normalized(wlan)
    req = w.filter(_is(0, PROBE_REQUEST)).select("capture_id", "frame_no", "ts_ns", "ta", "ssid",
                                                 F.col("ta").alias("mac"))
    resp = w.filter(_is(0, PROBE_RESPONSE) & F.col("ra").isNotNull()).select(
        "capture_id", "frame_no", "ts_ns", "ssid", F.col("ra").alias("mac")
    )
    wildcard = F.col("ssid").isNull() | (F.col("ssid") == "")
    named = _first_response(req.filter(~wildcard), resp, ["capture_id", "mac", "ssid"], within_ns)
    wild = _first_response(req.filter(wildcard), resp, ["capture_id", "mac"], within_ns)
    found = named.unionByName(wild)
    out = req.join(found, ["capture_id", "frame_no"], "left")
    return out.select(
        "capture_id", "frame_no", "ta", "ssid",
        F.col("first_response_frame").isNotNull().alias("answered"), "first_response_frame",
    )


def _mode(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return top_k(counts, keys, [F.desc("_n"), F.asc(value)], 1, "_r").select(*keys, F.col(value).alias(name))


def client_attachment(wlan: DataFrame) -> DataFrame:
    """Each wireless client's access point, network name and gateway, from its data frames."""
    w = normalized(wlan)
    data = w.filter(_is(2))
    group_addressed = F.conv(F.substring("ra", 1, 2), 16, 10).cast("int").bitwiseAND(1) == 1
    up = data.filter(F.col("ra") == F.col("bssid")).select(
        "capture_id", F.col("ta").alias("client"), "bssid", F.col("da").alias("far")
    )
    down = data.filter((F.col("ta") == F.col("bssid")) & ~F.coalesce(group_addressed, F.lit(True))).select(
        "capture_id", F.col("ra").alias("client"), "bssid", F.col("sa").alias("far")
    )
    seen = up.unionByName(down).filter(F.col("client").isNotNull())
    keys = ["capture_id", "client"]
    frames = seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("data_frames"))
    ap = _mode(seen, keys, "bssid", "access_point")
    gw = _mode(seen, keys, "far", "gateway")
    beacons = w.filter(_is(0, BEACON) & F.col("ssid").isNotNull() & (F.col("ssid") != "")).select(
        "capture_id", F.col("ta").alias("access_point"), "ssid"
    )
    ap_ssid = _mode(beacons, ["capture_id", "access_point"], "ssid", "ssid")
    out = frames.join(ap, keys, "left").join(gw, keys, "left").join(ap_ssid, ["capture_id", "access_point"], "left")
    return out.select("capture_id", "client", "access_point", "gateway", "ssid", "data_frames")


def label_vendors(wlan: DataFrame, oui: DataFrame) -> DataFrame:
    """Manufacturer of every transmitting station from its MAC prefix; randomized addresses flagged."""
    stations = normalized(wlan).filter(F.col("ta").isNotNull()).groupBy(F.col("ta").alias("station")).agg(
        F.count(F.lit(1)).alias("frames")
    )
    vendors = oui.select(
        F.regexp_replace(F.lower(F.trim("prefix")), "-", ":").alias("_prefix"), F.trim("vendor").alias("vendor")
    ).groupBy("_prefix").agg(F.min("vendor").alias("vendor"))
    local = F.lower(F.substring("station", 2, 1)).isin("2", "3", "6", "7", "a", "b", "e", "f")
    s = stations.withColumns({"_prefix": F.substring("station", 1, 8), "randomized": local})
    out = s.join(vendors, "_prefix", "left")
    return out.select(
        "station", "frames", F.when(F.col("randomized"), F.lit(None)).otherwise(F.col("vendor")).alias("vendor"),
        "randomized",
    )


def capture_report(wlan: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per capture: frame mix, time span, networks, probing, unanswered probes and stations."""
    w = normalized(wlan)
    nonempty = F.when(F.col("ssid") != "", F.col("ssid"))
    main = w.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(_is(0)).alias("management"),
        F.count_if(_is(1)).alias("control"),
        F.count_if(_is(2)).alias("data"),
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
        F.count_distinct(nonempty).alias("ssids"),
        F.count_if(_is(0, PROBE_REQUEST)).alias("probe_requests"),
        F.count_if(_is(0, PROBE_RESPONSE)).alias("probe_responses"),
        F.count_distinct("ta").alias("stations"),
    )
    unanswered = matched.groupBy("capture_id").agg(F.count_if(~F.col("answered")).alias("unanswered"))
    out = main.join(unanswered, "capture_id", "left")
    return out.select(
        "capture_id", "frames", "management", "control", "data", "first_ns", "last_ns", "ssids", "probe_requests",
        "probe_responses", F.coalesce(F.col("unanswered"), F.lit(0)).cast("long").alias("unanswered"), "stations",
    )
