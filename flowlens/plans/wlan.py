"""802.11 jobs over monitor-mode frame tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import wlan as L
from flowlens.sources.tables import OUI_VENDORS, WLAN_FRAMES, read_table


def _wlan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WLAN_FRAMES)


def wlan_frame_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of management, control and data frames per capture."""
    return L.frame_mix(_wlan(spark, data_dir))


def wlan_probe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe requests and responses per transmitter and receiver."""
    return L.probe_counts(_wlan(spark, data_dir))


def wlan_ssids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct network names per capture."""
    return L.ssids(_wlan(spark, data_dir))


def wlan_relayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames whose receiver differs from their destination."""
    return L.relayed(_wlan(spark, data_dir))


def wlan_top_endpoints(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four busiest stations per capture."""
    return L.top_endpoints(_wlan(spark, data_dir), k)


def match_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe requests with and without a matching response."""
    return L.match_probes(_wlan(spark, data_dir))


def label_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer of every transmitting station."""
    return L.label_vendors(_wlan(spark, data_dir), read_table(spark, data_dir, OUI_VENDORS))


def client_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access point, network name and gateway of every wireless client."""
    return L.client_attachment(_wlan(spark, data_dir))


def wlan_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per 802.11 capture."""
    w = _wlan(spark, data_dir)
    return L.capture_report(w, L.match_probes(w))


def write_wlan_capture_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the capture report as Parquet; fails if ``out`` exists."""
    wlan_capture_report(spark, data_dir).write.mode("errorifexists").parquet(out)


_N = """
  SELECT capture_id, frame_no, ts_ns, frame_len, fc_type, fc_subtype, ssid,
    nullif(lower(trim(ra)), '') AS ra, nullif(lower(trim(ta)), '') AS ta, nullif(lower(trim(da)), '') AS da,
    nullif(lower(trim(sa)), '') AS sa, nullif(lower(trim(bssid)), '') AS bssid
  FROM wlan_frames
"""

# Same result in DuckDB SQL: frame type mix.
WLAN_FRAME_MIX_SQL = """
SELECT capture_id, fc_type,
  CASE fc_type WHEN 0 THEN 'management' WHEN 1 THEN 'control' WHEN 2 THEN 'data' ELSE 'other' END AS name,
  count(*) AS frames, count(*) / any_value(t) AS share
FROM wlan_frames JOIN (SELECT capture_id, count(*) AS t FROM wlan_frames GROUP BY ALL) USING (capture_id)
GROUP BY capture_id, fc_type"""

# Same result in DuckDB SQL: probe counts.
WLAN_PROBE_COUNTS_SQL = f"""
SELECT capture_id, CASE WHEN fc_subtype = 4 THEN 'request' ELSE 'response' END AS kind, ta, ra, count(*) AS frames
FROM ({_N}) WHERE fc_type = 0 AND fc_subtype IN (4, 5) GROUP BY ALL"""

# Same result in DuckDB SQL: network names.
WLAN_SSIDS_SQL = f"""
SELECT capture_id, ssid, count(*) AS frames, count(DISTINCT bssid) AS bssids,
  count(*) OVER (PARTITION BY capture_id) AS ssid_count
FROM ({_N}) WHERE ssid IS NOT NULL AND ssid <> '' GROUP BY capture_id, ssid"""

# Same result in DuckDB SQL: relayed frames.
WLAN_RELAYED_SQL = f"""
SELECT capture_id, count(*) AS frames,
  count(*) FILTER (WHERE ra IS NOT NULL AND da IS NOT NULL AND ra <> da) AS relayed,
  count(*) FILTER (WHERE ra IS NOT NULL AND da IS NOT NULL AND ra <> da
                   AND ra <> 'ff:ff:ff:ff:ff:ff' AND da <> 'ff:ff:ff:ff:ff:ff') AS relayed_unicast
FROM ({_N}) GROUP BY ALL"""

# Same result in DuckDB SQL: four busiest stations.
WLAN_TOP_ENDPOINTS_SQL = f"""
WITH e AS (SELECT capture_id, sa AS station, frame_len FROM ({_N}) UNION ALL SELECT capture_id, da, frame_len FROM ({_N})),
a AS (SELECT capture_id, station, count(*) AS frames, CAST(sum(frame_len) AS BIGINT) AS bytes FROM e
      WHERE station IS NOT NULL AND station <> 'ff:ff:ff:ff:ff:ff' GROUP BY ALL)
SELECT * FROM (SELECT capture_id, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY frames DESC, bytes DESC, station) AS INTEGER) AS rank,
                      station, frames, bytes FROM a) WHERE rank <= 4"""

_MATCH = f"""
WITH w AS ({_N}),
rq AS (SELECT * FROM w WHERE fc_type = 0 AND fc_subtype = 4),
rs AS (SELECT * FROM w WHERE fc_type = 0 AND fc_subtype = 5),
m AS (
  SELECT rq.capture_id, rq.frame_no, rq.ta, rq.ssid, min(rs.frame_no) AS first_response_frame
  FROM rq LEFT JOIN rs ON rs.capture_id = rq.capture_id AND rs.ra = rq.ta AND rs.ts_ns > rq.ts_ns
    AND rs.ts_ns <= rq.ts_ns + 10000000000 AND (rq.ssid IS NULL OR rq.ssid = '' OR rs.ssid = rq.ssid)
  GROUP BY ALL
)"""

# Same result in DuckDB SQL: answered and unanswered probe requests.
MATCH_PROBES_SQL = _MATCH + """
SELECT capture_id, frame_no, ta, ssid, first_response_frame IS NOT NULL AS answered, first_response_frame FROM m"""

# Same result in DuckDB SQL: vendors of transmitting stations.
LABEL_VENDORS_SQL = f"""
WITH s AS (SELECT ta AS station, count(*) AS frames FROM ({_N}) WHERE ta IS NOT NULL GROUP BY ALL),
v AS (SELECT replace(lower(trim(prefix)), '-', ':') AS p, min(trim(vendor)) AS vendor FROM oui_vendors GROUP BY ALL)
SELECT station, frames,
  CASE WHEN substr(station, 2, 1) IN ('2','3','6','7','a','b','e','f') THEN NULL ELSE v.vendor END AS vendor,
  substr(station, 2, 1) IN ('2','3','6','7','a','b','e','f') AS randomized
FROM s LEFT JOIN v ON v.p = substr(station, 1, 8)"""

# Same result in DuckDB SQL: client attachment.
CLIENT_ATTACHMENT_SQL = f"""
WITH w AS ({_N}),
seen AS (
  SELECT capture_id, ta AS client, bssid, da AS far FROM w WHERE fc_type = 2 AND ra = bssid
  UNION ALL
  SELECT capture_id, ra, bssid, sa FROM w
  WHERE fc_type = 2 AND ta = bssid AND (CAST(('0x' || substr(ra, 1, 2)) AS INTEGER) & 1) = 0
), seen2 AS (SELECT * FROM seen WHERE client IS NOT NULL),
f AS (SELECT capture_id, client, count(*) AS data_frames FROM seen2 GROUP BY ALL),
ap AS (SELECT capture_id, client, arg_min(bssid, (-n, bssid)) AS access_point FROM (
         SELECT capture_id, client, bssid, count(*) AS n FROM seen2 WHERE bssid IS NOT NULL GROUP BY ALL) GROUP BY ALL),
gw AS (SELECT capture_id, client, arg_min(far, (-n, far)) AS gateway FROM (
         SELECT capture_id, client, far, count(*) AS n FROM seen2 WHERE far IS NOT NULL GROUP BY ALL) GROUP BY ALL),
bs AS (SELECT capture_id, ap, arg_min(ssid, (-n, ssid)) AS ssid FROM (
         SELECT capture_id, ta AS ap, ssid, count(*) AS n FROM w
         WHERE fc_type = 0 AND fc_subtype = 8 AND ssid IS NOT NULL AND ssid <> '' AND ta IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT f.capture_id, f.client, ap.access_point, gw.gateway, bs.ssid, f.data_frames
FROM f LEFT JOIN ap USING (capture_id, client) LEFT JOIN gw USING (capture_id, client)
LEFT JOIN bs ON bs.capture_id = f.capture_id AND bs.ap = ap.access_point"""

# Same result in DuckDB SQL: capture report.
WLAN_CAPTURE_REPORT_SQL = _MATCH + """
SELECT w.capture_id, count(*) AS frames, count(*) FILTER (WHERE fc_type = 0) AS management,
  count(*) FILTER (WHERE fc_type = 1) AS control, count(*) FILTER (WHERE fc_type = 2) AS data,
  min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, count(DISTINCT CASE WHEN ssid <> '' THEN ssid END) AS ssids,
  count(*) FILTER (WHERE fc_type = 0 AND fc_subtype = 4) AS probe_requests,
  count(*) FILTER (WHERE fc_type = 0 AND fc_subtype = 5) AS probe_responses,
  coalesce(any_value(u.unanswered), 0) AS unanswered, count(DISTINCT ta) AS stations
FROM w LEFT JOIN (SELECT capture_id, count(*) FILTER (WHERE first_response_frame IS NULL) AS unanswered FROM m GROUP BY ALL) u
  USING (capture_id)
GROUP BY w.capture_id"""
