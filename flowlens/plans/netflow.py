"""Passive measurement jobs over router flow records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import flows as W
from flowlens.plans.sqlparts import ipv4_value
from flowlens.sources.netflow import parse_flow_records
from flowlens.sources.tables import FLOW_RECORDS, NET_PREFIXES, read_table


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_flow_records(read_table(spark, data_dir, FLOW_RECORDS))


def external_ips_by_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen external addresses in the most flow records."""
    return W.external_ips_by_flows(_flows(spark, data_dir))


def external_ips_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen external addresses with the most bytes."""
    return W.external_ips_by_volume(_flows(spark, data_dir))


def port_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per protocol and well-known port."""
    return W.port_popularity(_flows(spark, data_dir))


def as_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per autonomous system of external ends."""
    return W.as_popularity(_flows(spark, data_dir), read_table(spark, data_dir, NET_PREFIXES))


def flow_volume_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic into, out of and within the campus per five minutes."""
    return W.volume_timeline(_flows(spark, data_dir))


def external_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each external address's traffic per day beside what was usual for it in the week before."""
    return W.external_baseline(_flows(spark, data_dir))


def address_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record address as an integer and back."""
    return W.address_integers(_flows(spark, data_dir))


def approx_distinct_externals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct external addresses per day."""
    return W.approx_distinct_externals(_flows(spark, data_dir))


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record bytes per protocol."""
    return W.approx_size_quantiles(_flows(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """External addresses with at least one percent of external bytes, from sketches."""
    return W.approx_heavy_hitters(_flows(spark, data_dir))


_BYTES = """CASE WHEN regexp_full_match(trim(bytes), '[0-9]+') THEN TRY_CAST(trim(bytes) AS BIGINT)
       WHEN regexp_full_match(trim(bytes), '[0-9]+(\\.[0-9]+)?\\s*M')
       THEN CAST(round(CAST(regexp_extract(trim(bytes), '^([0-9]+(\\.[0-9]+)?)', 1) AS DECIMAL(24,6)) * 1000000) AS BIGINT) END"""
_PORT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_ENDS = f"""
  SELECT trim(src_ip) AS address, {_BYTES} AS bytes FROM flow_records WHERE NOT starts_with(trim(src_ip), '10.8.')
  UNION ALL
  SELECT trim(dst_ip), {_BYTES} FROM flow_records WHERE NOT starts_with(trim(dst_ip), '10.8.')
"""

# Same result in DuckDB SQL: top fifteen external addresses by records.
EXTERNAL_IPS_BY_FLOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flows DESC, address) AS INTEGER) AS rank, address, flows
FROM (SELECT address, count(*) AS flows FROM ({_ENDS}) GROUP BY ALL) ORDER BY flows DESC, address LIMIT 15"""

# Same result in DuckDB SQL: top fifteen external addresses by bytes.
EXTERNAL_IPS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, address) AS INTEGER) AS rank, address, bytes
FROM (SELECT address, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM ({_ENDS}) GROUP BY ALL)
ORDER BY bytes DESC, address LIMIT 15"""

# Same result in DuckDB SQL: top fifteen well-known ports by records and by bytes.
PORT_POPULARITY_SQL = f"""
WITH r AS (SELECT upper(trim(protocol)) AS protocol, {_PORT.format(c='src_port')} AS sp, {_PORT.format(c='dst_port')} AS dp,
                  {_BYTES} AS bytes FROM flow_records),
p AS (
  SELECT protocol, sp AS port, bytes FROM r WHERE sp < 1024
  UNION ALL SELECT protocol, dp, bytes FROM r WHERE dp < 1024 AND (sp IS NULL OR dp <> sp)
), a AS (SELECT protocol, port, count(*) AS flows, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM p GROUP BY ALL)
SELECT * FROM (SELECT 'flows' AS measure, CAST(row_number() OVER (ORDER BY flows DESC, protocol, port) AS INTEGER) AS rank,
                      protocol, port, flows, bytes FROM a) WHERE rank <= 15
UNION ALL
SELECT * FROM (SELECT 'bytes' AS measure, CAST(row_number() OVER (ORDER BY bytes DESC, protocol, port) AS INTEGER) AS rank,
                      protocol, port, flows, bytes FROM a) WHERE rank <= 15"""

# Same result in DuckDB SQL: top fifteen autonomous systems by records and by bytes.
AS_POPULARITY_SQL = f"""
WITH e AS ({_ENDS}),
pa AS (SELECT address, count(*) AS flows, sum(bytes) AS bytes FROM e GROUP BY ALL),
v AS (SELECT address, {ipv4_value('address')} AS v FROM pa),
m AS (
  SELECT v.address, arg_min((p.asn, trim(p.owner)), (-p.prefix_len, p.asn, p.network, trim(p.owner))) AS best
  FROM v JOIN net_prefixes p ON p.prefix_len BETWEEN 0 AND 32
    AND (v.v >> (32 - p.prefix_len)) = (p.network >> (32 - p.prefix_len))
  WHERE v.v IS NOT NULL GROUP BY v.address
), a AS (
  SELECT best[1] AS asn, min(best[2]) AS owner, CAST(sum(flows) AS BIGINT) AS flows,
         CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
  FROM pa JOIN m USING (address) GROUP BY ALL
)
SELECT * FROM (SELECT 'flows' AS measure, CAST(row_number() OVER (ORDER BY flows DESC, asn) AS INTEGER) AS rank,
                      asn, owner, flows, bytes FROM a) WHERE rank <= 15
UNION ALL
SELECT * FROM (SELECT 'bytes' AS measure, CAST(row_number() OVER (ORDER BY bytes DESC, asn) AS INTEGER) AS rank,
                      asn, owner, flows, bytes FROM a) WHERE rank <= 15"""

# Same result in DuckDB SQL: addresses as integers and back.
ADDRESS_INTEGERS_SQL = f"""
WITH a AS (SELECT DISTINCT address FROM (SELECT trim(src_ip) AS address FROM flow_records
                                         UNION ALL SELECT trim(dst_ip) FROM flow_records) WHERE address IS NOT NULL),
v AS (SELECT address, {ipv4_value('address')} AS value FROM a)
SELECT address, value,
  CASE WHEN value IS NOT NULL THEN (value >> 24) || '.' || ((value >> 16) & 255) || '.' || ((value >> 8) & 255) || '.' || (value & 255) END
    AS canonical
FROM v"""


_SEEN = """CASE WHEN regexp_full_match(trim(date_{w}_seen), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         AND regexp_full_match(trim(time_{w}_seen), '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
    THEN epoch_us(try_strptime(trim(date_{w}_seen) || ' ' || trim(time_{w}_seen), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) END"""

# Same result in DuckDB SQL: every record copied into each five minutes that it lasts through.
FLOW_VOLUME_TIMELINE_SQL = f"""
WITH r AS (
  SELECT {_SEEN.format(w='first')} AS s, {_SEEN.format(w='last')} AS l, coalesce({_BYTES}, 0) AS bytes,
    CASE WHEN starts_with(trim(src_ip), '10.8.') AND starts_with(trim(dst_ip), '10.8.') THEN 'internal'
         WHEN starts_with(trim(src_ip), '10.8.') THEN 'out' WHEN starts_with(trim(dst_ip), '10.8.') THEN 'in'
         ELSE 'external' END AS direction
  FROM flow_records
), f AS (SELECT s, CASE WHEN l > s THEN l ELSE s + 1 END AS e, bytes, direction FROM r WHERE s IS NOT NULL),
b AS (SELECT *, unnest(range(s // 300000000, (e - 1) // 300000000 + 1)) AS bin FROM f)
SELECT make_timestamp(bin * 300000000) AS bin_start, direction, count(*) AS flows,
       sum(bytes::DOUBLE * (least(e, (bin + 1) * 300000000) - greatest(s, bin * 300000000)) / (e - s)) AS bytes
FROM b GROUP BY ALL"""

# Same result in DuckDB SQL: every day of the week before is looked up on its own.
EXTERNAL_BASELINE_REPORT_SQL = f"""
WITH r AS (
  SELECT trim(src_ip) AS s, trim(dst_ip) AS d, coalesce({_BYTES}, 0) AS b, CAST(
    CASE WHEN regexp_full_match(trim(date_first_seen), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND regexp_full_match(trim(time_first_seen), '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
    THEN try_strptime(trim(date_first_seen) || ' ' || trim(time_first_seen), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS DATE) AS day
  FROM flow_records
), e AS (
  SELECT s AS address, d AS peer, b, day FROM r WHERE day IS NOT NULL AND NOT starts_with(s, '10.8.')
  UNION ALL SELECT d, s, b, day FROM r WHERE day IS NOT NULL AND NOT starts_with(d, '10.8.')
), a AS (
  SELECT address, day, count(*) AS flows, CAST(sum(b) AS BIGINT) AS bytes,
    count(DISTINCT peer) FILTER (starts_with(peer, '10.8.')) AS campus_hosts
  FROM e GROUP BY ALL
), u AS (
  SELECT a.address, a.day, median(coalesce(p.flows, 0)) AS usual_flows, median(coalesce(p.bytes, 0)) AS usual_bytes
  FROM a CROSS JOIN range(1, 8) AS w(back) LEFT JOIN a p ON p.address = a.address AND p.day = a.day - CAST(back AS INTEGER)
  WHERE a.day - CAST(back AS INTEGER) >= (SELECT min(day) FROM r) GROUP BY ALL
)
SELECT a.*, a.day = min(a.day) OVER (PARTITION BY address) AS is_new, CAST(usual_flows AS DOUBLE) AS usual_flows, CAST(usual_bytes AS DOUBLE) AS usual_bytes
FROM a LEFT JOIN u USING (address, day)"""
