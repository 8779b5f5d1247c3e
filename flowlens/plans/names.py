"""Hostname attribution jobs: DNS and TLS names, flow labels, searches and network owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import names as N
from flowlens.plans.sqlparts import CONV, ipv4_value, oriented_packets
from flowlens.sources.tables import NET_PREFIXES, PACKETS, read_table

# Server set of the video-service example: the known edge address plus every name under the service domain.
VIDEO_EDGE_ADDRESS = "203.0.113.50"
VIDEO_DOMAIN_SUFFIX = ".vidcdn.example"
VIDEO_NAME_PART = "vidcdn"


def _pkts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PACKETS)


def dns_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address-to-name binding of DNS answers per capture."""
    return N.dns_bindings(_pkts(spark, data_dir))


def resolve_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct names of every answered address."""
    return N.resolve_ips(_pkts(spark, data_dir))


def sni_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """TLS server name of each conversation."""
    return N.sni_bindings(_pkts(spark, data_dir))


def flow_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation labelled with its TLS name and its server's DNS names."""
    return N.flow_hostnames(_pkts(spark, data_dir))


def hostname_popularity(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Conversations and bytes per hostname label, top ``k`` by each measure."""
    return N.label_popularity(N.flow_hostnames(_pkts(spark, data_dir)), "label", k)


def search_dns(spark: SparkSession, data_dir: str, name_part: str = VIDEO_NAME_PART,
               address: str = VIDEO_EDGE_ADDRESS) -> DataFrame:
    """Distinct DNS answers matching a name part or an address."""
    return N.search_dns(_pkts(spark, data_dir), name_part, address)


def search_sni(spark: SparkSession, data_dir: str, name_part: str = VIDEO_NAME_PART) -> DataFrame:
    """Packets whose TLS server name contains a name part."""
    return N.search_sni(_pkts(spark, data_dir), name_part)


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct DNS names, DNS addresses and TLS server names."""
    return N.distinct_names(_pkts(spark, data_dir))


def label_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autonomous system of every packet address by longest-prefix match."""
    pk = _pkts(spark, data_dir)
    return N.longest_prefix_match(N.packet_addresses(pk), read_table(spark, data_dir, NET_PREFIXES))


def peer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic each way between every host and the video servers of its capture."""
    pk = _pkts(spark, data_dir)
    return N.peer_traffic(pk, N.servers_by_name(pk, VIDEO_DOMAIN_SUFFIX, [VIDEO_EDGE_ADDRESS]))


_BINDINGS = """
  SELECT capture_id, trim(a) AS address, trim(n) AS name, ts
  FROM packets, unnest(string_split(dns_ip, ',')) AS u(a), unnest(string_split(dns_hostname, ',')) AS v(n)
  WHERE dns_hostname IS NOT NULL AND dns_ip IS NOT NULL AND trim(a) <> '' AND trim(n) <> '' AND trim(n) <> '<Root>'
"""

# Same result in DuckDB SQL: DNS bindings with first time.
DNS_BINDINGS_SQL = f"SELECT capture_id, address, name, min(ts) AS first_ts FROM ({_BINDINGS}) GROUP BY ALL"

_RESOLVE = f"""
  SELECT capture_id, address, list_sort(list(DISTINCT name)) AS names FROM ({_BINDINGS}) GROUP BY ALL
"""

# Same result in DuckDB SQL: sorted names per answered address.
RESOLVE_IPS_SQL = f"SELECT capture_id, address, names, CAST(len(names) AS INTEGER) AS name_count FROM ({_RESOLVE})"

_SNI = f"""
  SELECT capture_id, proto AS ip_proto, client_ip, client_port, server_ip, server_port,
    arg_min(tls_hostname, (ts, tls_hostname)) AS sni, count(*) AS sni_packets, min(ts) AS sni_ts
  FROM ({oriented_packets(where='tls_hostname IS NOT NULL')}) GROUP BY {CONV}
"""

# Same result in DuckDB SQL: TLS server name per conversation.
SNI_BINDINGS_SQL = _SNI

_FLOWS = f"""
  SELECT c.*, s.sni, r.names AS dns_names, coalesce(lower(s.sni), lower(r.names[1])) AS label
  FROM (SELECT capture_id, proto AS ip_proto, client_ip, client_port, server_ip, server_port,
               count(*) AS packets, CAST(sum(ip_len) AS BIGINT) AS bytes
        FROM ({oriented_packets()}) GROUP BY {CONV}) c
  LEFT JOIN ({_SNI}) s ON c.capture_id = s.capture_id AND c.ip_proto = s.ip_proto AND c.client_ip = s.client_ip
    AND c.client_port IS NOT DISTINCT FROM s.client_port AND c.server_ip = s.server_ip
    AND c.server_port IS NOT DISTINCT FROM s.server_port
  LEFT JOIN ({_RESOLVE}) r ON c.capture_id = r.capture_id AND c.server_ip = r.address
"""

# Same result in DuckDB SQL: labelled conversations.
FLOW_HOSTNAMES_SQL = _FLOWS

# Same result in DuckDB SQL: top fifteen labels by conversations and by bytes.
HOSTNAME_POPULARITY_SQL = f"""
WITH a AS (SELECT label, count(*) AS flows, CAST(sum(bytes) AS BIGINT) AS bytes FROM ({_FLOWS}) WHERE label IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT 'flows' AS measure, CAST(row_number() OVER (ORDER BY flows DESC, label) AS INTEGER) AS rank, label, flows, bytes FROM a
) WHERE rank <= 15
UNION ALL
SELECT * FROM (
  SELECT 'bytes' AS measure, CAST(row_number() OVER (ORDER BY bytes DESC, label) AS INTEGER) AS rank, label, flows, bytes FROM a
) WHERE rank <= 15"""

# Same result in DuckDB SQL: DNS answers matching 'vidcdn' or 203.0.113.50.
SEARCH_DNS_SQL = """
SELECT capture_id, dns_hostname, dns_ip, mn AS match_name, ma AS match_address, count(*) AS hits
FROM (
  SELECT *, list_bool_or(list_transform(string_split(dns_hostname, ','), lambda n: contains(n, 'vidcdn'))) AS mn,
         coalesce(list_contains(string_split(dns_ip, ','), '203.0.113.50'), false) AS ma
  FROM packets WHERE dns_hostname IS NOT NULL
) WHERE mn OR ma GROUP BY ALL"""

# Same result in DuckDB SQL: packets whose server name contains 'vidcdn'.
SEARCH_SNI_SQL = """
SELECT capture_id, ts, sIP, sPort, dIP, dPort, CAST(ip_proto AS INTEGER) AS ip_proto, tls_hostname
FROM packets WHERE contains(tls_hostname, 'vidcdn')"""

# Same result in DuckDB SQL: distinct name values with row counts.
DISTINCT_NAMES_SQL = """
SELECT 'dns_hostname' AS field, dns_hostname AS value, count(*) AS rows FROM packets GROUP BY ALL
UNION ALL SELECT 'dns_ip', dns_ip, count(*) FROM packets GROUP BY ALL
UNION ALL SELECT 'tls_hostname', tls_hostname, count(*) FROM packets GROUP BY ALL"""

# Same result in DuckDB SQL: longest-prefix match of every packet address.
LABEL_NETWORKS_SQL = f"""
WITH a AS (
  SELECT DISTINCT address, {ipv4_value('address')} AS v
  FROM (SELECT sIP AS address FROM packets UNION SELECT dIP FROM packets) WHERE address IS NOT NULL
), m AS (
  SELECT a.address, arg_min((p.network, p.prefix_len, p.asn, trim(p.owner)), (-p.prefix_len, p.asn, p.network, trim(p.owner))) AS best
  FROM a JOIN net_prefixes p
    ON p.prefix_len BETWEEN 0 AND 32
   AND (a.v >> (32 - p.prefix_len)) = (p.network >> (32 - p.prefix_len))
  WHERE a.v IS NOT NULL
  GROUP BY a.address
)
SELECT a.address, best[1] AS network, best[2] AS prefix_len, best[3] AS asn, best[4] AS owner
FROM a LEFT JOIN m USING (address) WHERE a.v IS NOT NULL"""

# Same result in DuckDB SQL: traffic to and from the video servers per host.
PEER_TRAFFIC_SQL = f"""
WITH s AS (
  SELECT DISTINCT capture_id, address AS server FROM ({_BINDINGS}) WHERE lower(name) LIKE '%.vidcdn.example'
  UNION SELECT DISTINCT capture_id, '203.0.113.50' FROM packets
), e AS (
  SELECT p.capture_id, p.sIP AS host, true AS t, p.ip_len FROM packets p JOIN s ON p.capture_id = s.capture_id AND p.dIP = s.server
  UNION ALL
  SELECT p.capture_id, p.dIP, false, p.ip_len FROM packets p JOIN s ON p.capture_id = s.capture_id AND p.sIP = s.server
)
SELECT capture_id, host, count(*) FILTER (WHERE t) AS packets_to, CAST(coalesce(sum(ip_len) FILTER (WHERE t), 0) AS BIGINT) AS bytes_to,
  count(*) FILTER (WHERE NOT t) AS packets_from, CAST(coalesce(sum(ip_len) FILTER (WHERE NOT t), 0) AS BIGINT) AS bytes_from
FROM e GROUP BY ALL"""
