"""DuckDB SQL fragments shared by the DuckDB queries the tests compare against.

The DuckDB queries state each result in plain SQL over the same stored
tables, registered as views under their table names.
"""

from __future__ import annotations


def ipv4_value(col: str) -> str:
    """DuckDB expression: dotted IPv4 text as an unsigned integer, null if malformed."""
    parts = [f"TRY_CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    value = f"({parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]})"
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') AND {ok} THEN {value} END)"


def is_private(col: str) -> str:
    """DuckDB expression: address in 10/8, 172.16/12 or 192.168/16."""
    v = ipv4_value(col)
    return (
        f"coalesce(({v} >= 167772160 AND {v} < 184549376) OR ({v} >= 2886729728 AND {v} < 2887778304)"
        f" OR ({v} >= 3232235520 AND {v} < 3232301056), false)"
    )


def oriented_packets(source: str = "packets", where: str = "TRUE") -> str:
    """DuckDB query: packets with integer time ``t``, ``is_up`` and client and server ends."""
    return f"""
    SELECT *,
      CASE WHEN is_up THEN sIP ELSE dIP END AS client_ip,
      CAST(CASE WHEN is_up THEN sPort ELSE dPort END AS INTEGER) AS client_port,
      CASE WHEN is_up THEN dIP ELSE sIP END AS server_ip,
      CAST(CASE WHEN is_up THEN dPort ELSE sPort END AS INTEGER) AS server_port
    FROM (
      SELECT *,
        CASE WHEN sp AND NOT dp THEN TRUE WHEN dp AND NOT sp THEN FALSE
             ELSE coalesce(sPort, -1) > coalesce(dPort, -1)
                  OR (coalesce(sPort, -1) = coalesce(dPort, -1) AND coalesce(sIP, '') > coalesce(dIP, ''))
        END AS is_up
      FROM (
        SELECT *, CAST(ip_proto AS INTEGER) AS proto, CAST(round(ts * 1000000) AS BIGINT) AS t,
               {is_private('sIP')} AS sp, {is_private('dIP')} AS dp
        FROM {source} WHERE {where}
      )
    )"""


CONV = "capture_id, proto, client_ip, client_port, server_ip, server_port"
T_ORDER = "t, tcp_seq NULLS FIRST, tcp_ack NULLS FIRST, ip_len NULLS FIRST, sIP NULLS FIRST"
