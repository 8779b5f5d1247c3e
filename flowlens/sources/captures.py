"""Binary packet captures (classic pcap) as a table of frame, Ethernet, IPv4, TCP and UDP fields.

Spark lists and loads the capture files (``binaryFile``) and each task
decodes whole files with a small header decoder in ``mapInArrow``; files
are the unit of parallelism, so a directory of rotated captures spreads
over the cluster.  Only the listed header fields are decoded; a truncated
packet gives nulls for the fields it lacks.  The UDP payload is kept so
that RTP headers can be read natively afterwards (:func:`extract_rtp`).

``binaryFile`` loads a file whole and stops at 2 GB, so captures should be
rotated below that size.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# pcap magic numbers: microsecond and nanosecond timestamps.
PCAP_MICRO, PCAP_NANO = 0xA1B2C3D4, 0xA1B23C4D
ETHERNET = 1
ETHER_IPV4, ETHER_VLAN = 0x0800, 0x8100

CAPTURE_SCHEMA = pa.schema(
    [
        ("capture_id", pa.string()), ("frame_no", pa.int64()), ("ts_ns", pa.int64()), ("frame_len", pa.int32()),
        ("ether_type", pa.int32()), ("src_mac", pa.string()), ("dst_mac", pa.string()),
        ("src_ip", pa.string()), ("dst_ip", pa.string()), ("ip_proto", pa.int32()), ("ip_len", pa.int32()),
        ("ip_hdr_len", pa.int32()), ("src_port", pa.int32()), ("dst_port", pa.int32()), ("tcp_seq", pa.int64()),
        ("tcp_ack", pa.int64()), ("tcp_hdr_len", pa.int32()), ("tcp_flags", pa.int32()), ("tcp_rwnd", pa.int32()),
        ("udp_len", pa.int32()), ("payload", pa.binary()),
    ]
)
SPARK_SCHEMA = (
    "capture_id string, frame_no long, ts_ns long, frame_len int, ether_type int, src_mac string, dst_mac string, "
    "src_ip string, dst_ip string, ip_proto int, ip_len int, ip_hdr_len int, src_port int, dst_port int, "
    "tcp_seq long, tcp_ack long, tcp_hdr_len int, tcp_flags int, tcp_rwnd int, udp_len int, payload binary"
)


def _mac(b: bytes) -> str:
    return ":".join(f"{x:02x}" for x in b)


def _ip(b: bytes) -> str:
    return ".".join(str(x) for x in b)


def decode_frame(frame: bytes) -> dict:
    """Header fields of one Ethernet frame; fields beyond the captured bytes are left out."""
    out: dict = {}
    if len(frame) < 14:
        return out
    out["dst_mac"], out["src_mac"] = _mac(frame[0:6]), _mac(frame[6:12])
    off, ether = 14, struct.unpack_from("!H", frame, 12)[0]
    if ether == ETHER_VLAN and len(frame) >= 18:
        ether, off = struct.unpack_from("!H", frame, 16)[0], 18
    out["ether_type"] = ether
    if ether != ETHER_IPV4 or len(frame) < off + 20:
        return out
    ver_ihl, _, total, _, _, _, proto, _, src, dst = struct.unpack_from("!BBHHHBBH4s4s", frame, off)
    ihl = (ver_ihl & 0x0F) * 4
    out.update(src_ip=_ip(src), dst_ip=_ip(dst), ip_proto=proto, ip_len=total, ip_hdr_len=ihl)
    l4 = off + ihl
    if proto == 6 and len(frame) >= l4 + 20:
        sp, dp, seq, ack, off_flags, win = struct.unpack_from("!HHIIHH", frame, l4)
        out.update(src_port=sp, dst_port=dp, tcp_seq=seq, tcp_ack=ack, tcp_hdr_len=(off_flags >> 12) * 4,
                   tcp_flags=off_flags & 0x01FF, tcp_rwnd=win)
        out["payload"] = frame[l4 + (off_flags >> 12) * 4: off + total]
    elif proto == 17 and len(frame) >= l4 + 8:
        sp, dp, ulen = struct.unpack_from("!HHH", frame, l4)
        out.update(src_port=sp, dst_port=dp, udp_len=ulen, payload=frame[l4 + 8: l4 + ulen])
    return out


def decode_capture(name: str, content: bytes):
    """Yield one field dictionary per packet record of a classic pcap file (either byte order)."""
    for row in _records(name, content):
        frame, link = row.pop("_frame"), row.pop("_link")
        if link == ETHERNET:
            row.update(decode_frame(frame))
        yield row


def _decode_batches(batches):
    for batch in batches:
        rows = []
        for name, content in zip(batch.column("capture_id").to_pylist(), batch.column("content").to_pylist()):
            rows.extend(decode_capture(name, content))
            if len(rows) >= 50_000:
                yield pa.RecordBatch.from_pylist(rows, schema=CAPTURE_SCHEMA)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=CAPTURE_SCHEMA)


def ingest_captures(spark: SparkSession, path: str, suffixes=(".pcap",)) -> DataFrame:
    """Every packet of every capture file under ``path`` (a folder or glob) as one table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*" + suffixes[0]).load(path) if suffixes else (
        spark.read.format("binaryFile").load(path)
    )
    named = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("capture_id"), "content")
    return named.mapInArrow(_decode_batches, SPARK_SCHEMA)


def _byte(payload: str, pos: int) -> Column:
    """Unsigned value of the byte at 1-based ``pos`` of a binary column."""
    return F.conv(F.hex(F.substring(payload, pos, 1)), 16, 10).cast("int")


def _uint(payload: str, pos: int, size: int) -> Column:
    return F.conv(F.hex(F.substring(payload, pos, size)), 16, 10).cast("long")


def extract_rtp(pkts: DataFrame, ports: list[int] | None = None, payload: str = "payload") -> DataFrame:
    """RTP header fields of UDP payloads (optionally only on ``ports``); null for STUN, RTCP and others.

    A payload is RTP when it has at least 12 bytes, version 2, is not a
    STUN message (magic cookie 0x2112A442) and its second byte is not an
    RTCP packet type (200-204).  Header extension length is in 32-bit words.
    """
    b0, b1 = _byte(payload, 1), _byte(payload, 2)
    cookie = _uint(payload, 5, 4)
    is_rtp = (
        (F.col("ip_proto") == 17)
        & (F.octet_length(payload) >= 12)
        & (F.shiftright(b0, 6) == 2)
        & (cookie != 0x2112A442)
        & ~b1.between(200, 204)
    )
    if ports:
        is_rtp = is_rtp & (F.col("src_port").isin(*ports) | F.col("dst_port").isin(*ports))
    cc = b0.bitwiseAND(15)
    ext = F.shiftright(b0, 4).bitwiseAND(1) == 1
    ext_at = F.lit(13) + cc * 4
    fields = {
        "rtp_seq": _uint(payload, 3, 2).cast("int"),
        "rtp_ts": _uint(payload, 5, 4),
        "rtp_ssrc": F.concat(F.lit("0x"), F.lower(F.hex(F.substring(payload, 9, 4)))),
        "rtp_payload_type": b1.bitwiseAND(127),
        "rtp_marker": F.shiftright(b1, 7) == 1,
        "rtp_ext_flag": ext,
        "rtp_ext_len": F.when(
            ext, F.conv(F.hex(F.substring(F.col(payload), ext_at + 2, F.lit(2))), 16, 10).cast("int")
        ).otherwise(F.lit(0)),
        "rtp_padding_len": F.when(
            F.shiftright(b0, 5).bitwiseAND(1) == 1,
            F.conv(F.hex(F.substring(F.col(payload), F.octet_length(payload), F.lit(1))), 16, 10).cast("int"),
        ).otherwise(F.lit(0)),
    }
    return pkts.withColumns({k: F.when(is_rtp, v) for k, v in fields.items()})


# 802.11 link types: raw frames and frames behind a radiotap header.
LINK_80211, LINK_RADIOTAP = 105, 127
# Fixed management-body length before the tagged parameters, by subtype
# (association request 4, reassociation request 10, probe response and beacon 12).
MGMT_FIXED = {0: 4, 2: 10, 5: 12, 8: 12}

WLAN_SCHEMA = pa.schema(
    [
        ("capture_id", pa.string()), ("frame_no", pa.int64()), ("ts_ns", pa.int64()), ("frame_len", pa.int32()),
        ("fc_type", pa.int32()), ("fc_subtype", pa.int32()), ("ra", pa.string()), ("ta", pa.string()),
        ("da", pa.string()), ("sa", pa.string()), ("bssid", pa.string()), ("ssid", pa.string()),
    ]
)
WLAN_SPARK_SCHEMA = (
    "capture_id string, frame_no long, ts_ns long, frame_len int, fc_type int, fc_subtype int, ra string, "
    "ta string, da string, sa string, bssid string, ssid string"
)


def _ssid(body: bytes) -> str | None:
    pos = 0
    while pos + 2 <= len(body):
        tag, size = body[pos], body[pos + 1]
        if tag == 0:
            return body[pos + 2: pos + 2 + size].decode("utf-8", "replace")
        pos += 2 + size
    return None


def decode_80211(frame: bytes) -> dict:
    """Type, subtype, addresses by role and SSID of one 802.11 frame."""
    if len(frame) < 10:
        return {}
    fc, flags = frame[0], frame[1]
    ftype, sub = (fc >> 2) & 3, (fc >> 4) & 15
    to_ds, from_ds = flags & 1, (flags >> 1) & 1
    addr = [_mac(frame[o:o + 6]) if len(frame) >= o + 6 else None for o in (4, 10, 16)]
    a4 = _mac(frame[24:30]) if to_ds and from_ds and len(frame) >= 30 else None
    out = {"fc_type": ftype, "fc_subtype": sub, "ra": addr[0]}
    if ftype == 1:
        out["ta"] = addr[1] if sub not in (12, 13) else None
        return out
    out["ta"] = addr[1]
    if not to_ds and not from_ds:
        out.update(da=addr[0], sa=addr[1], bssid=addr[2])
    elif to_ds and not from_ds:
        out.update(bssid=addr[0], sa=addr[1], da=addr[2])
    elif from_ds and not to_ds:
        out.update(da=addr[0], bssid=addr[1], sa=addr[2])
    else:
        out.update(da=addr[2], sa=a4)
    if ftype == 0 and sub in (0, 2, 4, 5, 8):
        out["ssid"] = _ssid(frame[24 + MGMT_FIXED.get(sub, 0):])
    return out


def decode_wlan_capture(name: str, content: bytes):
    """Yield one row per frame of a monitor-mode pcap (raw 802.11 or radiotap)."""
    for row in _records(name, content):
        frame, link = row.pop("_frame"), row.pop("_link")
        if link == LINK_RADIOTAP and len(frame) >= 4:
            frame = frame[struct.unpack_from("<H", frame, 2)[0]:]
        if link in (LINK_80211, LINK_RADIOTAP):
            row.update(decode_80211(frame))
        yield row


def _records(name: str, content: bytes):
    if len(content) < 24:
        return
    magic = struct.unpack_from("<I", content, 0)[0]
    order = "<"
    if magic not in (PCAP_MICRO, PCAP_NANO):
        magic, order = struct.unpack_from(">I", content, 0)[0], ">"
    if magic not in (PCAP_MICRO, PCAP_NANO):
        raise ValueError(f"{name}: not a classic pcap file")
    scale = 1 if magic == PCAP_NANO else 1000
    link = struct.unpack_from(order + "I", content, 20)[0]
    pos, frame_no = 24, 0
    while pos + 16 <= len(content):
        sec, frac, incl, orig = struct.unpack_from(order + "IIII", content, pos)
        frame = content[pos + 16: pos + 16 + incl]
        pos += 16 + incl
        frame_no += 1
        yield {"capture_id": name, "frame_no": frame_no, "ts_ns": sec * 1_000_000_000 + frac * scale,
               "frame_len": orig, "_frame": frame, "_link": link}


def _decode_wlan_batches(batches):
    for batch in batches:
        rows = []
        for name, content in zip(batch.column("capture_id").to_pylist(), batch.column("content").to_pylist()):
            rows.extend(decode_wlan_capture(name, content))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=WLAN_SCHEMA)


def ingest_wlan(spark: SparkSession, path: str, suffix: str = ".pcap") -> DataFrame:
    """Every frame of every monitor-mode capture under ``path`` as an 802.11 frame table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*" + suffix).load(path)
    named = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("capture_id"), "content")
    return named.mapInArrow(_decode_wlan_batches, WLAN_SPARK_SCHEMA)


def _dns_name(msg: bytes, pos: int, depth: int = 0) -> tuple[str, int]:
    """Domain name at ``pos`` (following compression pointers) and the position after it."""
    labels, end = [], None
    while pos < len(msg) and depth < 20:
        size = msg[pos]
        if size == 0:
            pos += 1
            break
        if size & 0xC0 == 0xC0:
            if pos + 1 >= len(msg):
                break
            if end is None:
                end = pos + 2
            pos, depth = ((size & 0x3F) << 8) | msg[pos + 1], depth + 1
            continue
        labels.append(msg[pos + 1: pos + 1 + size].decode("ascii", "replace"))
        pos += 1 + size
    return (".".join(labels) if labels else "<Root>"), (end if end is not None else pos)


def parse_dns(msg: bytes) -> tuple[str | None, str | None]:
    """Comma-joined names (query, answer owners, aliases) and A-record addresses of a DNS message."""
    if len(msg) < 12:
        return None, None
    qd, an = struct.unpack_from("!HH", msg, 4)
    names: list[str] = []
    addrs: list[str] = []
    pos = 12
    try:
        for _ in range(qd):
            name, pos = _dns_name(msg, pos)
            names.append(name)
            pos += 4
        for _ in range(an):
            name, pos = _dns_name(msg, pos)
            rtype, _, _, rdlen = struct.unpack_from("!HHIH", msg, pos)
            pos += 10
            if name not in names:
                names.append(name)
            if rtype == 1 and rdlen == 4:
                addrs.append(_ip(msg[pos: pos + 4]))
            elif rtype == 5:
                alias, _ = _dns_name(msg, pos)
                if alias not in names:
                    names.append(alias)
            pos += rdlen
    except struct.error:
        pass
    return (",".join(names) or None), (",".join(addrs) or None)


def parse_client_hello_sni(payload: bytes) -> str | None:
    """Server name of a TLS ClientHello carried in one TCP segment, or None."""
    try:
        if len(payload) < 43 or payload[0] != 0x16 or payload[5] != 0x01:
            return None
        pos = 9 + 2 + 32
        pos += 1 + payload[pos]
        pos += 2 + struct.unpack_from("!H", payload, pos)[0]
        pos += 1 + payload[pos]
        end = pos + 2 + struct.unpack_from("!H", payload, pos)[0]
        pos += 2
        while pos + 4 <= min(end, len(payload)):
            etype, elen = struct.unpack_from("!HH", payload, pos)
            if etype == 0 and elen >= 5:
                nlen = struct.unpack_from("!H", payload, pos + 7)[0]
                return payload[pos + 9: pos + 9 + nlen].decode("ascii", "replace")
            pos += 4 + elen
    except (IndexError, struct.error):
        return None
    return None


_NAMES_SCHEMA = pa.schema(
    [("capture_id", pa.string()), ("frame_no", pa.int64()), ("tls_hostname", pa.string()),
     ("dns_hostname", pa.string()), ("dns_ip", pa.string())]
)


def _decode_names(batches):
    for batch in batches:
        rows = []
        cols = [batch.column(c).to_pylist() for c in ("capture_id", "frame_no", "ip_proto", "payload")]
        for cap, no, proto, payload in zip(*cols):
            payload = payload or b""
            if proto == 17:
                names, addrs = parse_dns(payload)
                rows.append((cap, no, None, names, addrs))
            else:
                rows.append((cap, no, parse_client_hello_sni(payload), None, None))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), _NAMES_SCHEMA.types)],
                                             schema=_NAMES_SCHEMA)


def extract_hostnames(pkts: DataFrame, dns_port: int = 53) -> DataFrame:
    """Captured packets with ``tls_hostname``, ``dns_hostname`` and ``dns_ip`` decoded from payloads.

    Only DNS messages and TCP segments that start a TLS handshake are
    decoded (selected natively first); every other packet gets nulls.
    """
    first = F.substring("payload", 1, 1) == F.unhex(F.lit("16"))
    dns = (F.col("ip_proto") == 17) & ((F.col("src_port") == dns_port) | (F.col("dst_port") == dns_port))
    candidates = pkts.filter(dns | ((F.col("ip_proto") == 6) & first)).select(
        "capture_id", "frame_no", "ip_proto", "payload"
    )
    names = candidates.mapInArrow(
        _decode_names,
        "capture_id string, frame_no long, tls_hostname string, dns_hostname string, dns_ip string",
    )
    return pkts.join(names, ["capture_id", "frame_no"], "left")


def captures_to_packets(spark: SparkSession, path: str) -> DataFrame:
    """Binary captures in the layout of the stored packet table (TCP and UDP only)."""
    pk = extract_hostnames(ingest_captures(spark, path)).filter(F.col("ip_proto").isin(6, 17))
    return pk.select(
        "capture_id",
        (F.col("ts_ns") / F.lit(1e9)).alias("ts"),
        F.col("src_ip").alias("sIP"), F.col("src_port").alias("sPort"),
        F.col("dst_ip").alias("dIP"), F.col("dst_port").alias("dPort"),
        "ip_len", F.col("ip_hdr_len").cast("tinyint").alias("ip_hdr_len"),
        F.col("ip_proto").cast("smallint").alias("ip_proto"),
        F.col("tcp_flags").cast("smallint").alias("tcp_flags"), "tcp_seq", "tcp_ack",
        F.col("tcp_hdr_len").cast("tinyint").alias("tcp_hdr_len"), "tcp_rwnd",
        F.lit(None).cast("tinyint").alias("tcp_retransmission"), "udp_len",
        "tls_hostname", "dns_hostname", "dns_ip",
    )
