"""Binary capture ingest and native RTP header extraction, on captures built here.

The frames below are made up for the test: addresses, ports and payloads are invented.
"""

from __future__ import annotations

import os
import struct
import tempfile

from flowlens.sources.captures import extract_rtp, ingest_captures


def _ipv4(src, dst, proto, l4):
    total = 20 + len(l4)
    header = struct.pack("!BBHHHBBH4s4s", 0x45, 0, total, 1, 0, 64, proto, 0,
                         bytes(map(int, src.split("."))), bytes(map(int, dst.split("."))))
    return header + l4


def _ether(payload, ether_type=0x0800, vlan=False):
    dst, src = bytes.fromhex("aabbccddeeff"), bytes.fromhex("112233445566")
    if vlan:
        return dst + src + struct.pack("!HHH", 0x8100, 7, ether_type) + payload
    return dst + src + struct.pack("!H", ether_type) + payload


def _tcp(sp, dp, seq, ack, flags, data=b""):
    return struct.pack("!HHIIHHHH", sp, dp, seq, ack, (5 << 12) | flags, 64240, 0, 0) + data


def _udp(sp, dp, data):
    return struct.pack("!HHHH", sp, dp, 8 + len(data), 0) + data


def _rtp(seq, ts, ssrc, pt, marker, ext_words=None, pad=0):
    b0 = 0x80 | (0x20 if pad else 0) | (0x10 if ext_words is not None else 0)
    out = struct.pack("!BBHII", b0, (0x80 if marker else 0) | pt, seq, ts, ssrc)
    if ext_words is not None:
        out += struct.pack("!HH", 0xBEDE, ext_words) + b"\x00" * (4 * ext_words)
    out += b"\x01" * 10
    if pad:
        out += b"\x00" * (pad - 1) + bytes([pad])
    return out


def _pcap(frames, big_endian=False, nano=False):
    o = ">" if big_endian else "<"
    magic = 0xA1B23C4D if nano else 0xA1B2C3D4
    out = struct.pack(o + "IHHiIII", magic, 2, 4, 0, 0, 65535, 1)
    for i, (frame, cut) in enumerate(frames):
        body = frame[:cut] if cut else frame
        frac = 250_000_000 if nano else 250_000
        out += struct.pack(o + "IIII", 1_772_000_000 + i, frac, len(body), len(frame)) + body
    return out


def _frames():
    stun = struct.pack("!HHI", 0x0001, 0, 0x2112A442) + b"\x00" * 12
    return [
        (_ether(_ipv4("192.168.1.10", "203.0.113.9", 6, _tcp(50000, 443, 4294967000, 7, 0x018, b"x" * 100))), None),
        (_ether(_ipv4("203.0.113.9", "192.168.1.10", 17, _udp(3478, 40000, _rtp(65535, 2**32 - 1, 0x1A2B3C4D, 96, True, 2, 4)))), None),
        (_ether(_ipv4("203.0.113.9", "192.168.1.10", 17, _udp(3478, 40000, stun))), None),
        (_ether(b"\x00" * 28, ether_type=0x0806), None),
        (_ether(_ipv4("10.0.0.1", "10.0.0.2", 6, _tcp(1, 2, 3, 4, 0x002)), vlan=True), None),
        (_ether(_ipv4("10.0.0.1", "10.0.0.2", 6, _tcp(1, 2, 3, 4, 0x002))), 40),
    ]


def test_capture_ingest_both_byte_orders(spark):
    folder = tempfile.mkdtemp(prefix="captures-")
    with open(os.path.join(folder, "little.pcap"), "wb") as f:
        f.write(_pcap(_frames()))
    with open(os.path.join(folder, "big.pcap"), "wb") as f:
        f.write(_pcap(_frames(), big_endian=True, nano=True))
    rows = {(r.capture_id, r.frame_no): r for r in ingest_captures(spark, folder).collect()}
    assert len(rows) == 12
    for name in ("little.pcap", "big.pcap"):
        tcp = rows[(name, 1)]
        assert (tcp.src_ip, tcp.dst_ip, tcp.ip_proto, tcp.src_port, tcp.dst_port) == ("192.168.1.10", "203.0.113.9", 6, 50000, 443)
        assert (tcp.tcp_seq, tcp.tcp_ack, tcp.tcp_flags, tcp.tcp_hdr_len, tcp.ip_len) == (4294967000, 7, 0x018, 20, 140)
        assert tcp.ts_ns == 1_772_000_000 * 10**9 + 250_000_000
        assert tcp.src_mac == "11:22:33:44:55:66" and len(tcp.payload) == 100
        arp = rows[(name, 4)]
        assert arp.ether_type == 0x0806 and arp.src_ip is None
        assert rows[(name, 5)].tcp_flags == 2
        cut = rows[(name, 6)]
        assert cut.ip_proto == 6 and cut.tcp_seq is None and cut.frame_len == 54


def test_rtp_fields_from_payload(spark):
    folder = tempfile.mkdtemp(prefix="captures-")
    with open(os.path.join(folder, "call.pcap"), "wb") as f:
        f.write(_pcap(_frames()))
    rtp = extract_rtp(ingest_captures(spark, folder)).orderBy("frame_no").collect()
    media, stun = rtp[1], rtp[2]
    assert (media.rtp_seq, media.rtp_ts, media.rtp_ssrc, media.rtp_payload_type) == (65535, 2**32 - 1, "0x1a2b3c4d", 96)
    assert media.rtp_marker and media.rtp_ext_flag and media.rtp_ext_len == 2 and media.rtp_padding_len == 4
    assert stun.rtp_seq is None and rtp[0].rtp_seq is None


def _mgmt(sub, a1, a2, a3, ssid=None, fixed=0):
    body = b"\x00" * fixed + (bytes([0, len(ssid)]) + ssid.encode() if ssid is not None else b"")
    return bytes([sub << 4, 0]) + b"\x00\x00" + bytes.fromhex(a1) + bytes.fromhex(a2) + bytes.fromhex(a3) + b"\x00\x00" + body


def _wlan_pcap(frames, radiotap):
    link = 127 if radiotap else 105
    out = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, link)
    for i, f in enumerate(frames):
        body = (struct.pack("<BBHI", 0, 0, 8, 0) + f) if radiotap else f
        out += struct.pack("<IIII", 1_773_000_000, i * 1000, len(body), len(body)) + body
    return out


def test_wlan_ingest_and_probe_matching(spark):
    from flowlens.operators.wlan import match_probes
    from flowlens.sources.captures import ingest_wlan

    sta, ap, bcast = "0211223344aa", "c0ffee000001", "ffffffffffff"
    frames = [
        _mgmt(8, bcast, ap, ap, "home-net", fixed=12),
        _mgmt(4, bcast, sta, bcast, ""),
        _mgmt(5, sta, ap, ap, "home-net", fixed=12),
        bytes([0xD4, 0]) + b"\x00\x00" + bytes.fromhex(ap),
        bytes([0x08, 0x01]) + b"\x00\x00" + bytes.fromhex(ap) + bytes.fromhex(sta) + bytes.fromhex("aabbccddeeff")
        + b"\x00\x00",
    ]
    folder = tempfile.mkdtemp(prefix="wlan-")
    for name, rt in (("raw.pcap", False), ("radiotap.pcap", True)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_wlan_pcap(frames, rt))
    w = ingest_wlan(spark, folder)
    rows = {(r.capture_id, r.frame_no): r for r in w.collect()}
    for name in ("raw.pcap", "radiotap.pcap"):
        beacon, req, resp, ack, data = (rows[(name, i)] for i in range(1, 6))
        assert (beacon.fc_type, beacon.fc_subtype, beacon.ssid, beacon.bssid) == (0, 8, "home-net", "c0:ff:ee:00:00:01")
        assert (req.fc_subtype, req.ssid, req.ta) == (4, "", "02:11:22:33:44:aa")
        assert (ack.fc_type, ack.fc_subtype, ack.ta) == (1, 13, None)
        assert (data.fc_type, data.bssid, data.sa, data.da) == (2, "c0:ff:ee:00:00:01", "02:11:22:33:44:aa",
                                                                 "aa:bb:cc:dd:ee:ff")
        assert resp.ra == "02:11:22:33:44:aa"
    matched = {(r.capture_id, r.frame_no): r.first_response_frame for r in match_probes(w).collect()}
    assert matched == {("raw.pcap", 2): 3, ("radiotap.pcap", 2): 3}


def _dns_response(qname, cname, addrs):
    def name(n):
        return b"".join(bytes([len(p)]) + p.encode() for p in n.split(".")) + b"\x00"

    msg = struct.pack("!HHHHHH", 7, 0x8180, 1, 1 + len(addrs), 0, 0) + name(qname) + struct.pack("!HH", 1, 1)
    msg += b"\xc0\x0c" + struct.pack("!HHIH", 5, 1, 60, len(name(cname))) + name(cname)
    for a in addrs:
        msg += name(cname) + struct.pack("!HHIH", 1, 1, 60, 4) + bytes(map(int, a.split(".")))
    return msg


def _client_hello(host):
    sni = struct.pack("!HBH", len(host) + 3, 0, len(host)) + host.encode()
    ext = struct.pack("!HH", 0, len(sni)) + sni
    body = b"\x03\x03" + b"\x00" * 32 + b"\x00" + struct.pack("!H", 2) + b"\x13\x01" + b"\x01\x00"
    body += struct.pack("!H", len(ext)) + ext
    hs = b"\x01" + len(body).to_bytes(3, "big") + body
    return b"\x16\x03\x01" + struct.pack("!H", len(hs)) + hs


def test_hostnames_from_payloads(spark):
    from flowlens.sources.captures import captures_to_packets

    frames = [
        (_ether(_ipv4("192.168.1.1", "192.168.1.10", 17, _udp(53, 40000, _dns_response(
            "video.example.test", "edge1.cdn.example.test", ["203.0.113.50", "203.0.113.51"])))), None),
        (_ether(_ipv4("192.168.1.10", "203.0.113.50", 6, _tcp(50000, 443, 1, 1, 0x018, _client_hello("video.example.test")))), None),
        (_ether(_ipv4("192.168.1.10", "203.0.113.50", 6, _tcp(50000, 443, 1, 1, 0x010))), None),
    ]
    folder = tempfile.mkdtemp(prefix="names-")
    with open(os.path.join(folder, "names.pcap"), "wb") as f:
        f.write(_pcap(frames))
    rows = sorted(captures_to_packets(spark, folder).collect(), key=lambda r: r.ts)
    assert rows[0].dns_hostname == "video.example.test,edge1.cdn.example.test"
    assert rows[0].dns_ip == "203.0.113.50,203.0.113.51"
    assert rows[1].tls_hostname == "video.example.test" and rows[1].dns_hostname is None
    assert rows[2].tls_hostname is None and rows[2].ip_proto == 6
