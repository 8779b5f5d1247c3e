"""Column expressions for network fields.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private IPv4 ranges (RFC 1918) used to decide which end of a conversation is the client.
PRIVATE_RANGES = (("10.0.0.0", 8), ("172.16.0.0", 12), ("192.168.0.0", 16))

TWO_32 = 1 << 32
TWO_31 = 1 << 31
TWO_16 = 1 << 16
TWO_15 = 1 << 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text, cast: str = "int") -> Column:
    """Trimmed base-10 integer text as a number; anything else gives null, never an error."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(cast))


def parse_double(text) -> Column:
    """Trimmed finite decimal text as a double; NaN, units and empty text give null."""
    t = F.trim(_col(text))
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double")
    )


def hex_to_int(text, cast: str = "int") -> Column:
    """Hex text such as ``0x0018`` (prefix optional) as an integer; null on any other character."""
    t = F.trim(_col(text))
    digits = F.regexp_replace(t, r"^(0[xX])?0*(?=[0-9a-fA-F])", "")
    ok = t.rlike(r"^(0[xX])?0*[0-9a-fA-F]{1,16}$")  # more digits fit no integer type
    return F.when(ok, F.conv(digits, 16, 10).try_cast(cast))


def ipv4_to_long(addr) -> Column:
    """Dotted IPv4 text as an unsigned 32-bit integer; null unless exactly four decimal parts 0-255."""
    t = _col(addr)
    parts = F.split(t, r"\.")
    p = [F.get(parts, i).try_cast("long") for i in range(4)]
    ok = t.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    for x in p:
        ok = ok & x.isNotNull() & (x <= 255)
    value = p[0] * (1 << 24) + p[1] * (1 << 16) + p[2] * (1 << 8) + p[3]
    return F.when(ok, value)


def long_to_ipv4(value) -> Column:
    """Unsigned 32-bit integer as canonical dotted text; null outside 0 .. 2^32-1."""
    v = _col(value).cast("long")
    octets = [F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when((v >= 0) & (v < TWO_32), F.concat_ws(".", *octets))


def _cidr_value(net: str) -> int:
    a, b, c, d = (int(x) for x in net.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def in_prefixes(addr_long, prefixes) -> Column:
    """Whether an integer address lies in any of the given ``(network, length)`` prefixes."""
    v = _col(addr_long)
    cond = F.lit(False)
    for net, length in prefixes:
        size = 1 << (32 - length)
        lo = _cidr_value(net)
        cond = cond | ((v >= lo) & (v < lo + size))
    return F.coalesce(cond, F.lit(False))


# One IPv4 octet 0-255 in decimal, leading zeros allowed.
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Dotted addresses in 10/8, 172.16/12 and 192.168/16.
PRIVATE_PATTERN = (
    rf"^(0*10\.{_OCTET}|0*172\.0*(1[6-9]|2[0-9]|3[01])|0*192\.0*168)\.{_OCTET}\.{_OCTET}$"
)


def is_private(addr) -> Column:
    """Whether dotted IPv4 text is in 10/8, 172.16/12 or 192.168/16 (one regular expression)."""
    return F.coalesce(_col(addr).rlike(PRIVATE_PATTERN), F.lit(False))


def is_internal_text(addr, prefix: str) -> Column:
    """Home-network test by text prefix after trimming, as flow-record analyses use it."""
    return F.trim(_col(addr)).startswith(prefix)


def epoch_us(ts) -> Column:
    """Epoch seconds (double) as integer microseconds, rounded half away from zero."""
    return F.round(_col(ts) * F.lit(1_000_000)).cast("long")


def endpoint_text(ip, port) -> Column:
    """``address:port`` text of one end of a packet; a null port prints as empty."""
    return F.concat(_col(ip), F.lit(":"), F.coalesce(_col(port).cast("string"), F.lit("")))


def signed_step(x, prev, modulus: int) -> Column:
    """Signed modular difference ``x - prev`` in ``[-modulus/2, modulus/2)``."""
    half = modulus // 2
    return F.pmod(_col(x) - _col(prev) + F.lit(half), F.lit(modulus)) - F.lit(half)


def flag_set(flags, bit: int) -> Column:
    """Whether a TCP flag bit is set; null flags give false."""
    return F.coalesce(_col(flags).bitwiseAND(bit) != 0, F.lit(False))


def flag_is(flags, value: int) -> Column:
    """Whether TCP flags equal exactly ``value``; null flags give false."""
    return F.coalesce(_col(flags) == value, F.lit(False))


def mac_norm(mac) -> Column:
    """MAC text trimmed and lower-cased; empty text becomes null."""
    t = F.lower(F.trim(_col(mac)))
    return F.when(t != "", t)


def split_list(text) -> Column:
    """Comma-joined list text as an array of trimmed, non-empty elements."""
    parts = F.split(_col(text), ",")
    return F.filter(F.transform(parts, lambda e: F.trim(e)), lambda e: e != "")


def epoch_to_time(seconds, unit: str = "timestamp") -> Column:
    """Epoch seconds as a ``timestamp``, a ``clock`` label (HH:mm:ss.SSS, UTC session) or ``ms`` (long)."""
    s = _col(seconds)
    if unit == "ms":
        return F.round(s * F.lit(1000)).cast("long")
    ts = F.timestamp_micros(F.round(s * F.lit(1_000_000)).cast("long"))
    return F.date_format(ts, "HH:mm:ss.SSS") if unit == "clock" else ts
