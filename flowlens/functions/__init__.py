"""Native column functions: address, number and flag parsing, keys and orientation."""

from flowlens.functions.net import (
    endpoint_text,
    epoch_us,
    flag_is,
    flag_set,
    hex_to_int,
    in_prefixes,
    ipv4_to_long,
    is_internal_text,
    is_private,
    long_to_ipv4,
    mac_norm,
    parse_double,
    parse_int,
    signed_step,
    split_list,
)
from flowlens.functions.keys import (
    CONV_KEY,
    DIR_FLOW_KEY,
    orient_conversation,
    packet_order,
)

__all__ = [
    "CONV_KEY",
    "DIR_FLOW_KEY",
    "endpoint_text",
    "epoch_us",
    "flag_is",
    "flag_set",
    "hex_to_int",
    "in_prefixes",
    "ipv4_to_long",
    "is_internal_text",
    "is_private",
    "long_to_ipv4",
    "mac_norm",
    "orient_conversation",
    "packet_order",
    "parse_double",
    "parse_int",
    "signed_step",
    "split_list",
]
