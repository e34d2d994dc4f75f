"""Column expressions for handling IPv4 addresses and CIDR prefixes as 32-bit integers."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"({_OCTET}\.){{3}}{_OCTET}"
_PREFIX_LENGTH = "(3[0-2]|[12]?[0-9])"


def is_ipv4(text: Column) -> Column:
    """Check for a dotted-quad IPv4 address with no leading zeros, whitespace or extra characters."""
    return text.rlike(rf"\A{_ADDRESS}\z")


def is_cidr(text: Column) -> Column:
    return text.rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z")


def ipv4_number(text: Column) -> Column:
    """Convert an IPv4 address string to a bigint, returning null for invalid addresses."""
    octets = (
        F.substring_index(F.substring_index(text, ".", index), ".", -1).cast("bigint")
        for index in (1, 2, 3, 4)
    )
    return F.when(is_ipv4(text), reduce(lambda acc, octet: acc * 256 + octet, octets))


def format_ipv4(address: Column) -> Column:
    return F.concat_ws(
        ".", *(F.shiftright(address, bits) % 256 for bits in (24, 16, 8, 0))
    )


def network_address(address: Column, prefix_length: Column) -> Column:
    """Return the network address for the given prefix length by clearing the host bits."""
    host_bits = 32 - prefix_length
    return F.call_function(
        "shiftleft", F.call_function("shiftright", address, host_bits), host_bits
    )
