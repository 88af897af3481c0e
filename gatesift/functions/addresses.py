"""IP address expressions based on bit strings, which reduce CIDR matching to a prefix comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_BITS = 32
IPV6_BITS = 128

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _ipv6_pattern() -> str:
    """Build the RFC 3986 IPv6 regex: eight groups, or fewer with one ``::``. The last two may use IPv4 notation."""

    def suffix_pattern(num_groups: int) -> str:
        return (
            _GROUP * num_groups
            if num_groups < 2
            else f"(?:{_GROUP}:){{{num_groups - 2}}}(?:{_GROUP}:{_GROUP}|{_IPV4})"
        )

    def prefix_pattern(max_groups: int) -> str:
        return f"(?:{_GROUP}(?::{_GROUP}){{0,{max_groups - 1}}})?" if max_groups else ""

    return "|".join(
        [
            suffix_pattern(8),
            *(
                f"{prefix_pattern(7 - num_groups)}::{suffix_pattern(num_groups)}"
                for num_groups in range(8)
            ),
        ]
    )


def _ipv4_to_bits(text: Column) -> Column:
    return F.array_join(
        F.transform(
            F.split(text, r"\."), lambda octet: F.lpad(F.conv(octet, 10, 2), 8, "0")
        ),
        "",
    )


def _ipv6_groups_to_bits(text: Column) -> Column:
    def group_to_bits(group: Column) -> Column:
        return F.when(group.contains("."), _ipv4_to_bits(group)).otherwise(
            F.lpad(F.conv(group, 16, 2), 16, "0")
        )

    return F.array_join(
        F.transform(F.array_remove(F.split(text, ":"), ""), group_to_bits), ""
    )


def address_family(text: Column) -> Column:
    """Return the IP version (4 or 6), or null if ``text`` is not exactly one valid address."""
    return F.when(text.rlike(rf"^{_IPV4}\z"), 4).when(
        text.rlike(rf"^(?:{_ipv6_pattern()})\z"), 6
    )


def address_width(family: Column) -> Column:
    return F.when(family == 4, IPV4_BITS).when(family == 6, IPV6_BITS)


def address_to_bits(text: Column, family: Column) -> Column:
    """Convert an IP address to a string of 32 or 128 bits, given its ``address_family``."""
    prefix_bits, suffix_bits = (
        _ipv6_groups_to_bits(F.substring_index(text, "::", side)) for side in (1, -1)
    )
    return F.when(family == 4, _ipv4_to_bits(text)).when(
        family == 6, F.overlay(F.lpad(suffix_bits, IPV6_BITS, "0"), prefix_bits, 1)
    )


def bits_to_address(bits: Column) -> Column:
    """Format a bit string as dotted decimal (32 bits) or eight groups of four lowercase hex digits (128 bits)."""
    octets = (
        F.conv(bits.substr(start + 1, 8), 2, 10) for start in range(0, IPV4_BITS, 8)
    )
    groups = (
        F.lpad(F.conv(bits.substr(start + 1, 16), 2, 16), 4, "0")
        for start in range(0, IPV6_BITS, 16)
    )
    return F.when(F.length(bits) == IPV4_BITS, F.concat_ws(".", *octets)).otherwise(
        F.lower(F.concat_ws(":", *groups))
    )


def mask_address(text: Column | str) -> Column:
    """Mask the last two octets of the first IPv4 address in ``text``: ``10.1.2.3`` becomes ``10.1.x.x``.

    The rest of the text is unchanged, so plain IPv6 addresses are not masked.
    """
    return F.regexp_replace(
        text, r"(?s)([0-9]+\.[0-9]+)\.[0-9]+\.[0-9]+(.*)", "$1.x.x$2"
    )


def mask_ipv6_address(text: Column) -> Column:
    """Mask all but the first two groups of a valid IPv6 address. Other values are returned unchanged."""
    network_prefix = bits_to_address(address_to_bits(text, F.lit(6))).substr(1, 9)
    return F.when(
        address_family(text) == 6, F.concat(network_prefix, F.lit(":x:x:x:x:x:x"))
    ).otherwise(text)
