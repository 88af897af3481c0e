"""CIDR blocks: parsing, containment matching with an equi-join, and collapsing into a minimal set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.addresses import (
    address_to_bits,
    address_family,
    bits_to_address,
    address_width,
)
from gatesift.functions.evaluation import evaluate_once
from gatesift.operators.joins import get_broadcast_threshold, adaptive_skew_join
from gatesift.operators.scans import with_range_slices, with_preceding_max

# Fixed size of a block in a broadcast table, excluding its prefix, which is stored twice (as key and as value).
_BLOCK_OVERHEAD_BYTES = 128


def parse_blocks(feed_lines: DataFrame) -> DataFrame:
    """Trim each ``entry`` and parse it as an IP address with an optional ``/length``.

    Adds ``family`` (4 or 6) and ``prefix``, the leading bits that all addresses of the block share. Both are
    null for an invalid entry. A bare address is treated as a single-host block, and host bits are ignored.
    """
    entry, family = F.col("entry"), F.col("_family")
    address = F.substring_index(entry, "/", 1)
    width = address_width(family)
    parsed_length = F.regexp_extract(entry, r"^[^/]+/([0-9]{1,3})\z", 1).try_cast("int")
    prefix_length = F.when(entry.contains("/"), parsed_length).otherwise(width)
    is_valid = prefix_length <= width
    return (
        feed_lines.withColumn("entry", F.trim(entry))
        .withColumn("_family", evaluate_once(address_family(address)))
        .select(
            *feed_lines.columns,
            F.when(is_valid, family).alias("family"),
            F.when(
                is_valid, F.left(address_to_bits(address, family), prefix_length)
            ).alias("prefix"),
        )
    )


def valid_blocks(feed_lines: DataFrame) -> DataFrame:
    """Return the ``family`` and ``prefix`` of each valid entry. Equivalent notations normalize to the same row."""
    return (
        parse_blocks(feed_lines)
        .filter(F.col("family").isNotNull())
        .select("family", "prefix")
    )


def match_blocks(
    addresses: DataFrame, blocks: DataFrame, ip_col: str = "clientIP"
) -> DataFrame:
    """Return one row per address and distinct block that contains it, with the block's ``prefix_length``.

    To avoid a cross join, each address is truncated to every prefix length in use (at most 33 for IPv4 and
    129 for IPv6) and equi-joined on the prefix. Invalid addresses match nothing.
    """
    address, family = F.col(ip_col), F.col("family")
    block_counts = (
        blocks.groupBy(family, F.length("prefix").alias("length"))
        .agg(F.count("*").alias("blocks"))
        .collect()
    )
    lengths = {
        version: F.lit([row.length for row in block_counts if row.family == version])
        for version in (4, 6)
    }
    prefix_lengths = (
        F.when(family == 4, lengths[4]).when(family == 6, lengths[6]).cast("array<int>")
    )
    prefixes = (
        addresses.withColumn("family", evaluate_once(address_family(address)))
        .withColumn("_bits", address_to_bits(address, family))
        .withColumn("prefix_length", F.explode(prefix_lengths))
        .withColumn("prefix", F.left("_bits", "prefix_length"))
    )
    blocks = blocks.distinct()
    if sum(
        row.blocks * (_BLOCK_OVERHEAD_BYTES + 2 * row.length) for row in block_counts
    ) <= get_broadcast_threshold(blocks):
        blocks = F.broadcast(blocks)
    return adaptive_skew_join(prefixes, blocks, ["family", "prefix"]).select(
        *addresses.columns, "prefix_length"
    )


def collapse_blocks(blocks: DataFrame) -> DataFrame:
    """Return the minimal equivalent set of blocks as ``family``, ``network`` and ``prefix_length``.

    Overlapping or adjacent blocks are merged into ranges by a sweep in address order, and each range is then split
    into its largest aligned blocks.
    """
    width = address_width(F.col("family"))
    first, last = F.col("first"), F.col("last")
    intervals = blocks.groupBy(
        "family", F.rpad("prefix", width, "0").alias("first")
    ).agg(F.max(F.rpad("prefix", width, "1")).alias("last"))
    scanned = with_preceding_max(
        with_range_slices(intervals, ["family"], ["first"]),
        ["family"],
        ["first"],
        last,
        "reach",
    )
    is_range_start = F.col("reach").isNull() | (
        F.col("reach") < _previous_address(first)
    )
    scanned = scanned.withColumn("opening", F.when(is_range_start, first))
    ranges = (
        with_preceding_max(scanned, ["family"], ["first"], "opening", "opened_at")
        .groupBy("family", F.coalesce("opening", "opened_at").alias("first"))
        .agg(F.max(last).alias("last"))
    )
    return ranges.select(
        "family", F.explode(_covering_prefixes(first, last)).alias("prefix")
    ).select(
        "family",
        bits_to_address(F.rpad("prefix", width, "0")).alias("network"),
        F.length("prefix").alias("prefix_length"),
    )


def _previous_address(bits: Column) -> Column:
    """Decrement an address bit string: the last 1 becomes 0 and the trailing zeros become ones."""
    return F.rpad(F.regexp_replace(bits, "10*$", "0"), F.length(bits), "1")


def _covering_prefixes(first: Column, last: Column) -> Column:
    """Return the prefixes of the largest aligned blocks within an address range.

    Such a block lies inside the range while its parent does not, so the parent contains an endpoint of the range.
    Only the two children of each prefix of ``first`` and ``last`` need to be checked.
    """
    width = F.length(first)

    def is_in_range(prefix: Column) -> Column:
        return (F.rpad(prefix, width, "0") >= first) & (
            F.rpad(prefix, width, "1") <= last
        )

    def split_prefix(prefix: Column) -> Column:
        return F.array(F.concat(prefix, F.lit("0")), F.concat(prefix, F.lit("1")))

    ancestors = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda n: F.array(F.left(first, n), F.left(last, n)),
    )
    parents = F.filter(
        F.array_distinct(F.flatten(ancestors)), lambda prefix: ~is_in_range(prefix)
    )
    return (
        F.when(first == last, F.array(first))
        .when(is_in_range(F.lit("")), F.array(F.lit("")))
        .otherwise(F.filter(F.flatten(F.transform(parents, split_prefix)), is_in_range))
    )
