"""Threat scores: the number of independent sources that list an IP address."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.operators.joins import lookup_join, prefilter_by_keys
from gatesift.operators.networks import match_blocks, valid_blocks
from gatesift.workspace import materialize

FEED_SEPARATOR = " | "
SCORE_COLUMNS = ("threat_score", "matched_feeds")


@dataclass(frozen=True)
class ThreatSources:
    """The sources that contribute to a score, in the order they appear in ``matched_feeds``.

    Address feeds match by string equality and network feeds by CIDR containment. The first-party source lists
    addresses that accessed a decoy.
    """

    address_feeds: Sequence[str] = (
        "AbuseIPDB",
        "BinaryDefense",
        "Blocklist",
        "CINSArmyList",
        "EmergingThreats",
    )
    network_feeds: Sequence[str] = ("SpamhausDROP",)
    first_party: str = "FirstParty"

    def __post_init__(self) -> None:
        if len(set(self.names)) != len(self.names) or len(self.names) > 63:
            raise ValueError(
                "threat sources need distinct names, and there can be at most 63"
            )

    @property
    def feeds(self) -> tuple[str, ...]:
        return (*self.address_feeds, *self.network_feeds)

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.feeds, self.first_party)

    def bit(self, name: str) -> Column:
        """Return the source's bit flag. Bitmasks let sets of sources be merged with a cheap, fixed-width aggregate."""
        return F.lit(1 << self.names.index(name)).cast("long")


DEFAULT_SOURCES = ThreatSources()


def ip_universe(excluded: ExcludedAddresses, **ip_tables: DataFrame) -> DataFrame:
    """Return one row per non-excluded ``clientIP`` in the single-column tables, with a flag named after each table."""
    tagged = (
        addresses.toDF("clientIP").withColumns(
            {flag: F.lit(flag == name) for flag in ip_tables}
        )
        for name, addresses in ip_tables.items()
    )
    external_ips = excluded.outsiders(reduce(DataFrame.unionByName, tagged))
    return external_ips.groupBy("clientIP").agg(
        *(F.bool_or(flag).alias(flag) for flag in ip_tables)
    )


def feed_entries(
    feed_lines: DataFrame, sources: ThreatSources = DEFAULT_SOURCES
) -> DataFrame:
    """Return ``feed`` and the trimmed ``clientIP`` for each non-blank line of the address feeds."""
    entries = feed_lines.filter(F.col("feed").isin(*sources.address_feeds))
    return entries.select("feed", F.trim("entry").alias("clientIP")).filter(
        F.col("clientIP") != ""
    )


def feed_blocks(feed_lines: DataFrame, *feeds: str) -> DataFrame:
    """Return the valid CIDR blocks of the given feeds."""
    return valid_blocks(feed_lines.filter(F.col("feed").isin(*feeds)))


def is_listed_by(source: Column | str) -> Column:
    """Return whether the row's ``matched_feeds`` contains ``source``."""
    names = F.split("matched_feeds", re.escape(FEED_SEPARATOR))
    return F.coalesce(F.array_contains(names, source), F.lit(False))


@dataclass(frozen=True)
class Feeds:
    """Parsed threat feeds: the ``feed_entries`` of the address feeds, and the valid blocks of each network feed."""

    sources: ThreatSources
    entries: DataFrame
    blocks: dict[str, DataFrame]

    @classmethod
    def parse(
        cls, feed_lines: DataFrame, sources: ThreatSources = DEFAULT_SOURCES
    ) -> "Feeds":
        blocks = {name: feed_blocks(feed_lines, name) for name in sources.network_feeds}
        return cls(sources, feed_entries(feed_lines, sources), blocks)

    def stored(self) -> "Feeds":
        """Materialize the feeds so that a job scoring many batches parses them only once."""
        blocks = {
            name: materialize(blocks.distinct(), "blocks")
            for name, blocks in self.blocks.items()
        }
        return Feeds(self.sources, materialize(self.entries, "entries"), blocks)

    def narrowed_to(self, addresses: DataFrame) -> "Feeds":
        """Prefilter entries to ``addresses``, if broadcastable, to reduce shuffling without changing their scores."""
        return Feeds(
            self.sources,
            prefilter_by_keys(self.entries, addresses.select("clientIP")),
            self.blocks,
        )

    def score(self, addresses: DataFrame) -> DataFrame:
        """Compute ``threat_score`` and ``matched_feeds`` for distinct addresses (``clientIP``, ``is_incident``).

        Addresses, feed entries and block matches are unioned and aggregated once, so adding an address feed needs no
        extra join. Blank entries are ignored; duplicate entries and nested blocks count once.
        """

        def tag_with_mask(df: DataFrame, mask: Column, seen: bool) -> DataFrame:
            return df.select("clientIP", mask.alias("mask"), F.lit(seen).alias("seen"))

        sources = self.sources
        feed = F.col("feed")
        empty_mask = F.lit(0).cast("long")
        feed_bit = F.coalesce(
            *(
                F.when(feed == name, sources.bit(name))
                for name in sources.address_feeds
            ),
            empty_mask
        )
        first_party_bit = F.when(
            F.col("is_incident"), sources.bit(sources.first_party)
        ).otherwise(empty_mask)
        mask_dfs = [
            tag_with_mask(addresses, first_party_bit, seen=True),
            tag_with_mask(self.entries, feed_bit, seen=False),
        ]
        for name, blocks in self.blocks.items():
            # Referencing the same address columns as above lets Spark compute them once for both branches.
            mask_dfs.append(
                tag_with_mask(
                    match_blocks(addresses, blocks),
                    first_party_bit.bitwiseOR(sources.bit(name)),
                    seen=True,
                )
            )
        return _merge_source_masks(mask_dfs, sources)


def score_addresses(
    addresses: DataFrame,
    feed_lines: DataFrame,
    sources: ThreatSources = DEFAULT_SOURCES,
) -> DataFrame:
    """Parse ``feed_lines`` and apply ``Feeds.score``, for feeds that are used only once."""
    return Feeds.parse(feed_lines, sources).score(addresses)


def _merge_source_masks(mask_dfs: list[DataFrame], sources: ThreatSources) -> DataFrame:
    mask = F.col("mask")
    matched_names = (
        F.when(mask.bitwiseAND(sources.bit(name)) != 0, name) for name in sources.names
    )
    return (
        reduce(DataFrame.unionByName, mask_dfs)
        .groupBy("clientIP")
        .agg(F.bit_or("mask").alias("mask"), F.bool_or("seen").alias("seen"))
        .filter("seen")
        .select(
            "clientIP",
            F.bit_count(mask).alias("threat_score"),
            F.when(mask != 0, F.concat_ws(FEED_SEPARATOR, *matched_names)).alias(
                "matched_feeds"
            ),
        )
    )


def with_reputation(
    df: DataFrame,
    reputation: DataFrame,
    ip_col: str = "clientIP",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``threat_score`` and ``matched_feeds`` from a materialized reputation table.

    Only addresses with a positive score are joined and the rest default to 0, which keeps the lookup table small.
    """
    listed = reputation.filter(F.col("threat_score") > 0).select(
        F.col("clientIP").alias(ip_col), *SCORE_COLUMNS
    )
    scored = lookup_join(df, listed, ip_col, key_source=key_source)
    return scored.withColumn("threat_score", F.coalesce("threat_score", F.lit(0)))
