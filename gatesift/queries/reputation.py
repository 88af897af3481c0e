"""Queries for IP reputation and threat feeds."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators.networks import collapse_blocks, valid_blocks
from gatesift.operators.reputation import feed_blocks
from gatesift.plans.curation import Curation
from gatesift.reports import feeds, policy
from gatesift.sources.tables import InputTables


def ip_universe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each non-excluded IP in the three logs, with flags for where it appears."""
    return Curation.of(spark, input_dir).addresses()


def ip_reputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how many and which of the seven threat sources list each observed IP."""
    return Curation.of(spark, input_dir).scores()


def match_cidr_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the observed IPv4 and IPv6 addresses that match a CIDR block in a network feed."""
    curation = Curation.of(spark, input_dir)
    return feeds.block_hits(
        curation.addresses(),
        feed_blocks(curation.inputs["feed_lines"], *curation.sources.network_feeds),
    )


def feed_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the pairwise overlap between threat sources on the observed IPs."""
    return feeds.feed_agreement(Curation.of(spark, input_dir).scores())


def collapse_blocklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse all feeds into a minimal firewall-ready CIDR list that covers exactly the listed IPs."""
    return collapse_blocks(valid_blocks(InputTables(spark, input_dir)["feed_lines"]))


def suggest_network_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the largest networks in which at least five observed IPs, and at least 75% of them, are listed."""
    return policy.suggest_networks(Curation.of(spark, input_dir).scores())


def score_threshold_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the probes and legitimate requests that would be blocked at or above each score threshold, per zone."""
    curation = Curation.of(spark, input_dir)
    return policy.threshold_impact(
        curation.with_scores(curation.requests), len(curation.sources.names)
    )
