"""Queries for suspicious request paths and the IP clusters that share them."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.plans.curation import Curation
from gatesift.reports import campaigns, paths


def path_entropy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the entropy of each requested path, in bits per character."""
    return paths.path_entropy(Curation.of(spark, input_dir).requests)


def high_entropy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return high-entropy paths requested by multiple IPs, along with those IPs."""
    return paths.high_entropy(Curation.of(spark, input_dir).delivered_requests)


def infrastructure_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify campaigns as connected components of IPs linked by shared high-entropy paths."""
    curation = Curation.of(spark, input_dir)
    return campaigns.infrastructure_clusters(
        curation.delivered_requests, curation.attackers
    )


def hops_from_attackers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each IP's hop count to the nearest confirmed attacker via shared high-entropy paths."""
    curation = Curation.of(spark, input_dir)
    return campaigns.hops_from_attackers(
        curation.delivered_requests, curation.attackers
    )


def propagate_suspicion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each IP by combining its own threat score with those of IPs requesting the same paths."""
    curation = Curation.of(spark, input_dir)
    return campaigns.propagate_suspicion(
        curation.delivered_requests,
        curation.reputation(["http"]),
        len(curation.sources.names),
    )


def similar_scanners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all scanner pairs that share at least 80% of their probes."""
    return campaigns.similar_scanners(Curation.of(spark, input_dir).delivered_requests)
