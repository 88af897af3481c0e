"""Campaign detection: link IP addresses by the paths they request. Duplicate log rows do not affect the results."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.requests import is_error_response
from gatesift.operators.graphs import (
    connected_components,
    find_nearest_seeds,
    propagate_priors,
)
from gatesift.operators.joins import adaptive_skew_join
from gatesift.operators.similarity import similar_sets
from gatesift.reports.paths import shared_random_visits
from gatesift.workspace import materialize


def _address_path_edges(requests: DataFrame) -> DataFrame:
    """Materialize the distinct edges between IPs (``member``) and paths (``hub``) for reuse in later passes."""
    edges = requests.select(
        F.col("clientIP").alias("member"), F.col("clientRequestPath").alias("hub")
    )
    return materialize(edges.dropna().distinct(), "visits")


def infrastructure_clusters(requests: DataFrame, attackers: DataFrame) -> DataFrame:
    """Cluster IPs into campaigns using connected components over shared high-entropy paths.

    ``attackers`` holds the distinct ``clientIP`` values of confirmed attackers, which are counted per cluster.
    """
    edges = _address_path_edges(shared_random_visits(requests))
    clusters = connected_components(edges).toDF("clientIP", "cluster_id")
    # All IPs that request a path are in the same cluster, so count each path once, under its minimum IP.
    path_counts = (
        edges.groupBy("hub")
        .agg(F.min("member").alias("clientIP"))
        .groupBy("clientIP")
        .count()
    )
    cluster_stats = (
        clusters.join(path_counts, "clientIP", "left")
        .join(attackers.withColumn("confirmed", F.lit(True)), "clientIP", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            F.sum("count").alias("cluster_paths"),
            F.count("confirmed").alias("confirmed_attackers"),
        )
    )
    return adaptive_skew_join(clusters, cluster_stats, ["cluster_id"])


def hops_from_attackers(requests: DataFrame, attackers: DataFrame) -> DataFrame:
    """Compute hop counts to the nearest confirmed attacker over shared high-entropy paths, with no depth limit."""
    distances = find_nearest_seeds(
        _address_path_edges(shared_random_visits(requests)), attackers.toDF("member")
    )
    return distances.toDF("clientIP", "hops", "nearest_attacker")


def propagate_suspicion(
    requests: DataFrame, reputation: DataFrame, max_score: int, iterations: int = 10
) -> DataFrame:
    """Propagate threat scores over shared paths to surface unlisted IPs that behave like listed ones.

    ``suspicion`` ranges from 0 to 1 and gives equal weight to the IP's own score, normalized by ``max_score``,
    and the score propagated from its neighbors.
    """
    priors = reputation.select(
        F.col("clientIP").alias("member"),
        "threat_score",
        (F.col("threat_score") / max_score).alias("prior"),
    )
    return propagate_priors(
        _address_path_edges(requests), priors, iterations, prior_weight=0.5
    ).select(
        F.col("member").alias("clientIP"),
        "threat_score",
        F.col("value").alias("suspicion"),
    )


def similar_scanners(
    requests: DataFrame, threshold: Fraction = Fraction(4, 5), min_probes: int = 10
) -> DataFrame:
    """Find all IP pairs that likely run the same scanner, by Jaccard similarity of the paths that returned errors."""
    probes = _address_path_edges(requests.filter(is_error_response())).toDF(
        "owner", "item"
    )
    return similar_sets(probes, threshold, min_probes).toDF(
        "ip_a", "ip_b", "shared_paths", "jaccard"
    )
