"""Firewall policy tuning: backtest blocking rules and suggest networks to block."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.addresses import (
    address_to_bits,
    address_family,
    bits_to_address,
    address_width,
)
from gatesift.functions.aggregates import sum_if
from gatesift.functions.evaluation import evaluate_once
from gatesift.functions.requests import is_error_response, is_success_response
from gatesift.operators.joins import adaptive_skew_join
from gatesift.workspace import materialize

# Candidate CIDR prefix lengths for network-level blocking, by address family.
NETWORK_LENGTHS = {4: (20, 22, 24, 26, 28), 6: (48, 56, 64)}


def threshold_impact(http: DataFrame, max_score: int) -> DataFrame:
    """Backtest blocking on ``threat_score >= min_score`` for each zone and ``min_score`` to help pick a threshold.

    ``probe_share`` is the fraction of the zone's failed requests that the rule would have blocked, and
    ``served_share`` is the fraction of its successful requests that the rule would have blocked.
    """
    client_counts = http.groupBy("zone", "threat_score", "clientIP").agg(
        F.count_if(is_error_response()).alias("refused"),
        F.count_if(is_success_response()).alias("served"),
    )
    score_counts = client_counts.groupBy("zone", "threat_score").agg(
        F.count("*").alias("clients"),
        F.sum("refused").alias("refused"),
        F.sum("served").alias("served"),
    )
    would_block = F.col("threat_score") >= F.col("min_score")
    return (
        score_counts.withColumn(
            "min_score", F.explode(F.sequence(F.lit(1), F.lit(max_score)))
        )
        .groupBy("zone", "min_score")
        .agg(
            sum_if(would_block, "clients").alias("blocked_ips"),
            sum_if(would_block, "refused").alias("stopped_probes"),
            F.try_divide(sum_if(would_block, "refused"), F.sum("refused")).alias(
                "probe_share"
            ),
            sum_if(would_block, "served").alias("lost_requests"),
            F.try_divide(sum_if(would_block, "served"), F.sum("served")).alias(
                "served_share"
            ),
        )
    )


def suggest_networks(
    reputation: DataFrame,
    min_listed: int = 5,
    min_ratio: Fraction = Fraction(3, 4),
    prefix_lengths: Mapping[int, Sequence[int]] = NETWORK_LENGTHS,
) -> DataFrame:
    """Find the largest CIDR blocks in which most observed IPs are listed. New IPs in them are likely malicious too.

    A network qualifies if it has at least ``min_listed`` listed IPs, making up at least ``min_ratio`` of its observed
    IPs. Subnets of a qualifying network are omitted. Different representations of the same IP are counted once.
    """
    family = F.col("family")
    listed = F.col("listed_ips")
    length = F.col("prefix_length")
    family_lengths = F.when(family == 4, F.lit(list(prefix_lengths[4]))).when(
        family == 6, F.lit(list(prefix_lengths[6]))
    )
    candidates = (
        reputation.withColumn(
            "family", evaluate_once(address_family(F.col("clientIP")))
        )
        .groupBy(family, address_to_bits(F.col("clientIP"), family).alias("bits"))
        .agg(F.max("threat_score").alias("score"))
        .withColumn("prefix_length", F.explode(family_lengths))
        .groupBy(family, length, F.left("bits", length).alias("prefix"))
        .agg(
            F.count("*").alias("seen_ips"),
            F.count_if(F.col("score") > 0).alias("listed_ips"),
        )
        .filter(
            (listed >= min_listed)
            & (
                listed * min_ratio.denominator
                >= F.col("seen_ips") * min_ratio.numerator
            )
        )
    )
    candidates = materialize(candidates, "networks")
    supernet_prefixes = F.transform(
        F.filter(family_lengths, lambda n: n < length), lambda n: F.left("prefix", n)
    )
    with_supernets = candidates.select(
        family, "prefix", F.explode(supernet_prefixes).alias("around")
    )
    candidate_prefixes = candidates.select(family, F.col("prefix").alias("around"))
    covered_subnets = adaptive_skew_join(
        with_supernets, candidate_prefixes, ["family", "around"], "left_semi"
    )
    network = bits_to_address(F.rpad("prefix", address_width(family), "0")).alias(
        "network"
    )
    top_level_networks = adaptive_skew_join(
        candidates, covered_subnets, ["family", "prefix"], "left_anti"
    )
    return top_level_networks.select(family, network, length, "seen_ips", listed)
