"""Detect shared attack infrastructure from high-entropy request paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.addresses import mask_address
from gatesift.functions.aggregates import network_names, response_codes, sorted_set
from gatesift.functions.text import shannon_entropy
from gatesift.functions.times import utc_text
from gatesift.operators.joins import lookup_join
from gatesift.workspace import materialize

MIN_SCORED_LENGTH = 6
RANDOM_ENTROPY = 4.2

_PATH = "clientRequestPath"


def path_entropy(requests: DataFrame, min_length: int = MIN_SCORED_LENGTH) -> DataFrame:
    """Compute Shannon entropy in bits per character, once per distinct path."""
    path = F.col("path")
    requests_by_path = requests.filter(F.length(_PATH) >= min_length).groupBy(
        F.col(_PATH).alias("path")
    )
    return requests_by_path.agg(F.count("*").alias("requests")).select(
        path,
        F.length(path).alias("path_length"),
        shannon_entropy(path).alias("entropy"),
        "requests",
    )


def _can_reach_entropy(threshold: float) -> Column:
    """Check whether a path is long enough to reach the entropy threshold.

    A string of length n has at most log2(n) bits of entropy per character, so most paths can skip scoring.
    """
    return F.length(_PATH) >= max(MIN_SCORED_LENGTH, int(2**threshold))


def shared_random_visits(
    requests: DataFrame, threshold: float = RANDOM_ENTROPY, min_ips: int = 2
) -> DataFrame:
    """Return requests for high-entropy paths shared by at least ``min_ips`` IPs, adding ``entropy`` and ``addresses``.

    The threshold applies to the reported entropy, which is rounded to three decimal places.
    """
    candidates = requests.filter(_can_reach_entropy(threshold))
    ip_count = F.count_distinct("clientIP")
    # Round to nine decimal places first so floating-point error does not affect how exact halves are rounded.
    rounded_entropy = F.round(F.round(shannon_entropy(F.col(_PATH)), 9), 3)
    scores = candidates.groupBy(_PATH).agg(
        ip_count.alias("addresses"),
        F.when(ip_count >= min_ips, rounded_entropy).alias("entropy"),
    )
    return lookup_join(
        candidates,
        materialize(scores.filter(F.col("entropy") > threshold), "paths"),
        _PATH,
        "inner",
    )


def high_entropy(
    requests: DataFrame, threshold: float = RANDOM_ENTROPY, min_ips: int = 2
) -> DataFrame:
    """Summarize the clients that requested each shared high-entropy path.

    These paths are impractical to guess, which suggests that the clients share a tool or wordlist.
    """
    return (
        shared_random_visits(requests, threshold, min_ips)
        .groupBy(
            F.col(_PATH).alias("request_path"),
            "entropy",
            F.col("addresses").alias("unique_bot_count"),
        )
        .agg(
            response_codes().alias("response_codes"),
            sorted_set(mask_address("clientIP")).alias("attackers"),
            network_names().alias("as_name"),
            utc_text(F.min("datetime")).alias("first_seen"),
            utc_text(F.max("datetime")).alias("last_seen"),
        )
        .orderBy(F.desc("unique_bot_count"), F.desc("entropy"), "request_path")
    )
