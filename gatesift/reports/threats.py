"""Reports on traffic from threat-listed IPs and suspicious user agents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.agents import NAMED_BOTS
from gatesift.functions.aggregates import sum_if
from gatesift.functions.requests import is_blocked, is_success_response
from gatesift.functions.times import utc_text
from gatesift.operators.enrich import flag_unknown_agents, with_agent_classes
from gatesift.operators.ranking import top_rows

_AGENT_COLUMN_ALIASES = {
    "userAgent": "user_agent",
    "uaBrowser": "browser",
    "uaOS": "operating_system",
    "uaDevice": "device_type",
}


def _filter_listed(http: DataFrame) -> DataFrame:
    return http.filter(F.col("threat_score") > 0)


def consensus_indicators(http: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` combinations of matched feeds and country, ranked by threat score, then request count."""
    grouped = _filter_listed(http).groupBy(
        "threat_score", "matched_feeds", F.col("country_name").alias("country")
    )
    hit_counts = grouped.agg(F.count("*").alias("hits")).select(
        "threat_score", "matched_feeds", "hits", "country"
    )
    return top_rows(
        hit_counts,
        [F.desc("threat_score"), F.desc("hits")],
        ["matched_feeds", "country"],
        k,
    )


def suspicious_requests(http: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` requests by threat score, earliest first on ties, with their paths and query strings."""
    projected = _filter_listed(http).select(
        utc_text("datetime").alias("datetime"),
        F.col("clientRequestPath").alias("path"),
        F.col("clientRequestQuery").alias("query"),
        "threat_score",
        "matched_feeds",
        F.col("country_name").alias("country"),
    )
    return top_rows(
        projected,
        [F.desc("threat_score")],
        ["datetime", "path", "query", "matched_feeds", "country"],
        k,
    )


def unknown_agent_sample(http: DataFrame, k: int = 10) -> DataFrame:
    """Return ``k`` arbitrary requests whose user agent is not fully classified. The scan stops once they are found."""
    sample = (
        flag_unknown_agents(http)
        .select(*_AGENT_COLUMN_ALIASES, "unknown_fields")
        .limit(k)
    )
    return sample.withColumnsRenamed(_AGENT_COLUMN_ALIASES)


def unknown_agent_backlog(requests: DataFrame) -> DataFrame:
    """List user agents that are not fully classified, with traffic counts, to identify missing rules."""
    agent_counts = requests.groupBy("userAgent").agg(
        F.count("*").alias("requests"), F.count_distinct("clientIP").alias("unique_ips")
    )
    unknown_agents = flag_unknown_agents(with_agent_classes(agent_counts))
    projected = unknown_agents.select(
        *_AGENT_COLUMN_ALIASES, "unknown_fields", "requests", "unique_ips"
    )
    return projected.withColumnsRenamed(_AGENT_COLUMN_ALIASES)


def summarize_user_agents(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count ``log_rows`` per user agent across both logs and classify each distinct user agent once."""
    agents = requests.select("userAgent").unionByName(events.select("userAgent"))
    return with_agent_classes(
        agents.groupBy("userAgent").agg(F.count("*").alias("log_rows"))
    )


def has_crawler_user_agent() -> Column:
    return F.col("uaBrowser").isin(*NAMED_BOTS)


def spoofed_crawlers(http: DataFrame) -> DataFrame:
    """Find IPs that use a known crawler's user agent but failed the provider's bot verification."""
    is_unverified = F.col("verifiedBotCategory") == ""
    return (
        http.filter(has_crawler_user_agent() & is_unverified.isNotNull())
        .groupBy(F.col("uaBrowser").alias("claimed_bot"), "clientIP")
        .agg(
            F.count_if(is_unverified).alias("unverified_requests"),
            F.count_if(~is_unverified).alias("verified_requests"),
            F.count_distinct(F.when(is_unverified, F.col("clientRequestPath"))).alias(
                "paths"
            ),
            F.max("threat_score").alias("threat_score"),
        )
        .filter(F.col("unverified_requests") > 0)
    )


def unblocked_threats(http: DataFrame, events: DataFrame) -> DataFrame:
    """Find gaps in the firewall rules: listed IPs that received successful responses and were never blocked."""
    return (
        _filter_listed(http)
        .groupBy("clientIP", "threat_score", "matched_feeds")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_success_response()).alias("served_requests"),
            F.count_distinct(
                F.when(is_success_response(), F.col("clientRequestPath"))
            ).alias("served_paths"),
            F.max(F.when(is_success_response(), F.col("datetime"))).alias(
                "last_served"
            ),
        )
        .filter(F.col("served_requests") > 0)
        .join(
            events.filter(is_blocked()).select("clientIP").distinct(),
            "clientIP",
            "left_anti",
        )
    )


def network_risk_rollup(http: DataFrame) -> DataFrame:
    """Roll up total and listed-IP traffic at three levels: overall, country, and ASN within country."""
    client_stats = http.groupBy(
        F.col("country_name").alias("country"),
        F.col("clientASNDescription").alias("asn"),
        "clientIP",
    ).agg(F.count("*").alias("requests"), F.max("threat_score").alias("score"))
    # Including the IP in every grouping set turns the distinct counts below into plain counts.
    key_sets = [["country", "asn"], ["country"], []]
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("asn") == 1, "country")
        .otherwise("network")
    )
    per_level = client_stats.groupingSets(
        [[*keys, "clientIP"] for keys in key_sets], "country", "asn", "clientIP"
    ).agg(
        level.alias("level"),
        F.sum("requests").alias("sent"),
        F.max("score").alias("score"),
    )
    is_flagged = F.col("score") > 0
    return per_level.groupBy("level", "country", "asn").agg(
        F.sum("sent").alias("requests"),
        F.count("*").alias("unique_ips"),
        sum_if(is_flagged, "sent").alias("flagged_requests"),
        F.count_if(is_flagged).alias("flagged_ips"),
        F.max("score").alias("max_score"),
    )
