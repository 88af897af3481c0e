"""Incident reports on decoy credential use: attacker profiles, timelines and attack chains."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gatesift.functions.addresses import mask_address
from gatesift.functions.aggregates import activity_span
from gatesift.functions.times import MICROS_PER_SECOND
from gatesift.operators.joins import prefilter_by_keys, adaptive_skew_join
from gatesift.operators.ranking import ascending, latest_per_key, top_rows
from gatesift.operators.scans import number_rows
from gatesift.operators.timelines import as_of_join

ROBOTS_PATH = "/robots.txt"

# Incident labels by token type. A token with several types gets the first matching label.
INCIDENT_TYPES = {
    "wireguard": "Compromised Wireguard VPN Client Config",
    "aws_keys": "Compromised AWS API Key",
}
UNCLASSIFIED = "UC"


@dataclass(frozen=True)
class Decoy:
    """A decoy credential under investigation and the URL path where it was planted."""

    token: str
    bait_path: str


def _alert_span() -> list[Column]:
    return activity_span(F.min("timestamp"), F.max("timestamp"))


def _incident_type() -> Column:
    labels = (
        F.when(F.bool_or(F.col("token_type") == type_name), label)
        for type_name, label in INCIDENT_TYPES.items()
    )
    return F.coalesce(*labels, F.lit(UNCLASSIFIED)).alias("incident_type")


def _call_order() -> Column:
    """Build a lexicographic sort key for ``aws_events``, with prefixes first and null elements last."""
    return F.transform(
        "aws_events",
        lambda call: F.struct(call.isNull().alias("is_null"), call.alias("call")),
    )


def incidents_summary(incidents: DataFrame) -> DataFrame:
    """Return each compromised token's incident type and active period, earliest first, omitting the token value."""
    summaries = (
        incidents.groupBy("token").agg(_incident_type(), *_alert_span()).drop("token")
    )
    return summaries.orderBy(*ascending("first_seen", "incident_type", "last_seen"))


def earliest_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    return incidents_summary(incidents).limit(k)


def token_users(incidents: DataFrame, token: str, k: int = 10) -> DataFrame:
    """Return the active period and location of the first ``k`` clients that used a token, omitting their IPs."""
    location_cols = ("country", "city", "asn_name")
    clients = (
        incidents.filter(F.col("token") == token)
        .groupBy("src_ip", *location_cols)
        .agg(*_alert_span())
    )
    projected = clients.select(
        "first_seen", "last_seen", "active_duration", *location_cols
    )
    return top_rows(
        projected, ascending("first_seen"), ["last_seen", *location_cols], k
    )


def attackers(incidents: DataFrame) -> DataFrame:
    """Return the profile from each IP's latest alert, ordered by descending threat score.

    IPs are masked after deduplication, so ``attacker`` values may not be unique.
    """
    profile_cols = (
        "useragent",
        "country",
        "region",
        "city",
        "asn_name",
        "network_type",
    )
    projected = incidents.select(
        "src_ip", "timestamp", "threat_score", "matched_feeds", *profile_cols
    )
    return (
        latest_per_key(projected, "src_ip", "timestamp", profile_cols)
        .select(
            mask_address("src_ip").alias("attacker"),
            "threat_score",
            "matched_feeds",
            *profile_cols,
        )
        .orderBy(F.desc("threat_score"), "attacker")
    )


def _group_by_attacker(requests: DataFrame, incidents: DataFrame) -> GroupedData:
    """Prefilter requests to IPs that raised an alert and group by ``src_ip``. Other IPs may pass the prefilter."""
    attacker_ips = incidents.select("src_ip").distinct()
    return prefilter_by_keys(
        requests.withColumnRenamed("clientIP", "src_ip"), attacker_ips
    ).groupBy("src_ip")


def correlate(incidents: DataFrame, requests: DataFrame, bait_path: str) -> DataFrame:
    """Enrich each alert with a summary of all requests from its source IP.

    Requests are aggregated to one row per IP first, so the join does not duplicate alerts.
    """
    path = F.col("clientRequestPath")
    activity = _group_by_attacker(requests, incidents).agg(
        F.count("*").alias("requests"),
        F.bool_or(path == ROBOTS_PATH).alias("fetched_robots"),
        F.bool_or(path == bait_path).alias("fetched_bait"),
        F.min("datetime").alias("first_request"),
        F.max("datetime").alias("last_request"),
    )
    joined = adaptive_skew_join(incidents, activity, ["src_ip"], "left")
    return joined.fillna(
        {"requests": 0, "fetched_robots": False, "fetched_bait": False}
    )


def attack_chain(
    incidents: DataFrame, requests: DataFrame, decoy: Decoy, per_request: bool = False
) -> DataFrame:
    """For each network that used the decoy, report how it found the decoy and its AWS API calls in time order.

    ``attack_sequence`` has one element per alert. With ``per_request``, that element is repeated for each request
    from the alert's IP. The sequence is collected into a single array, so use ``attack_chain_steps`` for chains
    too long to display.
    """
    if not per_request:
        requests = requests.filter(
            F.col("clientRequestPath").isin(ROBOTS_PATH, decoy.bait_path)
        )
    alerts = correlate(
        incidents.filter(F.col("token") == decoy.token), requests, decoy.bait_path
    )
    repeat_count = F.greatest("requests", F.lit(1)) if per_request else F.lit(1)
    steps = alerts.groupBy(
        mask_address("src_ip").alias("attacker"), "timestamp", "aws_events"
    ).agg(
        F.sum(repeat_count).cast("int").alias("repeats"),
        F.bool_or("fetched_robots").alias("fetched_robots"),
        F.bool_or("fetched_bait").alias("fetched_bait"),
    )
    sort_keys = (
        F.isnull("timestamp"),
        "timestamp",
        F.isnull("aws_events"),
        _call_order(),
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "aws_events", "repeats"))
    )
    repeated_events = F.transform(
        sorted_steps, lambda step: F.array_repeat(step.aws_events, step.repeats)
    )

    def format_flag(flag_col: str) -> Column:
        return F.when(F.bool_or(flag_col), "✓").otherwise("✗")

    chains = steps.groupBy("attacker").agg(
        format_flag("fetched_robots").alias("via_robots_txt"),
        format_flag("fetched_bait").alias("via_direct_path"),
        *_alert_span(),
        F.flatten(repeated_events).alias("attack_sequence"),
    )
    return chains.orderBy(*ascending("first_seen", "attacker"))


def attack_chain_steps(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the attack chains for all tokens in long format: one numbered ``step`` per alert, with no length limit.

    ``repeats`` is the number of requests from the alert's IP, or 1 if there are none.
    """
    alerts = incidents.filter(F.col("token").isNotNull())
    request_counts = _group_by_attacker(requests, alerts).count()
    weighted = adaptive_skew_join(alerts, request_counts, ["src_ip"], "left").select(
        "token",
        mask_address("src_ip").alias("attacker"),
        "timestamp",
        "aws_events",
        _call_order().alias("call_order"),
        F.coalesce("count", F.lit(1)).alias("repeats"),
    )
    steps = number_rows(
        weighted,
        ["token", "attacker"],
        ascending("timestamp", "call_order", "repeats"),
        "step",
    )
    return steps.select(
        "token", "attacker", "step", "timestamp", "aws_events", "repeats"
    )


def bait_to_alert_delay(
    incidents: DataFrame, requests: DataFrame, bait_path: str
) -> DataFrame:
    """As-of join each token use to the same IP's latest ``bait_path`` request, adding its time, zone and the delay."""
    token_uses = (
        incidents.filter(F.col("timestamp").isNotNull())
        .select("src_ip", "token", "timestamp")
        .distinct()
    )
    bait_requests = (
        requests.filter(
            (F.col("clientRequestPath") == bait_path) & F.col("datetime").isNotNull()
        )
        .groupBy(
            F.col("clientIP").alias("src_ip"), F.col("datetime").alias("timestamp")
        )
        .agg(F.min("zone").alias("zone"))
    )
    delay_micros = F.unix_micros("timestamp") - F.unix_micros("bait.timestamp")
    return as_of_join(token_uses, bait_requests, "src_ip", "timestamp", "bait").select(
        *token_uses.columns,
        F.col("bait.timestamp").alias("bait_time"),
        F.col("bait.zone").alias("bait_zone"),
        F.floor(delay_micros / MICROS_PER_SECOND).alias("delay_seconds"),
    )
