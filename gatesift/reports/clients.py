"""Reports on the activity of individual client IPs over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.aggregates import network_names, response_codes
from gatesift.functions.requests import is_error_response
from gatesift.functions.times import MINUTE, format_duration, period_index
from gatesift.operators.ranking import latest_per_key
from gatesift.operators.timelines import forward_counts, sessionize

SESSION_GAP = 30 * MINUTE


def activity_profile(requests: DataFrame) -> DataFrame:
    """Summarize each IP's request volume, distinct zones and paths, networks, response codes and active period.

    Response codes and networks have low cardinality per IP. Paths are unbounded, so they are counted separately.
    """
    first_seen = F.min("first")
    last_seen = F.max("last")
    path_counts = requests.groupBy("clientIP").agg(
        F.count_distinct("clientRequestPath").alias("paths")
    )
    profiles = (
        requests.groupBy(
            "clientIP", "zone", "edgeResponseStatus", "clientASNDescription"
        )
        .agg(
            F.count("*").alias("requests"),
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
        )
        .groupBy("clientIP")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("zone").alias("zones"),
            response_codes().alias("response_codes"),
            network_names().alias("as_names"),
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            format_duration(first_seen, last_seen).alias("active_duration"),
        )
    )
    return profiles.join(path_counts, "clientIP").select(
        *profiles.columns[:3], "paths", *profiles.columns[3:]
    )


def sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Sessionize each IP's requests, starting a new session after at least ``gap_seconds`` of inactivity."""
    bucketed_requests = (
        requests.filter(F.col("datetime").isNotNull())
        .groupBy(
            "clientIP",
            F.col("clientRequestPath").alias("path"),
            period_index("datetime", gap_seconds),
        )
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            F.count("*").alias("requests"),
            F.count_if(is_error_response()).alias("errors"),
        )
    )
    return (
        sessionize(
            bucketed_requests,
            ["clientIP"],
            "first",
            "last",
            gap_seconds,
            "session_start",
        )
        .groupBy("clientIP", "session_start", "path")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
        .groupBy("clientIP", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("error_requests"),
            F.count("path").alias("paths"),
            F.min(
                F.when(F.col("first") == F.col("session_start"), F.col("path"))
            ).alias("entry_path"),
        )
    )


def peak_request_rate(requests: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Find each IP's busiest sliding window (earliest on ties) to detect floods and brute-force attacks."""
    peak = F.min(F.struct((-F.col("rows_ahead")).alias("deficit"), "datetime"))
    return (
        forward_counts(requests, "clientIP", "datetime", window_seconds)
        .groupBy("clientIP")
        .agg(
            (-peak["deficit"]).alias("peak_requests"),
            peak["datetime"].alias("peak_start"),
            F.sum("rows").alias("requests"),
        )
    )


def latest_firewall_event(events: DataFrame) -> DataFrame:
    """Return the latest firewall event for each IP."""
    event_cols = (
        "rayName",
        "action",
        "source",
        "zone",
        "clientRequestPath",
        "clientIPClass",
    )
    return latest_per_key(
        events.select("clientIP", "datetime", *event_cols),
        "clientIP",
        "datetime",
        event_cols,
    )
