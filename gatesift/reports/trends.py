"""Hourly and daily traffic trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatesift.functions.times import HOUR, period_start, utc_date
from gatesift.operators.joins import prefilter_by_keys
from gatesift.operators.ranking import first_per_group
from gatesift.workspace import materialize

SPIKE_DIMENSIONS = {
    "ip": "clientIP",
    "network": "clientASNDescription",
    "path": "clientRequestPath",
    "agent": "userAgent",
}


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Count requests and distinct IPs for each zone and UTC hour with traffic."""
    timestamped = requests.filter(F.col("datetime").isNotNull())
    return timestamped.groupBy(
        "zone", period_start("datetime", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("requests"), F.count_distinct("clientIP").alias("unique_ips")
    )


def traffic_spikes(
    requests: DataFrame,
    lookback_hours: int = 24,
    factor: int = 5,
    min_requests: int = 20,
) -> DataFrame:
    """Flag hours in which a zone's traffic exceeds ``factor`` times its mean over the preceding ``lookback_hours``."""
    lookback = (
        Window.partitionBy("zone")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(-lookback_hours * HOUR, -1)
    )
    current = F.col("requests")
    trailing_total = F.col("previous_requests")
    return (
        hourly_traffic(requests.filter(F.col("zone").isNotNull()))
        .withColumn(
            "previous_requests", F.coalesce(F.sum(current).over(lookback), F.lit(0))
        )
        .withColumn(
            "is_spike",
            (current >= min_requests)
            & (current * lookback_hours > trailing_total * factor),
        )
    )


def spike_causes(requests: DataFrame, spikes: DataFrame) -> DataFrame:
    """Find the top IP, network, path and user agent by request count for each hour flagged by ``traffic_spikes``.

    A ``share`` near 1 for the IP indicates a single client. If only the path has a ``share`` near 1, many clients
    are hitting the same target.
    """
    spike_hours = materialize(
        spikes.filter("is_spike").select(
            "zone", "hour", F.col("requests").alias("total")
        ),
        "spikes",
    )
    dimensions = requests.select(
        "zone",
        period_start("datetime", HOUR).alias("hour"),
        *(F.col(c).alias(name) for name, c in SPIKE_DIMENSIONS.items())
    )
    counts = (
        prefilter_by_keys(dimensions, spike_hours.select("zone", "hour"))
        .unpivot(["zone", "hour"], None, "dimension", "value")
        .dropna()
        .groupBy("zone", "hour", "dimension", "value")
        .agg(F.count("*").alias("requests"))
    )
    top_contributors = first_per_group(
        counts, ["zone", "hour", "dimension"], [F.desc("requests"), "value"]
    )
    with_totals = top_contributors.join(spike_hours, ["zone", "hour"])
    return with_totals.withColumn("share", F.col("requests") / F.col("total")).drop(
        "total"
    )


def new_and_returning(log: DataFrame) -> DataFrame:
    """Count new and returning IPs per day. Each IP's window partition holds only one row per active day."""
    visits = (
        log.filter(F.col("datetime").isNotNull())
        .select("clientIP", utc_date("datetime").alias("day"))
        .distinct()
    )
    previous_visit = F.lag("day").over(Window.partitionBy("clientIP").orderBy("day"))
    days_since_last_visit = F.col("days_away")
    return (
        visits.withColumn("days_away", F.datediff("day", previous_visit))
        .groupBy("day")
        .agg(
            F.count("*").alias("unique_ips"),
            F.count_if(days_since_last_visit.isNull()).alias("new_ips"),
            F.count(days_since_last_visit).alias("returning_ips"),
            F.count_if(days_since_last_visit == 1).alias("seen_day_before"),
        )
    )
