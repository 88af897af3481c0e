"""Approximate aggregations using fixed-size, mergeable sketches, for metrics too expensive to recompute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.times import MINUTE, period_index, utc_date

# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
SKETCH_PRECISION = 14

HEAVY_HITTER_DIMENSIONS = {
    "ip": "clientIP",
    "path": "clientRequestPath",
    "agent": "userAgent",
}

_MERGE_FAN_IN = 512


def daily_address_sketches(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of client IPs per ``zone`` and UTC ``day``."""
    by_zone_day = requests.dropna(subset=["zone", "datetime"]).groupBy(
        "zone", utc_date("datetime").alias("day")
    )
    # Hash first so that an empty IP is counted; the sketch ignores empty strings.
    return by_zone_day.agg(
        F.hll_sketch_agg(F.xxhash64("clientIP"), SKETCH_PRECISION).alias("sketch")
    )


def unique_ips_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall unique IPs per zone from daily sketches. A null ``zone`` means all zones."""
    starts = {
        "day": F.col("day"),
        "week": F.date_sub("day", F.weekday("day")),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    )
    return (
        sketches.select(F.inline(F.array(*periods)), "zone", "sketch")
        .withColumn("zone", F.explode(F.array("zone", F.lit(None))))
        .groupBy("period", "period_start", "zone")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_ips"))
    )


def heavy_hitters(
    requests: DataFrame, support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find IPs, paths and user agents with a relative frequency of at least ``support``.

    Runs in a single pass and shuffles only sketches. All qualifying values are returned, values below
    ``support - tolerance`` are excluded, and estimates are accurate to within half the tolerance.
    """
    # A frequent-items sketch that tracks n items has a maximum error of 3.5 / n of the total row count.
    max_items_tracked = F.lit(math.ceil(3.5 / (tolerance / 2)))
    cutoff = support - tolerance / 2
    dimensions = requests.select(
        *(F.col(column).alias(name) for name, column in HEAVY_HITTER_DIMENSIONS.items())
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    )
    # Merge in two stages so that no single task has to merge a sketch from every input partition.
    partial_sketches = (
        dimensions.unpivot([], None, "dimension", "value")
        .dropna()
        .withColumn("lane", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("dimension", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate",
        merged_sketch,
        F.lit(math.ceil(1 / (support - tolerance))),
    )
    return (
        partial_sketches.groupBy("dimension")
        .agg(top_items.alias("leaders"), F.sum("n").alias("rows"))
        .select("dimension", "rows", F.inline("leaders"))
        .filter(F.col("count") >= cutoff * F.col("rows"))
        .select(
            "dimension", F.col("item").alias("value"), F.col("count").alias("estimate")
        )
    )


def client_volume_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each zone's quantiles of requests per client per clock minute, as a basis for rate limits.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    grouped = requests.dropna(subset=["zone", "datetime"]).groupBy(
        "zone", "clientIP", period_index("datetime", MINUTE)
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("count", list(probabilities.values()), accuracy)
    return (
        grouped.count()
        .groupBy("zone")
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("count").alias("peak"),
        )
    )
