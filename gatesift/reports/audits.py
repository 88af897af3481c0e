"""Data quality audits of the logs: dropped rows, late-arriving data and cross-log coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatesift.functions.aggregates import sum_if
from gatesift.functions.requests import is_blocked
from gatesift.functions.times import HOUR, hour_of_file, period_index, utc_date
from gatesift.operators.cleaning import ExcludedAddresses, aggregate_duplicates
from gatesift.schemas import REQUEST_FIELDS


def reconcile(
    raw_df: DataFrame, log_name: str, fields: Sequence[str], excluded: ExcludedAddresses
) -> DataFrame:
    """Reconcile a raw log's daily row counts: rows kept, rows dropped by reason, and late-arriving rows."""
    is_late = hour_of_file("log_file") > F.col("datetime")
    deduplicated = aggregate_duplicates(
        raw_df, fields, copies=F.count("*"), late=F.count_if(is_late)
    )
    is_null_ip = F.col("clientIP").isNull()
    is_excluded = F.col("is_excluded")
    is_valid = ~is_null_ip & ~is_excluded
    return (
        excluded.flag(deduplicated)
        .groupBy(F.lit(log_name).alias("log"), utc_date("datetime").alias("event_date"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            sum_if(is_null_ip, "copies").alias("null_ip_rows"),
            sum_if(is_excluded, "copies").alias("excluded_rows"),
            sum_if(is_valid, F.col("copies") - 1).alias("repeat_rows"),
            F.count_if(is_valid).alias("kept_rows"),
            F.sum("late").alias("late_rows"),
        )
    )


def firewall_coverage(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count requests the firewall acted on and firewall events missing from the request log, per zone and day.

    The logs have no common ID, so rows are matched on all request fields. A single aggregation over their union
    both matches rows and deduplicates ``requests``; ``events`` must already be deduplicated.
    """
    combined = events.select(
        *REQUEST_FIELDS, "action", F.lit(True).alias("is_event")
    ).unionByName(
        requests.select(*REQUEST_FIELDS, F.lit(False).alias("is_event")),
        allowMissingColumns=True,
    )
    is_event = F.col("is_event")
    is_logged = F.col("logged")
    deduplicated = aggregate_duplicates(
        combined,
        REQUEST_FIELDS,
        logged=F.bool_or(~is_event),
        matches=F.count_if(is_event),
        blocked=F.bool_or(is_blocked()),
    )
    return deduplicated.groupBy("zone", utc_date("datetime").alias("event_date")).agg(
        F.count_if(is_logged).alias("requests"),
        F.count_if(is_logged & (F.col("matches") > 0)).alias("matched_requests"),
        F.count_if(is_logged & F.col("blocked")).alias("blocked_requests"),
        F.sum("matches").alias("events"),
        sum_if(~is_logged, "matches").alias("unmatched_events"),
    )


def delivery_gaps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of hours to backfill: those with no file between each raw log's first and last file.

    ``rows_elsewhere`` counts rows from those hours that were delivered in other files. Each log is aggregated to
    one row per hour before the window functions run.
    """
    hour, has_file, gap_start, gap_end = (
        F.col(name) for name in ("hour", "has_file", "first", "end")
    )
    labeled_logs = (
        df.select(F.lit(name).alias("log"), "log_file", "datetime")
        for name, df in logs.items()
    )
    event_and_file_hours = F.array(
        F.struct(F.col("own_hour").alias("hour"), F.lit(False).alias("has_file")),
        F.struct(
            period_index(hour_of_file("log_file"), HOUR).alias("hour"),
            F.lit(True).alias("has_file"),
        ),
    )
    hourly_counts = (
        reduce(DataFrame.unionByName, labeled_logs)
        .groupBy("log", "log_file", period_index("datetime", HOUR).alias("own_hour"))
        .count()
        .select("log", "count", F.inline(event_and_file_hours))
        .filter(hour.isNotNull())
        .groupBy("log", hour)
        .agg(
            F.bool_or(has_file).alias("has_file"),
            sum_if(~has_file, "count").alias("rows"),
        )
    )
    file_hour = F.when(has_file, hour)
    log_window = Window.partitionBy("log")
    last_file_hour = F.max(file_hour).over(log_window.orderBy(hour))
    next_file_hour = F.min(file_hour).over(
        log_window.orderBy(hour.desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = hourly_counts.withColumns(
        {"first": last_file_hour + 1, "end": next_file_hour}
    ).filter(gap_end > gap_start)
    return gaps.groupBy(
        "log",
        F.timestamp_seconds(gap_start * HOUR).alias("gap_start"),
        F.timestamp_seconds(gap_end * HOUR).alias("gap_end"),
        (gap_end - gap_start).alias("hours"),
    ).agg(sum_if(~has_file, "rows").alias("rows_elsewhere"))
