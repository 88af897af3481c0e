"""Per-key sessionization, sliding-window counts and as-of joins.

Each operator first assigns rows to time buckets and pre-aggregates them. Subsequent window functions see one row per
bucket or timestamp, so their size is bounded by the time range rather than by a key's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesift.functions.times import DAY, add_seconds, period_index
from gatesift.operators.joins import adaptive_skew_join
from gatesift.operators.scans import SLICE_COL, with_preceding_max


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the start time of each interval's session as ``output_col``.

    An interval begins a new session if it starts at least ``gap_seconds`` after all earlier ones have ended. Intervals
    starting in the same ``gap_seconds``-wide bucket always share a session, so only the buckets need to be sorted.
    """
    bucketed = intervals.withColumn("_cell", period_index(start_col, gap_seconds))
    key_window = Window.partitionBy(*keys).orderBy("_cell")
    prev_end = F.max("_end").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = F.when(
        prev_end.isNull() | (F.col("_start") >= add_seconds(prev_end, gap_seconds)),
        F.col("_start"),
    )
    sessions = (
        bucketed.groupBy(*keys, "_cell")
        .agg(F.min(start_col).alias("_start"), F.max(end_col).alias("_end"))
        .withColumn("_opening", session_start)
        .select(*keys, "_cell", F.max("_opening").over(key_window).alias(output_col))
    )
    return adaptive_skew_join(bucketed, sessions, [*keys, "_cell"]).drop("_cell")


def forward_counts(
    df: DataFrame, key: str, time_col: str, window_seconds: int
) -> DataFrame:
    """Count each key's ``rows`` at every distinct time ``t``, and its ``rows_ahead`` in ``[t, t + window_seconds)``.

    Buckets are as wide as the window, so a window spans the rest of its bucket and the start of the next. Each count is
    therefore copied one window earlier, and a running sum per bucket adds the shifted copies and subtracts past rows.
    """
    is_shifted = F.col("_is_echo")
    bucket_window = Window.partitionBy(key, "_cell")
    running_window = bucket_window.orderBy("_time", is_shifted).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    original_count = F.when(is_shifted, 0).otherwise(F.col("rows"))
    return (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(key, time_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("_is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "_time",
            F.when(is_shifted, add_seconds(time_col, -window_seconds)).otherwise(
                F.col(time_col)
            ),
        )
        .withColumns(
            {
                "_cell": period_index("_time", window_seconds),
                "_step": F.when(is_shifted, F.col("rows")).otherwise(-original_count),
            }
        )
        .withColumn(
            "rows_ahead",
            F.sum(original_count).over(full_window)
            + F.sum("_step").over(running_window)
            + original_count,
        )
        .filter(~is_shifted)
        .select(key, time_col, "rows", "rows_ahead")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Match each ``left`` row to the key's latest ``right`` row at or before its time, with no lookback limit.

    ``right`` must have one row per key and time. The match is added as the struct ``output_col``, which holds
    its time followed by its other non-key columns.
    """
    right_struct = F.struct(
        time_col, *(column for column in right.columns if column not in (key, time_col))
    )
    timeline = left.withColumn("_is_probe", F.lit(True)).unionByName(
        right.select(
            key, time_col, F.lit(False).alias("_is_probe"), right_struct.alias("_mark")
        ),
        allowMissingColumns=True,
    )
    sliced = timeline.withColumn(SLICE_COL, period_index(time_col, DAY))
    matched = with_preceding_max(
        sliced, [key], [time_col, "_is_probe"], "_mark", output_col
    )
    return matched.filter("_is_probe").select(*left.columns, output_col)


def trailing_counts(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    window_seconds: int,
    conditions: dict[str, Column],
    latest: str,
) -> DataFrame:
    """For each row of ``df`` at time ``t``, count the key's events in ``[t - window_seconds, t]`` without a range join.

    ``conditions`` maps output columns to the condition they count; ``latest`` names the column for the last event time.
    Buckets are as wide as the window, so a window spans the start of the row's bucket and the end of the previous one.
    Each event is therefore copied one window later, and two running totals per bucket give the result.
    """
    event_counts = events.groupBy(key, F.col(time_col).alias("_event_time")).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    is_shifted = F.col("_is_echo")
    timeline = (
        event_counts.withColumn("_is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            time_col,
            F.when(is_shifted, add_seconds("_event_time", window_seconds)).otherwise(
                F.col("_event_time")
            ),
        )
        .unionByName(df.select(key, time_col).distinct(), allowMissingColumns=True)
        .withColumn("_cell", period_index(time_col, window_seconds))
    )
    bucket_window = Window.partitionBy(key, "_cell")

    def aggregate_buckets(agg_func, column: str) -> tuple[Column, Column]:
        return (
            agg_func(F.when(~is_shifted, F.col(column))).over(
                bucket_window.orderBy(F.asc(time_col))
            ),
            agg_func(F.when(is_shifted, F.col(column))).over(
                bucket_window.orderBy(F.desc(time_col))
            ),
        )

    totals = {
        name: sum(F.coalesce(part, F.lit(0)) for part in aggregate_buckets(F.sum, name))
        for name in conditions
    }
    window_counts = (
        timeline.withColumns(
            totals | {latest: F.coalesce(*aggregate_buckets(F.max, "_event_time"))}
        )
        .filter(is_shifted.isNull())
        .select(key, time_col, *conditions, latest)
    )
    return adaptive_skew_join(df, window_counts, [key, time_col])
