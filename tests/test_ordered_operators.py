"""Operators that split a group across partitions must match the result of processing it in a single partition."""

import random
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from gatesift.operators.ranking import (
    ascending,
    bottom_values,
    latest_per_key,
    top_per_group,
    top_values,
)
from gatesift.operators.scans import SLICE_COL, number_rows, with_range_slices
from gatesift.operators.timelines import (
    as_of_join,
    forward_counts,
    sessionize,
    trailing_counts,
)
from tests.builders import at, row_multiset, make_df, rows, settings

KEEP_SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_boundary_timestamps(
    seed: int, count: int, step: int, steps: int
) -> list[tuple]:
    """Generate (key, timestamp) pairs at or near multiples of ``step`` seconds."""
    rng = random.Random(seed)
    keys = ["hot", "hot", "cold", None]
    offsets = [0, 0, 1e-6, -1]
    return [
        (
            rng.choice(keys),
            at(step * rng.randrange(-steps, steps) + rng.choice(offsets)),
        )
        for _ in range(count)
    ]


def test_ranking_breaks_ties_by_ascending_value(spark):
    df = make_df(
        spark, "letter string", [*"lkjihgfedcba", "z", "z", "", None, None, None]
    )
    assert rows(top_values(df, "letter", "value", 3)) == [("z", 2), ("", 1), ("a", 1)]
    assert rows(bottom_values(df, "letter", "value", 2)) == [("", 1), ("a", 1)]


def test_latest_per_key_takes_all_columns_from_same_row(spark):
    events = [
        ("a", at(1), "x"),
        ("a", at(2), None),
        ("a", None, "y"),
        ("b", None, None),
        ("b", None, "z"),
    ]
    latest_df = latest_per_key(
        make_df(spark, "key string, time timestamp, note string", events),
        "key",
        "time",
        ["note"],
    )
    assert row_multiset(latest_df) == Counter([("a", at(2), None), ("b", None, "z")])


def test_top_per_group_counts_rows_before_applying_limit(spark):
    df = make_df(
        spark,
        "key string, n int",
        [("big", n) for n in range(500)] + [(None, 1), (None, 2)],
    )
    expected = [("big", 499 - n, n + 1, 500) for n in range(7)] + [
        (None, 2, 1, 2),
        (None, 1, 2, 2),
    ]
    assert row_multiset(top_per_group(df, ["key"], [F.desc("n")], 7)) == Counter(
        expected
    )


def test_hot_key_is_split_across_range_slices(spark):
    skewed_df = spark.range(8000).withColumn("key", F.lit("hot"))
    with settings(spark, KEEP_SMALL_PARTITIONS):
        slice_sizes = row_multiset(
            with_range_slices(skewed_df, ["key"], ["id"]), SLICE_COL
        )
    assert max(slice_sizes.values()) < 2000


def test_rows_are_numbered_across_slices(spark):
    rng = random.Random(5)
    values = [
        (rng.choice(["hot", "hot", "cold", None]), rng.choice([None, *range(150)]))
        for _ in range(1500)
    ]
    with settings(spark, KEEP_SMALL_PARTITIONS):
        actual = row_multiset(
            number_rows(
                make_df(spark, "key string, n int", values),
                ["key"],
                ascending("n"),
                "step",
            )
        )
    expected = Counter()
    for key in ("hot", "cold", None):
        sorted_values = sorted(
            (n for row_key, n in values if row_key == key), key=lambda n: (n is None, n)
        )
        expected.update(
            (key, n, row_number) for row_number, n in enumerate(sorted_values, 1)
        )
    assert actual == expected


def test_many_duplicate_rows_are_numbered_without_gaps(spark):
    duplicates_df = spark.range(250_001).select(
        F.lit("hot").alias("key"), F.lit(1).alias("n")
    )
    numbered_df = number_rows(duplicates_df, ["key"], ["n"], "step")
    assert rows(
        numbered_df.agg(
            F.count("*"), F.count_distinct("step"), F.min("step"), F.max("step")
        )
    ) == [(250_001, 250_001, 1, 250_001)]


def test_sessionize_starts_new_session_at_gap_threshold(spark):
    rng = random.Random(6)
    gap = timedelta(seconds=1800)
    intervals = [
        (key, time, time + rng.choice([0, 0, 0, 0.5, 3]) * gap)
        for key, time in generate_boundary_timestamps(6, 300, 900, 150)
    ]
    expected = Counter()
    for key in ("hot", "cold", None):
        session_start = max_end = None
        for start, end in sorted(
            interval[1:] for interval in intervals if interval[0] == key
        ):
            session_start = (
                start if max_end is None or start - max_end >= gap else session_start
            )
            max_end = max(max_end or end, end)
            expected[key, start, end, session_start] += 1
    input_df = make_df(spark, "key string, start timestamp, end timestamp", intervals)
    assert (
        row_multiset(sessionize(input_df, ["key"], "start", "end", 1800, "session"))
        == expected
    )


def test_forward_windows_span_time_buckets_and_exclude_upper_bound(spark):
    events = generate_boundary_timestamps(7, 400, 20, 8)
    expected = Counter(
        (
            key,
            time,
            count,
            sum(
                key == k and time <= t < time + timedelta(seconds=60) for k, t in events
            ),
        )
        for (key, time), count in Counter(events).items()
    )
    input_df = make_df(spark, "key string, time timestamp", [*events, ("hot", None)])
    assert row_multiset(forward_counts(input_df, "key", "time", 60)) == expected


def test_as_of_join_has_unbounded_lookback(spark):
    left = generate_boundary_timestamps(8, 200, 43_200, 30)
    right = set(generate_boundary_timestamps(9, 25, 43_200, 30))
    expected = Counter(
        (key, time, max((t for k, t in right if k == key and t <= time), default=None))
        for key, time in left
    )
    input_dfs = (
        make_df(spark, "key string, time timestamp", records)
        for records in (left, right)
    )
    joined_df = as_of_join(*input_dfs, "key", "time", "mark").withColumn(
        "mark", F.col("mark.time")
    )
    assert row_multiset(joined_df) == expected


def test_trailing_windows_include_both_bounds(spark):
    probes = generate_boundary_timestamps(10, 150, 1200, 20)
    events = generate_boundary_timestamps(11, 120, 1200, 20)
    expected = Counter()
    for key, time in probes:
        times_in_window = [
            t for k, t in events if k == key and time - timedelta(hours=1) <= t <= time
        ]
        expected[
            key, time, len(times_in_window), max(times_in_window, default=None)
        ] += 1
    input_dfs = (
        make_df(spark, "key string, time timestamp", records)
        for records in (probes, events)
    )
    assert (
        row_multiset(
            trailing_counts(
                *input_dfs, "key", "time", 3600, {"events": F.lit(True)}, "latest"
            )
        )
        == expected
    )
