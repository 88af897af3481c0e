"""Value counts, top-k and latest-row selection, all with explicit tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesift.operators.joins import get_shuffle_partitions
from gatesift.workspace import materialize

# More salt buckets make each bucket smaller, but send more candidates to the task that ranks the group.
_MAX_SALT_BUCKETS = 1024

# In a pre-aggregated table, the number of source rows that each row represents.
WEIGHT_COL = "_weight"


def ascending(*columns: str) -> list[Column]:
    """Return the standard tie-breaking order: ascending by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def value_counts(
    df: DataFrame, column: str, output_col: str, drop_empty: bool = False
) -> DataFrame:
    """Return each non-null value of ``column`` as ``output_col``, with its row count as ``total``."""
    value = F.col(column)
    has_value = value != "" if drop_empty else value.isNotNull()
    total = F.sum(WEIGHT_COL) if WEIGHT_COL in df.columns else F.count("*")
    return (
        df.filter(has_value).groupBy(value.alias(output_col)).agg(total.alias("total"))
    )


def sorted_value_counts(
    df: DataFrame, column: str, output_col: str, drop_empty: bool = False
) -> DataFrame:
    """Return ``value_counts`` sorted by descending frequency."""
    return value_counts(df, column, output_col, drop_empty).orderBy(
        F.desc("total"), output_col
    )


def top_values(df: DataFrame, column: str, output_col: str, k: int) -> DataFrame:
    return sorted_value_counts(df, column, output_col).limit(k)


def bottom_values(df: DataFrame, column: str, output_col: str, k: int) -> DataFrame:
    return value_counts(df, column, output_col).orderBy("total", output_col).limit(k)


def top_rows(
    df: DataFrame, order: Sequence[Column], tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps only its local top ``k``, which avoids a full sort."""
    return df.orderBy(*order, *ascending(*tiebreakers)).limit(k)


def take_distinct(df: DataFrame, k: int, oversample_factor: int = 100) -> DataFrame:
    """Return up to ``k`` arbitrary distinct rows. Scans all of ``df`` only if its first rows are mostly duplicates."""
    head = df.limit(k * oversample_factor).toArrow()
    distinct_rows = head.group_by(head.column_names, use_threads=False).aggregate([])
    if len(distinct_rows) < k and len(head) == k * oversample_factor:
        return df.distinct().limit(k)
    return df.sparkSession.createDataFrame(distinct_rows[:k], df.schema)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame, key: str, time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, treating null timestamps as oldest."""
    return first_per_group(
        df, [key], [F.desc_nulls_last(time_col), *ascending(*tiebreakers)]
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` of each group's distinct rows, with their ``position`` and the full ``group_size``.

    Each group is first hashed into salt buckets that keep their local top ``k``, so the task that ranks a group
    sees at most ``k`` rows per bucket, regardless of the group's size.
    """
    bucket_window = Window.partitionBy(*keys, "_hand")
    group_window = Window.partitionBy(*keys)
    candidates = (
        df.withColumn(
            "_hand",
            F.pmod(
                F.xxhash64(*df.columns),
                F.lit(min(get_shuffle_partitions(df), _MAX_SALT_BUCKETS)),
            ),
        )
        .withColumns(
            {
                "_rank": F.row_number().over(bucket_window.orderBy(*order)),
                "_hand_size": F.count("*").over(bucket_window),
            }
        )
        .filter(F.col("_rank") <= k)
    )
    return candidates.select(
        *df.columns,
        F.row_number().over(group_window.orderBy(*order)).alias("position"),
        F.sum(F.when(F.col("_rank") == 1, F.col("_hand_size")))
        .over(group_window)
        .alias("group_size"),
    ).filter(F.col("position") <= k)


def with_totals(report: DataFrame, **totals: Column) -> DataFrame:
    """Add report-wide aggregates to every row, computing the report only once."""
    report = materialize(report, "report")
    summary = report.agg(
        F.struct(*(total.alias(name) for name, total in totals.items()))
    )
    return report.withColumn("_totals", summary.scalar()).select(
        *report.columns, "_totals.*"
    )
