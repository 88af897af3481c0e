"""Distributed prefix scans: running sums and maxima over groups too large for one task.

A regular window function sorts a whole group in one task. Here each group is split into contiguous slices of its
sort order. Each slice is scanned independently, and only one aggregate per slice is carried over to later slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesift.operators.joins import adaptive_skew_join
from gatesift.workspace import materialize

SLICE_COL = "_slice"

_COPIES_PER_CHUNK = 100_000


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a slice column by range-partitioning into roughly equal slices, for sort orders with no natural boundaries.

    The range boundaries are sampled, so the result is materialized to keep slices stable across readers and retries.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            SLICE_COL, F.spark_partition_id()
        ),
        "slices",
    )


def _with_preceding_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
    value: Column | str,
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COL).rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, SLICE_COL)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    carry_in = (
        sliced.groupBy(*keys, SLICE_COL)
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys,
            SLICE_COL,
            agg_func("_total").over(preceding_slices).alias("_carried"),
        )
    )
    return adaptive_skew_join(sliced, carry_in, [*keys, SLICE_COL]).withColumn(
        "_local", agg_func(value).over(preceding_rows)
    )


def with_preceding_sum(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    total = F.coalesce("_carried", F.lit(0)) + F.coalesce("_local", F.lit(0))
    return _with_preceding_aggregate(sliced, keys, order, F.sum, value).select(
        *sliced.columns, total.alias(output_col)
    )


def with_preceding_max(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the group's preceding rows, or null if there is none."""
    maximum = F.greatest("_carried", "_local")
    return _with_preceding_aggregate(sliced, keys, order, F.max, value).select(
        *sliced.columns, maximum.alias(output_col)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers within each group, starting at 1.

    Range partitioning cannot split identical rows, so duplicates are collapsed into one row with a count and then
    exploded again in chunks.
    """
    row_counts = with_range_slices(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), keys, order
    )
    offsets = with_preceding_sum(row_counts, keys, order, "_copies", "_before")
    first = F.col("_before") + 1
    last = F.col("_before") + F.col("_copies")
    chunks = offsets.withColumn(
        "_from", F.explode(F.sequence(first, last, F.lit(_COPIES_PER_CHUNK)))
    )
    row_numbers = F.sequence(
        "_from", F.least(F.col("_from") + _COPIES_PER_CHUNK - 1, last)
    )
    return chunks.repartition(*keys, "_from").select(
        *df.columns, F.explode(row_numbers).alias(output_col)
    )
