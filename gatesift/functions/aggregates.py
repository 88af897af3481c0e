"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatesift.functions.times import format_duration, utc_text


def sorted_set(value: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order, or return null if there are none."""
    values = F.sort_array(F.collect_set(value))
    return F.when(F.size(values) > 0, values)


def response_codes() -> Column:
    """Return the distinct response codes as a comma-separated string, such as ``200, 404``."""
    return F.array_join(sorted_set("edgeResponseStatus").cast("array<string>"), ", ")


def network_names() -> Column:
    name = F.col("clientASNDescription")
    return sorted_set(F.when(name != "", name))


def activity_span(first_seen: Column, last_seen: Column) -> list[Column]:
    """Return ``first_seen``, ``last_seen`` and ``active_duration`` columns formatted for display."""
    return [
        utc_text(first_seen).alias("first_seen"),
        utc_text(last_seen).alias("last_seen"),
        format_duration(first_seen, last_seen).alias("active_duration"),
    ]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )
