"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Return ``expr`` as a standalone column evaluated exactly once per row, at this point in the query plan.

    During predicate pushdown, Catalyst inlines a column's definition at every reference in the filter. For an
    expensive column, this repeats the work or moves it ahead of the aggregation that reduces the row count.
    A filter on a generator's output cannot be pushed below it, so ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` as a single expression, evaluating ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]
