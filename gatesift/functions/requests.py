"""Predicates on HTTP response status and firewall action."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_success_response() -> Column:
    return F.col("edgeResponseStatus").between(200, 299)


def is_error_response() -> Column:
    """Check whether the response status is 400 or above, as it is for most probes."""
    return F.col("edgeResponseStatus") >= 400


def is_blocked() -> Column:
    """Check whether the firewall blocked the request. Challenges do not count as blocks."""
    return F.col("action") == "block"
