"""Apply a new threat feed download to the curated tables without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.operators.joins import prefilter_by_keys
from gatesift.operators.reputation import (
    DEFAULT_SOURCES,
    ThreatSources,
    is_listed_by,
    score_addresses,
)
from gatesift.plans.warehouse import Warehouse


def refresh_scores(
    warehouse: Warehouse,
    feed_lines: DataFrame,
    sources: ThreatSources = DEFAULT_SOURCES,
    rewrite_partitions: bool = False,
) -> DataFrame:
    """Update all scores from ``feed_lines``, and return the addresses whose sources changed, with request counts.

    The update reads and writes only the reputation data; the tables then reflect the new scores on read (see
    ``Warehouse``). With ``rewrite_partitions``, the scores are also written into the stored rows, which rewrites
    every daily partition that contains a changed address.
    """
    warehouse.recover()
    addresses = warehouse.read("reputation").select(
        "clientIP", is_listed_by(sources.first_party).alias("is_incident")
    )
    changes = warehouse.revise_scores(score_addresses(addresses, feed_lines, sources))
    if rewrite_partitions:
        warehouse.settle_scores()
    requests = prefilter_by_keys(
        warehouse.table("http").read().select("clientIP"), changes.select("clientIP")
    )
    request_counts = requests.groupBy("clientIP").agg(F.count("*").alias("requests"))
    return changes.join(request_counts, "clientIP", "left").fillna({"requests": 0})
