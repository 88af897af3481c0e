"""Purge the operator's own addresses from a partitioned JSON Lines store, such as requests by date and zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.functions.text import safe_folder_name
from gatesift.functions.times import utc_date
from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.operators.joins import broadcast_if_small, adaptive_skew_join
from gatesift.schemas import REQUEST_STORE
from gatesift.sources.stores import (
    GzipJsonTable,
    JsonTable,
    in_partitions,
    collect_partition_values,
)
from gatesift.workspace import materialize


def request_store(spark: SparkSession, root: str) -> JsonTable:
    """Return the raw request store: gzipped JSON Lines, partitioned by UTC date and zone."""
    return GzipJsonTable(spark, root, ("event_date", "zone_folder"), REQUEST_STORE)


def by_date_and_zone(requests: DataFrame) -> DataFrame:
    """Add the request store's partition columns."""
    return requests.withColumns(
        {
            "event_date": utc_date("datetime"),
            "zone_folder": safe_folder_name(F.col("zone")),
        }
    )


def purge_requests(
    store: JsonTable, excluded: ExcludedAddresses, dry_run: bool = False
) -> DataFrame:
    """Purge a request store, identifying each partition in the report by ``event_date`` and original ``zone`` name."""
    return purge_excluded_addresses(store, excluded, dry_run, labels=["zone"]).drop(
        "zone_folder"
    )


def purge_excluded_addresses(
    store: JsonTable,
    excluded: ExcludedAddresses,
    dry_run: bool = False,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Delete records with an excluded address by rewriting their partitions, and report on every partition.

    Retained records keep their exact text, and other partitions are not touched. ``rows_after`` is counted from the
    written data; in a dry run it is the number of rows that would remain. ``labels`` are extra fields to include in
    the report, and must be constant within a partition.
    """
    if not dry_run:
        store.recover()
    partition_cols = store.partition_by
    fields = F.json_tuple("value", "clientIP", *labels).alias("clientIP", *labels)
    lines = excluded.flag(store.read_lines().select("*", fields))
    counts = (
        F.count("*").alias("rows_before"),
        F.count_if("is_excluded").alias("removed"),
    )
    partition_stats = materialize(
        lines.groupBy(*partition_cols, *labels).agg(*counts), "folders"
    )
    removed = F.col("removed")
    rows_after = F.col("rows_before") - F.col("removed")

    affected = partition_stats.filter(removed > 0).select(*partition_cols)
    if not dry_run and (dates := collect_partition_values(affected, partition_cols[0])):
        affected = broadcast_if_small(affected)
        date_filter = in_partitions(partition_cols[0], dates)
        retained = adaptive_skew_join(
            lines.filter(date_filter & ~F.col("is_excluded")),
            affected,
            partition_cols,
            "left_semi",
        )
        store.rewrite_lines(
            retained.select("value", *partition_cols),
            vacate=partition_stats.filter(rows_after == 0),
        )
        partition_stats = adaptive_skew_join(
            partition_stats,
            store.read_lines().filter(date_filter).groupBy(*partition_cols).count(),
            partition_cols,
            "left",
        )
        rows_after = F.when(removed == 0, rows_after).otherwise(
            F.coalesce("count", F.lit(0))
        )

    status = (
        F.when(removed == 0, "clean")
        .when(rows_after == 0, "emptied")
        .otherwise("rewritten")
    )
    return partition_stats.select(
        *partition_cols,
        *labels,
        "rows_before",
        removed,
        rows_after.alias("rows_after"),
        status.alias("status"),
    )
