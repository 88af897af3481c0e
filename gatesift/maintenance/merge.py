"""Insert-only merge of missing events, a non-destructive alternative to a backfill."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.functions.times import utc_date
from gatesift.operators.cleaning import ExcludedAddresses, dedup_firewall
from gatesift.operators.joins import adaptive_skew_join
from gatesift.schemas import EVENT_FIELDS, EVENT_TABLE
from gatesift.sources.stores import ParquetTable, collect_partition_values
from gatesift.workspace import materialize


def event_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of deduplicated firewall events, partitioned by day.

    ``merge_id`` identifies the merge that inserted a row, and is null for all other rows.
    """
    return ParquetTable(spark, path, ("event_date",), EVENT_TABLE)


def overwrite_events(table: ParquetTable, events: DataFrame) -> None:
    """Overwrite the table with already deduplicated events."""
    table.overwrite(
        events.select(*EVENT_FIELDS, utc_date("datetime").alias("event_date"))
    )


def merge_events(
    table: ParquetTable, fetched: DataFrame, excluded: ExcludedAddresses
) -> DataFrame:
    """Insert the fetched events missing from the table, and return the table with them flagged as ``inserted``.

    Only the partitions for the fetched days are compared, and existing files are never rewritten. The merge is
    idempotent: a rerun sees the rows an interrupted run inserted, so no event is lost or duplicated.
    """
    merge_id = uuid.uuid4().hex
    incoming = dedup_firewall(excluded.outsiders(fetched)).withColumn(
        "event_date", utc_date("datetime")
    )
    incoming = materialize(incoming, "incoming")
    existing = table.read(only=collect_partition_values(incoming, "event_date")).select(
        *EVENT_FIELDS
    )
    table.append(
        adaptive_skew_join(incoming, existing, EVENT_FIELDS, "left_anti").withColumn(
            "merge_id", F.lit(merge_id)
        )
    )
    return table.read().select(
        *EVENT_FIELDS, F.col("merge_id").eqNullSafe(merge_id).alias("inserted")
    )
