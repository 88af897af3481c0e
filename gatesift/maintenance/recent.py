"""Incrementally refresh the curated tables from Parquet inputs, rewriting only the daily partitions that changed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.times import utc_date
from gatesift.operators.cleaning import EXTRA_JSON
from gatesift.operators.reputation import DEFAULT_SOURCES, ThreatSources
from gatesift.plans.curation import Curation, curate_by_day
from gatesift.plans.rebuild import checked_volume, day_checksums, open_inputs, write_log
from gatesift.plans.warehouse import LOG_TABLES, Days, Warehouse
from gatesift.sources.stores import in_partitions
from gatesift.sources.tables import Inputs


def refresh_recent_days(
    inputs: Inputs,
    warehouse: Warehouse,
    since: date | None = None,
    sources: ThreatSources = DEFAULT_SOURCES,
) -> dict[str, DataFrame]:
    """Reprocess the days whose rows have changed, update all scores, and return the tables.

    Duplicates share a timestamp, so each day can be deduplicated independently. A checksum over all fields detects
    days with inserted, deleted or updated rows, including late-arriving data; other days are scanned, but their rows
    are neither shuffled nor written. ``since`` forces reprocessing from that UTC date onwards, changed or not.
    """
    curation = Curation(open_inputs(inputs), sources)
    warehouse.recover()
    warehouse.revise_scores(curation.reputation())
    for log_name in LOG_TABLES:
        _refresh_log(warehouse, curation, log_name, since or date.max)
    warehouse.write("incidents", curation.incidents)
    return warehouse.open_tables()


def _refresh_log(
    warehouse: Warehouse, curation: Curation, log_name: str, since: date
) -> None:
    volume = checked_volume(curation.delivered(log_name))
    old_checksums = warehouse.note(log_name).get("days")
    new_checksums = day_checksums(volume)
    if not old_checksums:
        write_log(warehouse, curation, log_name, volume)
        return
    changed_days = [
        day
        for day in old_checksums | new_checksums
        if old_checksums.get(day) != new_checksums.get(day) or day >= str(since)
    ]
    if days := [day or None for day in changed_days]:
        incoming = _filter_by_days(curation.delivered(log_name), days)
        fields = warehouse.new_fields(log_name)
        if EXTRA_JSON in incoming.columns:
            fields = fields.grown(log_name, incoming)
        warehouse.annotate(
            log_name,
            fields=fields.to_note(),
            days=old_checksums | dict.fromkeys(changed_days, "being replaced"),
        )
        curated = curate_by_day(
            log_name, incoming, curation.countries, curation.reputation(), volume
        )
        warehouse.replace_days(log_name, fields.add_columns(curated), days)
        warehouse.annotate(log_name, days=new_checksums)


def _filter_by_days(df: DataFrame, days: Days) -> DataFrame:
    """Filter rows to the given days. The timestamp lower bound can be pushed down to skip earlier files."""
    event_time = F.col("datetime")
    first_day = min(filter(None, days), default=date.max)
    time_filter = event_time.isNull() | (
        event_time >= F.lit(f"{first_day}T00:00:00Z").cast("timestamp")
    )
    return df.filter(time_filter & in_partitions(utc_date(event_time), days))
