"""Queries that inspect, write and repair raw logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatesift.maintenance import backfill, inspection, merge, scrub
from gatesift.maintenance.backfill import Slots
from gatesift.maintenance.hourly_store import by_event_time, hourly_store
from gatesift.operators.cleaning import dedup_firewall
from gatesift.plans.curation import Curation
from gatesift.queries.defaults import NOW
from gatesift.sources.responses import flatten_responses
from gatesift.sources.tables import InputTables
from gatesift.workspace import output_path, ensure_parallelism


def schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the merged schema of the raw files: each field and JSON type, its frequency, and when it was written."""
    return inspection.schema_drift(
        ensure_parallelism(InputTables(spark, input_dir)["raw_log_files"])
    )


def quarantine_broken_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the data lost when parsing each raw file, and copy corrupt files to a quarantine table."""
    files = ensure_parallelism(InputTables(spark, input_dir)["raw_log_files"])
    return inspection.quarantine_corrupt_files(
        files, output_path(spark, output_dir, "quarantine")
    )


def flatten_api_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten all successful saved API responses into events and add the zone name."""
    inputs = InputTables(spark, input_dir)
    return flatten_responses(inputs["api_responses"], inputs["site_zones"])


def write_hourly_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all firewall rows as JSON partitioned by UTC event date and hour, then read the store back."""
    store = hourly_store(spark, output_path(spark, output_dir, "firewall"))
    store.overwrite(by_event_time(InputTables(spark, input_dir)["firewall_events"]))
    return store.read().drop("log_file")


def hourly_slots(spark: SparkSession, input_dir: str, now: datetime = NOW) -> DataFrame:
    """List each zone and completed hour of the last two weeks, and whether it still needs to be fetched."""
    inputs = InputTables(spark, input_dir)
    return backfill.fetch_plan(
        inputs["api_responses"], inputs["site_zones"], Slots(now)
    )


def assign_slots(spark: SparkSession, input_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the latest 10,000 events per zone and hour of the last two weeks, matching the API's result limit."""
    inputs = InputTables(spark, input_dir)
    return backfill.assign_slots(
        dedup_firewall(inputs["firewall_events"]), inputs["site_zones"], Slots(now)
    )


def backfill_report(
    spark: SparkSession, input_dir: str, now: datetime = NOW
) -> DataFrame:
    """Dry-run the backfill: compare stored and fetched events per hour and report which hours would be overwritten."""
    curation = Curation.of(spark, input_dir)
    stored, responses, zones = (
        curation.inputs[name]
        for name in ("firewall_events", "api_responses", "site_zones")
    )
    return backfill.plan_backfill(
        stored, responses, zones, curation.excluded, Slots(now)
    )


def merge_refetched_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated firewall events, then insert events found only in the saved API responses."""
    curation = Curation.of(spark, input_dir)
    table = merge.event_table(spark, output_path(spark, output_dir, "firewall_events"))
    merge.overwrite_events(table, curation.events)
    return merge.merge_events(
        table, flatten_api_responses(spark, input_dir), curation.excluded
    )


def scrub_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run a scrub: count events from excluded IPs in each hourly firewall file, with totals."""
    curation = Curation.of(spark, input_dir)
    return scrub.count_excluded_by_file(
        curation.inputs["firewall_events"], curation.excluded
    )
