"""Queries that build, publish and audit the curated tables."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators.enrich import mask_ips
from gatesift.plans.curation import TRAFFIC_INPUTS, Curation
from gatesift.plans.publish import refresh
from gatesift.plans.rebuild import rebuild, write_log
from gatesift.plans.warehouse import Warehouse, tally
from gatesift.queries.defaults import DECOY
from gatesift.reports import audits
from gatesift.reports.incidents import Decoy
from gatesift.schemas import EVENT_FIELDS, REQUEST_FIELDS
from gatesift.sources.stores import ParquetTable
from gatesift.sources.tables import InputTables
from gatesift.workspace import output_path, scratch_path


def _write_curated_table(
    spark: SparkSession, name: str, input_dir: str, output_dir: str | None
) -> DataFrame:
    curation = Curation.of(spark, input_dir)
    warehouse = Warehouse(spark, output_dir or scratch_path(spark, "warehouse"))
    if name in TRAFFIC_INPUTS:
        write_log(warehouse, curation, name)
    else:
        warehouse.write(name, curation.incidents)
    return warehouse.read(name).drop("event_date")


def curate_http(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``http`` table: deduplicated external requests with country, threat score and user agent classes."""
    return _write_curated_table(spark, "http", input_dir, output_dir)


def curate_firewall(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``firewall`` table: deduplicated external events with country, threat score and user agent classes."""
    return _write_curated_table(spark, "firewall", input_dir, output_dir)


def curate_incidents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``incidents`` table: flattened decoy alerts with country name and threat score, newest first."""
    return _write_curated_table(spark, "incidents", input_dir, output_dir)


def rebuild_curated_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all three curated tables and return row counts by table, day and threat score."""
    return tally(
        rebuild(spark, input_dir, output_dir or scratch_path(spark, "warehouse"))
    )


def refresh_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    decoy: Decoy = DECOY,
) -> DataFrame:
    """Rebuild the curated tables, publish all 39 reports and return the row count of each report."""
    return refresh(spark, input_dir, output_dir or scratch_path(spark, "site"), decoy)


def export_masked_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mask_ipv6: bool = False,
) -> DataFrame:
    """Export deduplicated requests with masked IPs for sharing. Rows where ``masked`` is false retain the full IP."""
    masked = mask_ips(Curation.of(spark, input_dir).requests, mask_ipv6=mask_ipv6)
    export_table = ParquetTable(
        spark, output_path(spark, output_dir, "masked_requests"), schema=masked.schema
    )
    export_table.overwrite(masked)
    return export_table.read()


def ingest_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count retained, dropped (by reason) and late-arriving raw rows per log and day."""
    curation = Curation.of(spark, input_dir)
    http = audits.reconcile(
        curation.inputs["http_requests"], "http", REQUEST_FIELDS, curation.excluded
    )
    return http.unionByName(
        audits.reconcile(
            curation.inputs["firewall_events"],
            "firewall",
            EVENT_FIELDS,
            curation.excluded,
        )
    )


def firewall_http_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests the firewall acted on and events missing from the request log, per zone and day."""
    curation = Curation.of(spark, input_dir)
    return audits.firewall_coverage(curation.delivered_requests, curation.events)


def delivery_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find consecutive hours with no file in each log, and count their rows that arrived in other files."""
    inputs = InputTables(spark, input_dir)
    return audits.delivery_gaps(
        {
            log_name: inputs[table_name]
            for log_name, table_name in TRAFFIC_INPUTS.items()
        }
    )
