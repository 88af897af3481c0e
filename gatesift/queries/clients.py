"""Queries for per-IP behaviour and traffic trends."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.plans.curation import Curation
from gatesift.reports import clients, sketches, trends
from gatesift.sources.stores import ParquetTable
from gatesift.workspace import output_path


def activity_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each IP's request volume and diversity, networks, response codes and active period."""
    return clients.activity_profile(Curation.of(spark, input_dir).requests)


def sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each IP's requests with a 30-minute inactivity gap, to distinguish scans from normal browsing."""
    return clients.sessions(Curation.of(spark, input_dir).requests)


def peak_request_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each IP's peak request rate over a 60-second window."""
    return clients.peak_request_rate(Curation.of(spark, input_dir).requests)


def latest_event_per_ip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest firewall event for each IP."""
    return clients.latest_firewall_event(Curation.of(spark, input_dir).delivered_events)


def traffic_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return hourly traffic per zone, flagging hours above five times the mean of the preceding day."""
    return trends.traffic_spikes(Curation.of(spark, input_dir).requests)


def spike_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IP, network, path and user agent that contribute most to each traffic spike."""
    requests = Curation.of(spark, input_dir).requests
    return trends.spike_causes(requests, trends.traffic_spikes(requests))


def new_and_returning_ips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count new and returning IPs per day in the firewall log."""
    return trends.new_and_returning(Curation.of(spark, input_dir).delivered_events)


def approx_unique_ips(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one IP sketch per zone and day, then estimate daily, weekly and overall distinct IPs from the sketches."""
    daily_sketches = sketches.daily_address_sketches(
        Curation.of(spark, input_dir).delivered_requests
    )
    sketch_table = ParquetTable(
        spark,
        output_path(spark, output_dir, "address_sketches"),
        schema=daily_sketches.schema,
    )
    sketch_table.overwrite(daily_sketches)
    return sketches.unique_ips_from_sketches(sketch_table.read())


def approx_heavy_hitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IPs, paths and user agents that account for at least 0.5% of the raw request log."""
    return sketches.heavy_hitters(Curation.of(spark, input_dir).delivered_requests)


def approx_client_volume_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of requests per client per minute for each zone."""
    return sketches.client_volume_quantiles(Curation.of(spark, input_dir).requests)
