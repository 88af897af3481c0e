"""Traffic panel queries for the HTTP request log."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators.enrich import with_agent_classes, with_country
from gatesift.plans.curation import Curation
from gatesift.reports import traffic


def top_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 countries by request count."""
    curation = Curation.of(spark, input_dir)
    return traffic.top_countries(with_country(curation.requests, curation.countries))


def bottom_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottom 10 countries by request count."""
    curation = Curation.of(spark, input_dir)
    return traffic.bottom_countries(with_country(curation.requests, curation.countries))


def top_asn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 ASNs by request count."""
    return traffic.top_asn(Curation.of(spark, input_dir).requests)


def bottom_asn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottom 10 ASNs by request count."""
    return traffic.bottom_asn(Curation.of(spark, input_dir).requests)


def ua_os(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests by user agent operating system."""
    return traffic.ua_os(with_agent_classes(Curation.of(spark, input_dir).requests))


def ua_device(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests by user agent device class."""
    return traffic.ua_device(with_agent_classes(Curation.of(spark, input_dir).requests))


def ua_browser(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests by user agent browser or bot."""
    return traffic.ua_browser(
        with_agent_classes(Curation.of(spark, input_dir).requests)
    )


def top_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 paths by request count, excluding the home page."""
    return traffic.top_paths(Curation.of(spark, input_dir).requests)


def bottom_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottom 10 paths by request count, to surface one-off probes."""
    return traffic.bottom_paths(Curation.of(spark, input_dir).requests)


def top_paths_tor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 paths by request count from Tor exit nodes."""
    return traffic.top_paths_tor(Curation.of(spark, input_dir).requests)


def http_methods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests by HTTP method."""
    return traffic.http_methods(Curation.of(spark, input_dir).requests)


def http_protocol_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests by HTTP version."""
    return traffic.http_protocol_versions(Curation.of(spark, input_dir).requests)


def unique_ips_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact count of distinct IPs in the request log per UTC day."""
    return traffic.unique_ips_per_day(Curation.of(spark, input_dir).delivered_requests)


def unique_ips_per_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact count of distinct IPs in the request log per hour."""
    return traffic.unique_ips_per_hour(Curation.of(spark, input_dir).delivered_requests)
