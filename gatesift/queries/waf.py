"""Traffic panel queries for the web application firewall (WAF) log."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators.enrich import with_agent_classes, with_country
from gatesift.plans.curation import Curation
from gatesift.reports import traffic


def top_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 countries by firewall event count."""
    curation = Curation.of(spark, input_dir)
    return traffic.top_countries(with_country(curation.events, curation.countries))


def bottom_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottom 10 countries by firewall event count."""
    curation = Curation.of(spark, input_dir)
    return traffic.bottom_countries(with_country(curation.events, curation.countries))


def top_asn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 ASNs by firewall event count."""
    return traffic.top_asn(Curation.of(spark, input_dir).events)


def bottom_asn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottom 10 ASNs by firewall event count."""
    return traffic.bottom_asn(Curation.of(spark, input_dir).events)


def ua_os(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by user agent operating system."""
    return traffic.ua_os(with_agent_classes(Curation.of(spark, input_dir).events))


def ua_device(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by user agent device class."""
    return traffic.ua_device(with_agent_classes(Curation.of(spark, input_dir).events))


def ua_browser(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by user agent browser or bot."""
    return traffic.ua_browser(with_agent_classes(Curation.of(spark, input_dir).events))


def top_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 paths by firewall event count, excluding the home page."""
    return traffic.top_paths(Curation.of(spark, input_dir).events)


def bottom_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottom 10 paths by firewall event count."""
    return traffic.bottom_paths(Curation.of(spark, input_dir).events)


def top_paths_tor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 paths by firewall event count from Tor exit nodes."""
    return traffic.top_paths_tor(Curation.of(spark, input_dir).events)


def http_methods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by HTTP method."""
    return traffic.http_methods(Curation.of(spark, input_dir).events)


def http_protocol_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by HTTP version."""
    return traffic.http_protocol_versions(Curation.of(spark, input_dir).events)


def unique_ips_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact count of distinct IPs in the firewall log per UTC day."""
    return traffic.unique_ips_per_day(Curation.of(spark, input_dir).delivered_events)


def unique_ips_per_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact count of distinct IPs in the firewall log per hour."""
    return traffic.unique_ips_per_hour(Curation.of(spark, input_dir).delivered_events)


def fw_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by action."""
    return traffic.fw_actions(Curation.of(spark, input_dir).events)


def ip_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count firewall events by provider-assigned IP class."""
    return traffic.ip_class(Curation.of(spark, input_dir).events)
