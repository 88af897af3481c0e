"""Queries for traffic from IPs listed in threat feeds and from suspicious user agents."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators.enrich import has_unknown_class, with_agent_classes
from gatesift.operators.ranking import take_distinct
from gatesift.plans.curation import Curation
from gatesift.reports import threats
from gatesift.sources.tables import InputTables


def consensus_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 combinations of threat sources and country, ranked by score and then request count."""
    return threats.consensus_indicators(Curation.of(spark, input_dir).listed_http)


def suspicious_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return 10 individual requests from the IPs with the highest threat scores."""
    return threats.suspicious_requests(Curation.of(spark, input_dir).listed_http)


def unblocked_threats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return IPs listed in threat feeds that were served and never blocked."""
    curation = Curation.of(spark, input_dir)
    return threats.unblocked_threats(
        curation.listed_http, curation.inputs["firewall_events"]
    )


def spoofed_crawlers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return IPs that spoof the user agent of a well-known crawler."""
    curation = Curation.of(spark, input_dir)
    crawler_agents = curation.agents.filter(threats.has_crawler_user_agent()).select(
        "userAgent"
    )
    return threats.spoofed_crawlers(
        curation.with_scores(with_agent_classes(curation.requests_for(crawler_agents)))
    )


def network_risk_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate traffic from listed IPs overall, by country and by network."""
    return threats.network_risk_rollup(Curation.of(spark, input_dir).http)


def unknown_agent_sample(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return up to ``k`` arbitrary requests whose user agent has an unknown browser, operating system or device."""
    requests = with_agent_classes(
        Curation.of(spark, input_dir).delivered_requests.drop("log_file")
    )
    return threats.unknown_agent_sample(
        take_distinct(requests.filter(has_unknown_class()), k), k
    )


def unknown_agent_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user agent with an unknown class and the traffic volume a classification rule for it would cover."""
    return threats.unknown_agent_backlog(Curation.of(spark, input_dir).requests)


def _agents(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = InputTables(spark, input_dir)
    return threats.summarize_user_agents(
        inputs["http_requests"], inputs["firewall_events"]
    )


def classify_browser(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each distinct user agent in the raw logs by browser or bot."""
    return _agents(spark, input_dir).select("userAgent", "uaBrowser", "log_rows")


def classify_os_and_device(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each distinct user agent in the raw logs by operating system and device class."""
    return _agents(spark, input_dir).select("userAgent", "uaOS", "uaDevice", "log_rows")
