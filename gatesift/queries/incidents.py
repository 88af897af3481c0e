"""Queries for investigating decoy alerts."""

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators.enrich import locate_incidents
from gatesift.plans.curation import Curation
from gatesift.queries.defaults import DECOY
from gatesift.reports import incidents
from gatesift.reports.incidents import Decoy


def incidents_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the type and usage period of each compromised token."""
    return incidents.incidents_summary(Curation.of(spark, input_dir).alerts)


def earliest_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the public view of ``incidents_summary``: the 10 tokens with the earliest first use."""
    return incidents.earliest_incidents(Curation.of(spark, input_dir).alerts)


def token_users(
    spark: SparkSession, input_dir: str, token: str = DECOY.token
) -> DataFrame:
    """Return the first 10 users of a stolen token, with the time, duration and location of use."""
    curation = Curation.of(spark, input_dir)
    return incidents.token_users(
        locate_incidents(curation.alerts, curation.countries), token
    )


def attackers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest known profile of each IP that used a decoy, with the IP masked."""
    return incidents.attackers(Curation.of(spark, input_dir).incidents)


def attack_chain(
    spark: SparkSession, input_dir: str, decoy: Decoy = DECOY
) -> DataFrame:
    """Trace how each attacking network discovered a decoy and the sequence of cloud API calls it made with it."""
    curation = Curation.of(spark, input_dir)
    return incidents.attack_chain(curation.alerts, curation.delivered_requests, decoy)


def attack_chain_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the attack chains of all tokens as numbered steps, each weighted by its IP's request count."""
    curation = Curation.of(spark, input_dir)
    return incidents.attack_chain_steps(curation.alerts, curation.requests)


def correlate_incidents(
    spark: SparkSession, input_dir: str, bait_path: str = DECOY.bait_path
) -> DataFrame:
    """Correlate each alert with the full request history of its source IP."""
    curation = Curation.of(spark, input_dir)
    return incidents.correlate(
        curation.alerts.select("timestamp", "src_ip", "token"),
        curation.requests,
        bait_path,
    )


def bait_to_alert_delay(
    spark: SparkSession, input_dir: str, bait_path: str = DECOY.bait_path
) -> DataFrame:
    """Compute the delay between each IP's token use and its latest preceding request for ``bait_path``."""
    curation = Curation.of(spark, input_dir)
    return incidents.bait_to_alert_delay(
        curation.alerts, curation.delivered_requests, bait_path
    )
