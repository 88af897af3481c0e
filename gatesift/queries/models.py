"""Queries for prediction, clustering and pattern mining on the logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatesift.models import behaviour, blocking, forecast, listing, novelty, templates
from gatesift.plans.curation import Curation
from gatesift.queries.defaults import HISTORY_START, TRAINING_END
from gatesift.workspace import output_path


def predict_firewall_block(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train and save a model on events before ``training_end``, then predict the block probability of the rest."""
    events = Curation.of(spark, input_dir).events
    return blocking.predict_blocks(
        events, training_end, output_path(spark, output_dir, "block_model")
    )


def predict_feed_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that an IP is listed in the threat feeds, using only request features."""
    curation = Curation.of(spark, input_dir)
    return listing.predict_listing(curation.requests, curation.inputs["feed_lines"])


def cluster_client_behaviour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each IP to one of six behavioural clusters."""
    return behaviour.cluster_clients(Curation.of(spark, input_dir).requests)


def path_surprise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each path's surprisal relative to the successfully served paths."""
    return novelty.score_path_surprisal(
        Curation.of(spark, input_dir).delivered_requests
    )


def forecast_hourly_ips(
    spark: SparkSession,
    input_dir: str,
    history_start: datetime = HISTORY_START,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Return forecast and actual distinct IP counts for each hour of the week after ``training_end``."""
    requests = Curation.of(spark, input_dir).delivered_requests
    training_hours = (training_end - history_start) // timedelta(hours=1)
    return forecast.forecast_hourly_ips(
        requests, history_start, training_hours, horizon_hours=7 * 24
    )


def mine_probe_templates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine a small set of wildcard templates from the probed paths and report what a rule for each would match."""
    return templates.mine_templates(Curation.of(spark, input_dir).requests)
