"""Tests for rebuilding, publishing and rescoring the curated tables. The corrupt files are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatesift.filesystem import MissingInputError
from gatesift.maintenance.recent import refresh_recent_days
from gatesift.maintenance.rescore import refresh_scores
from gatesift.plans.publish import publish, refresh, report_pages
from gatesift.queries.catalog import named_queries
from gatesift.queries.statements import get_query_sql
from tests.builders import (
    rows,
)
from tests.comparison import connect_duckdb

LISTED = ("Blocklist", "192.0.2.1")

# Maps each published report on the two investigation pages to the named query it must match.
REPORT_TO_QUERY = {
    ("threat", "incidents_summary"): "incidents.earliest_incidents",
    ("threat", "token_incident"): "incidents.token_users",
    ("threat", "consensus_threat_indicators"): "threats.consensus_indicators",
    ("threat", "suspicious_requests"): "threats.suspicious_requests",
    ("members", "attackers"): "incidents.attackers",
    ("members", "incidents_summary"): "incidents.incidents_summary",
    ("members", "attack_chain"): "incidents.attack_chain",
    ("members", "high_entropy"): "campaigns.high_entropy",
}


def expected(input_dir: str, query_name: str):
    return (
        connect_duckdb(input_dir)
        .sql(get_query_sql(named_queries()[query_name]))
        .to_arrow_table()
    )


def test_publish_writes_empty_reports_and_propagates_failures(spark, tmp_path):
    pages = {"page": {"empty": lambda: spark.range(0)}}
    assert rows(publish(spark, pages, str(tmp_path))) == [("page", "empty", 0)]
    pages["page"]["failing"] = lambda: spark.range(1).select(
        F.raise_error("no such report").cast("int")
    )
    with pytest.raises(Exception, match="no such report"):
        publish(spark, pages, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/manifest").isEmpty()
