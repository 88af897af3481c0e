"""Tests for the query plan properties that let jobs scale to much larger inputs."""

import re
from bisect import bisect_left
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatesift import filesystem
from gatesift.operators.cleaning import DailyVolume
from gatesift.operators.joins import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_SALT_CONF,
    find_hot_keys,
    lookup_join,
    salted_join,
    adaptive_skew_join,
)
from gatesift.plans import curation
from gatesift.plans.curation import Curation
from gatesift.queries.catalog import named_queries
from gatesift.reports.clients import peak_request_rate
from gatesift.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.builders import row_multiset, rows, settings
from tests.failures import lose_shuffle_output

# Makes a few thousand rows behave as if they were too large to broadcast or to process in one task.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table in which one key accounts for half of the rows."""
    return spark.range(0, 24_000, numPartitions=16).withColumn(
        "key",
        F.when(F.col("id") % 2 == 0, "hot").otherwise(
            (F.col("id") % 500).cast("string")
        ),
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, facts):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            largest_partition_share(facts.join(facts.groupBy("key").count(), "key"))
            > 0.5
        )
        assert (
            largest_partition_share(
                adaptive_skew_join(facts, facts.groupBy("key").count(), ["key"])
            )
            < 0.15
        )


def test_salted_join_distributes_hot_key_without_aqe(spark, facts):
    lookup_df = facts.groupBy("key").count().filter(F.col("key") != "1")
    with settings(spark, {ROWS_PER_SALT_CONF: "375"}):
        hot_keys = find_hot_keys(facts, "key")
    assert hot_keys == {"hot": 32}
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        salted_df = salted_join(facts, lookup_df, "key", hot_keys, "left")
        assert largest_partition_share(salted_df) < 0.25
        assert row_multiset(salted_df) == row_multiset(
            facts.join(lookup_df, "key", "left")
        )


def test_lookup_join_broadcasts_only_within_size_threshold(spark, facts):
    lookup_df = materialize(
        facts.select("key").distinct().withColumn("note", F.repeat(F.lit("x"), 1000))
    )
    with settings(spark, LARGE_SCALE_SETTINGS | {BROADCAST_BYTES_CONF: "400000"}):
        broadcast_df = lookup_join(facts, lookup_df, "key")
        assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    with settings(
        spark,
        LARGE_SCALE_SETTINGS
        | {BROADCAST_BYTES_CONF: "200000", ROWS_PER_SALT_CONF: "375"},
    ):
        salted_df = lookup_join(facts, lookup_df, "key")
        assert "Broadcast" not in get_executed_plan(
            salted_df
        ) and "_salt" in get_executed_plan(salted_df)
        assert row_multiset(broadcast_df) == row_multiset(salted_df)


@pytest.mark.parametrize(
    "name",
    [
        "reputation.ip_reputation",
        "reputation.feed_agreement",
        "incidents.bait_to_alert_delay",
        "incidents.attack_chain",
        "campaigns.high_entropy",
        "clients.sessions",
        "raw_store.hourly_slots",
        "raw_store.assign_slots",
        "raw_store.schema_drift",
    ],
)
def test_plans_avoid_nested_loop_joins_cartesian_products_and_python_udfs(
    spark, sample_dir, name
):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython",
        get_executed_plan(named_queries()[name](spark, sample_dir)),
    )


def test_deduplicate_preaggregates_skewed_duplicates_before_shuffle(spark):
    event_time = F.timestamp_seconds(
        F.when(F.col("id") % 3 > 0, F.col("id")).when(F.col("id") % 2 == 0, 0)
    )
    log_df = spark.range(90_000).select(
        event_time.alias("datetime"), F.lit("192.0.2.1").alias("clientIP")
    )
    deduplicated_df = DailyVolume(log_df, rows_per_task=5000).deduplicate(
        log_df, log_df.columns
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            deduplicated_df.count() == 60_002
            and largest_partition_share(deduplicated_df) < 0.35
        )
    assert "hashpartitioning(_record" in get_executed_plan(deduplicated_df)


def test_peak_request_rate_counts_burst_in_linear_time(spark):
    micros = [45_000_000 + 397 * i for i in range(200_000)]
    burst_df = spark.range(len(micros)).select(
        F.lit("a"), F.timestamp_micros(45_000_000 + 397 * F.col("id"))
    )
    expected_peak = max(
        bisect_left(micros, start + 60_000_000) - i for i, start in enumerate(micros)
    )
    result_df = peak_request_rate(burst_df.toDF("clientIP", "datetime"))
    assert rows(result_df, "peak_requests", "requests") == [
        (expected_peak, len(micros))
    ]
    assert "RangeFrame" not in get_executed_plan(result_df)


def test_unique_ips_per_day_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(
        named_queries()["http.unique_ips_per_day"](spark, sample_dir)
    )
    assert "ReadSchema: struct<datetime:timestamp,clientIP:string>" in plan


def test_latest_event_per_ip_applies_partial_group_limit_before_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(
        named_queries()["clients.latest_event_per_ip"](spark, sample_dir)
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_filter_does_not_recompute_user_agent_classification(spark, sample_dir):
    assert (
        get_executed_plan(
            named_queries()["threats.unknown_agent_backlog"](spark, sample_dir)
        ).count("lower(")
        == 1
    )


def test_large_log_uses_user_agent_lookup_unless_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    def curate_requests():
        return curation.curate_by_day(
            "http", logs.delivered_requests, logs.countries, logs.reputation(["http"])
        )

    logs = Curation.of(spark, awkward_dir)
    expected = row_multiset(curate_requests())
    monkeypatch.setattr(curation, "AGENT_LOOKUP_ROWS", 1)
    lookup_result_df = curate_requests()
    assert (
        "lower(" not in get_executed_plan(lookup_result_df)
        and row_multiset(lookup_result_df) == expected
    )
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        assert "lower(" in get_executed_plan(curate_requests())


@pytest.mark.parametrize(
    "name", ["incidents.attack_chain_steps", "reputation.collapse_blocklist"]
)
def test_stage_retries_after_shuffle_loss_are_deterministic(spark, sample_dir, name):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = named_queries()[name](spark, sample_dir)
        expected = Counter(map(repr, result_df.collect()))
        lose_shuffle_output(spark)
        assert Counter(map(repr, result_df.collect())) == expected
    assert len(spark.range(0, 300_000, numPartitions=1).toArrow()) == 300_000


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )
    assert sorted(rows(materialized_df)) == [0, 1, 2]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(filesystem.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 3
