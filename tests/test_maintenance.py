"""Tests for store maintenance. The corrupt payloads and failed responses are synthetic."""

import gzip
import io
import json
import logging
from collections import Counter
from datetime import date, datetime

import pytest
from gatesift.maintenance.merge import event_table, merge_events, overwrite_events
from gatesift.maintenance.purge import (
    by_date_and_zone,
    purge_excluded_addresses,
    purge_requests,
    request_store,
)
from gatesift.sources.stores import JsonTable
from tests.builders import (
    OWN_IP,
    at,
    row_multiset,
    event,
    make_exclusions,
    make_df,
    request,
    rows,
    snapshot,
    table,
)
from tests.failures import stopped_during_write


@pytest.fixture
def zones(spark):
    return make_df(
        spark,
        "zoneId string, name string",
        [("id-a", "a.example"), ("id-b", "b.example")],
    )


def is_folder_unchanged(before: dict, after: dict, folder: str) -> bool:
    folder_snapshots = [
        {key: file for key, file in files.items() if folder in key}
        for files in (before, after)
    ]
    return bool(folder_snapshots[0]) and folder_snapshots[0] == folder_snapshots[1]


def test_merge_inserts_missing_events_once_after_interrupted_write(spark, tmp_path):
    existing = [event("a"), event("a", None), event("untouched", at(days=3))]
    missing = [event("a", rayName=""), event("b", None), event("c", at(days=1))]
    target = event_table(spark, f"{tmp_path}/events")
    overwrite_events(target, table(spark, "firewall_events", existing))
    source_df = table(
        spark,
        "firewall_events",
        [*existing[:2], *missing, *missing, event(OWN_IP), event(None)],
    )
    with stopped_during_write():
        merge_events(target, source_df, make_exclusions(spark))
    assert row_multiset(
        merge_events(target, source_df, make_exclusions(spark)), "inserted"
    ) == {False: 4, True: 2}
    rerun_df = merge_events(target, source_df, make_exclusions(spark))
    expected = Counter(
        (row["clientIP"], row["datetime"], False) for row in existing + missing
    )
    assert row_multiset(rerun_df, "clientIP", "datetime", "inserted") == expected


class TestPurge:
    DAY = date(2025, 3, 20)
    SURVIVORS = Counter(
        [
            ("clean", "a"),
            ("mixed", "a"),
            ("mixed", "a"),
            ("mixed", None),
            ("", "b"),
            ("../odd", "c"),
        ]
    )
    REPORT = Counter(
        [
            (DAY, "clean", 1, 0, 1, "clean"),
            (DAY, "mixed", 4, 1, 3, "rewritten"),
            (DAY, "../odd", 2, 1, 1, "rewritten"),
            (DAY, "", 1, 0, 1, "clean"),
            (DAY, None, 1, 1, 0, "emptied"),
            (None, "mixed", 1, 1, 0, "emptied"),
        ]
    )

    @pytest.fixture
    def store(self, spark, tmp_path):
        excluded = [
            request(OWN_IP, zone=zone) for zone in ("mixed", "../odd", None)
        ] + [request(OWN_IP, None, zone="mixed")]
        retained = [request(ip, zone=zone) for zone, ip in self.SURVIVORS.elements()]
        store = request_store(spark, f"{tmp_path}/store")
        requests_df = table(spark, "http_requests", excluded + retained).selectExpr(
            "*", "7 AS undeclared"
        )
        store.overwrite(by_date_and_zone(requests_df))
        return store

    def test_removes_excluded_ips_and_preserves_other_data(
        self, spark, store, tmp_path
    ):
        before = snapshot(tmp_path)
        assert (
            row_multiset(purge_requests(store, make_exclusions(spark))) == self.REPORT
        )
        after = snapshot(tmp_path)
        assert row_multiset(store.read(), "zone", "clientIP") == self.SURVIVORS
        assert all(
            json.loads(line)["undeclared"] == 7
            for line in rows(store.read_lines(), "value")
        )
        assert not any(OWN_IP.encode() in content for content, _ in after.values())
        assert is_folder_unchanged(before, after, "zone_folder=clean")
        assert set(rows(purge_requests(store, make_exclusions(spark)), "status")) == {
            "clean"
        }
        assert snapshot(tmp_path) == after

    def test_dry_run_writes_nothing(self, spark, store, tmp_path):
        before = snapshot(tmp_path)
        assert (
            row_multiset(purge_requests(store, make_exclusions(spark), dry_run=True))
            == self.REPORT
        )
        assert snapshot(tmp_path) == before

    def test_rerun_recovers_from_interrupted_write(self, spark, store):
        with stopped_during_write():
            purge_requests(store, make_exclusions(spark))
        assert not store.is_complete()
        purge_requests(store, make_exclusions(spark))
        assert store.is_complete()
        assert row_multiset(store.read(), "zone", "clientIP") == self.SURVIVORS


@pytest.mark.parametrize(
    "plain", [False, True], ids=["compressed store", "plain store"]
)
def test_purged_store_is_compressed_and_omits_excluded_ips(spark, tmp_path, plain):
    def decompress_and_check_ratio() -> bytes:
        compressed_parts = [path.read_bytes() for path in tmp_path.rglob("part-*")]
        decompressed = b"".join(map(gzip.decompress, compressed_parts))
        assert 5 * sum(map(len, compressed_parts)) < len(decompressed)
        return decompressed

    store = request_store(spark, f"{tmp_path}/store")
    requests = [request(time=at(second)) for second in range(500)] + [
        request(OWN_IP),
        request(OWN_IP, zone="own"),
    ]
    initial_store = (
        JsonTable(spark, store.path, store.partition_by, store.schema)
        if plain
        else store
    )
    initial_store.overwrite(by_date_and_zone(table(spark, "http_requests", requests)))
    assert plain or decompress_and_check_ratio().count(OWN_IP.encode()) == 2
    expected_lines = [
        line for line in rows(store.read_lines(), "value") if OWN_IP not in line
    ]
    assert row_multiset(
        purge_requests(store, make_exclusions(spark)), "rows_after"
    ) == {500: 1, 0: 1}
    assert sorted(decompress_and_check_ratio().decode().split()) == sorted(
        expected_lines
    )
