"""Test reports against hand-computed results and check row ordering, which the SQL comparison ignores."""

from collections import Counter

import pytest

from gatesift.operators.cleaning import dedup_firewall
from gatesift.operators.enrich import flatten_incidents
from gatesift.queries.catalog import named_queries
from gatesift.queries.threats import unknown_agent_sample
from gatesift.reports.incidents import Decoy, attack_chain, incidents_summary
from gatesift.reports.paths import high_entropy
from tests.builders import (
    OWN_IP,
    alert,
    at,
    row_multiset,
    event,
    make_exclusions,
    request,
    rows,
    table,
    write_inputs,
)


def make_flat_incidents(spark, *alerts):
    return flatten_incidents(table(spark, "incident_alerts", list(alerts)))


@pytest.mark.parametrize("inline_limit", [10, 1], ids=["short list", "long list"])
def test_curation_drops_null_addresses_but_maintenance_keeps_them(spark, inline_limit):
    requests_df = table(
        spark, "http_requests", [request(ip) for ip in (OWN_IP, f" {OWN_IP}", "", None)]
    )
    exclusions = make_exclusions(
        spark, f" {OWN_IP} ,{OWN_IP},", inline_limit=inline_limit
    )
    assert row_multiset(exclusions.flag(requests_df), "is_excluded") == {
        True: 2,
        False: 2,
    }
    assert row_multiset(exclusions.outsiders(requests_df), "clientIP") == {
        f" {OWN_IP}": 1
    }
    assert row_multiset(exclusions.drop(requests_df), "clientIP") == {
        f" {OWN_IP}": 1,
        None: 1,
    }


def test_dedup_firewall_compares_event_fields_and_ignores_source_file(spark):
    events = [
        event(),
        event(log_file="elsewhere"),
        event(rayName=""),
        event(rayName="r"),
    ]
    assert row_multiset(
        dedup_firewall(table(spark, "firewall_events", events)), "rayName"
    ) == {None: 1, "": 1, "r": 1}


def test_token_with_multiple_types_gets_single_label(spark):
    alerts_df = make_flat_incidents(
        spark,
        alert(time=None, token=None, token_type="web"),
        alert(time=at(130), token_type="aws_keys"),
        alert(time=at(50), token_type="wireguard"),
    )
    assert rows(incidents_summary(alerts_df)) == [
        (
            "Compromised Wireguard VPN Client Config",
            "2025-03-20 00:00:50",
            "2025-03-20 00:02:10",
            "2m",
        ),
        ("UC", None, None, None),
    ]


def test_attack_chain_groups_by_network_without_join_fanout_by_default(spark):
    alerts_df = make_flat_incidents(
        spark,
        alert("192.0.2.1", None, ["Z"]),
        alert("192.0.9.9", at(1)),
        alert("192.0.9.9", at(1), ["A", "B"]),
        alert("192.0.2.1", at(1), ["A"]),
        alert("192.0.2.1", at(0), ["other"], token="other"),
    )
    requests_df = table(spark, "http_requests", [request(), request(path="/bait")])
    decoy = Decoy("tok-aws", "/bait")
    columns = ("attacker", "via_robots_txt", "via_direct_path", "attack_sequence")
    calls = [["A"], ["A", "B"], None, ["Z"]]
    assert rows(attack_chain(alerts_df, requests_df, decoy), *columns) == [
        ("192.0.x.x", "✗", "✓", calls)
    ]
    per_request_df = attack_chain(alerts_df, requests_df, decoy, per_request=True)
    assert rows(per_request_df, "attack_sequence") == [
        [["A"], ["A"], ["A", "B"], None, ["Z"], ["Z"]]
    ]


def test_high_entropy_requires_minimum_entropy_and_multiple_ips(spark):
    ip_paths = [
        ("a", "/abcdefghijklmnopq"),
        ("b", "/abcdefghijklmnopq"),
        ("a", "/abcdefghijklmnopqrstu"),
    ]
    ip_paths += [
        ("192.0.2.1", "/abcdefghijklmnopqr"),
        ("192.0.2.2", "/abcdefghijklmnopqr"),
    ]
    result_df = high_entropy(
        table(
            spark, "http_requests", [request(ip, None, path) for ip, path in ip_paths]
        )
    )
    assert rows(result_df) == [
        ("/abcdefghijklmnopqr", 4.248, 2, "200", ["192.0.x.x"], None, None, None)
    ]


def test_unknown_agent_sample_includes_each_request_at_most_once(spark, tmp_path):
    agents = [
        (0, "curl/8"),
        (0, "curl/8"),
        (1, "curl/8"),
        (2, None),
        (3, "Windows Firefox"),
    ]
    input_dir = write_inputs(
        tmp_path,
        http_requests=[request(time=at(n), userAgent=agent) for n, agent in agents],
    )
    assert row_multiset(
        unknown_agent_sample(spark, input_dir), "user_agent", "unknown_fields"
    ) == Counter({("curl/8", "browser, os"): 2, (None, "browser, os, device"): 1})


def test_unknown_agent_sample_has_ten_rows(spark, sample_dir):
    assert (
        len(
            list(
                filter(
                    None,
                    rows(unknown_agent_sample(spark, sample_dir), "unknown_fields"),
                )
            )
        )
        == 10
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("http.top_paths", "total", True),
        ("http.bottom_asn", "total", False),
        ("waf.fw_actions", "total", True),
        ("waf.unique_ips_per_hour", "hour", False),
        ("threats.consensus_indicators", "threat_score", True),
        ("incidents.attackers", "threat_score", True),
        ("incidents.attack_chain", "first_seen", False),
        ("incidents.token_users", "first_seen", False),
        ("campaigns.high_entropy", "unique_bot_count", True),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, name, column, descending):
    values = rows(named_queries()[name](spark, sample_dir), column)
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=descending
    )
