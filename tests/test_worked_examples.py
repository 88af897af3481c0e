"""Test reports on a small synthetic traffic dataset against hand-computed results."""

from collections import Counter
from datetime import date

import pytest

from gatesift.queries.catalog import named_queries
from tests.builders import OWN_IP, at, event, request, write_inputs
from tests.comparison import run_all

SCANNER = "192.0.2.1"
IMPOSTOR = "192.0.2.2"
VISITOR = "192.0.2.3"
DAY = date(2025, 3, 20)
NEXT_DAY = date(2025, 3, 21)
HOSTING = {"clientCountryName": "AA", "clientASNDescription": "Hosting"}
IN_THIRD_HOUR = {"log_file": "http/2025-03-20/03.json"}
NEXT_MORNING = {"log_file": "http/2025-03-21/00.json"}


def probe(number: int) -> dict:
    timestamp = at(number, hours=3)
    return request(
        SCANNER,
        timestamp,
        f"/probe{number % 4}",
        edgeResponseStatus=404,
        **HOSTING,
        **IN_THIRD_HOUR,
    )


# A scanner listed on two feeds sends 20 probes, one of which is blocked. A spoofed crawler listed on one feed makes two
# successful requests. A visitor sends a request on both days, and the log record for one arrives two hours late.
INPUTS = {
    "http_requests": [
        *map(probe, [*range(20), 0]),
        *(
            request(
                IMPOSTOR,
                at(n),
                f"/{n}",
                userAgent="Googlebot",
                verifiedBotCategory="",
                **HOSTING,
            )
            for n in (1, 2)
        ),
        request(
            VISITOR,
            at(hours=1),
            userAgent="Googlebot",
            verifiedBotCategory="Search",
            **IN_THIRD_HOUR,
        ),
        request(VISITOR, at(days=1), **NEXT_MORNING),
        request(OWN_IP),
        request(None),
    ],
    "firewall_events": [
        probe(0) | {"action": "block", "log_file": "firewall/2025-03-20/03.json"},
        probe(1) | {"action": "log", "log_file": "firewall/2025-03-20/03.json"},
        event(SCANNER, at(days=1)),
        event(VISITOR, at(days=1), action="challenge"),
    ],
    "feed_lines": [
        {"feed": "AbuseIPDB", "entry": SCANNER},
        *(
            {"feed": "Blocklist", "entry": address}
            for address in (SCANNER, IMPOSTOR, "198.51.100.9")
        ),
    ],
    "raw_log_files": [
        {
            "object_key": "http/1.json",
            "modified_at": at(0),
            "body": '[{"score": 1}, {"score": 2}]',
        },
        {
            "object_key": "http/2.json",
            "modified_at": at(60),
            "body": '{"score": 3}\n{"score": "high"}',
        },
    ],
    "country_codes": [{"Name": "Aland", "Code": "AA"}],
    "exclusion_lists": [{"ip_list": OWN_IP}],
}

EXPECTED = {
    "curated.delivery_gaps": [
        ("http", at(hours=1), at(hours=3), 2, 1),
        ("http", at(hours=4), at(days=1), 20, 0),
        ("firewall", at(hours=4), at(days=1), 20, 0),
    ],
    "curated.ingest_reconciliation": [
        ("http", DAY, 26, 1, 1, 1, 23, 1),
        ("http", NEXT_DAY, 1, 0, 0, 0, 1, 0),
        ("firewall", DAY, 2, 0, 0, 0, 2, 0),
        ("firewall", NEXT_DAY, 2, 0, 0, 0, 2, 0),
    ],
    "curated.firewall_http_coverage": [
        ("a.example", DAY, 23, 2, 1, 2, 0),
        ("a.example", NEXT_DAY, 1, 1, 0, 2, 1),
    ],
    "reputation.score_threshold_impact": [
        ("a.example", 1, 2, 20, 1.0, 2, 0.5),
        ("a.example", 2, 1, 20, 1.0, 0, 0.0),
        *(("a.example", score, 0, 0, 0.0, 0, 0.0) for score in range(3, 8)),
    ],
    "clients.traffic_spikes": [
        ("a.example", at(0), 2, 1, 0, False),
        ("a.example", at(hours=1), 1, 1, 2, False),
        ("a.example", at(hours=3), 20, 1, 3, True),
        ("a.example", at(days=1), 1, 1, 23, False),
    ],
    "clients.spike_causes": [
        ("a.example", at(hours=3), "ip", SCANNER, 20, 1.0),
        ("a.example", at(hours=3), "network", "Hosting", 20, 1.0),
        ("a.example", at(hours=3), "path", "/probe0", 5, 0.25),
    ],
    "clients.new_and_returning_ips": [(DAY, 1, 1, 0, 0), (NEXT_DAY, 2, 1, 1, 1)],
    "clients.activity_profile": [
        (SCANNER, 20, 1, 4, "404", ("Hosting",), at(hours=3), at(19, hours=3), "19s"),
        (IMPOSTOR, 2, 1, 2, "200", ("Hosting",), at(1), at(2), "1s"),
        (VISITOR, 2, 1, 1, "200", None, at(hours=1), at(days=1), "23h"),
    ],
    "threats.spoofed_crawlers": [("Googlebot", IMPOSTOR, 2, 0, 2, 1)],
    "threats.unblocked_threats": [(IMPOSTOR, 1, "Blocklist", 2, 2, 2, at(2))],
    "threats.network_risk_rollup": [
        ("total", None, None, 24, 3, 22, 2, 2),
        ("country", "Aland", None, 22, 2, 22, 2, 2),
        ("network", "Aland", "Hosting", 22, 2, 22, 2, 2),
        ("country", None, None, 2, 1, 0, 0, 0),
        ("network", None, None, 2, 1, 0, 0, 0),
    ],
    "raw_store.schema_drift": [
        ("http", "score", "number", 3, 2, at(0), at(60)),
        ("http", "score", "string", 1, 1, at(60), at(60)),
    ],
}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    def get_result_rows(query_name: str) -> Counter:
        rows = (row.values() for row in results[query_name].result().to_pylist())
        return Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        )

    queries = {
        name: named_queries()[name] for name in (*EXPECTED, "reputation.feed_agreement")
    }
    results = run_all(
        spark, queries, write_inputs(tmp_path_factory.mktemp("day"), **INPUTS)
    )
    return get_result_rows


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(found, name):
    assert found(name) == Counter(EXPECTED[name])


def test_feed_agreement_uses_only_observed_ips(found):
    feed_pairs = found("reputation.feed_agreement")
    assert len(feed_pairs) == 21 and feed_pairs.keys() >= {
        ("AbuseIPDB", "Blocklist", 1, 2, 1, 0.5),
        ("Blocklist", "FirstParty", 2, 0, 0, 0.0),
        ("SpamhausDROP", "FirstParty", 0, 0, 0, None),
    }
