import ipaddress
import math
import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gatesift.functions import addresses, documents, text, times
from gatesift.operators.enrich import mask_ips, with_agent_classes
from tests.builders import at, make_df, rows


def apply(spark, column_fn, values, data_type="string") -> list:
    return rows(
        make_df(spark, f"value {data_type}", values).select(column_fn(F.col("value")))
    )


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, apply(spark, column_fn, list(expected), data_type)))
        == expected
    )


def test_format_duration_counts_time_unit_boundaries(spark):
    cases = {
        (at(0), at(0)): "0ms",
        (at(0.0009), at(0.9991)): "999ms",
        (at(0.9), at(1.1)): "1s",
        (at(0), at(59)): "59s",
        (at(50), at(130)): "2m",
        (at(50), at(3610)): "1h",
        (at(hours=0), at(hours=23.9)): "23h",
        (at(hours=23), at(hours=49)): "2d",
        (None, None): None,
    }
    durations_df = make_df(spark, "first timestamp, last timestamp", cases).select(
        times.format_duration("first", "last")
    )
    assert rows(durations_df) == list(cases.values())


def test_utc_conversion_handles_dst_gap_and_pre_epoch_timestamps(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 5, 900_000, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    assert_maps(
        spark,
        times.utc_text,
        {in_dst_gap: "2025-03-09 02:30:05", pre_epoch: "1969-12-31 23:59:59"},
        "timestamp",
    )
    assert_maps(
        spark,
        times.utc_date,
        {in_dst_gap: date(2025, 3, 9), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )


def test_alert_times_are_parsed_strictly(spark):
    invalid = [
        "2025-02-30 10:00:00 (UTC)",
        "2025-03-20 00:00:05",
        "2025-03-20 00:00:05 (UTC)\n",
        "",
        None,
    ]
    assert_maps(
        spark,
        times.parse_alert_time,
        {"2025-03-20 00:00:05 (UTC)": at(5)} | dict.fromkeys(invalid),
    )


def test_parse_instant_requires_timezone(spark):
    valid = {
        "2025-03-20T00:00:05Z": at(5),
        "2025-03-20T00:00:05.25Z": at(5.25),
        "2025-03-20T02:00:05+02:00": at(5),
        "2025-03-19T22:30-0130": at(0),
    }
    invalid = [
        "2025-03-20T00:00:05",
        "2025-03-20",
        "2025-02-30T00:00:00Z",
        "now",
        "1742428800",
        None,
    ]
    assert_maps(spark, times.parse_instant, valid | dict.fromkeys(invalid))


def test_hourly_file_names_round_trip(spark):
    (name,) = apply(
        spark,
        lambda hour: times.hourly_file_name("firewall", hour),
        [at(hours=5)],
        "timestamp",
    )
    assert name == "firewall/2025-03-20/05.json"
    assert_maps(
        spark,
        times.hour_of_file,
        {name: at(hours=5), f"{name}.tmp": None, "2025-03-20/25.json": None},
    )


def _random_ip_strings(rng: random.Random) -> list[str]:
    segments = [
        "0",
        "0",
        "1",
        "00a",
        "FfFf",
        "12345",
        "",
        "",
        "g",
        "1.2.3.4",
        "1.2.3.256",
        "01.2.3.4",
    ]
    ip_strings = [
        ":".join(rng.choices(segments, [4] * 4 + [1] * 8, k=rng.randint(1, 9)))
        for _ in range(6000)
    ]
    octets = ["0", "9", "99", "255", "256", "01", ""]
    ip_strings += [
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 5]))) for _ in range(900)
    ]
    for _ in range(600):
        address = ipaddress.IPv6Address(
            sum(
                rng.choice([0, rng.getrandbits(16)]) << 16 * group for group in range(8)
            )
        )
        ip_strings += [str(address), address.exploded.upper()]
    return [*ip_strings, "::", " 1.2.3.4", "1.2.3.4\n", "١.2.3.4"]


def test_ip_parsing_matches_standard_library(spark):
    def expected_bits(ip_string: str) -> str | None:
        try:
            return format(ipaddress.ip_address(ip_string), "b")
        except ValueError:
            return None

    expected = {
        ip_string: expected_bits(ip_string)
        for ip_string in _random_ip_strings(random.Random(1))
    } | {"fe80::1%eth0": None}
    assert_maps(
        spark,
        lambda value: addresses.address_to_bits(value, addresses.address_family(value)),
        expected,
    )


def test_masks_only_first_ipv4_address(spark):
    expected = {
        "10.1.2.3": "10.1.x.x",
        "::ffff:10.1.2.3": "::ffff:10.1.x.x",
        "999.1.2.3.4": "999.1.x.x.4",
        "10.1.2.3,\n10.4.5.6": "10.1.x.x,\n10.4.5.6",
        "2001:db8::1": "2001:db8::1",
        None: None,
    }
    assert_maps(spark, addresses.mask_address, expected)


def test_masks_ipv6_when_enabled(spark):
    clients_df = make_df(spark, "clientIP string", ["2001:DB8::1", "10.1.2.3", "junk"])
    expected = [("2001:0db8:x:x:x:x:x:x", True), ("10.1.x.x", True), ("junk", False)]
    assert rows(mask_ips(clients_df, mask_ipv6=True)) == expected


def test_first_matching_user_agent_rule_takes_precedence(spark):
    expected = [
        (None, "Unknown", "Unknown", "Unknown"),
        ("  ", "Unknown", "Unknown", "Unknown"),
        ("\t", "Unknown", "Unknown", "Desktop"),
        ("curl/8", "Unknown", "Unknown", "Desktop"),
        ("Windows Chrome Safari Edg/120", "Edge", "Windows", "Desktop"),
        ("iPad like Mac OS X Mobile Safari", "Safari", "iOS", "Tablet"),
        ("Linux Android Chrome GOOGLEBOT", "Googlebot", "Android", "Bot"),
        ("Android CUBOT Chrome Mobile", "Other Bot", "Android", "Bot"),
        ("facebookexternalhit/1.1", "FacebookBot", "Unknown", "Desktop"),
        ("Microsoft Office", "Unknown", "ChromeOS", "Desktop"),
        ("SMART-TV Linux SamsungBrowser", "Samsung Internet", "Linux", "Smart TV"),
        ("x" * 5000 + "Firefox", "Firefox", "Unknown", "Desktop"),
    ]
    assert (
        rows(
            with_agent_classes(
                make_df(spark, "userAgent string", [row[0] for row in expected])
            )
        )
        == expected
    )


def test_user_agent_rules_can_be_overridden(spark):
    classified_df = with_agent_classes(
        make_df(spark, "userAgent string", ["Curl/8"]), browsers={"curl": ["curl/"]}
    )
    assert rows(classified_df, "uaBrowser") == ["curl"]


def test_entropy_is_computed_over_all_code_points(spark):
    rng = random.Random(2)
    texts = [
        "aaaaaa",
        "/aaaaa",
        "a" * 4000 + "b",
        *("".join(rng.choices("aAb/\n.é́🦊端", k=n)) for n in range(1, 60)),
    ]
    expected = [
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        )
        for value in texts
    ]
    assert apply(spark, text.shannon_entropy, texts) == pytest.approx(
        expected, abs=1e-12
    )


def test_fingerprints_distinguish_similar_rows(spark):
    similar_rows = [
        ("ab", "", at(0)),
        ("a", "b", at(0)),
        ("ab", None, at(0)),
        (None, "ab", at(0)),
        ("ab", "", at(1e-6)),
    ]
    fingerprints = rows(
        make_df(spark, "a string, b string, t timestamp", similar_rows * 2).select(
            text.fingerprint("a", "b", "t")
        )
    )
    assert len(set(fingerprints)) == len(similar_rows)
    assert fingerprints[: len(similar_rows)] == fingerprints[len(similar_rows) :]


def test_parse_document_requires_exactly_one_json_value(spark):
    # Synthetic, intentionally malformed JSON.
    invalid = [
        '{"a":1}\n{"a":2}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1},[5]]',
        '{"a":',
        "{'a':1}",
        "[NaN]",
        "",
        None,
    ]
    expected = {
        ' {"a": [1, null]}\r\n': '{"a":[1,null]}',
        "[]": "[]",
        "null": "null",
    } | dict.fromkeys(invalid)
    assert_maps(
        spark, lambda value: F.to_json(documents.parse_document(value)), expected
    )


def test_parse_array_preserves_elements_of_any_type(spark):
    expected = {
        ' [1, "x", null, {"a": 1}]': 4,
        "[]": 0,
        "[1],[2]": None,
        "[1": None,
        '{"a": 1}': None,
        "null": None,
    }
    assert_maps(
        spark, lambda value: F.array_size(documents.parse_array(value)), expected
    )
