"""Edge-case data for every input table, drawn from small value pools so ties, nulls and boundary values are common.

All data is synthetic, including the tokens and the intentionally malformed JSON.
"""

import random
from datetime import datetime

from gatesift.schemas import EVENT_FIELDS, REQUEST_FIELDS
from tests.builders import OWN_IP, alert, as_json, at, response

ADDRESSES = [
    *(f"192.0.2.{host}" for host in (0, 1, 2, 127, 128, 255)),
    *(
        "198.51.100.7",
        "198.51.7.7",
        "203.0.113.9",
        "2001:db8::1",
        "2001:DB8:0::1",
        "::ffff:192.0.2.1",
        "::",
    ),
    *(
        OWN_IP,
        f" {OWN_IP}",
        "192.0.2.01",
        "192.0.2.1\n",
        "192.0.2.9, 10.2.0.4",
        "999.1.1.1",
        "junk",
        "",
        None,
    ),
]
RANDOM_PATHS = [f"/{prefix}B3dE5fG7hJ9kL1mN2pQ4rS6tU" for prefix in "avwxyz"]
PATHS = [
    *(
        "/",
        "//",
        "",
        None,
        "/robots.txt",
        "/bait/creds",
        "/Bait/creds",
        "/aaaaa",
        "aaaaaaa",
        '/"q"\\\r\n',
        "/*.php",
    ),
    *(
        "/café/x",
        "/café/x",
        "/🦊🦊/fox",
        "/～/wide",
        "/abcdefghijklmnopq",
        "/abcdefghijklmnopqr",
    ),
    *RANDOM_PATHS,
    "/" + "long/" * 900,
]
AGENTS = [
    *(
        None,
        "",
        "  ",
        "\t",
        "curl/8",
        "Microsoft Office",
        "Linux Android Chrome GOOGLEBOT",
        "facebookexternalhit/1.1",
    ),
    *(
        "Windows Chrome Safari Edg/120",
        "iPad like Mac OS X Mobile Safari",
        "SMART-TV Linux SamsungBrowser",
        "a\nbot",
    ),
]
CHOICES = {
    "zone": [
        "a.example",
        "a.example",
        "A.example",
        "b.example",
        "",
        "odd/zone=1 %",
        "05",
        None,
    ],
    "clientIP": ADDRESSES,
    "clientAsn": ["64512", "4200000000", None],
    "clientASNDescription": ["Net A", "net a", " Net A", "", None],
    "clientCountryName": ["AA", "aa", "BB", "CC", "DD", "NA", "T1", "", None],
    "clientRequestHTTPMethodName": ["GET", "POST", "post", "", None],
    "clientRequestHTTPProtocol": ["HTTP/2", "", None],
    "clientRequestPath": PATHS,
    "clientRequestQuery": ["", "?a=1", None],
    "edgeResponseStatus": [200, 299, 300, 399, 400, 404, 404, 99, 1000, None],
    "userAgent": AGENTS,
    "verifiedBotCategory": ["", " ", "Search", None],
    "action": ["block", "block", "Block", "log", "", None],
    "source": ["waf", None],
    "rayName": ["r1", "r2", "", None],
    "clientIPClass": ["tor", "", None],
    "clientRefererHost": ["", None],
}
BLOCKS = [
    *(
        "192.0.2.0/25",
        "192.0.2.77/25",
        " 192.0.2.128/26 ",
        "192.0.2.1",
        "198.51.0.0/16",
        "2001:db8::/32",
    ),
    *(
        "2001:0DB8::5/32",
        "::/127",
        "::ffff:192.0.2.0/120",
        "192.0.2.0/33",
        "192.0.2.0/",
        "203.0.113.0/24\t",
        "/8",
    ),
    *(
        "203.0.113.0/24/1",
        "203.0.113.0/24 ; remark",
        "1::2::3/64",
        "# comment",
        "",
        " ",
        None,
    ),
]


def _random_time(rng: random.Random) -> datetime | None:
    """Return a timestamp, usually near midnight, a half hour or a backfill window bound; may be fractional or null."""
    if rng.random() < 0.06:
        return None
    day = rng.choice([-11, -5, -5, 0, 0, 0, 1, 2, 9])
    seconds = rng.choice([0, 0, 1800, 3600, 5 * 3600]) + rng.choice(
        [-1, 0, 0, 0.25, 1, 59, 59.999999, 60, 300]
    )
    return at(seconds, days=day)


def _random_record(rng: random.Random, fields: tuple[str, ...]) -> dict:
    return {
        name: _random_time(rng) if name == "datetime" else rng.choice(CHOICES[name])
        for name in fields
    }


def _simulate_delivery(
    rng: random.Random, log_type: str, records: list[dict]
) -> list[dict]:
    nonstandard_keys = ["import.json", f"old/{log_type}/2025-03-20/01.json"]
    nonstandard_keys += [
        f"{log_type}/2025-02-30/10.json",
        f"{log_type}/2025-03-20/99.json",
    ]
    delivered = []
    for record in records + rng.sample(records, len(records) // 4):
        hour = rng.choice([record["datetime"], record["datetime"], _random_time(rng)])
        delivered.append(
            record
            | {
                "log_file": (
                    f"{log_type}/{hour:%Y-%m-%d/%H}.json"
                    if hour
                    else rng.choice(nonstandard_keys)
                )
            }
        )
    return delivered


def _random_alert_details(rng: random.Random) -> dict:
    asn_info = {
        "asn": rng.choice(["AS1", 64512]),
        "name": rng.choice(["Net A", "", None]),
        "type": "hosting",
    }
    geo_info = {
        "country": rng.choice(CHOICES["clientCountryName"]),
        "city": rng.choice(["X", None]),
        "asn": asn_info,
    }
    api_calls = rng.choice(
        [
            ["List"],
            ["List", "Get"],
            ["Get", "Get"],
            ["List", None],
            [None],
            [],
            "List",
            None,
        ]
    )
    return {
        "geo_info": rng.choice(
            [geo_info, geo_info, geo_info | {"asn": 7}, "withheld", None]
        ),
        "useragent": rng.choice(AGENTS[:6]),
        "request_headers": {rng.choice(["Referer", "referer"]): "https://a.example/"},
        "additional_info": {"aws_key_log_data": {"eventName": api_calls}},
    }


def _random_alert(rng: random.Random) -> dict:
    text = as_json(_random_alert_details(rng))
    record = alert(
        rng.choice(ADDRESSES[4:]),
        _random_time(rng),
        token=rng.choice(
            [
                "tok-aws",
                "tok-aws",
                "tok-aws",
                "",
                None,
                *(f"tok-{n}" for n in range(rng.randrange(14))),
            ]
        ),
        token_type=rng.choice(
            ["aws_keys", "web", "web", "web", "Wireguard", "wireguard", None]
        ),
        is_tor_relay=rng.choice([True, False, None]),
        additional_data=rng.choice(
            [text] * 8 + [text[:-9], text + " x", text + text, "[]", "null", "", None]
        ),
    )
    invalid_timestamps = ["2025-02-30 10:00:00 (UTC)", "2025-03-20 24:00:00 (UTC)"]
    invalid_timestamps += ["2025-03-20 10:00:00", "2025-3-2 1:2:3 (UTC)"]
    return (
        record | {"time": rng.choice(invalid_timestamps)}
        if rng.random() < 0.05
        else record
    )


def _add_format_noise(rng: random.Random, record: dict) -> dict:
    """Return a copy of the record with random type mismatches, timestamp formats, and extra or missing fields."""
    timestamp_variants = [
        "2025-03-20T02:00:00+02:00",
        "2025-03-20T00:00:00",
        "2025-03-20",
        "soon",
        1742428800,
    ]
    overrides = [
        {
            "edgeResponseStatus": rng.choice(
                ["403", "abc", 40.5, True, "", 2**40, [403]]
            )
        },
        {"datetime": rng.choice(timestamp_variants)},
        {
            "clientAsn": 4200000000,
            "botScore": rng.choice([7, "n/a", None]),
            "ClientIP": OWN_IP,
        },
        {"tls": {"version": "1.3"}, "tags": [], "a.b": 1},
        {},
    ]
    return {
        name: value
        for name, value in (record | rng.choice(overrides)).items()
        if rng.random() > 0.05
    }


def _random_file_body(rng: random.Random, records: list[dict]) -> str:
    array = as_json(records, indent=2)
    lines = [as_json(record) for record in records]
    malformed = [
        array[: len(array) // 2],
        array + "]",
        "\n".join([*lines, '{"cut', "7", lines[0] + " x"]),
        "timed out",
    ]
    edge_cases = [
        as_json([1, None, "text", [records[0]], *records]),
        as_json(records[0], indent=1),
        "",
        " \n",
        "[]",
        "7",
    ]
    return rng.choice(
        [array] * 6
        + ["\n".join(lines), "\r\n\r\n".join(lines) + "\r\n", *malformed, *edge_cases]
    )


def _generate_raw_files(rng: random.Random, logs: dict[str, list[dict]]) -> list[dict]:
    files = []
    for i in range(120):
        log_type = rng.choice(list(logs))
        name = rng.choice(["2025-03-20/00", "2025-03-21/deep/er/01", "a b+c%20é"])
        key = f"{rng.choice([log_type] * 9 + [log_type + '2'])}/{name}-{i}{rng.choice(['.json'] * 9 + ['.json.tmp'])}"
        records = [
            _add_format_noise(rng, record)
            for record in rng.sample(logs[log_type][:40], 6)
        ]
        files.append(
            {
                "object_key": key,
                "modified_at": at(hours=i),
                "body": _random_file_body(rng, records),
            }
        )
    return files


def _generate_api_responses(rng: random.Random, events: list[dict]) -> list[dict]:
    responses = []
    for response_id in range(90):
        slot_start = at(
            days=rng.choice([-6, -5, 0, 0, 9]), hours=rng.choice([0, 0.5, 1, 4, 5, 23])
        )
        sampled_events = [
            _add_format_noise(rng, record)
            for record in rng.sample(events, rng.choice([0, 1, 5]))
        ]
        errors = rng.choice([None, None, None, [], {}, "", [{"message": "limit"}]])
        row = response(
            response_id,
            slot_start,
            sampled_events,
            rng.choice(["id-a", "id-a", "id-b", "id-unknown"]),
            errors,
        )
        invalid_bodies = [
            None,
            row["body"][:-2],
            "<html>",
            "[]",
            "{}",
            '{"data": {"viewer": {"zones": []}}}',
        ]
        responses.append(
            row | {"body": rng.choice(invalid_bodies)} if rng.random() < 0.2 else row
        )
    return responses


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    lines = [
        {"feed": "SpamhausDROP", "entry": entry}
        for entry in rng.sample(BLOCKS, len(BLOCKS) - 2) * 2
    ]
    edge_cases = ["  192.0.2.255 ", "192.0.2.2\t", "198.51.100.0/24", "junk", "", None]
    for feed in (
        "AbuseIPDB",
        "BinaryDefense",
        "Blocklist",
        "EmergingThreats",
        "Not Configured",
    ):
        entries = [*rng.choices(ADDRESSES[:16], k=6), *edge_cases]
        lines += [{"feed": feed, "entry": entry} for entry in entries]
    return lines


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    requests = [_random_record(rng, REQUEST_FIELDS) for _ in range(1200)]
    events = [
        _random_record(rng, EVENT_FIELDS) | rng.choice([{}, rng.choice(requests[:200])])
        for _ in range(600)
    ]
    burst_fields = {"clientIP": "203.0.113.9", "action": "block"}
    events += [
        _random_record(rng, EVENT_FIELDS)
        | burst_fields
        | {"datetime": at(15 * n - 400)}
        for n in range(60)
    ]
    alerts = [_random_alert(rng) for _ in range(300)]
    raw_alerts = [
        record | {"additional_data": _random_alert_details(rng)} for record in alerts
    ]
    countries = [
        ("Aland", "AA"),
        (" Zed ", " AA "),
        ("Aland", "BB"),
        (None, "CC"),
        (" ", "DD"),
        ('Na, "Ré"', "NA"),
    ]
    zones = [
        ("id-a", "a.example"),
        ("id-a", "a.example"),
        ("id-b", "z.example"),
        ("id-b", "b.example"),
        ("id-c", ""),
    ]
    return {
        "http_requests": _simulate_delivery(rng, "http", requests),
        "firewall_events": _simulate_delivery(rng, "firewall", events),
        "incident_alerts": alerts + alerts[:40],
        "raw_log_files": _generate_raw_files(
            rng, {"http": requests, "firewall": events, "incident": raw_alerts}
        ),
        "api_responses": _generate_api_responses(rng, events),
        "feed_lines": _generate_feed_lines(rng),
        "prior_feed_lines": _generate_feed_lines(rng),
        "country_codes": [
            {"Name": name, "Code": code}
            for name, code in [*countries, ("Nowhere", None)]
        ],
        "site_zones": [{"zoneId": zone_id, "name": name} for zone_id, name in zones],
        "exclusion_lists": [{"ip_list": f"{OWN_IP} , 192.0.2.2"}, {"ip_list": OWN_IP}],
    }
