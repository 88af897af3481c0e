import ipaddress
import random
from collections import Counter

import pytest

from gatesift.operators.joins import BROADCAST_BYTES_CONF
from gatesift.operators.networks import collapse_blocks, match_blocks, valid_blocks
from gatesift.operators.reputation import ThreatSources, score_addresses
from gatesift.queries.reputation import collapse_blocklist
from gatesift.reports.policy import suggest_networks
from tests import brute_force
from tests.builders import row_multiset, make_df, rows, settings
from tests.comparison import fetch


def blocks(spark, entries):
    return valid_blocks(make_df(spark, "entry string", entries))


def generate_dense_blocks(rng: random.Random, count: int) -> list[str]:
    """Generate small CIDR blocks at the start, middle and end of IPv4 and IPv6 space, so many nest or are adjacent."""
    entries = []
    for _ in range(count):
        address_cls, bit_width = rng.choice(
            [(ipaddress.IPv4Address, 32), (ipaddress.IPv6Address, 128)]
        )
        base = rng.choice([0, 2 ** (bit_width - 1) - 128, 2**bit_width - 256])
        entries.append(
            f"{address_cls(base + rng.randrange(256))}/{bit_width - rng.choice([0, 0, 0, 1, 1, 2, 4])}"
        )
    return entries


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["broadcast", "shuffled"])
def test_cidr_containment_matches_stdlib(spark, limit):
    rng = random.Random(3)
    entries = [*generate_dense_blocks(rng, 200), "128.0.0.0/1", "::/0"]
    candidate_ips = {entry.split("/")[0] for entry in generate_dense_blocks(rng, 900)}
    expected = Counter(
        (address, block.prefixlen)
        for block in set(map(brute_force.network, entries))
        for address in candidate_ips
        if ipaddress.ip_address(address) in block
    )
    addresses_df = make_df(
        spark, "clientIP string", [*candidate_ips, "junk", " 128.0.0.1", None]
    )
    with settings(
        spark,
        {BROADCAST_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert (
            row_multiset(match_blocks(addresses_df, blocks(spark, entries))) == expected
        )


def test_ipv6_addresses_do_not_match_ipv4_blocks(spark):
    addresses_df = make_df(
        spark, "clientIP string", ["10.0.0.1", "::ffff:10.0.0.1", "a00::"]
    )
    assert rows(match_blocks(addresses_df, blocks(spark, ["10.0.0.0/8"]))) == [
        ("10.0.0.1", 8)
    ]


@pytest.mark.parametrize(
    "entries",
    [
        generate_dense_blocks(random.Random(4), 500),
        ["0.0.0.0/1", "128.0.0.0/2", "192.0.0.0/2", "::/0", "::1"],
        ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4", "10.0.0.0/33", None, ""],
    ],
    ids=["crowded", "everything", "unaligned"],
)
def test_collapse_blocks_matches_stdlib(spark, entries):
    assert sorted(
        rows(collapse_blocks(blocks(spark, entries)))
    ) == brute_force.collapse_cidrs(entries)


def test_blocklist_collapse_is_minimal_and_idempotent(spark, sample_dir):
    actual = sorted(rows(collapse_blocklist(spark, sample_dir)))
    assert actual == brute_force.collapse_cidrs(
        entry for (entry,) in fetch(sample_dir, "SELECT entry FROM feed_lines")
    )
    rerun_df = collapse_blocks(
        blocks(spark, [f"{network}/{prefix_len}" for _, network, prefix_len in actual])
    )
    assert sorted(rows(rerun_df)) == actual


def test_score_counts_each_source_once_and_lists_sources_in_order(spark):
    sources = ThreatSources(
        address_feeds=("Zed", "Abe"), network_feeds=("Wide", "Narrow"), first_party="Us"
    )
    feed_lines = [
        *[
            ("Abe", " 192.0.2.1 "),
            ("Abe", "192.0.2.1"),
            ("Zed", "192.0.2.1"),
            ("Zed", None),
            ("Zed", ""),
        ],
        *[
            ("Wide", "192.0.0.0/8"),
            ("Wide", "192.0.2.0/24"),
            ("Narrow", "192.0.2.1"),
            ("Wide", "2001:db8::/32"),
        ],
        *[
            ("Abe", "2001:db8::1"),
            ("Abe", "198.51.100.0/24"),
            ("Other", "198.51.100.1"),
            ("Abe", "203.0.113.1"),
        ],
    ]
    observed_ips = [
        ("192.0.2.1", True),
        ("2001:DB8:0::1", False),
        ("198.51.100.1", False),
        ("", False),
    ]
    addresses_df = make_df(spark, "clientIP string, is_incident boolean", observed_ips)
    scores_df = score_addresses(
        addresses_df, make_df(spark, "feed string, entry string", feed_lines), sources
    )
    assert sorted(rows(scores_df)) == [
        ("", 0, None),
        ("192.0.2.1", 5, "Zed | Abe | Wide | Narrow | Us"),
        ("198.51.100.1", 0, None),
        ("2001:DB8:0::1", 1, "Wide"),
    ]


def test_threat_sources_reject_duplicate_names():
    with pytest.raises(ValueError):
        ThreatSources(address_feeds=("Same",), network_feeds=("Same",))
