"""Brute-force reference implementations of the algorithms in plain Python."""

import ipaddress
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from fractions import Fraction
from itertools import combinations
from statistics import fmean


def group_pairs(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def nearest_seeds(edges: set[tuple], seeds: Iterable) -> dict:
    """Map each reachable member to ``(hops, nearest seed)`` using BFS, breaking ties by smallest seed."""
    hubs_by_member = group_pairs(edges)
    members_by_hub = group_pairs(edge[::-1] for edge in edges)
    visited = {seed: (0, seed) for seed in seeds}
    frontier = dict(visited)
    while frontier:
        candidates_by_member = group_pairs(
            (neighbor, (hops + 1, seed))
            for member, (hops, seed) in frontier.items()
            for hub in hubs_by_member[member]
            for neighbor in members_by_hub[hub] - visited.keys()
        )
        frontier = {
            member: min(candidates)
            for member, candidates in candidates_by_member.items()
        }
        visited |= frontier
    return visited


def components(edges: set[tuple]) -> dict:
    """Map each member to the smallest member of its connected component, omitting singletons."""
    labels = {}
    for member in sorted({member for member, _ in edges}):
        if (
            member not in labels
            and len(component := nearest_seeds(edges, [member])) > 1
        ):
            labels |= dict.fromkeys(component, member)
    return labels


def propagate_scores(edges: set[tuple], priors: dict, iterations: int) -> dict:
    hubs_by_member = group_pairs(edges)
    members_by_hub = group_pairs(edge[::-1] for edge in edges)
    scores = priors
    for _ in range(iterations):
        hub_scores = {
            hub: fmean(scores[member] for member in members)
            for hub, members in members_by_hub.items()
        }
        scores = {
            member: (priors[member] + fmean(hub_scores[hub] for hub in hubs)) / 2
            for member, hubs in hubs_by_member.items()
        }
    return scores


def similar_pairs(
    items: Iterable[tuple], threshold: Fraction, min_size: int
) -> list[tuple]:
    sets = sorted(
        (key, item_set)
        for key, item_set in group_pairs(items).items()
        if len(item_set) >= min_size
    )
    return [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sets, 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]


def network(entry: str | None):
    """Parse a feed entry as an IP network, returning ``None`` if it is invalid."""
    try:
        return ipaddress.ip_network((entry or "").strip(" "), strict=False)
    except ValueError:
        return None


def collapse_cidrs(entries: Iterable[str | None]) -> list[tuple]:
    def format_address(address) -> str:
        return (
            str(address)
            if address.version == 4
            else ":".join(re.findall("....", f"{address:x}"))
        )

    cidrs = list(filter(None, map(network, entries)))
    return sorted(
        (ip_version, format_address(cidr.network_address), cidr.prefixlen)
        for ip_version in (4, 6)
        for cidr in ipaddress.collapse_addresses(
            cidr for cidr in cidrs if cidr.version == ip_version
        )
    )


def parsed(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def parse_records(body: str) -> list[dict]:
    document = parsed(body)
    if isinstance(document, dict):
        return [document]
    candidates = (
        document if isinstance(document, list) else map(parsed, body.split("\n"))
    )
    return [record for record in candidates if isinstance(record, dict)]


def cast_field(record: dict, name: str):
    """Cast a raw record field to the type the readers are expected to produce."""
    value = record.get(name)
    if name == "edgeResponseStatus":
        return int(value) if re.fullmatch(r"\d{1,9}", str(value)) else None
    if name == "datetime":
        return (
            datetime.fromisoformat(value)
            if re.search(r"T.*(Z|[+-]\d\d:\d\d)$", str(value))
            else None
        )
    if name == "is_tor_relay":
        return value if isinstance(value, bool) else None
    return None if value is None else str(value)
