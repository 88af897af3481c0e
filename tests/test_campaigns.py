import random
from fractions import Fraction

import pytest

from gatesift.operators.graphs import (
    connected_components,
    find_nearest_seeds,
    propagate_priors,
)
from gatesift.operators.similarity import similar_sets
from tests import brute_force
from tests.builders import make_df, rows

RANDOM_VISITS = "-- with: random_visits\nSELECT clientIP, path FROM random_visits"
ATTACKERS = "-- with: alerts\nSELECT DISTINCT src_ip FROM alerts"


def graph(spark, edges):
    return make_df(spark, "member string, hub string", edges)


def chain_edges(members: list[str], hub_prefix: str) -> set[tuple]:
    return {
        (member, f"{hub_prefix}{index + offset}")
        for index, member in enumerate(members)
        for offset in (0, 1)
    }


@pytest.fixture(scope="module")
def tangle() -> set[tuple]:
    rng = random.Random(12)
    sparse_edges = {
        (f"m{rng.randrange(150)}", f"h{rng.randrange(120)}") for _ in range(150)
    }
    return (
        sparse_edges
        | {(f"m{n}", "popular") for n in range(100, 300)}
        | {("", "odd"), ("🦊", "odd"), ("alone", "own")}
    )


def test_connected_components_handles_long_chains_in_any_order(spark, tangle):
    shuffled_members = random.Random(13).sample([f"s{n}" for n in range(200)], 200)
    edges = (
        tangle
        | chain_edges(shuffled_members, "a")
        | chain_edges([f"t{n:03}" for n in range(130)], "b")
    )
    assert sorted(rows(connected_components(graph(spark, edges)))) == sorted(
        brute_force.components(edges).items()
    )


def test_finds_nearest_seed_and_breaks_ties_by_smallest_id(spark, tangle):
    edges = tangle | chain_edges(list("zabcdey"), "c")
    seeds = ["m299", "m120", "z", "y", "never seen"]
    actual = rows(
        find_nearest_seeds(
            graph(spark, edges), make_df(spark, "member string", seeds * 2)
        )
    )
    assert sorted(actual) == sorted(
        (member, *nearest)
        for member, nearest in brute_force.nearest_seeds(edges, seeds).items()
    )


def test_propagation_is_independent_of_adjacency_list_chunking(spark, tangle):
    priors = {member: len(member) % 3 / 2 for member, _ in tangle}
    priors_df = make_df(
        spark, "member string, prior double", [*priors.items(), ("no edges", 1.0)]
    )
    result_df = propagate_priors(
        graph(spark, tangle), priors_df, passes=3, prior_weight=0.5, list_size=2
    )
    assert dict(rows(result_df, "member", "value")) == pytest.approx(
        brute_force.propagate_scores(tangle, priors, 3)
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets_matches_brute_force(spark, threshold):
    rng, items = random.Random(14), set()
    for group in range(25):
        base_items = rng.sample(range(70), rng.choice([3, 4, 5, 10, 20, 45]))
        for variant in range(8):
            variant_items = base_items[rng.randrange(3) :] + rng.sample(
                range(70), rng.randrange(3)
            )
            items |= {(f"{group}-{variant}", f"/{item}") for item in variant_items}
    pairs_df = similar_sets(
        make_df(spark, "owner string, item string", items), threshold, min_size=4
    )
    assert sorted(rows(pairs_df)) == brute_force.similar_pairs(items, threshold, 4)


def test_sets_with_only_frequent_items_are_compared_in_tiles(spark):
    rng = random.Random(15)
    items = {
        (f"o{owner}", f"/{item}")
        for owner in range(1700)
        for item in rng.sample(range(22), 16)
    }
    pairs_df = similar_sets(
        make_df(spark, "owner string, item string", items), Fraction(4, 5)
    )
    assert sorted(rows(pairs_df)) == brute_force.similar_pairs(items, Fraction(4, 5), 1)
