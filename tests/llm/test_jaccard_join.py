import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gatesift.llm import jaccard_join, prefix_tree, queries
from gatesift.llm.batches import lengths_to_offsets
from gatesift.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from gatesift.llm.shingles import count_unshared_shingles
from gatesift.llm.tiles import link_within_groups
from tests.llm.corpus import (
    ascii_lower,
    assert_matches_reference_sql,
    collect_by_id,
    connected_components,
    apply_random_edits,
    make_df,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)


def shingles(text, width=5):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width=5, percent=75):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[left], shingle_sets[right])
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), *component)
        for doc_id, component in connected_components(list(shingle_sets), edges).items()
    }


def summary(clusters_df):
    return {
        doc_id: (row["n_shingles"], row["component_id"], row["n_links"])
        for doc_id, row in collect_by_id(clusters_df).items()
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)),
        *(f"{passage} {random_text(rng, rng.randint(1, 30))}" for _ in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)),
        *(random_text(rng, 50) for _ in range(20)),
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 300),
        *(
            None,
            None,
            "",
            " \n\t",
            "One",
            "one",
            "ONE\n",
            "one two",
            "É",
            "é",
            "x\N{NO-BREAK SPACE}y",
            "x y",
        ),
        *("c d e f g h i", "c d e f g h i j", "c d e f g h i j k l"),
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(5, 75, 2048), (5, 75, 16), (2, 50, 40)]
)
def test_clusters_and_link_counts_match_brute_force(spark, rows, width, percent, block):
    clusters_df = cluster_by_jaccard(
        with_clashing_columns(make_df(spark, rows)), width, percent / 100, block
    )
    assert summary(clusters_df) == brute_force(rows, width, percent)


def test_similar_documents_matches_brute_force_and_reference_sql(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    result_df = queries.similar_documents(spark, sample_dir)
    assert summary(result_df) == brute_force(rows)
    assert_matches_reference_sql(result_df, queries.similar_documents, sample_dir)


def test_templated_documents_are_collapsed_before_comparison(spark, monkeypatch):
    def spy_link_within_groups(items_df, *args):
        input_counts.append(items_df.count())
        return link_within_groups(items_df, *args)

    template = random_text(random.Random(4), 100)
    input_counts = []
    monkeypatch.setattr(jaccard_join, "link_within_groups", spy_link_within_groups)
    actual = summary(
        cluster_by_jaccard(
            make_df(
                spark,
                [(number, f"{template} number {number}") for number in range(5000)],
            )
        )
    )
    assert set(actual.values()) == {(98, 0, 4999)} and input_counts == [1]


def test_unshared_shingles_are_counted_across_buckets(spark, rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    expected = Counter(
        doc_id
        for doc_id, doc_shingles in shingle_sets.items()
        for shingle in doc_shingles
        if doc_freq[shingle] == 1
    )
    assert (
        dict(
            count_unshared_shingles(
                make_df(spark, rows), 5, doc_freq.total(), per_bucket=3000
            ).collect()
        )
        == expected
    )


def test_prefix_tree_search_is_exact_with_short_edges_and_batched_probes(monkeypatch):
    monkeypatch.setattr(prefix_tree, "_EDGE_TOKENS", 2)
    monkeypatch.setattr(prefix_tree, "_TABLE_CELLS", 100)
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 5, 10)
    can_start_match = rng.random(10) < 0.7
    paths = [np.flatnonzero(rng.random(10) < 0.7) for _ in range(80)]
    sizes = np.array([weights[path].sum() + rng.integers(3) for path in paths])
    sets = prefix_tree.Sets(
        np.concatenate(paths), lengths_to_offsets([len(path) for path in paths]), sizes
    )

    def is_match(left, right):
        shared_tokens = np.intersect1d(paths[left], paths[right])
        return (
            7 * weights[shared_tokens].sum() >= 3 * (sizes[left] + sizes[right])
            and can_start_match[shared_tokens[0]]
        )

    actual = prefix_tree.find_similar_sets(
        sets, sets, weights, can_start_match, Fraction(3, 4)
    )
    expected = [
        (left, right)
        for left in range(80)
        for right in range(80)
        if is_match(left, right)
    ]
    assert (
        sorted((row, match) for row, matches in actual for match in matches) == expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (8, "one"),
        (8, "another"),
        (None, text),
        (1, None),
        (2, ""),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 8, None, 1, 2]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(make_df(spark, [])).collect() == []
