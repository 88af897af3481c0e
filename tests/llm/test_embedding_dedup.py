from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gatesift.llm import queries, tiles
from gatesift.llm.embedding_dedup import (
    cosine_upper_bounds,
    cluster_embeddings,
    quantise,
)
from gatesift.workspace import materialize
from tests.llm.corpus import (
    assert_matches_reference_sql,
    collect_by_id,
    connected_components,
    make_df,
    read_stored_rows,
    with_clashing_columns,
)

VECTOR = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def brute_force(rows):
    unit_vectors = {}
    for vec_id, vector, label in rows:
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors[vec_id] = (
                (label, len(values)),
                values / np.linalg.norm(values),
            )
    edges = [
        (left_id, right_id)
        for (left_id, (left_key, left)), (right_id, (right_key, right)) in combinations(
            unit_vectors.items(), 2
        )
        if left_key == right_key and left @ right >= 0.98
    ]
    return connected_components([row[0] for row in rows], edges)


def summary(clusters_df):
    rows = collect_by_id(clusters_df, "vec_id")
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in rows.items()
    )
    return {
        vec_id: (row["component_id"], row["n_links"]) for vec_id, row in rows.items()
    }


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = np.vstack(
        [rng.normal(size=(200, dimensions)), rng.choice([-1, 1], (100, dimensions))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        np.array(list(cosine_upper_bounds(quantise(vectors), quantise(vectors))))
        - unit_vectors @ unit_vectors.T
    )
    assert 0 <= slack.min() and slack.max() < 0.03


@pytest.mark.parametrize("block", [4096, 25])
def test_clusters_match_brute_force_near_threshold(spark, block):
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=32)
    perturbed = [
        ((centroid + rng.normal(size=32) * 0.16).tolist(), int(rng.integers(2)))
        for _ in range(250)
    ]
    arc_points = [
        ([np.cos(angle), np.sin(angle)], 0) for angle in np.arange(0, 3, 0.15)
    ]
    duplicates = [(centroid.tolist(), label) for label in (0, 0, 0, 1, None, None)]
    scaled = [((centroid * factor).tolist(), 0) for factor in (1e300, 1e-300, -1)]
    invalid = [
        (vector, 0)
        for vector in (None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0])
    ] * 2
    entries = perturbed + arc_points + duplicates + scaled + invalid
    rows = [
        (int(vec_id), *entry)
        for vec_id, entry in zip(rng.permutation(len(entries)) - 50, entries)
    ]
    clusters_df = cluster_embeddings(
        with_clashing_columns(make_df(spark, rows, VECTOR)), vectors_per_block=block
    )
    assert summary(clusters_df) == brute_force(rows)


def test_links_pairs_at_threshold_and_duplicate_rows_but_not_null_ids(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [3.0, 4.0], 0),
        (2, [3.0, 4.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    actual = (
        cluster_embeddings(make_df(spark, rows, VECTOR), threshold=0.6)
        .orderBy("vec_id")
        .collect()
    )
    assert actual == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]


def test_similar_embeddings_matches_brute_force_and_reference_sql(spark, sample_dir):
    rows = [
        tuple(row[name] for name in VECTOR.names)
        for row in read_stored_rows(sample_dir, "embeddings")
    ]
    result_df = queries.similar_embeddings(spark, sample_dir)
    assert summary(result_df) == brute_force(rows)
    assert_matches_reference_sql(result_df, queries.similar_embeddings, sample_dir)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_df(spark, [], VECTOR)).collect() == []


def test_skewed_label_is_balanced_across_tasks(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    materialized, rng = {}, np.random.default_rng(1)
    monkeypatch.setattr(tiles, "materialize", materialize_spy)
    rows = [
        (vec_id, (1 + rng.normal(size=8) / 100).tolist(), 0) for vec_id in range(2000)
    ]
    assert set(summary(cluster_embeddings(make_df(spark, rows, VECTOR))).values()) == {
        (0, 1999)
    }
    rows_per_file = [
        count
        for _, count in materialized["links"]
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert len(rows_per_file) == 8 and max(rows_per_file) < 0.25 * sum(rows_per_file)
