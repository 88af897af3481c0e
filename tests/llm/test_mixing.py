import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatesift.llm import queries
from gatesift.llm.mixing import (
    MixConfig,
    mix,
    permute,
    plan_mix,
    allocate_shard_blocks,
    compute_source_targets,
)
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)

RECIPE = MixConfig(
    {"a": 1, "b": 3, None: 2},
    volume=1.0,
    max_epochs=2,
    block_words=50,
    blocks_per_shard=20,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(["a", "b", None, "unwanted"], [6, 2, 3, 1], k=600)
    return [
        (doc_id, random_text(rng, rng.randint(1, 40)), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_excess_is_redistributed_until_no_source_exceeds_epoch_limit():
    sizes = np.array([10, 100, 1000, 0, 90])
    weights = np.array([5.0, 2, 1, 5, 0])
    assert compute_source_targets(sizes, weights, 0.5, 2).tolist() == [
        20,
        200,
        380,
        0,
        0,
    ]
    assert compute_source_targets(sizes, weights, 3, 2).tolist() == [
        20,
        200,
        2000,
        0,
        0,
    ]


def test_allocation_assigns_each_block_once_and_balances_shards():
    quotas = np.array([700, 0, 1, 302])
    offsets, counts = np.array(
        [allocate_shard_blocks(quotas, 13, shard, 0) for shard in range(13)]
    ).swapaxes(0, 1)
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {77, 78}
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_allocation_is_hypergeometric():
    samples = [
        allocate_shard_blocks(np.array([300, 700]), 10, 6, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(30, abs=0.4)
    assert np.var(samples) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


@pytest.mark.parametrize("limit", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(limit):
    first, second = (
        permute(np.arange(limit), np.full(limit, limit), np.full(limit, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(limit))
    assert (
        limit < 1000
        or np.abs(np.triu(np.corrcoef([first, second, range(limit)]), 1)).max() < 0.1
    )


def test_mix_meets_targets_and_shuffles_shards_with_edge_case_rows(spark, rows):
    edge_cases = [
        (None, "no id", None, "b"),
        (None, "none either", None, "b"),
        (700, None, None, "b"),
        (701, " ", None, "b"),
    ]
    input_rows = rows + edge_cases + [(702, "the same row", None, "b")] * 2
    mixed_df = mix(with_clashing_columns(make_df(spark, input_rows)), RECIPE)
    output_rows = (
        mixed_df.withColumn("partition", F.spark_partition_id()).toArrow().to_pylist()
    )

    input_words, output_words = Counter(), Counter()
    for _, text, _, source in input_rows:
        input_words[source] += len(split_words(text))
    for row in output_rows:
        output_words[row["source"]] += len(split_words(row["text"]))
    remaining_words = input_words.total() - 2 * input_words["b"]
    assert output_words == pytest.approx(
        {
            "a": remaining_words / 3,
            "b": 2 * input_words["b"],
            None: remaining_words * 2 / 3,
        },
        abs=20,
    )
    id_counts = Counter(row["doc_id"] for row in output_rows)
    assert (
        id_counts.pop(None),
        id_counts.pop(702),
        id_counts[700],
        id_counts[701],
        max(id_counts.values()),
    ) == (4, 4, 0, 0, 2)

    shards = defaultdict(list)
    for row in output_rows:
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(13)) and output_rows[0]["size"] == "extra"
    for shard in shards.values():
        assert (
            len({row["partition"] for row in shard}) == 1
            and len({row["source"] for row in shard}) > 1
        )
        assert [row["position"] for row in shard] == sorted(
            row["position"] for row in shard
        )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, rows):
    baseline = set(plan_mix(make_df(spark, rows), RECIPE).collect())
    assert baseline == set(
        plan_mix(make_df(spark, rows[::-1]).repartition(3), RECIPE).collect()
    )
    assert baseline != set(
        plan_mix(make_df(spark, rows), replace(RECIPE, seed=1)).collect()
    )


def test_long_text_is_not_truncated_and_empty_corpus_returns_no_rows(spark):
    text = random_text(random.Random(1), 200_000)
    assert [row.text for row in mix(make_df(spark, [(1, text)]), RECIPE).collect()] == [
        text
    ]
    assert (
        mix(make_df(spark, [(1, None)]), RECIPE).collect()
        == mix(make_df(spark, []), RECIPE).collect()
        == []
    )


def test_summarise_source_mix_accounts_for_every_document(spark, sample_dir):
    rows_by_id = collect_by_id(queries.summarise_source_mix(spark, sample_dir))
    rows_by_source = defaultdict(list)
    for row in read_stored_rows(sample_dir, "documents"):
        assert rows_by_id[row["doc_id"]]["size"] == len(split_words(row["text"]))
        rows_by_source[row["source"]].append(rows_by_id[row["doc_id"]])
    for source_rows in rows_by_source.values():
        sizes, sampled_words = (
            np.array([row[column] for row in source_rows])
            for column in ("size", "taken")
        )
        assert (sampled_words <= 2 * sizes).all() and source_rows[0][
            "source_size"
        ] == sizes.sum()
        assert abs(sampled_words.sum() - source_rows[0]["target"]) <= sizes.max() / 2
    total_words = sum(row["size"] for row in rows_by_id.values())
    assert sum(
        source_rows[0]["target"] for source_rows in rows_by_source.values()
    ) == pytest.approx(1.5 * total_words)
