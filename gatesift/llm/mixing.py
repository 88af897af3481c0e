"""Weighted source mixing, with shard assignment by a tree of multivariate hypergeometric samples.

Each source's documents are put in a seeded random order and repeated as needed to reach its target word count. This
sequence is split into blocks, and the block count is the source's exact quota. The root of a binary tree holds all
quotas, and each node allocates a multivariate hypergeometric sample of its quotas to the left half of its shards.
This is equivalent to a uniform shuffle of all blocks, but each shard computes its allocation independently by
traversing the tree from the root. A shard then takes the corresponding range from a permutation of each source's
blocks and shuffles their documents locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.llm.batches import concat_ranges
from gatesift.llm.words import WORD_PATTERN, extend_hashes
from gatesift.operators.joins import broadcast_if_small
from gatesift.operators.scans import SLICE_COL, with_preceding_sum
from gatesift.workspace import materialize

# Capped because every tree node stores one count per source.
MAX_SOURCES = 200_000

# The hypergeometric sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000
_DOCUMENTS_PER_SLICE = 1_000_000
_MIN_SLICE_BITS = 8
_FEISTEL_ROUNDS = 6

# A mapping from source to weight (missing sources default to 0), or a function from the sorted sources to weights.
Weights = Mapping[str | None, float] | Callable[[list], Sequence[float]]


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus size, split by ``weights``, up to ``max_epochs`` per source."""

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    blocks_per_shard: int = 512
    seed: int = 0


def compute_source_targets(
    sizes: np.ndarray, weights: np.ndarray, volume: float, max_epochs: float
) -> np.ndarray:
    """Compute target word counts per source, iteratively redistributing capped sources' shortfall by weight."""
    if (
        not np.isfinite(weights).all()
        or (weights < 0).any()
        or volume < 0
        or max_epochs < 0
    ):
        raise ValueError(
            "weights, volume and max_epochs must be finite and not negative"
        )
    limits = np.where(weights > 0, max_epochs * sizes, 0.0)
    is_capped = limits == 0
    while not is_capped.all():
        targets = (
            (volume * sizes.sum() - limits[is_capped].sum())
            * weights
            / weights[~is_capped].sum()
        )
        if (targets[~is_capped] <= limits[~is_capped]).all():
            return np.where(is_capped, limits, targets)
        is_capped |= targets > limits
    return limits


def allocate_shard_blocks(
    quotas: np.ndarray, shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards and to this shard.

    Each node's sample is seeded by its position in the tree, so the split is identical for all shards under that
    node and across task retries.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = middle * total_blocks // shards - low * total_blocks // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard_id < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute(indices: np.ndarray, limits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(limit)`` without materializing the permutation.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    indices = indices.astype(np.uint64)
    limits = limits.astype(np.uint64)
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = indices[pending] >> bits
        right = indices[pending] & mask
        for round_index in np.arange(_FEISTEL_ROUNDS, dtype=np.uint64):
            round_hash = extend_hashes(
                extend_hashes(right + keys[pending], round_index), round_index
            )
            left, right = right, left ^ (round_hash & mask)
        indices[pending] = left << bits | right
        pending = pending[indices[pending] >= limits[pending]]
    return indices.astype(np.int64)


def _assign_blocks_to_shards(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id in batch["id"].to_pylist():
            offsets, counts = allocate_shard_blocks(quotas, shards, shard_id, seed)
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            keys = extend_hashes(
                extend_hashes(source_ids.astype(np.uint64), np.uint64(seed)),
                np.uint64(0),
            )
            block_ids = permute(
                concat_ranges(offsets, counts), quotas[source_ids], keys
            )
            yield pa.record_batch(
                [source_ids, block_ids, np.full(len(block_ids), shard_id)],
                ["source_number", "block", "shard"],
            )


def _document_key() -> Column:
    """Build a composite key that identifies a document even when IDs are null or duplicated."""
    return F.struct(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
    )


def _collect_source_stats(sizes_df: DataFrame, config: MixConfig) -> pa.Table:
    """Collect ``name``, ``documents``, ``source_size``, ``target`` and ``source_number`` per source, sorted by name."""
    total_words = F.sum(F.col("size") * F.col("copies")).alias("source_size")
    totals_df = sizes_df.groupBy(F.col("document.source").alias("name")).agg(
        F.count("*").alias("documents"), total_words
    )
    source_stats = totals_df.limit(MAX_SOURCES + 1).toArrow().sort_by("name")
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    names = source_stats["name"].to_pylist()
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    sizes = source_stats["source_size"].to_numpy()
    targets = compute_source_targets(
        sizes, np.array(weights, float), config.volume, config.max_epochs
    )
    return source_stats.append_column("target", [targets]).append_column(
        "source_number", [np.arange(len(names))]
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute shard assignments for documents (``doc_id``, ``source``, ``text``) without shuffling their text.

    The plan has one row each time a ``document`` (a struct of its ID, source and text hash) is sampled, with the
    zero-based ``epoch``, the ``shard``, and a ``position`` sort key within the shard. An unsampled document has one
    row with these columns null. Every row also has the document's ``size`` in words, ``copies``, ``source_size`` and
    ``target``.

    Documents are never split, so a source misses its target by at most half a document. Null or blank texts have
    size 0 and are not sampled. Null sources and IDs are treated as ordinary values. Rows that are identical in all
    three input columns are ``copies``: each counts towards the target, and they are assigned together. Other columns
    are ignored, and empty input produces an empty plan. The plan depends only on the rows and the config, not on row
    order or partitioning.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes_df = docs.groupBy(
        _document_key().alias("document"), word_count.alias("size")
    ).agg(F.count("*").alias("copies"))
    sizes_df = materialize(sizes_df, "sizes")
    source_stats = _collect_source_stats(sizes_df, config)

    targets = source_stats["target"].to_numpy()
    block_words = max(config.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    num_shards = math.ceil(quotas.sum() / config.blocks_per_shard)
    assign_blocks = partial(_assign_blocks_to_shards, quotas, num_shards, config.seed)
    assignments_df = spark.range(num_shards).mapInArrow(
        assign_blocks, "source_number long, block long, shard long"
    )

    offsets_df = _with_shuffled_offsets(sizes_df, source_stats, config.seed)
    num_epochs = F.ceil(
        F.try_divide(F.col("target") - F.col("middle"), "source_size")
    ).cast("int")
    sampled_epochs = F.when(
        (F.col("size") > 0) & (num_epochs > 0), F.sequence(F.lit(0), num_epochs - 1)
    )
    block_id = F.floor(
        (F.col("epoch") * F.col("source_size") + F.col("middle")) / block_words
    )
    # Salt unsampled documents with negative block IDs, which match no shard and avoid join skew.
    salted_block_id = F.col("draw").bitwiseOR(-(2**63))
    position = F.when(F.col("shard").isNotNull(), F.xxhash64("draw", "epoch", "shard"))
    return (
        offsets_df.withColumn("epoch", F.explode_outer(sampled_epochs))
        .withColumn("block", F.coalesce(block_id, salted_block_id))
        .join(assignments_df.hint("merge"), ["source_number", "block"], "left")
        .select(
            "document",
            "size",
            "copies",
            "source_size",
            "target",
            "epoch",
            "shard",
            position.alias("position"),
        )
    )


def _with_shuffled_offsets(
    sizes_df: DataFrame, source_stats: pa.Table, seed: int
) -> DataFrame:
    """Add source statistics, a seeded sort key (``draw``), and each document's midpoint in that order (``middle``).

    The running sum is partitioned by the leading bits of the sort key, so a large source is spread across tasks.
    """
    max_doc_count = max(source_stats["documents"].to_pylist(), default=0)
    slice_bits = max(
        _MIN_SLICE_BITS, (max_doc_count // _DOCUMENTS_PER_SLICE).bit_length()
    )
    source_stats_df = F.broadcast(sizes_df.sparkSession.createDataFrame(source_stats))
    sliced_df = (
        sizes_df.join(
            source_stats_df, F.col("document.source").eqNullSafe(F.col("name"))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "document"))
        .withColumn(SLICE_COL, F.shiftright("draw", 64 - slice_bits))
    )
    total_words = F.col("size") * F.col("copies")
    offsets_df = with_preceding_sum(
        sliced_df, ["source_number"], ["draw", "document"], total_words, "before"
    )
    return offsets_df.withColumn("middle", F.col("before") + total_words / 2)


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, once per epoch, with each shard randomly ordered in one partition.

    Adds ``epoch``, ``shard`` and ``position``, overwriting any columns with those names. Other columns are preserved.
    """
    plan_cols = ("epoch", "shard", "position")
    plan_df = materialize(
        plan_mix(docs, config)
        .filter(F.col("shard").isNotNull())
        .select("document", *plan_cols),
        "places",
    )
    keyed_df = docs.drop(*plan_cols).select(
        F.struct("*").alias("row"), _document_key().alias("document")
    )
    assigned_df = keyed_df.join(broadcast_if_small(plan_df), "document").select(
        "row.*", *plan_cols
    )
    return assigned_df.repartition("shard").sortWithinPartitions("shard", "position")
