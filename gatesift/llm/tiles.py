"""Find links (matching pairs) and connected components within groups of any size, without materialising the pairs.

Each group is partitioned into blocks of bounded size, and each pair of blocks is a tile processed by one task. A tile
emits only per-item link counts and a spanning forest, so its output is linear in its items rather than quadratic.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.operators.graphs import connected_components
from gatesift.operators.joins import (
    broadcast_if_small,
    get_shuffle_partitions,
    adaptive_skew_join,
)
from gatesift.workspace import materialize

# Below this block size, shuffling a tile costs more than matching it.
_MIN_BLOCK_ROWS = 64

# Takes two blocks and yields (left row index, matching right row indices), with no duplicate pairs.
BlockMatcher = Callable[[pa.Table, pa.Table], Iterator[tuple[int, np.ndarray]]]


def link_within_groups(
    items: DataFrame,
    group_cols: Sequence[str],
    row_weight: Column,
    matcher: BlockMatcher,
) -> DataFrame:
    """Return ``id``, ``links`` and ``component`` (the smallest reachable id) for every item with at least one link.

    ``items`` must be materialised. Each row has an ``id`` and the number of ``copies`` it represents; a link to the
    row counts that many times. ``row_weight`` is the fraction of a block that the row occupies. An item may belong to
    several groups, provided that ``matcher`` reports each pair in only one.
    """
    # Assign a group's tiles to partitions round-robin. Hashing would overload some partitions and leave others empty.
    num_partitions = get_shuffle_partitions(items)
    tile_index = F.shiftright(F.col("high") * (F.col("high") + 1), 1) + F.col("low")
    tiles = (
        adaptive_skew_join(
            items, _compute_block_counts(items, group_cols, row_weight), group_cols
        )
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
        .withColumn(
            "task", F.pmod(F.hash(*group_cols) + tile_index, num_partitions).cast("int")
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", *group_cols, "low", "high")
    )
    matches = tiles.applyInArrow(
        lambda tile: _match_tile(matcher, tile), "id long, links long, root long"
    )
    matches = materialize(matches, "links")
    components = connected_components(
        matches.select(F.col("id").alias("member"), F.col("root").alias("hub"))
    )
    return (
        matches.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components.toDF("id", "component"), "id")
    )


def _compute_block_counts(
    items: DataFrame, group_cols: Sequence[str], row_weight: Column
) -> DataFrame:
    """Compute ``blocks`` for each multi-row group: enough for a tile to fit in one task and to balance the load.

    A group's number of tiles is proportional to its share of all pairs (Okcan and Riedewald, "Processing
    Theta-Joins using MapReduce", 2011).
    """
    num_rows = F.col("rows")
    group_sizes = items.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), F.ceil(F.sum(row_weight)).alias("to_fit")
    )
    group_sizes = materialize(group_sizes.filter(num_rows > 1), "groups")
    total_pairs = group_sizes.agg(F.sum(num_rows**2 / 2)).first()[0] or 1
    blocks_for_parallelism = F.ceil(
        num_rows
        / max(_MIN_BLOCK_ROWS, math.sqrt(total_pairs / get_shuffle_partitions(items)))
    )
    return broadcast_if_small(
        group_sizes.select(
            *group_cols,
            F.least(num_rows, F.greatest("to_fit", blocks_for_parallelism)).alias(
                "blocks"
            )
        )
    )


def _match_tile(matcher: BlockMatcher, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    left_end = np.searchsorted(blocks, tile["low"][0].as_py(), "right")
    right_start = np.searchsorted(blocks, tile["high"][0].as_py(), "left")
    link_counts = np.zeros(len(tile), np.int64)
    roots = ids.copy()
    if left_end > 0 and right_start < len(tile):
        for row, neighbours in matcher(tile[:left_end], tile[right_start:]):
            neighbours = neighbours[neighbours + right_start > row] + right_start
            link_counts[row] += copies[neighbours].sum()
            link_counts[neighbours] += copies[row]
            if (roots[neighbours] != roots[row]).any():
                roots_to_merge = np.append(roots[neighbours], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
