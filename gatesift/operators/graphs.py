"""Graph algorithms on a bipartite edge list of distinct ``member`` and ``hub`` pairs, such as IPs and requested paths.

Two members are adjacent if they share a hub. Member pairs are never enumerated, since a high-degree hub has too many;
every step goes from members to hubs and back, using partial aggregation before the shuffle.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    adaptive_skew_join,
)
from gatesift.workspace import materialize, run_concurrently, scratch_path

# Passes within one query plan reuse the adjacency list shuffles; materializing periodically keeps the plan small.
_PASSES_PER_PLAN = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``member`` and its ``component``, identified by the component's smallest member.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which shorten long chains in a logarithmic number of passes.
    """
    child, parent = F.col("child"), F.col("parent")
    min_member_per_hub = edges.groupBy("hub").agg(F.min("member").alias("parent"))
    links = adaptive_skew_join(edges, min_member_per_hub, ["hub"]).select(
        F.col("member").alias("child"), parent
    )
    links = materialize(links.filter(child != parent).distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    roots = links.select(parent.alias("child"), parent).distinct()
    return links.unionByName(roots).toDF("member", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has degree 1. A child is always larger than its parent."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = links.groupBy("child").agg(F.min("parent")).toDF("parent", "lowest")
    joined = adaptive_skew_join(links, min_parents, ["parent"], "left")
    return joined.select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents = links.groupBy("child").agg(F.min("parent").alias("lowest"))
    joined = adaptive_skew_join(links, min_parents, ["child"])
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``seeds`` with no depth limit and return ``member``, ``hops`` and ``seed``.

    Ties in distance are broken by the smallest seed. The graph is undirected, so a revisited member can only be in
    one of the last two levels, and older levels are never read back during the search. A small frontier is broadcast
    to avoid shuffling the edges; a large one requires a shuffle, after which its hubs are pruned from the edges.
    """
    spark = edges.sparkSession
    levels_path = scratch_path(spark, "levels")
    next_frontier = seeds.select("member", F.col("member").alias("seed")).distinct()
    schema = next_frontier.schema
    previous_frontier = next_frontier.limit(0)
    for hops in count():
        next_frontier.write.parquet(f"{levels_path}/hops={hops}")
        frontier = spark.read.schema(schema).parquet(f"{levels_path}/hops={hops}")
        if frontier.isEmpty():
            break
        hubs = (
            edges.join(broadcast_if_small(frontier), "member")
            .groupBy("hub")
            .agg(F.min("seed").alias("seed"))
        )
        hubs = materialize(hubs, "hubs")
        can_broadcast = fits_broadcast(hubs)
        next_frontier = (
            adaptive_skew_join(
                edges, F.broadcast(hubs) if can_broadcast else hubs, ["hub"]
            )
            .groupBy("member")
            .agg(F.min("seed").alias("seed"))
            .join(frontier.unionByName(previous_frontier), "member", "left_anti")
        )
        previous_frontier = frontier
        if not can_broadcast:
            edges = materialize(
                adaptive_skew_join(edges, hubs, ["hub"], "left_anti"), "edges"
            )
    return spark.read.parquet(levels_path).select(
        "member", F.col("hops").cast("int"), "seed"
    )


def propagate_priors(
    edges: DataFrame,
    priors: DataFrame,
    passes: int,
    prior_weight: float,
    list_size: int = 10_000,
) -> DataFrame:
    """Add ``value`` to ``priors`` (``member``, ``prior``) by iteratively averaging through the hubs.

    In each pass, a hub takes the mean value of its members; then a member takes a weighted average of its prior and
    the mean of its hubs. Node IDs and adjacency lists are built once, so each pass joins lists rather than edges.
    A high-degree node is split into lists of about ``list_size`` neighbours, which are distributed across tasks.
    """
    spark = edges.sparkSession
    members, hubs = run_concurrently(
        spark, (partial(_assign_node_ids, edges, side) for side in ("member", "hub"))
    )
    indexed_edges = materialize(
        edges.join(members, "member").join(hubs, "hub").drop("member", "hub"), "pairs"
    )
    directions = (("member", "hub"), ("hub", "member"))
    to_hubs, to_members = run_concurrently(
        spark,
        (
            partial(_AdjacencyLists, indexed_edges, *sides, list_size)
            for sides in directions
        ),
    )

    node_priors = priors.join(members.withColumnRenamed("member_id", "node"), "member")
    values = node_priors.withColumns(
        {"value": F.col("prior"), "degree": F.col("member_degree")}
    )
    weighted_avg = prior_weight * F.col("prior") + (1 - prior_weight) * F.col("value")
    for iteration in range(1, passes + 1):
        values = node_priors.join(
            to_members.average(to_hubs.average(values)), "node"
        ).withColumn("value", weighted_avg)
        if iteration % _PASSES_PER_PLAN == 0:
            values = materialize(values, "values")
    return values.select(*priors.columns, "value")


def _assign_node_ids(edges: DataFrame, side: str) -> DataFrame:
    """Return one side's nodes with their degree and a unique ID. Sorting first keeps IDs stable across task retries."""
    nodes = (
        edges.groupBy(side)
        .agg(F.count("*").alias(f"{side}_degree"))
        .sortWithinPartitions(side)
    )
    return materialize(
        nodes.withColumn(f"{side}_id", F.monotonically_increasing_id()), "nodes"
    )


class _AdjacencyLists:
    """Materialized adjacency lists from one side of the bipartite graph to the other."""

    def __init__(
        self, edges: DataFrame, side: str, target_side: str, list_size: int
    ) -> None:
        self._list_size = list_size
        part = F.pmod(
            F.xxhash64(f"{target_side}_id"), self._parts(f"{side}_degree")
        ).alias("part")
        lists = edges.groupBy(F.col(f"{side}_id").alias("node"), part).agg(
            F.collect_list(f"{target_side}_id").alias("to")
        )
        self._lists = materialize(lists, "neighbours")

    def average(self, values: DataFrame) -> DataFrame:
        """Average each target node's neighbour values. Input and output have ``node``, ``value`` and ``degree``."""
        replicated = values.withColumn(
            "part", F.explode(F.sequence(F.lit(0), self._parts("degree") - 1))
        )
        messages = replicated.join(self._lists.hint("merge"), ["node", "part"]).select(
            F.explode("to").alias("node"), "value"
        )
        return messages.groupBy("node").agg(
            F.avg("value").alias("value"), F.count("*").alias("degree")
        )

    def _parts(self, degree_col: str) -> Column:
        return F.ceil(F.col(degree_col) / self._list_size)
