"""An exact set-similarity self-join. Sets stay in long format throughout, so no set has to fit in one task."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.operators.joins import get_shuffle_partitions, adaptive_skew_join
from gatesift.operators.scans import with_range_slices, with_preceding_sum
from gatesift.workspace import materialize

_ROWS_PER_TILE = 1_000


def similar_sets(items: DataFrame, threshold: Fraction, min_size: int = 1) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``items`` is a materialized table of distinct ``owner`` and ``item`` pairs. The result has ``owner_a`` (the
    smaller), ``owner_b``, ``shared`` and ``jaccard``. Identical sets are deduplicated first, so each distinct set is
    compared only once, and matches are expanded back to owner pairs at the end.
    """
    owners = materialize(_group_identical_sets(items, min_size), "kits")
    distinct_sets = owners.filter(F.col("owner") == F.col("kit"))
    set_items = materialize(
        items.join(distinct_sets, "owner").select("kit", "size", "item"), "contents"
    )
    exact_matches = distinct_sets.filter(F.col("owners") > 1).select(
        F.col("kit").alias("kit_a"),
        F.col("kit").alias("kit_b"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("jaccard"),
    )
    near_matches = _verify_candidate_pairs(
        _generate_candidate_pairs(set_items, threshold), set_items, threshold
    )
    return _expand_to_owner_pairs(near_matches.unionByName(exact_matches), owners)


def _group_identical_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set ``size``, set ID (``kit``, the set's smallest owner) and owner count (``owners``)."""
    digest = F.sha2(F.col("item").cast("string"), 256)
    hash_words = (
        F.conv(digest.substr(start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16, 31, 46)
    )
    signatures = (
        items.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.array(*(F.sum(word) for word in hash_words)).alias("signature"),
        )
        .filter(F.col("size") >= min_size)
    )
    distinct_sets = signatures.groupBy("size", "signature").agg(
        F.min("owner").alias("kit"), F.count("*").alias("owners")
    )
    return adaptive_skew_join(signatures, distinct_sets, ["size", "signature"]).drop(
        "signature"
    )


def _suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
    )


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator


def _generate_candidate_pairs(set_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate set pairs using the prefix, size and positional filters of Xiao et al. (WWW 2008).

    With items sorted by ascending frequency, two similar sets must share an item in their prefixes. Frequent items
    sort last and so generate no candidates. The filters produce no false negatives.
    """
    item_counts = set_items.groupBy("item").agg(F.count("*").alias("kits"))
    frequency_order = ["kits", "item"]
    sliced = with_range_slices(
        adaptive_skew_join(set_items, item_counts, ["item"]), ["kit"], frequency_order
    )
    size = F.col("size")
    remaining = F.col("remaining")
    prefixes = materialize(
        with_preceding_sum(sliced, ["kit"], frequency_order, F.lit(1), "before")
        .select(
            "item", "kit", size, (size - F.col("before")).alias("remaining"), "kits"
        )
        .filter(_meets_ratio(remaining, threshold, size) & (F.col("kits") > 1)),
        "prefixes",
    )
    # Salt the self-join with a tile ID so that an item in many prefixes is distributed across tasks.
    num_tiles = F.least(
        F.ceil(F.col("kits") / _ROWS_PER_TILE), F.lit(get_shuffle_partitions(set_items))
    )
    min_overlap_ratio = threshold / (1 + threshold)
    smaller = prefixes.filter(_meets_ratio(remaining, 2 * min_overlap_ratio, size))
    smaller = smaller.withColumn("tile", F.pmod(F.xxhash64("kit"), num_tiles))
    larger = prefixes.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    return (
        _suffix_columns(smaller, "a", "item", "tile")
        .join(_suffix_columns(larger, "b", "item", "tile"), ["item", "tile"])
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("kit_a") < F.col("kit_b")))
        )
        .filter(
            _meets_ratio(
                F.least("remaining_a", "remaining_b"),
                min_overlap_ratio,
                size_a + size_b,
            )
        )
        .select("kit_a", "kit_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, set_items: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = F.col("shared")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    return (
        candidates.join(_suffix_columns(set_items, "a", "item"), "kit_a")
        .join(_suffix_columns(set_items, "b", "item"), ["kit_b", "item"])
        .groupBy("kit_a", "kit_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_ratio(intersection_size, threshold, union_size))
        .select(
            "kit_a",
            "kit_b",
            intersection_size,
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, repartitioning by owner to avoid skew from sets with many owners."""
    set_owners = owners.select("kit", "owner")
    a, b = F.col("owner_a"), F.col("owner_b")
    return (
        set_pairs.join(_suffix_columns(set_owners, "a"), "kit_a")
        .repartition(get_shuffle_partitions(owners), "owner_a")
        .join(_suffix_columns(set_owners, "b"), "kit_b")
        .filter((F.col("kit_a") != F.col("kit_b")) | (a < b))
        .select(
            F.least(a, b).alias("owner_a"),
            F.greatest(a, b).alias("owner_b"),
            "shared",
            "jaccard",
        )
    )
