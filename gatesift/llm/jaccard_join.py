"""An exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

1. Documents with identical shingle sets are deduplicated, keeping a count of copies.
2. Documents that share too few shingles with the rest of the corpus cannot match and are pruned. This removes most.
3. The remaining shingles are ordered globally, rarest first. Those that occur in exactly the same documents are
   merged into one weighted token, so a shared passage costs about as much as a single shingle.
4. Similar sets with the same tokens and size, such as instances of one template, collapse into one path with a count.
5. Prefix filtering: two similar sets must share a prefix token, so each path is routed to its prefix tokens' cells.
   A token's cell is keyed by the smallest id of a document containing it, so near-duplicates need only a few cells.
6. In each tile of a cell, one block is indexed in a prefix tree and the other probes it (``prefix_tree``).

Shingles are compared by 64-bit hashes and whole sets and paths by 128-bit hashes. Nothing is sampled or capped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    sanitize_text,
    with_arrow_columns,
)
from gatesift.llm.prefix_tree import Sets, find_similar_sets
from gatesift.llm.shingles import (
    count_unshared_shingles,
    compute_set_digests,
    build_shingle_sets,
)
from gatesift.llm.tiles import link_within_groups
from gatesift.operators.joins import broadcast_if_small, adaptive_skew_join
from gatesift.workspace import materialize

SETS_PER_BLOCK = 2048
TOKENS_PER_BLOCK = 400_000

# A token's sort key and identity: the number of sets containing it, their smallest id, and a hash of all their ids.
_TOKEN_FIELDS = ("holders", "cell", "signature")


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose word shingle sets have Jaccard similarity >= ``threshold``.

    Returns, for each ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other documents linked directly) and ``n_rows``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words is one
    shingle. Null or blank text has no shingles and no links. The threshold is inclusive. Texts are not truncated.
    The ``n_rows`` rows that share an id count as one document, with one of their texts chosen deterministically. Rows
    with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    members = materialize(_compute_doc_digests(docs, shingle_size), "members")
    classes = materialize(
        _group_identical_sets(docs, members, shingle_size, min_similarity), "classes"
    )
    ordered_sets = materialize(
        _build_ordered_sets(
            docs, classes.filter("hopeful"), shingle_size, min_similarity
        ),
        "ordered",
    )
    paths = materialize(_deduplicate_paths(ordered_sets, min_similarity), "paths")

    block_fraction = F.greatest(
        F.lit(1 / sets_per_block), F.size("tokens") / TOKENS_PER_BLOCK
    )
    paths_by_cell = paths.select(
        "id", "size", "copies", "tokens", F.explode("cells").alias("cell")
    )
    components = link_within_groups(
        paths_by_cell, ["cell"], block_fraction, partial(_match_blocks, min_similarity)
    )

    set_components = _resolve_set_components(
        classes, ordered_sets, paths.join(components, "id", "left")
    )
    return adaptive_skew_join(members, set_components, ["digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row, with all its columns, per ``cluster_by_jaccard`` cluster: the one with the smallest ``doc_id``.

    Rows with a null id and documents without words are never clustered with others, so they are kept.
    """
    clusters = cluster_by_jaccard(docs, shingle_size, threshold)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_ids = materialize(
        clusters.filter(~is_canonical | (F.col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("leads")
        ),
        "marked",
    )
    row = F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    unique_rows = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(row.alias("row"))
    repeated_id_rows = docs.join(
        broadcast_if_small(duplicate_ids.filter("leads").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated_rows = repeated_id_rows.groupBy("doc_id").agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _compute_doc_digests(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``doc_id`` with the ``digest`` and ``size`` of its shingle set, and ``n_rows``."""

    def compute_digests_and_sizes(texts: pa.Array) -> tuple:
        hashes, offsets = build_shingle_sets(texts, shingle_size)
        return compute_set_digests(hashes, offsets), np.diff(offsets)

    return (
        with_arrow_columns(
            docs,
            sanitize_text(),
            compute_digests_and_sizes,
            {"digest": pa.binary(), "size": pa.int64()},
        )
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
        )
        .select("doc_id", "set.*", "n_rows")
    )


def _can_reach_threshold(overlap: Column, least: Fraction) -> Column:
    """Check whether ``overlap`` shared shingles reach similarity ``least``, assuming the other set has only those."""
    return overlap * least.denominator >= F.col("size") * least.numerator


def _group_identical_sets(
    docs: DataFrame, members: DataFrame, shingle_size: int, least: Fraction
) -> DataFrame:
    """Return each distinct set's ``digest``, ``size``, smallest ``id``, ``copies`` and candidate flag ``hopeful``."""
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    shared_count = F.col("size") - F.coalesce("unshared", F.lit(0))
    is_candidate = (F.col("n_rows") > 1) | _can_reach_threshold(shared_count, least)
    return (
        members.filter(F.col("size") > 0)
        .join(
            count_unshared_shingles(docs, shingle_size, total_shingles),
            "doc_id",
            "left",
        )
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.bool_or(is_candidate).alias("hopeful"),
        )
    )


def _recompute_shingle_sets(
    docs: DataFrame, classes: DataFrame, shingle_size: int
) -> DataFrame:
    """Return ``id`` and ``shingles`` for ``classes``, recomputed from the texts because most sets are never needed."""

    def compute_digests_and_shingles(texts: pa.Array) -> tuple:
        hashes, offsets = build_shingle_sets(texts, shingle_size)
        return compute_set_digests(hashes, offsets), to_list_array(
            hashes.view(np.int64), offsets
        )

    candidate_docs = docs.join(
        broadcast_if_small(classes.select("id", "digest")),
        F.col("doc_id") == F.col("id"),
    )
    sets = with_arrow_columns(
        candidate_docs,
        sanitize_text(),
        compute_digests_and_shingles,
        {"found": pa.binary(), "shingles": pa.list_(pa.int64())},
    )
    matching_shingles = F.when(F.col("found") == F.col("digest"), F.col("shingles"))
    return materialize(
        sets.groupBy("id").agg(
            F.first(matching_shingles, ignorenulls=True).alias("shingles")
        ),
        "sets",
    )


def _build_ordered_sets(
    docs: DataFrame, classes: DataFrame, shingle_size: int, least: Fraction
) -> DataFrame:
    """Return ``id``, ``size``, ``copies``, globally ordered ``tokens``, their total weight ``shared``, and ``path``.

    Sets share a path only if they match each other, and any other set matches either all or none of them.
    """
    postings = _recompute_shingle_sets(docs, classes, shingle_size).select(
        "id", F.explode("shingles").alias("shingle")
    )
    token_aggs = (F.count("*"), F.min("id"), F.bit_xor(F.xxhash64("id")))
    tokens = (
        postings.groupBy("shingle")
        .agg(*token_aggs)
        .toDF("shingle", *_TOKEN_FIELDS)
        .filter(F.col("holders") > 1)
    )
    sets = (
        adaptive_skew_join(postings, tokens, ["shingle"])
        .groupBy("id", *_TOKEN_FIELDS)
        .agg(F.count("*").alias("weight"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TOKEN_FIELDS, "weight"))).alias(
                "tokens"
            ),
            F.sum("weight").alias("shared"),
        )
        .join(classes.select("id", "size", "copies"), "id")
        .filter(_can_reach_threshold(F.col("shared"), least))
    )
    shared_count = F.col("shared")
    can_share_path = (
        shared_count * least.denominator
        >= (2 * F.col("size") - shared_count) * least.numerator
    )
    path_key = ("size", "tokens", F.when(~can_share_path, F.col("id")))
    path_digest = F.struct(
        *(F.xxhash64(F.lit(half), *path_key).alias(half) for half in ("high", "low"))
    )
    return sets.withColumn("path", path_digest)


def _deduplicate_paths(ordered_sets: DataFrame, least: Fraction) -> DataFrame:
    """Return one row per ``path`` with its smallest ``id``, total ``copies``, ``size``, ``tokens`` and ``cells``."""

    def count_prefix_token(acc: Column, token: Column) -> Column:
        prefix_length = acc["tokens"] + _can_reach_threshold(acc["rest"], least).cast(
            "int"
        )
        return F.struct(
            (acc["rest"] - token["weight"]).alias("rest"), prefix_length.alias("tokens")
        )

    initial_acc = F.struct(F.col("shared").alias("rest"), F.lit(0).alias("tokens"))
    prefix_cells = F.slice(
        F.col("tokens.cell"),
        1,
        F.aggregate("tokens", initial_acc, count_prefix_token)["tokens"],
    )
    return (
        ordered_sets.groupBy("path", "size", "shared")
        .agg(
            F.min("id").alias("id"),
            F.sum("copies").alias("copies"),
            F.first("tokens").alias("tokens"),
        )
        .withColumn("cells", F.array_distinct(prefix_cells))
    )


def _resolve_set_components(
    classes: DataFrame, ordered_sets: DataFrame, paths: DataFrame
) -> DataFrame:
    """Derive ``digest``, ``component`` and ``links`` from the path results, for sets whose documents have any link."""
    duplicate_links = F.col("copies") - 1
    path_result = F.struct(
        F.coalesce("component", "id").alias("component"),
        (duplicate_links + F.zeroifnull("links")).alias("links"),
    )
    set_results = adaptive_skew_join(
        ordered_sets.select("id", "path"),
        paths.select("path", path_result.alias("found")),
        ["path"],
    )
    default_result = F.struct(
        F.col("id").alias("component"), duplicate_links.alias("links")
    )
    set_components = classes.join(set_results, "id", "left").select(
        "digest", F.coalesce("found", default_result).alias("found")
    )
    return set_components.select("digest", "found.*").filter(F.col("links") > 0)


def _match_blocks(
    least: Fraction, left: pa.Table, right: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Rank a tile's tokens in global order, and match its blocks on pairs whose first shared token is in its cell."""
    combined = pa.concat_tables([left, right])
    flat_tokens = pc.list_flatten(combined["tokens"]).combine_chunks()
    doc_freq, cell, signature, weight = (
        column.to_numpy() for column in flat_tokens.flatten()
    )
    order = np.lexsort((signature, cell, doc_freq))
    is_new_token = (
        run_start_mask(doc_freq[order])
        | run_start_mask(cell[order])
        | run_start_mask(signature[order])
    )
    token_ids = np.empty(len(order), np.int64)
    token_ids[order] = np.cumsum(is_new_token) - 1

    sets = Sets(
        token_ids,
        lengths_to_offsets(pc.list_value_length(combined["tokens"]).to_numpy()),
        combined["size"].to_numpy(),
    )
    in_cell = cell[order[is_new_token]] == left["cell"][0].as_py()
    return find_similar_sets(
        sets.part(0, len(left)),
        sets.part(len(left), len(combined)),
        weight[order[is_new_token]],
        in_cell,
        least,
    )
