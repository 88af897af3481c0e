"""Exact near-duplicate detection for embeddings, using int8 dot products with proven error bounds.

A unit vector ``x`` is quantised to ``scale * codes``, and the norm ``e`` of the quantisation error is stored. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors differs from the dot product of their quantised forms by
at most ``e_x + e_y + e_x * e_y``. Only candidate pairs that could reach the threshold within that bound are recomputed
in double precision, which determines whether they match.

Identical vectors are deduplicated before comparison. The number of dot products is still quadratic in the distinct
vectors per label, spread over tiles of bounded size, so labels should be clusters of at most a few million vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.llm.batches import flatten_list_array
from gatesift.llm.tiles import link_within_groups
from gatesift.operators.joins import adaptive_skew_join
from gatesift.workspace import materialize

VECTORS_PER_BLOCK = 4096
COMPONENTS_PER_BLOCK = 3_000_000

_MAX_QUANTISED_VALUE = 127
_ROWS_PER_MATMUL = 256
# Much larger than the double-precision rounding error in computing the bound itself.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors, their norms, and their unit vectors as int8 ``codes`` times ``scales``, with error norms ``errors``."""

    vectors: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise finite, non-zero rows to int8. Each is first scaled by a power of two so squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    normalised = vectors / norms[:, None]
    scales = np.abs(normalised).max(axis=1) / _MAX_QUANTISED_VALUE
    codes = np.rint(normalised / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        vectors,
        norms,
        codes,
        scales,
        np.linalg.norm(normalised - codes * scales[:, None], axis=1),
    )


def cosine_upper_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> Iterator[np.ndarray]:
    """For each left vector, yield upper bounds on its cosine similarity with every right vector."""
    # Matrix multiplication is only fast for floats. The dtype is wide enough to hold dot products of codes exactly.
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    right_codes_t = right.codes.T.astype(exact_dtype)
    for start in range(0, len(left.codes), _ROWS_PER_MATMUL):
        rows = slice(start, start + _ROWS_PER_MATMUL)
        upper_bounds = (
            left.codes[rows].astype(exact_dtype) @ right_codes_t
        ) * np.outer(left.scales[rows], right.scales)
        upper_bounds += np.outer(1 + left.errors[rows], 1 + right.errors) - (
            1 - _ROUNDING_TOLERANCE
        )
        yield from upper_bounds


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest id in its connected component) and ``kept``, which is true for that smallest id.

    A row has no links and is kept if its id, label or vector is null, or if the vector is empty, zero, or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows link to each other like
    any identical vectors, and rows with the same id but different vectors combine their links. Other columns are
    ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    vectors = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    distinct_vectors = (
        vectors.filter(_is_valid_embedding())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumns({"dimensions": F.size("embedding"), "digest": digest})
    )
    distinct_vectors = materialize(distinct_vectors, "vectors")

    block_fraction = F.greatest(
        F.lit(1 / vectors_per_block), F.col("dimensions") / COMPONENTS_PER_BLOCK
    )
    matcher = partial(_match_blocks, threshold)
    components = link_within_groups(
        distinct_vectors.drop("digest"),
        ["label", "dimensions"],
        block_fraction,
        matcher,
    )

    vector_components = distinct_vectors.select("digest", "id", "copies").join(
        components, "id", "left"
    )
    row_digests = vectors.select(
        "vec_id", F.when(_is_valid_embedding(), digest).alias("digest")
    )
    component_id = F.coalesce("component", "id", "vec_id")
    return adaptive_skew_join(
        row_digests, vector_components, ["digest"], "left"
    ).select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & all_finite & F.exists("embedding", lambda value: value != 0)
    )


def _match_blocks(
    threshold: float, *blocks: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    left, right = (
        quantise(flatten_list_array(block["embedding"])[0].reshape(len(block), -1))
        for block in blocks
    )
    for row, upper_bounds in enumerate(cosine_upper_bounds(left, right)):
        candidates = np.flatnonzero(upper_bounds >= threshold)
        if len(candidates):
            dot_products = np.einsum(
                "pd,d->p", right.vectors[candidates], left.vectors[row]
            )
            yield row, candidates[
                dot_products / (right.lengths[candidates] * left.lengths[row])
                >= threshold
            ]
