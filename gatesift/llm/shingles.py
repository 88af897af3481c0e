"""Build word shingle sets and count the shingles unique to each document."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gatesift.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    map_batches,
    offsets_to_parent_indices,
    iter_chunk_slices,
    run_start_mask,
    concat_ranges,
    sanitize_text,
)
from gatesift.llm.words import extend_hashes, split_words

SHINGLES_PER_BUCKET = 2_000_000

# Schemas for the two shuffles in ``count_unshared_shingles``. Each row packs many entries of one bucket as binary arrays.
_OCCURRENCES_SCHEMA = "bucket long, keys binary, owners binary, repeated binary"
_COUNTS_SCHEMA = "bucket long, owners binary, counts binary"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ASCII-lowercased ``width``-word shingles, with offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    window_hashes = padded[:-width]
    for shift in range(1, width):
        window_hashes = extend_hashes(window_hashes, padded[shift : shift - width])

    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = window_hashes[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices = np.flatnonzero(run_start_mask(hashes, offsets))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each set produced by ``build_shingle_sets``."""
    return [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]


def count_unshared_shingles(
    docs: DataFrame,
    width: int,
    total_shingles: int,
    per_bucket: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id`` and ``unshared``, a lower bound on the shingles unique to that row. Zero counts are omitted.

    ``total_shingles`` is the combined size of all sets. Shingles are hash-partitioned into buckets of about
    ``per_bucket``, truncated to 32 bits and packed; a collision can only make a shingle appear shared. Shingles are
    deduplicated within each input chunk before the shuffle, so text common to most documents does not skew a bucket.
    """
    buckets = max(1, math.ceil(total_shingles / per_bucket))
    return (
        map_batches(
            docs.select("doc_id", sanitize_text().alias("text")),
            partial(_emit_shingle_occurrences, width, buckets),
            _OCCURRENCES_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda occurrences: _count_singleton_shingles(buckets, occurrences),
            _COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda counts: _sum_counts_by_doc(counts), "doc_id long, unshared long"
        )
    )


def _emit_shingle_occurrences(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            hashes, offsets = build_shingle_sets(batch["text"][chunk], width)
            order = np.argsort(hashes)
            run_starts = run_start_mask(hashes[order])
            run_ends = np.append(run_starts[1:], True)
            singletons = np.sort(order[run_starts & run_ends])
            repeated = order[run_starts & ~run_ends]
            bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
            key = hashes.astype(np.uint32)
            doc_id = batch["doc_id"][chunk].to_numpy()[
                offsets_to_parent_indices(offsets)
            ]
            bucket_ids = _sorted_unique(bucket)
            packed_keys, packed_doc_ids = _pack_by_bucket(
                bucket_ids, bucket[singletons], key[singletons], doc_id[singletons]
            )
            columns = [
                bucket_ids.astype(np.int64),
                packed_keys,
                packed_doc_ids,
                *_pack_by_bucket(bucket_ids, bucket[repeated], key[repeated]),
            ]
            yield pa.record_batch(columns, ["bucket", "keys", "owners", "repeated"])


def _count_singleton_shingles(buckets: int, occurrences: pa.Table) -> pa.Table:
    """Count each document's keys that occur exactly once, and hash-partition the counts by document id."""
    doc_ids = _unpack(occurrences["owners"], np.int64)
    keys = np.concatenate(
        [_unpack(occurrences[name], np.uint32) for name in ("keys", "repeated")]
    )
    order = np.argsort(keys)
    run_starts = run_start_mask(keys[order])
    singletons = order[run_starts & np.append(run_starts[1:], True)]
    doc_ids, counts = np.unique(
        doc_ids[singletons[singletons < len(doc_ids)]], return_counts=True
    )
    bucket = extend_hashes(doc_ids.view(np.uint64), np.uint64(0)) % np.uint64(buckets)
    bucket_ids = _sorted_unique(bucket)
    columns = [
        bucket_ids.astype(np.int64),
        *_pack_by_bucket(bucket_ids, bucket, doc_ids, counts.astype(np.uint32)),
    ]
    return pa.table(columns, ["bucket", "owners", "counts"])


def _sum_counts_by_doc(counts: pa.Table) -> pa.Table:
    rows = pa.table(
        {
            "doc_id": _unpack(counts["owners"], np.int64),
            "n": _unpack(counts["counts"], np.uint32),
        }
    )
    totals = rows.group_by("doc_id", use_threads=False).aggregate([("n", "sum")])
    return pa.table(
        {"doc_id": totals["doc_id"], "unshared": totals["n_sum"].cast(pa.int64())}
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    return np.sort(pc.unique(values).to_numpy())


def _pack_by_bucket(
    bucket_ids: np.ndarray, row_buckets: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Pack each column into one binary value per bucket in ``bucket_ids``, preserving row order within a bucket."""
    order = pc.sort_indices(row_buckets).to_numpy()
    offsets = np.append(np.searchsorted(row_buckets[order], bucket_ids), len(order))
    return [
        to_binary_array(column[order], offsets).cast(pa.binary()) for column in columns
    ]


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten_binary_array(packed.combine_chunks())[0].view(dtype)
