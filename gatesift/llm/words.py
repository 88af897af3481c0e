"""Vectorised word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gatesift.llm.batches import to_binary_array, flatten_binary_array, run_start_mask

# Words are delimited by ASCII whitespace, expressed both as a Spark regex and as separator bytes.
WORD_PATTERN = r"\S+"
WHITESPACE = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` indexes ``vocabulary`` in word order, and ``bounds`` holds per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts on runs of the ASCII characters in ``separators``."""
    data, offsets = flatten_binary_array(texts)
    in_word = np.isin(np.arange(256), list(separators), invert=True)[data]
    word_starts = in_word & run_start_mask(in_word, offsets)
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(word_starts[in_word]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(word_starts), offsets),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def extend_hashes(
    prefix_hashes: np.ndarray, next_values: np.ndarray | np.uint64
) -> np.ndarray:
    """Combine each 64-bit prefix hash with the next element to get the hash of the extended sequence."""
    mixed = prefix_hashes * _GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(32))) + next_values
