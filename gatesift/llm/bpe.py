"""Byte-level BPE encoding and decoding, with merges vectorised across words in numpy.

The distinct words of an input batch are stored in one flat array of symbols. In each iteration every word merges all
occurrences of its lowest-ranked pair, and words with no remaining merges are removed from the array. A pair's rank is
found by binary search in the sorted keys of all merges.
"""

import hashlib
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    apply_arrow_udf,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    sanitize_text,
    with_arrow_columns,
)
from gatesift.llm.pretokenizer import pretokenize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max
_TOKEN_ID_FIELDS = {"token_ids": pa.list_(pa.int32())}
_DECODED_FIELDS = {"decoded": pa.string()}


@dataclass(frozen=True)
class Tokenizer:
    """Lookup tables for a byte-level BPE vocabulary. They take a few megabytes and are sent to every task."""

    version: str
    token_bytes: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. An added token, such as an end marker, maps to its own id."""
        added_regex = "|".join(
            map(re.escape, sorted(self.added_ids, key=len, reverse=True))
        )
        split_pattern = re.compile(f"({added_regex or '(?!)'})")
        split_texts = [split_pattern.split(text) for text in texts.to_pylist()]
        segments = [segment for text in split_texts for segment in text]
        words, word_offsets = pretokenize(
            segments, np.array([segment in self.added_ids for segment in segments])
        )
        dict_encoded = words.dictionary_encode()
        ids, id_offsets = flatten_list_array(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(
            ids,
            id_offsets[
                word_offsets[lengths_to_offsets([len(text) for text in split_texts])]
            ],
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flatten_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self.token_bytes))
        data, token_offsets = flatten_binary_array(
            self.token_bytes.take(ids[in_vocab].astype(np.int32))
        )
        texts = to_binary_array(
            data, token_offsets[lengths_to_offsets(in_vocab)[offsets]]
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(words)
        symbols = self.byte_ids[data]
        word_indices = offsets_to_parent_indices(offsets).astype(np.int32)
        keep_mask = np.ones(len(symbols), bool)
        is_added_token = pc.is_in(words, pa.array(list(self.added_ids), words.type))
        for word_idx in pc.indices_nonzero(is_added_token).to_pylist():
            symbols[offsets[word_idx]] = self.added_ids[words[word_idx].as_py()]
            keep_mask[offsets[word_idx] + 1 : offsets[word_idx + 1]] = False
        symbols, word_indices = self._merge(symbols[keep_mask], word_indices[keep_mask])
        lengths = np.bincount(word_indices, minlength=len(words))
        return to_list_array(
            symbols[np.argsort(word_indices, kind="stable")],
            lengths_to_offsets(lengths),
        )

    def _merge(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. Returns the symbols and their word indices, in order of word completion."""
        finished = [(symbols[:0], word_indices[:0])]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_indices)
        while len(symbols):
            word_starts = np.flatnonzero(run_start_mask(word_indices))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            active = min_ranks != _NO_MERGE
            finished.append((symbols[~active], word_indices[~active]))

            positions = _drop_overlapping_merges(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[positions] = self.merged_ids[ranks[positions]]
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            active[positions + 1] = False
            symbols = symbols[active]
            word_indices = word_indices[active]
            ranks = ranks[active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(
                stale_positions, symbols, word_indices
            )
        symbols, word_indices = map(np.concatenate, zip(*finished))
        return symbols, word_indices

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the symbol at each position with the next symbol in the same word."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[positions], symbols[next_pos])
        idx = np.searchsorted(self.pair_keys, keys)
        mergeable = (
            (self.pair_keys[idx] == keys)
            & (word_indices[positions] == word_indices[next_pos])
            & (next_pos > positions)
        )
        return np.where(mergeable, self.pair_ranks[idx], _NO_MERGE)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as when a symbol repeats), starting with the leftmost."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


def _byte_alphabet() -> str:
    """Return each byte's vocabulary character: itself if visible in Latin-1, else the next unused one from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    )


def _validate_byte_level_bpe(spec: dict, path: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_unsupported = (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if is_unsupported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.

    The file's truncation, padding and special-token post-processing settings are ignored.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    content = path.read_bytes()
    spec = json.loads(content)
    _validate_byte_level_bpe(spec, path)
    vocab = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        vocab[token]: token.translate(char_to_byte).encode("latin-1")
        for token in vocab
        if token not in added_ids
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added_ids.items()}

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    left, right, merged = (
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32)
        .reshape(-1, 3)
        .T
    )
    # Append a sentinel larger than every pair key so that the binary search always returns a valid index.
    keys = np.append(_pack_pair_keys(left, right), np.iinfo(np.int64).max)
    ranks = np.argsort(keys).astype(np.int32)
    return Tokenizer(
        version=f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}",
        token_bytes=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        ),
        byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
        pair_keys=keys[ranks],
        pair_ranks=ranks,
        merged_ids=merged,
        added_ids=added_ids,
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` by tokenizing the full ``text``, without a shuffle. Null or empty text yields no tokens.

    Rows are encoded independently, including duplicates. An existing ``token_ids`` is replaced; other columns are kept.
    """
    return with_arrow_columns(
        docs, sanitize_text(), lambda texts: [tokenizer.encode(texts)], _TOKEN_ID_FIELDS
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``, the text of ``token_ids`` including special tokens. A null list gives empty text."""
    return with_arrow_columns(
        encoded,
        F.col("token_ids"),
        lambda ids: [tokenizer.decode(ids)],
        _DECODED_FIELDS,
    )


def round_trip(tokenizer: Tokenizer) -> Column:
    """Encode and then decode ``text`` in a single UDF call, returning a struct of ``token_ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts)
        return ids, tokenizer.decode(ids)

    return apply_arrow_udf(
        sanitize_text(), encode_and_decode, _TOKEN_ID_FIELDS | _DECODED_FIELDS
    )
