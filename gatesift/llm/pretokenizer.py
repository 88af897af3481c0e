r"""Vectorized pre-tokenization: split batches of texts into the words within which byte-level BPE merges apply.

The words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatesift.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Python treats these control characters as whitespace, but Unicode does not.
_FIELD_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, classifying each distinct value only once."""
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup_table[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup_table)
    chars = [chr(code_point) for code_point in distinct_code_points]
    is_whitespace = [char.isspace() and char not in _FIELD_SEPARATORS for char in chars]
    class_masks = (
        predicate(pa.array(chars, pa.string())).to_pylist()
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    lookup_table[distinct_code_points] = np.select(
        np.array([*class_masks, is_whitespace], bool),
        [_LETTER, _NUMBER, _WHITE],
        _OTHER,
    )
    return lookup_table[code_points]


def pretokenize(
    texts: list[str], no_split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order and each text's offsets into them. A text flagged in ``no_split_mask`` is one word."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = np.append(run_start_mask(classes, text_offsets), True)

    # Split off the last character of a whitespace run if more text follows. If it is a space, it joins the next word.
    last_whitespace = np.flatnonzero(
        (classes == _WHITE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_word_start[
        concat_ranges(
            text_offsets[:-1][no_split_mask] + 1,
            np.diff(text_offsets)[no_split_mask] - 1,
        )
    ] = False
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    word_offsets = np.flatnonzero(is_word_start)
    byte_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    return to_binary_array(utf8_bytes, byte_offsets[word_offsets]).view(
        pa.large_string()
    ), np.searchsorted(word_offsets, text_offsets)
