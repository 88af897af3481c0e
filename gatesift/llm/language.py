"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from a sample of its text. A document is compressed with
every dictionary, and the language with the smallest output is predicted. Documents are compressed in short segments;
otherwise a long text would soon act as its own dictionary and only its beginning would distinguish languages. Each
byte is widened to two so that even a three-letter match saves space; otherwise very short texts would not compress.
"""

import heapq
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatesift.llm.batches import (
    map_batches,
    iter_chunk_slices,
    sanitize_text,
    with_arrow_columns,
)

UNDETERMINED = "und"
PASSAGE_BYTES = 128
# Limit on the combined size of all language dictionaries, which are sent to every task.
MAX_MODEL_BYTES = 64 * 1024 * 1024

_SEGMENT_BYTES = 1024
_LETTER_PATTERN = regex.compile(r"\p{L}")
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
# Appended to every segment. zstandard stores barely compressible blocks raw, which would hide small size differences.
_PADDING = bytes(32)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts, map ASCII whitespace to spaces, and remove language-neutral ASCII digits and punctuation."""
    return [
        text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ]


def _sample_passages(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` distinct passages with the lowest hashes for each language in a partition."""
    samples: dict[str, set[bytes]] = defaultdict(set)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            langs = batch["lang"][chunk].to_pylist()
            for lang, text in zip(langs, _normalise_texts(batch["text"][chunk])):
                samples[lang].update(
                    text[start : start + PASSAGE_BYTES]
                    for start in range(0, len(text), PASSAGE_BYTES)
                )
            for lang in set(langs):
                samples[lang] = set(
                    heapq.nsmallest(
                        count,
                        filter(bytes.strip, samples[lang]),
                        key=xxhash.xxh3_64_digest,
                    )
                )
    for lang, passages in samples.items():
        rows = [
            {"lang": lang, "draw": xxhash.xxh3_64_digest(passage), "passage": passage}
            for passage in passages
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def build_dictionaries(docs: DataFrame, max_passages: int = 256) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from at most ``max_passages`` distinct passages of ``PASSAGE_BYTES``.

    Passages are sampled uniformly by hash from the full length of every text, so duplicates and row order do not
    affect the result. Rows with no language or no text are skipped.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    candidates_df = map_batches(
        labelled_df,
        partial(_sample_passages, max_passages),
        "lang string, draw binary, passage binary",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    sampled_df = (
        candidates_df.distinct()
        .select("lang", rank.alias("place"), "passage")
        .filter(F.col("place") <= max_passages)
    )
    max_rows = MAX_MODEL_BYTES // PASSAGE_BYTES
    rows = sampled_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"the dictionaries would exceed {MAX_MODEL_BYTES} bytes: use fewer passages or languages"
        )
    passages_by_lang = defaultdict(list)
    for lang, _, passage in sorted(rows):
        passages_by_lang[lang].append(passage)
    return {lang: b" ".join(passages) for lang, passages in passages_by_lang.items()}


def _widen_bytes(text: bytes) -> bytes:
    """Expand each byte into two bytes that both depend on it. The multiplier is odd, so the mapping is injective."""
    return (np.frombuffer(text, np.uint8) * np.uint16(0x9E37)).astype("<u2").tobytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = (len(content) + _SEGMENT_BYTES + len(_PADDING)).bit_length()
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=window_log,
        hash_log=window_log,
        chain_log=window_log,
        search_log=3,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def compressed_sizes(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Return a matrix of compressed sizes in bytes, with one row per text and one column per dictionary."""
    segments, segment_offsets = [], []
    for text in _normalise_texts(texts):
        widened = _widen_bytes(b" " + text + b" ")
        segment_offsets.append(len(segments))
        segments += (
            widened[start : start + _SEGMENT_BYTES] + _PADDING
            for start in range(0, len(widened), _SEGMENT_BYTES)
        )
    sizes = [
        list(map(len, map(_build_compressor(_widen_bytes(content)).compress, segments)))
        for content in dictionaries
    ]
    return np.add.reduceat(sizes, segment_offsets, axis=1).T


def _predict_languages(dictionaries: Mapping[str, bytes], texts: pa.Array) -> tuple:
    langs = sorted(dictionaries)
    if not langs:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    sizes = compressed_sizes(texts, [dictionaries[lang] for lang in langs])
    second_best_sizes = np.sort(sizes, axis=1)[:, 1] if len(langs) > 1 else np.inf
    has_letter = np.array(
        [_LETTER_PATTERN.search(text) is not None for text in texts.to_pylist()]
    )
    predictions = [
        langs[index] if is_valid else UNDETERMINED
        for index, is_valid in zip(sizes.argmin(axis=1), has_letter)
    ]
    return predictions, np.where(
        has_letter, 1 - sizes.min(axis=1) / second_best_sizes, 0.0
    )


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and a ``rejected`` flag for scores below ``min_margin``, without a shuffle.

    The score is the fraction of bytes the best language saves relative to the second best over the whole ``text``,
    or 1 if there is only one language. Ties score 0 and resolve to the first language in code point order. Null
    texts and texts with no letters are labelled ``und``, scored 0 and rejected, as are all texts if ``dictionaries``
    is empty. Duplicate rows get identical results. Existing output columns are overwritten, other columns are
    preserved, and empty input produces empty output.
    """
    fields = {"lang_pred": pa.string(), "score": pa.float64()}
    predictions_df = with_arrow_columns(
        docs, sanitize_text(), partial(_predict_languages, dict(dictionaries)), fields
    )
    return predictions_df.withColumn(
        "rejected", (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    )
