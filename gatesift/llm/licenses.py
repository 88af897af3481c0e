"""Licence notice detection using a positional index of each template's rarest words.

Words are weighted by their inverse document frequency (IDF) in the corpus. A template matches when words totalling at
least ``min_score`` of its weight occur within ``slop`` of their expected positions and its key phrases appear
verbatim. Every match must therefore contain at least one of the template's highest-weighted words, so only those are
used to generate candidates. Each hit gives a candidate start offset, at which the postings of the other words are
intersected. This filtering introduces no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gatesift.llm.batches import (
    to_list_array,
    map_batches,
    iter_chunk_slices,
    run_start_mask,
    sanitize_text,
    with_arrow_columns,
)
from gatesift.llm.license_templates import TEMPLATES, Template
from gatesift.llm.words import TokenizedTexts, split_words

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_TOTAL_DOCS_KEY = -1
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _lookup_word_ids(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
    return (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )


class _PositionalIndex:
    """An index from each ``vocabulary`` word to its positions, numbered consecutively across a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        words = _tokenize(texts)
        word_ids = _lookup_word_ids(words, vocabulary)
        positions = np.flatnonzero(word_ids >= 0)
        positions = positions[np.argsort(word_ids[positions], kind="stable")]
        self.bounds = words.bounds
        self.places = np.split(
            positions,
            np.searchsorted(word_ids[positions], np.arange(1, len(vocabulary))),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def phrase_places(self, phrase: np.ndarray) -> np.ndarray:
        starts = self.places[phrase[0]]
        for offset, word_id in enumerate(phrase[1:], 1):
            starts = np.intersect1d(
                starts, self.places[word_id] - offset, assume_unique=True
            )
        return starts[self.text_at(starts) == self.text_at(starts + len(phrase) - 1)]

    def nearest(
        self,
        positions: np.ndarray,
        expected: np.ndarray,
        text_ids: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """For each expected position, return the nearest of ``positions`` within ``slop`` in the same text, or -1."""
        nearest_positions = np.full(len(expected), -1)
        if len(positions):
            clipped = np.clip(
                expected, self.bounds[text_ids], self.bounds[text_ids + 1] - 1
            )
            insertion_points = np.searchsorted(positions, clipped)
            min_distance = np.full(len(expected), slop + 1)
            for indices in (insertion_points - 1, insertion_points):
                candidates = positions[np.clip(indices, 0, len(positions) - 1)]
                is_closer = (np.abs(candidates - expected) < min_distance) & (
                    self.text_at(candidates) == text_ids
                )
                nearest_positions[is_closer], min_distance[is_closer] = (
                    candidates[is_closer],
                    np.abs(candidates - expected)[is_closer],
                )
        return nearest_positions


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word IDs, with normalised weights and the offsets of its rarest words and key phrases."""

    words: np.ndarray
    shares: np.ndarray
    rarest: np.ndarray
    key_phrases: list[slice]

    def find(
        self, postings: _PositionalIndex, min_score: float, slop: int
    ) -> dict[str, np.ndarray] | None:
        hits = [postings.places[word_id] for word_id in self.words[self.rarest]]
        if not any(map(len, hits)):
            return None
        candidate_starts = np.concatenate(
            [positions - offset for positions, offset in zip(hits, self.rarest)]
        )
        text_ids, candidate_starts = np.unique(
            [postings.text_at(np.concatenate(hits)), candidate_starts], axis=1
        )

        score = np.zeros(len(text_ids))
        start = postings.bounds[text_ids + 1]
        end = postings.bounds[text_ids]
        for offset, word_id in enumerate(self.words):
            word_positions = postings.nearest(
                postings.places[word_id], candidate_starts + offset, text_ids, slop
            )
            score += self.shares[offset] * (word_positions >= 0)
            start = np.where(
                word_positions >= 0, np.minimum(start, word_positions), start
            )
            end = np.maximum(end, word_positions + 1)
        score = score.round(12)
        phrase_starts = np.array(
            [
                postings.nearest(
                    postings.phrase_places(self.words[phrase]),
                    candidate_starts + phrase.start,
                    text_ids,
                    slop,
                )
                for phrase in self.key_phrases
            ]
        )
        # Nearby candidate offsets match the same notice, so deduplicate on the position of the first key phrase.
        matched = np.flatnonzero(
            (score >= min_score) & (phrase_starts >= 0).all(axis=0)
        )
        matched = matched[
            np.lexsort(
                ((end - start)[matched], -score[matched], phrase_starts[0, matched])
            )
        ]
        best = matched[run_start_mask(phrase_starts[0, matched])]
        if self.key_phrases[0] == slice(0, len(self.words)):
            start = phrase_starts[0]
            end = phrase_starts[0] + len(self.words)
        text_starts = postings.bounds[text_ids[best]]
        return {
            "text": text_ids[best],
            "start": start[best] - text_starts,
            "end": end[best] - text_starts,
            "score": score[best],
        }


def _compile_template(
    template: Template, vocabulary: pa.Array, idf: np.ndarray, min_score: float
) -> _CompiledTemplate:
    word_ids, *phrases = (
        _lookup_word_ids(_tokenize(pa.array([text])), vocabulary)
        for text in (template.text, *(template.key_phrases or [template.text]))
    )
    phrase_spans = []
    for phrase in phrases:
        candidate_spans = (
            slice(start, start + len(phrase)) for start in range(len(word_ids))
        )
        span = next(
            (
                span
                for span in candidate_spans
                if np.array_equal(word_ids[span], phrase)
            ),
            None,
        )
        if span is None or not len(phrase):
            raise ValueError(
                f"a key phrase of {template.label!r} is not part of its text"
            )
        phrase_spans.append(span)
    weights = idf[word_ids] / idf[word_ids].sum()
    order = np.argsort(-weights, kind="stable")
    suffix_sums = np.cumsum(weights[order][::-1])[::-1]
    return _CompiledTemplate(
        word_ids, weights, order[suffix_sums.round(12) >= min_score], phrase_spans
    )


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 + len(vocabulary), np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            postings = _PositionalIndex(batch["text"][chunk], vocabulary)
            counts[1:] += [
                run_start_mask(postings.text_at(positions)).sum()
                for positions in postings.places
            ]
        counts[0] += len(batch)
    yield pa.record_batch(
        [np.arange(_TOTAL_DOCS_KEY, len(vocabulary)), counts], ["word", "documents"]
    )


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each ``vocabulary`` word over all documents."""
    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = map_batches(
        texts_df,
        partial(_count_document_frequencies, vocabulary),
        "word long, documents long",
    )
    counts = dict(partial_counts_df.groupBy("word").sum("documents").collect())
    doc_frequencies = np.array(
        [counts.get(word_id, 0) for word_id in range(len(vocabulary))]
    )
    return 1 + np.log((1 + counts.get(_TOTAL_DOCS_KEY, 0)) / (1 + doc_frequencies))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    slop: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, which lists every licence notice in ``text`` in order of position.

    Texts are scanned twice but never shuffled. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. Each match has a ``label``, a ``template`` index, ``start`` and ``end`` word offsets (zero-based, end
    exclusive), and a ``score``, the fraction of the template's weight that matched. Matches may overlap, and every
    occurrence of a repeated notice is reported.

    Null or blank texts have no words and no matches. Duplicate rows get identical results. Existing output columns
    are overwritten, other columns are preserved, and empty input produces empty output.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    vocabulary = _tokenize(
        pa.array([template.text for template in templates], pa.string())
    ).vocabulary
    idf = compute_idf(docs, vocabulary)
    compiled_templates = [
        (template.label, _compile_template(template, vocabulary, idf, min_score))
        for template in templates
    ]
    schema = pa.schema([("text", pa.int64()), *_MATCH_TYPE])

    def scan_batch(texts: pa.Array) -> tuple:
        postings = _PositionalIndex(texts, vocabulary)
        tables = [schema.empty_table()]
        for template_index, (label, compiled_template) in enumerate(compiled_templates):
            if match_columns := compiled_template.find(postings, min_score, slop):
                count = len(match_columns["text"])
                tables.append(
                    pa.table(
                        match_columns
                        | {
                            "label": [label] * count,
                            "template": [template_index] * count,
                        },
                        schema,
                    )
                )
        table = pa.concat_tables(tables).sort_by(
            [(name, "ascending") for name in ("text", "start", "template")]
        )
        matches = pa.StructArray.from_arrays(
            [table[name].combine_chunks() for name in _MATCH_TYPE.names],
            _MATCH_TYPE.names,
        )
        offsets = np.searchsorted(table["text"].to_numpy(), np.arange(len(texts) + 1))
        return np.diff(postings.bounds), to_list_array(matches, offsets)

    return with_arrow_columns(
        docs,
        sanitize_text(),
        scan_batch,
        {"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)},
    )
