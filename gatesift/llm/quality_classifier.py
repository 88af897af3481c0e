"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: up to two words, and up to three word shapes, which generalise to
unseen words. Each binary feature is scaled by its log-count ratio between good and bad texts, and the vector is
L2-normalised. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008), and
cross-validated Platt scaling converts its margin to a score (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    map_batches,
    offsets_to_parent_indices,
    iter_chunk_slices,
    run_start_mask,
    sanitize_text,
    with_arrow_columns,
)
from gatesift.llm.labels import with_quality_label
from gatesift.llm.words import TokenizedTexts, extend_hashes, hash_values, split_words

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_WORD_GRAMS, _SHAPE_GRAMS = 2, 3
_MAX_EPOCHS, _TOLERANCE = 30, 0.05
_NEWTON_STEPS = 30
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and SVM weights (``NUM_FEATURES`` each, for any corpus size), plus Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_indices = offsets_to_parent_indices(offsets)
        values = self.ratios[features]
        num_texts = len(offsets) - 1
        norms = np.sqrt(np.bincount(text_indices, values * values, num_texts))
        margins = np.bincount(
            text_indices, values * self.weights[features], num_texts
        ) / np.where(norms > 0, norms, 1)
        return self.slope * margins + self.intercept

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(*extract_ngram_features(texts)))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text as a flat array and per-text offsets."""
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    keys = []
    for tokens, max_n in (
        (words.hashes(), _WORD_GRAMS),
        (_hash_word_shapes(words), _SHAPE_GRAMS),
    ):
        ngrams = tokens
        for shift in range(max_n):
            ngrams = extend_hashes(ngrams[:-1], tokens[shift:]) if shift else tokens
            same_text = text_indices[shift:] == text_indices[: len(ngrams)]
            keys.append(
                (
                    text_indices[shift:] << FEATURE_BITS
                    | ngrams.view(np.int64) & (NUM_FEATURES - 1)
                )[same_text]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return (keys & (NUM_FEATURES - 1)).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape (e.g. ``Aa,`` for ``Hello,``) together with whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last in (b"AZ", b"az", b"09"):
        char_classes[first : last + 1] = first
    char_classes[0x80:] = ord("a")
    data, offsets = flatten_binary_array(words.vocabulary)
    class_codes = char_classes[data]
    run_starts = run_start_mask(class_codes, offsets)
    shapes = to_binary_array(
        class_codes[run_starts], lengths_to_offsets(run_starts)[offsets]
    ).dictionary_encode()
    hashes = hash_values(shapes.dictionary)[shapes.indices.to_numpy()]
    return extend_hashes(
        hashes[words.codes], run_start_mask(words.codes, words.bounds).astype(np.uint64)
    )


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            features, offsets = extract_ngram_features(batch["text"][chunk])
            is_good = batch["good"][chunk].to_numpy(zero_copy_only=False)[
                offsets_to_parent_indices(offsets)
            ]
            counts += np.bincount(
                features + NUM_FEATURES * is_good, minlength=2 * NUM_FEATURES
            )
    bad, is_good = counts.reshape(2, NUM_FEATURES)
    seen = np.flatnonzero(bad + is_good)
    yield pa.record_batch([seen, is_good[seen], bad[seen]], ["feature", "good", "bad"])


def count_features(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency in the bad (row 0) and good (row 1) texts of ``examples``."""
    totals = (
        map_batches(
            examples, _count_features_by_class, "feature long, good long, bad long"
        )
        .groupBy("feature")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    counts[:, totals["feature"].to_numpy()] = [
        totals[name].to_numpy() for name in ("bad", "good")
    ]
    return counts


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts, or 0 if unseen."""
    seen = counts.any(axis=0)
    ratios = np.zeros(NUM_FEATURES)
    bad, good = counts[:, seen] + smoothing
    ratios[seen] = np.log(good / good.sum()) - np.log(bad / bad.sum())
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each row is a sparse vector of (feature indices, values). Each step solves exactly for one row's dual variable.
    """
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_change = 0.0
        for row in rng.permutation(len(rows)):
            features, values = rows[row]
            gradient = labels[row] * (weights.take(features) @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * labels[row] * values
                bias += step * labels[row]
                max_change = max(max_change, abs(step) * hessian_diag[row])
        if max_change < tolerance:
            break
    return weights, bias


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using smoothed targets so that both stay finite."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    ridge = 1e-3
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(design @ coefs)
        hessian = (design.T * scores * (1 - scores)) @ design + ridge * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (scores - targets) + ridge * coefs)
    return float(coefs[0]), float(coefs[1])


def _train(
    counts: np.ndarray,
    texts: list,
    is_good: np.ndarray,
    train_mask: np.ndarray,
    cost: float,
) -> QualityModel:
    """Train an uncalibrated model (logits equal margins). Texts outside ``train_mask`` are excluded from the ratios too."""
    counts = counts.copy()
    for row in np.flatnonzero(~train_mask):
        counts[int(is_good[row]), texts[row]] -= 1
    ratios = log_count_ratios(counts)
    rows = [
        (text, ratios[text] / (np.linalg.norm(ratios[text]) or 1))
        for text in compress(texts, train_mask)
    ]
    weights, bias = dual_coordinate_descent(
        rows, np.where(is_good[train_mask], 1.0, -1.0), cost
    )
    return QualityModel(ratios, weights, 1.0, bias)


def _train_and_calibrate(
    counts: np.ndarray, sample: pa.Table, cost: float
) -> QualityModel:
    """Train a model and calibrate it on out-of-fold margins, which are representative of unseen texts."""
    features, offsets = flatten_list_array(sample["features"])
    texts = [features[start:stop] for start, stop in pairwise(offsets)]
    is_good = sample["good"].to_numpy()
    folds = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _CALIBRATION_FOLDS
    )
    margins = np.zeros(len(texts))
    for fold in range(_CALIBRATION_FOLDS):
        model = _train(counts, texts, is_good, folds != fold, cost)
        for row in np.flatnonzero(folds == fold):
            (margins[row],) = model.logits(
                texts[row], lengths_to_offsets([len(texts[row])])
            )
    model, (slope, intercept) = _train(
        counts, texts, is_good, np.ones_like(is_good), cost
    ), _fit_platt_scaling(margins, is_good)
    # With very few labels the fitted slope can be negative, which would invert the ranking.
    return (
        replace(model, slope=slope, intercept=slope * model.intercept + intercept)
        if slope > 0
        else model
    )


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample distinct examples in ascending hash order, within both limits, and collect ``features`` and ``good``."""
    hashed = examples.withColumns(
        {"draw": F.xxhash64("text", "good"), "bytes": F.octet_length("text")}
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in (
        hashed.select("draw", "bytes").distinct().orderBy("draw").take(max_examples)
    ):
        if size <= remaining_bytes:
            sampled_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    sample = hashed.join(F.broadcast(sample_keys), "draw", "left_semi").distinct()
    fields = {"features": pa.list_(pa.int32())}
    sample = with_arrow_columns(
        sample,
        F.col("text"),
        lambda texts: [to_list_array(*extract_ngram_features(texts))],
        fields,
    )
    return sample.select("draw", "features", "good").toArrow().sort_by("draw")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.3,
    max_examples: int = 20_000,
    max_bytes: int = 24_000_000,
) -> QualityModel:
    """Train a model on the documents (``doc_id``, ``text``) that have a ``quality`` in ``labels``.

    Feature counts for the ratios are aggregated on the cluster over all labelled documents. The SVM is trained on a
    deduplicated sample of at most ``max_examples`` untruncated texts, totalling at most ``max_bytes``. Null ids and
    labels are skipped. With no labels every score is 0.5; with a single class every score is biased towards it.
    """
    examples = with_quality_label(docs.select("doc_id", "text"), labels).select(
        sanitize_text().alias("text"), "good"
    )
    return _train_and_calibrate(
        count_features(examples),
        _sample_examples(examples, max_examples, max_bytes),
        cost,
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, cutoff: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if ``score >= cutoff``, else 0) without a shuffle.

    The score depends only on the full ``text``, so duplicate rows score the same. Null or blank text is scored from
    the bias alone. Existing columns with these names are replaced and others are kept. Empty input gives empty output.
    """
    scored = with_arrow_columns(
        docs,
        sanitize_text(),
        lambda texts: [model.scores(texts)],
        {"score": pa.float64()},
    )
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
