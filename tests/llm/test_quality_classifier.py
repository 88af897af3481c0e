import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gatesift.llm import queries
from gatesift.llm.quality_classifier import (
    classify_quality,
    dual_coordinate_descent,
    count_features,
    fit,
    log_count_ratios,
    extract_ngram_features,
)
from tests.llm.corpus import (
    LABEL,
    collect_by_id,
    make_df,
    get_executed_plan,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    # Corrupt every fourth text to create low-quality examples.
    texts = [
        (
            random_text(rng, 40)
            if doc_id % 4
            else random_text(rng, 40).upper().replace(" ", "!! ")
        )
        for doc_id in range(200)
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)
    ]


def extract_features(text):
    return extract_ngram_features(pa.array([text]))[0].tolist()


def test_features_are_distinct_and_do_not_depend_on_neighbouring_texts():
    texts = ["one two two three", "", "three", "Four, 5 six " * 50, " "]
    features, offsets = extract_ngram_features(pa.array(texts))
    assert [
        doc_features.tolist() for doc_features in np.split(features, offsets[1:-1])
    ] == [sorted({*extract_features(t)}) for t in texts]


def test_log_count_ratios_count_each_text_once_per_feature(spark):
    rows = [("fine fine fine", True), ("fine", True), ("poor", False)]
    ratios = log_count_ratios(
        count_features(spark.createDataFrame(rows, "text string, good boolean"))
    )
    (positive_feature,), (negative_feature,) = {*extract_features("fine")} - {
        *extract_features("poor")
    }, {*extract_features("poor")} - {*extract_features("fine")}
    assert ratios[positive_feature] - ratios[negative_feature] == pytest.approx(
        np.log((3 / 1) / (1 / 2))
    )


def test_dual_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0.5] + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], labels, 0.1, tolerance=1e-9
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.1 * np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    assert (
        loss(solution)
        <= min(loss(solution + step) for step in rng.normal(size=(2000, 4)) * 0.05)
        + 1e-3
    )


def test_scores_unseen_and_edge_case_rows(spark, examples):
    rows, labels = examples
    edge_cases = [
        (300, None),
        (301, ""),
        (302, random_text(random.Random(1), 400_000)),
        (None, rows[1][1]),
        rows[1],
    ]
    docs_df = with_clashing_columns(make_df(spark, rows + edge_cases))
    model = fit(
        docs_df,
        make_df(spark, [*labels, *labels, (300, None), (None, 0), (302, 1)], LABEL),
        max_bytes=100_000,
    )
    scored_df = classify_quality(docs_df, model)
    predictions = collect_by_id(scored_df)
    assert (
        scored_df.count() == len(rows + edge_cases)
        and get_executed_plan(scored_df.select("*")).count("ArrowEvalPython") == 1
    )
    assert all(
        predictions[doc_id]["predicted"] == (doc_id % 4 > 0)
        for doc_id in range(150, 200)
    )
    assert 0 < predictions[300]["score"] == predictions[301]["score"] < 1
    assert (
        predictions[None]["score"] == predictions[1]["score"]
        and predictions[302]["predicted"] == 1
    )


def test_model_is_independent_of_ids_and_row_order(spark, examples):
    rows, labels = examples
    baseline_model = fit(
        make_df(spark, rows), make_df(spark, labels, LABEL), max_examples=60
    )
    remapped_inputs = (
        [(-doc_id, value) for doc_id, value in reversed(dataset)]
        for dataset in examples
    )
    remapped_model = fit(
        make_df(spark, next(remapped_inputs)),
        make_df(spark, next(remapped_inputs), LABEL),
        max_examples=60,
    )
    assert np.array_equal(baseline_model.weights, remapped_model.weights)


def test_uninformative_labels_give_scores_near_class_prior(spark):
    rng = random.Random(2)
    docs_df = make_df(spark, [(doc_id, random_text(rng, 60)) for doc_id in range(900)])
    model = fit(
        docs_df,
        make_df(
            spark, [(doc_id, int(doc_id % 10 < 7)) for doc_id in range(600)], LABEL
        ),
    )
    scores = [
        row["score"]
        for doc_id, row in collect_by_id(classify_quality(docs_df, model)).items()
        if doc_id >= 600
    ]
    assert 0.55 < min(scores) and max(scores) < 0.85


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit(make_df(spark, []), make_df(spark, [], LABEL))
    assert classify_quality(make_df(spark, [(1, "some text")]), model).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]
    assert classify_quality(make_df(spark, []), model).collect() == []


def test_score_quality_is_accurate_on_holdout_set(spark, large_sample_dir):
    predictions = collect_by_id(queries.score_quality(spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    holdout_labels = [
        row
        for row in read_stored_rows(large_sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]]["predicted"] == quality
            for row in holdout_labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.97
