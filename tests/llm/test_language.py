import random

import numpy as np
import pytest

from gatesift.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_df,
    get_executed_plan,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    return [
        (doc_id, random_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, labelled):
    invalid_rows = [
        (500, None, "mute"),
        (501, "12 34 !?", "mute"),
        (502, "no language given", None),
    ]
    return language.build_dictionaries(
        with_clashing_columns(make_df(spark, labelled + invalid_rows))
    )


def predict_languages(spark, texts, dictionaries, **options):
    docs_df = with_clashing_columns(make_df(spark, list(enumerate(texts))))
    predictions = collect_by_id(
        language.identify_language(docs_df, dictionaries, **options)
    )
    return [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["rejected"])
        for doc_id in range(len(texts))
    ]


def test_dictionaries_are_size_bounded_and_ignore_row_order_and_duplicates(
    spark, labelled, dictionaries
):
    assert set(dictionaries) == set(SYLLABLES)
    assert all(
        len(content) <= 256 * (language.PASSAGE_BYTES + 1)
        for content in dictionaries.values()
    )
    assert (
        language.build_dictionaries(make_df(spark, labelled[::-1] + labelled[:1] * 200))
        == dictionaries
    )


def test_identifies_language_of_short_long_and_duplicate_texts(spark, dictionaries):
    rng = random.Random(1)
    cases = [
        (random_text(rng, n_words, lang).upper(), lang)
        for lang in SYLLABLES
        for n_words in (4, 30, 3000)
    ] * 2
    cases.append(
        (
            f"{random_text(rng, 2000, 'south')} {random_text(rng, 400_000, 'north')}",
            "north",
        )
    )
    assert predict_languages(spark, [text for text, _ in cases], dictionaries) == [
        (lang, False) for _, lang in cases
    ]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        predict_languages(spark, [None, "", " \n", "12 + 3 = 15", "🙂²"], dictionaries)
        == [("und", True)] * 5
    )


def test_low_margins_and_ties_are_rejected_but_keep_predicted_language(
    spark, dictionaries
):
    rng = random.Random(2)
    mixed_text = " ".join(random_text(rng, 5, lang) for lang in ["south", "west"] * 40)
    predictions = predict_languages(
        spark,
        [mixed_text, random_text(rng, 400), "これは文です"],
        dictionaries,
        min_margin=0.1,
    )
    assert predictions[0] in (("south", True), ("west", True)) and predictions[1:] == [
        ("west", False),
        ("north", True),
    ]


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    assert predict_languages(spark, ["any text"], {"west": dictionaries["west"]}) == [
        ("west", False)
    ]
    assert predict_languages(
        spark, ["any text"], language.build_dictionaries(make_df(spark, []))
    ) == [("und", True)]
    assert predict_languages(
        spark, ["abc"], language.build_dictionaries(make_df(spark, [(1, "a", "x")]))
    ) == [("x", False)]
    assert language.identify_language(make_df(spark, []), dictionaries).collect() == []


def test_detect_languages_is_accurate_on_holdout_set(spark, large_sample_dir):
    result_df = queries.detect_languages(spark, large_sample_dir)
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    predictions = collect_by_id(result_df)
    labelled_predictions = [
        (predictions[row["doc_id"]], row["lang"])
        for row in read_stored_rows(large_sample_dir, "documents")
    ]
    assert all(0 <= row["score"] <= 1 for row, _ in labelled_predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == lang and not row["rejected"]
                for row, lang in labelled_predictions
                if row["held_out"]
            ]
        )
        > 0.99
    )
