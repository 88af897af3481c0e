import random
import re

import pytest

from gatesift.llm import queries
from gatesift.llm.license_templates import NAME_TEMPLATES, TEMPLATES, Template
from gatesift.llm.licenses import scan_licenses
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    make_df,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)


def reference_match_positions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(template.label, template.text.split()) for template in NAME_TEMPLATES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), matches


def scan(spark, texts, *args):
    rows_by_id = collect_by_id(
        scan_licenses(
            with_clashing_columns(make_df(spark, list(enumerate(texts)))), *args
        )
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def labels(rows):
    return [sorted({match["label"] for match in row["matches"]}) for row in rows]


def test_license_names_match_at_every_position_but_not_across_documents(spark):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "license ",
        "License_",
        "apache-",
        "general public ",
        "public\n",
        "general ",
        "é",
        "x ",
        "2",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(600)]
    texts += [
        None,
        "mit",
        "license",
        "mit license " * 2000,
        f"{random_text(rng, 400_000)} the MIT License",
    ] * 2
    rows = scan(spark, texts, NAME_TEMPLATES)
    actual = [
        (row["n_words"], [(match["start"], match["label"]) for match in row["matches"]])
        for row in rows
    ]
    assert actual == [reference_match_positions(text) for text in texts]


def test_every_template_matches_when_embedded_in_other_text(spark):
    rows = scan(
        spark,
        [
            f"Some words before.\n# {template.text.upper()}\nAnd after."
            for template in TEMPLATES
        ],
    )
    for template_index, row in enumerate(rows):
        self_matches = [
            (match["start"], match["end"], match["score"])
            for match in row["matches"]
            if match["template"] == template_index
        ]
        assert self_matches == [(3, row["n_words"] - 2, 1.0)]


def test_small_edits_are_tolerated_but_not_in_key_phrases_or_word_order(spark):
    (notice,) = (
        template.text
        for template in TEMPLATES
        if template.label == "bsd" and template.key_phrases
    )
    # The license notice is intentionally modified.
    texts = [
        notice.replace("modification,", "modification (of any kind),").replace(
            "following ", ""
        ),
        notice.replace("are permitted", "are not permitted"),
        " ".join(reversed(notice.split())),
        "Use in source and binary forms, sadly, is not what we are permitted.",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "See the GNU Lesser General Public License.",
    ]
    rows = scan(spark, texts)
    assert labels(rows) == [
        ["bsd"],
        [],
        [],
        [],
        ["all-rights-reserved", "cc-by-nc"],
        ["gpl", "lgpl"],
    ]
    (match,) = rows[0]["matches"]
    assert 0.8 <= match["score"] < 1


def test_frequent_corpus_words_are_downweighted(spark):
    custom_templates = [Template("own", "the quokka terms of wombat", ("quokka",))]
    rows = scan(
        spark,
        ["a quokka terms for wombat", "the quokka terms of nobody"]
        + ["the end of it"] * 200,
        custom_templates,
    )
    assert labels(rows[:2]) == [["own"], []]


def test_handles_empty_input_and_rejects_key_phrase_missing_from_template(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_df(spark, []), [Template("own", "some words", ("words some",))]
        )


def test_detect_licenses_matches_reference_search_and_adds_labels(spark, sample_dir):
    rows_by_id = collect_by_id(queries.detect_licenses(spark, sample_dir))
    for doc in read_stored_rows(sample_dir, "documents"):
        (n_words, matches), row = (
            reference_match_positions(doc["text"]),
            rows_by_id[doc["doc_id"]],
        )
        starts = [start for start, _ in matches]
        license_names = sorted({label for _, label in matches})
        expected = [
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(license_names),
        ]
        assert list(row.values())[1:6] == expected and set(license_names) <= set(
            row["labels"].split(",")
        )
        assert "cc-by-nc" in row["labels"] or "CC BY-NC 4.0" not in doc["text"]
        assert (row["score"] > 0) == bool(row["labels"])
