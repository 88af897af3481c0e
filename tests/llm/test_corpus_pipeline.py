import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gatesift.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT,
    LABEL,
    SYLLABLES,
    apply_random_edits,
    make_df,
    random_text,
    table,
    with_clashing_columns,
)

CLEAN, SPOILED = range(120), range(200, 240)
COPY, NEAR_COPY, LONG, NO_SOURCE, NO_LETTERS, EMPTY, NULL = range(300, 307)


def write_tables(input_dir, documents: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(table(documents, DOCUMENT), input_dir / "documents.parquet")
    pq.write_table(table(labels, LABEL), input_dir / "labels.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return the output rows of each pipeline stage. ``SPOILED`` documents contain synthetic low-quality text."""
    rng, langs = random.Random(0), list(SYLLABLES)
    rows = [
        (
            doc_id,
            random_text(rng, 120, langs[doc_id % 3]),
            langs[doc_id % 3],
            f"source {doc_id % 4}",
        )
        for doc_id in CLEAN
    ]
    rows += [
        (doc_id, random_text(rng, 80).upper().replace(" ", "!! "), "west", "source 0")
        for doc_id in SPOILED
    ]
    rows += [
        rows[3],
        (COPY, *rows[1][1:]),
        (NEAR_COPY, apply_random_edits(rng, rows[2][1], 1), *rows[2][2:]),
        (LONG, random_text(rng, 60_000), "west", "source 1"),
        (NO_SOURCE, random_text(rng, 120)),
        (None, random_text(rng, 120), "west", "source 0"),
        (
            NO_LETTERS,
            "".join(rng.choices("\N{BOX DRAWINGS LIGHT VERTICAL}\N{BULLET} ", k=300)),
        ),
        (EMPTY, ""),
        (NULL, None),
    ]
    labels = [
        (doc_id, int(doc_id not in SPOILED))
        for doc_id in (*CLEAN, *SPOILED, NO_LETTERS)
    ]
    input_dir = write_tables(tmp_path_factory.mktemp("corpus"), rows, labels)
    docs_df = with_clashing_columns(make_df(spark, rows))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, docs_df, input_dir))
        docs_df, rows_by_stage[name] = (
            with_clashing_columns(stage_df),
            stage_df.toArrow().to_pylist(),
        )
    return rows_by_stage


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_intermediate_stages_return_document_schema(kept):
    *intermediate_outputs, final_output = kept.values()
    assert (
        all(list(rows[0]) == DOCUMENT.names for rows in intermediate_outputs)
        and "token_ids" in final_output[0]
    )


def test_classifier_drops_low_quality_and_keeps_clean_documents(kept):
    id_counts = ids(kept["quality_classifier"])
    assert id_counts.keys() >= {
        *CLEAN,
        COPY,
        NEAR_COPY,
        LONG,
        NO_SOURCE,
        NO_LETTERS,
        None,
    }
    assert id_counts.keys().isdisjoint(SPOILED)


def test_language_id_drops_only_documents_without_detected_language(kept):
    assert ids(kept["language_id"]) == Counter(
        [*CLEAN, 3, COPY, NEAR_COPY, LONG, NO_SOURCE, None]
    )


def test_deduplication_keeps_one_document_per_cluster(kept):
    assert ids(kept["ngram_jaccard_join"]) == Counter([*CLEAN, LONG, NO_SOURCE, None])


def test_mix_sources_samples_deduplicated_documents_at_most_twice(kept):
    id_counts = ids(kept["mix_sources"])
    assert id_counts.keys() <= ids(kept["ngram_jaccard_join"]).keys() and set(
        id_counts.values()
    ) == {1, 2}


def test_bpe_encoding_is_lossless_for_all_sampled_rows(kept):
    assert ids(kept["bpe_encoding"]) == ids(kept["mix_sources"])
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in kept["bpe_encoding"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
