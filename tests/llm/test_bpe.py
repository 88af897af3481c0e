import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gatesift.llm import bpe, queries
from gatesift.llm.pretokenizer import pretokenize
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    get_executed_plan,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "d",
        "S",
        "a",
        "the",
        "1",
        "²",
        "!",
        "=",
        "é",
        "語",
        "🙂",
        "\0",
    ),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "<|endoftext|>",
        "<|end",
    ),
]


@pytest.fixture(scope="module")
def ours():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_reference_tokenizer_and_round_trips(ours, library, texts):
    ids = ours.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ours.decode(ids) == texts


def test_pretokenizer_character_classes_match_reference(library):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 5)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    text = "".join(f"a{char}1{char}!" for char in chars)
    expected = [
        text[start:stop]
        for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert pretokenize([text], np.array([False]))[0].to_pylist() == expected


def test_decode_matches_reference_on_partial_utf8_sequences(ours, library):
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(300)
    ]
    assert ours.decode(pa.array(sequences)) == library.decode_batch(
        sequences, skip_special_tokens=False
    )
    assert ours.decode(pa.array([None, [], [None, 64, -1]])) == ["", "", "a"]


def test_edge_case_rows_round_trip(spark, ours, library):
    long_text = random_text(random.Random(1), 350_000)
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 100_001,
        " " * 999,
        long_text,
        long_text[:20_000].replace(" ", ""),
    ]
    docs_df = with_clashing_columns(make_df(spark, [(None, text) for text in texts]))
    actual = bpe.decode(bpe.encode(docs_df, ours), ours).toArrow().to_pylist()
    assert len(actual) == len(texts)
    for row in actual:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["score"]) == (row["text"] or "", "extra")
    assert bpe.encode(make_df(spark, []), ours).collect() == []


def test_compute_token_digests_matches_reference_in_single_pass(
    spark, sample_dir, library
):
    result_df = queries.compute_token_digests(spark, sample_dir)
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    actual = collect_by_id(result_df)
    for row in read_stored_rows(sample_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        expected = [
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
        assert list(actual[row["doc_id"]].values()) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
