import random
from collections import Counter

import pyarrow as pa
import pytest

from gatesift import filesystem
from gatesift.llm.bpe import load_tokenizer
from gatesift.llm.token_counts import TokenLedger, count_tokens
from tests.llm.corpus import make_df, with_clashing_columns

COUNT = pa.schema(
    {
        "doc_id": pa.int64(),
        "tokenizer": pa.string(),
        "n_tokens": pa.int64(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def totals(ledger):
    return {
        (row.source, row.lang, row.tokenizer): (row.n_docs, row.n_tokens)
        for row in ledger.totals().collect()
    }


def test_incremental_totals_match_full_recount_after_every_batch(spark, ledger):
    rng, state = random.Random(0), {}
    keys = [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")]
    for batch in range(4):
        upserts = {
            key: (
                rng.randrange(3),
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
            )
            for key in keys
        }
        upserts, deletes = dict(rng.sample(list(upserts.items()), 30)), rng.sample(
            keys, 15
        )
        rows = [(*key, *values) for key, values in upserts.items()]
        assert ledger.commit(
            f"day/{batch}: *",
            make_df(spark, rows * 2, COUNT),
            make_df(spark, deletes * 2, COUNT),
        )

        state = {
            key: values
            for key, values in (state | upserts).items()
            if key not in deletes
        }
        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (count, source, lang) in state.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += count
        assert totals(ledger) == {
            group: (doc_counts[group], token_counts[group]) for group in doc_counts
        }


def test_batch_is_applied_exactly_once_after_failure_or_replay(
    spark, ledger, tmp_path, monkeypatch
):
    first_df, second_df = (
        make_df(spark, [(1, "v1", count, "a", "en")], COUNT) for count in (10, 7)
    )
    ledger.commit("first", first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "touch", lambda *_: 1 / 0)
        ledger.commit("second", second_df)
    assert totals(ledger) == {("a", "en", "v1"): (1, 10)}

    reopened = TokenLedger(spark, str(tmp_path))
    assert reopened.commit("second", second_df) and not reopened.commit(
        "first", first_df
    )
    assert totals(reopened) == {("a", "en", "v1"): (1, 7)}
    assert sorted(reopened.deltas().select("sign", "n_tokens").collect()) == [
        (-1, 10),
        (1, 7),
        (1, 10),
    ]


def test_commit_handles_empty_batches_nulls_and_conflicts(spark, ledger):
    assert totals(ledger) == {}
    assert ledger.commit("nothing") and totals(ledger) == {}
    rows = [(1, "v1", None), (2, "v1", 3), (2, "v1", 5), (None, "v1", 9), (3, None, 9)]
    ledger.commit(
        "odd",
        with_clashing_columns(make_df(spark, rows, COUNT)),
        make_df(spark, [], COUNT),
    )
    assert totals(ledger) == {(None, None, "v1"): (2, 5)}


def test_counts_tokens_without_truncation_and_records_tokenizer_version(spark):
    tokenizer = load_tokenizer()
    docs_df = with_clashing_columns(
        make_df(
            spark, [(1, None), (2, ""), (3, "Hello world!"), (4, " word" * 500_000)]
        )
    )
    actual = count_tokens(docs_df, tokenizer).select("n_tokens", "tokenizer").collect()
    assert actual == [(count, tokenizer.version) for count in (0, 0, 3, 500_000)]
