import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from gatesift.llm import queries
from gatesift.llm.quality_rules import (
    max_allowed_failures,
    calibrate_cutoffs,
    compute_text_metrics,
    run_quality_checks,
)
from tests.llm.corpus import (
    LABEL,
    collect_by_id,
    make_df,
    get_executed_plan,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def counts_by_id(rows_by_id):
    return {
        doc_id: tuple(row[column] for column in COUNTS)
        for doc_id, row in rows_by_id.items()
    }


def test_text_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "B",
        "#",
        "|<",
        "🙂",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 5,
        "a " * 6,
        random_text(rng, 40_000),
        "1 2 3 4 5 " * 2 + random_text(rng, 40),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(200)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(5, 60))) for _ in range(100)]
    metrics_df = compute_text_metrics(
        with_clashing_columns(make_df(spark, list(enumerate(texts)))).coalesce(2)
    )
    assert counts_by_id(collect_by_id(metrics_df)) == {
        doc_id: reference_counts(text) for doc_id, text in enumerate(texts)
    }
    assert "Python" not in get_executed_plan(
        metrics_df
    ) and "Exchange" not in get_executed_plan(metrics_df)


def test_binomial_bound_matches_exact_arithmetic(spark):
    def compute_exact_bound(trials, rate=Fraction(1, 40), alpha=Fraction(1, 160)):
        pmf = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1

    trials_df = spark.createDataFrame([0, 1, 200, 201, 300, 1000, 5000], "long")
    actual = dict(
        trials_df.select(
            "value", max_allowed_failures(F.col("value"), 1 / 40, 1 / 160)
        ).collect()
    )
    assert actual == {trials: compute_exact_bound(trials) for trials in actual}


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(spark):
    # Good values are uniform on [0, 1], so the false rejection rate is 1 - cutoff. Bad values pull the cutoff toward 0.5.
    uniform = F.pmod(F.xxhash64("id"), 10**6) / 10**6
    is_good = F.col("id") % 2 == 0
    metrics_df = spark.range(80_020).select(
        F.col("id").alias("doc_id"),
        F.nullif(F.floor(F.col("id") / 2000), F.lit(0)).alias("stratum"),
        is_good.cast("int").alias("quality"),
        F.when(is_good, uniform).otherwise(0.5 + uniform / 2).alias("oddness"),
        F.lit(False).alias("base_failed"),
    )
    cutoffs = calibrate_cutoffs(
        metrics_df,
        metrics_df.select("doc_id", "quality"),
        {"odd": F.col("oddness")},
        0.1,
        0.05,
    ).collect()
    assert {row.stratum for row in cutoffs} == {None, *range(1, 40)}
    assert all(0.04 < 1 - row.cutoff <= 0.1 for row in cutoffs)


def test_cutoffs_are_calibrated_per_stratum_and_skipped_without_enough_labels(spark):
    rng = random.Random(1)

    def make_symbol_heavy_row(doc_id, stratum):
        return doc_id, random_text(rng, 30).replace(" ", " # "), stratum

    prose_rows = [(doc_id, random_text(rng, 30), None) for doc_id in range(300)]
    low_quality_rows = [
        make_symbol_heavy_row(doc_id, None) for doc_id in range(300, 330)
    ]
    code_rows = [make_symbol_heavy_row(doc_id, "code") for doc_id in range(400, 700)]
    edge_cases = [
        make_symbol_heavy_row(1000, None),
        make_symbol_heavy_row(1001, "code"),
        make_symbol_heavy_row(1002, "rare"),
        (1003, None),
        (None, random_text(rng, 30)),
    ]
    labels = (
        [(row[0], 1) for row in prose_rows + code_rows]
        + [(row[0], 0) for row in low_quality_rows]
        + [(1002, 0), (0, None), (None, 0)]
    )
    docs_df = with_clashing_columns(
        make_df(
            spark,
            prose_rows + low_quality_rows + code_rows + edge_cases + prose_rows[:5],
        )
    )
    results = run_quality_checks(docs_df, make_df(spark, labels * 2, LABEL)).collect()
    assert len(results) == docs_df.count()
    assert {row.doc_id for row in results if not row.kept} == {
        *range(300, 330),
        1000,
        1003,
    }


def test_evaluate_quality_rules_rejects_low_quality_and_keeps_high_quality(
    spark, large_sample_dir
):
    rows_by_id = collect_by_id(queries.evaluate_quality_rules(spark, large_sample_dir))
    docs = read_stored_rows(large_sample_dir, "documents")
    assert counts_by_id(rows_by_id) == {
        row["doc_id"]: reference_counts(row["text"]) for row in docs
    }
    eligible_labels = [
        row
        for row in read_stored_rows(large_sample_dir, "labels")
        if not rows_by_id[row["doc_id"]]["base_failed"]
    ]
    confusion_matrix = Counter(
        (row["quality"], rows_by_id[row["doc_id"]]["kept"]) for row in eligible_labels
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        run_quality_checks(make_df(spark, []), make_df(spark, [], LABEL)).collect()
        == []
    )
