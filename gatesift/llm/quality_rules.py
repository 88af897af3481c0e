"""Quality rules in Spark SQL, with cutoffs calibrated to bound the false rejection rate.

The rules are fixed in advance, and the labelled documents are a holdout set used only to calibrate their cutoffs. For
each stratum and rule, a cutoff is certified if an exact binomial test shows that its rejection rate on good documents
is at most the rule's share of ``risk``. A rule's cutoffs are nested, so they need no multiple-testing correction
(Bates et al., "Distribution-Free, Risk-Controlling Prediction Sets", 2021); a Bonferroni correction is applied across
rules and strata. If the labelled documents are a random sample, then with probability ``1 - alpha``, in all strata
simultaneously, the combined rules reject at most a fraction ``risk`` of the good documents that pass the base check.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesift.functions.evaluation import let
from gatesift.llm.labels import with_quality_label
from gatesift.llm.words import WORD_PATTERN
from gatesift.operators.joins import broadcast_if_small, adaptive_skew_join
from gatesift.workspace import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Rule values in [0, 1] are rounded up to a grid of this many steps to limit the number of cutoffs tested per stratum.
GRID_STEPS = 1000


def default_rules() -> dict[str, Column]:
    """Return rule expressions over the ``compute_text_metrics`` columns. Values are in [0, 1]; higher is worse."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "long_words": 1 - F.try_divide("n_words", "word_chars"),
    }


def compute_text_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum`` and metrics over each row's full ``text``, without a shuffle.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    ``base_failed`` flags texts that are too short or too repetitive to evaluate.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = docs.select(
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[^#*$%&|<>\p{Lu}]+", "").alias("marks"),
    ).withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    num_capitals = F.length(F.regexp_replace("marks", r"[#*$%&|<>]+", ""))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.length("marks") - num_capitals,
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            _has_duplicate_hashes(F.col("hashes")),
            _count_repeated_words(F.col("words")),
        ).otherwise(0),
        "n_lines": F.size("lines"),
        "n_capitals": num_capitals,
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _has_duplicate_hashes(hashes: Column) -> Column:
    """Check whether any two n-grams share a hash. This prefilter lets most texts skip the exact word comparison."""

    def hash_ngram(first: Column, index: Column) -> Column:
        rest = (
            F.shiftleft(F.get(hashes, index + offset), offset)
            for offset in range(1, WINDOW_WORDS)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), rest, first)

    num_ngrams = F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0))
    return (
        F.size(
            F.array_distinct(F.transform(F.slice(hashes, 1, num_ngrams), hash_ngram))
        )
        < num_ngrams
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, count: total + count)

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), build_ngram)
    )
    return let(let(ngrams, find_duplicate_starts), count_covered_words)


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= alpha``, or -1 if there is none.

    Requires ``alpha < 0.5``. The exact CDF is accumulated in log space, deriving each term from the previous one.
    """

    def build_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            allowed.cast("long").alias("allowed"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"] + F.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        log_cdf = acc["total"] + F.log1p(F.exp(log_pmf - acc["total"]))
        return build_state(
            log_pmf,
            log_cdf,
            F.when(acc["total"] <= math.log(alpha), k).otherwise(acc["allowed"]),
        )

    log_pmf_zero = trials * math.log1p(-rate)
    failure_counts = F.sequence(F.lit(0), F.floor(trials * rate))
    return F.aggregate(
        failure_counts, build_state(log_pmf_zero, log_pmf_zero, F.lit(-1)), update_state
    )["allowed"]


def _ceil_to_grid(value: Column) -> Column:
    return (
        F.ceil(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * GRID_STEPS)
        / GRID_STEPS
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    risk: float = 0.1,
    error: float = 0.1,
) -> DataFrame:
    """Return the ``cutoff`` above which each ``rule`` rejects in each ``stratum``, with the counts that certify it.

    ``error`` is the family-wise error rate (alpha). Selects the certified cutoff that maximises bad rejections minus
    good rejections, breaking ties by the highest cutoff. A rule is omitted where no certified cutoff has a positive
    gain. Strata with too few labels to pass any test are skipped and do not count towards the Bonferroni correction.
    """
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError("risk must lie between 0 and 1, and error between 0 and 0.5")
    rule_risk = risk / len(rules)
    rule_values = F.create_map(
        *(
            part
            for name, value in rules.items()
            for part in (F.lit(name), _ceil_to_grid(value))
        )
    )
    label_counts = (
        with_quality_label(metrics.filter(~F.col("base_failed")), labels)
        .distinct()
        .select("stratum", "good", F.explode(rule_values).alias("rule", "value"))
        .groupBy("stratum", "rule", "value")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    rule_window = Window.partitionBy("stratum", "rule")
    desc_window = rule_window.orderBy(F.desc("value"))
    candidates = label_counts.select(
        "stratum",
        "rule",
        ((F.col("value") + F.lead("value").over(desc_window)) / 2).alias("cutoff"),
        F.sum("good").over(rule_window).alias("good_labels"),
        F.sum("good").over(desc_window).alias("good_rejected"),
        F.sum("bad").over(desc_window).alias("bad_rejected"),
    )
    has_enough_labels = F.col("good_labels") * math.log1p(-rule_risk) <= math.log(
        error / len(rules)
    )
    candidates = materialize(candidates.filter(has_enough_labels), "cutoffs")

    tests = candidates.select("stratum", "rule", "good_labels").distinct()
    corrected_alpha = error / max(1, tests.count())
    limits = tests.withColumn(
        "good_allowed",
        max_allowed_failures(F.col("good_labels"), rule_risk, corrected_alpha),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    cutoff_stats = F.struct(
        "cutoff", "good_labels", "good_allowed", "good_rejected", "bad_rejected"
    )
    return (
        adaptive_skew_join(candidates, limits, tests.columns)
        .filter((F.col("good_rejected") <= F.col("good_allowed")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by(cutoff_stats, F.struct(gain, "cutoff")).alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``failed_rules`` (rule names) and ``kept`` (true if all checks pass) to the ``compute_text_metrics`` output."""
    stratum_cutoffs = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    )
    stratum_cutoffs = materialize(stratum_cutoffs.toDF("stratum", "cutoffs"), "cutoffs")
    failures = (
        F.when(_ceil_to_grid(value) > F.col("cutoffs")[name], name)
        for name, value in rules.items()
    )
    return (
        adaptive_skew_join(
            metrics, broadcast_if_small(stratum_cutoffs), ["stratum"], "left"
        )
        .select(
            *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def run_quality_checks(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Mapping[str, Column] | None = None,
    risk: float = 0.1,
    error: float = 0.1,
) -> DataFrame:
    """Compute text metrics in one pass, calibrate cutoffs on the labelled documents, and apply them to all documents.

    Every row gets a result, but duplicates count once for calibration. Null or blank text has zero counts and fails
    the base check. Null is treated as its own stratum. Without enough labels, only the base check rejects rows. A
    value equal to a cutoff passes. Other columns are ignored, and empty input gives empty output.
    """
    rules = rules or default_rules()
    metrics = materialize(compute_text_metrics(docs, stratum_col), "measures")
    return apply_cutoffs(
        metrics, calibrate_cutoffs(metrics, labels, rules, risk, error), rules
    )
