"""Predict threat feed listings from address behaviour alone, to identify threats that the feeds miss."""

from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.requests import is_error_response, is_success_response
from gatesift.models.behaviour import build_behaviour_features, fraction_where
from gatesift.models.classifier import (
    logistic_regression,
    positive_probability,
    add_pseudo_examples,
)
from gatesift.operators.reputation import DEFAULT_SOURCES, ThreatSources, feed_entries
from gatesift.workspace import materialize, run_concurrently


def _build_address_features(requests: DataFrame) -> DataFrame:
    """Return ``clientIP`` followed by numeric features that depend on neither the address string nor any feed."""
    active_seconds = F.coalesce(
        F.unix_seconds(F.max("datetime")) - F.unix_seconds(F.min("datetime")), F.lit(0)
    )
    return build_behaviour_features(
        requests,
        # Smooth the error rate: one failed request out of one is weaker evidence than fifty out of fifty.
        smoothed_error_share=(F.count_if(is_error_response()) + 1) / (F.count("*") + 3),
        served_share=fraction_where(is_success_response()),
        forbidden_share=fraction_where(F.col("edgeResponseStatus") == 403),
        query_share=fraction_where(F.col("clientRequestQuery") != ""),
        hidden_file_share=fraction_where(F.col("clientRequestPath").contains("/.")),
        browser_share=fraction_where(F.col("userAgent").startswith("Mozilla/")),
        verified_share=fraction_where(F.col("verifiedBotCategory") != ""),
        log_active_seconds=F.log1p(active_seconds),
    )


def predict_listing(
    requests: DataFrame,
    feed_lines: DataFrame,
    num_folds: int = 4,
    sources: ThreatSources = DEFAULT_SOURCES,
) -> DataFrame:
    """Return whether each address is ``listed`` in an address feed, and its predicted ``probability`` of being listed.

    Predictions are out-of-fold: each fold is scored by a model trained on the others, so an address's own label
    never influences its probability. Unlisted addresses with a high probability are worth investigating.
    """
    clients = _build_address_features(requests)
    feature_cols = clients.columns[1:]
    listed_ips = (
        feed_entries(feed_lines, sources)
        .select("clientIP", F.lit(True).alias("listed"))
        .distinct()
    )
    labelled = materialize(
        clients.join(listed_ips, "clientIP", "left").fillna({"listed": False}),
        "clients",
    ).select(
        "clientIP",
        "listed",
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.pmod(F.xxhash64("clientIP"), F.lit(num_folds)).alias("fold"),
    )
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(feature_cols)))

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.col("fold") == fold
        examples = labelled.filter(~is_holdout).select(
            "features",
            F.col("listed").cast("double").alias("label"),
            F.lit(1.0).alias("weight"),
        )
        model = logistic_regression(regularization=0.01).fit(
            add_pseudo_examples(examples, features=zero_vector)
        )
        return model.transform(labelled.filter(is_holdout)).select(
            "clientIP", "listed", positive_probability()
        )

    scored = run_concurrently(
        requests.sparkSession, (partial(score_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.unionByName, scored)
