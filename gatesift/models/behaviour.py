"""Behavioural features and clustering for client addresses. Behaviour is harder to spoof than a user agent."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.requests import is_error_response
from gatesift.workspace import materialize, run_concurrently

FEATURES = ("log_requests", "error_share", "post_share", "path_variety")


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet the condition."""
    return F.count_if(condition) / F.count("*")


def build_behaviour_features(
    requests: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Return one row per address with the ``FEATURES``, which are never null, and any ``extra_aggregates``."""
    return requests.groupBy("clientIP").agg(
        F.log(F.count("*")).alias("log_requests"),
        fraction_where(is_error_response()).alias("error_share"),
        fraction_where(F.col("clientRequestHTTPMethodName") == "POST").alias(
            "post_share"
        ),
        (F.count_distinct("clientRequestPath") / F.count("*")).alias("path_variety"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def cluster_clients(
    requests: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Cluster addresses by k-means on their standardised behavioural features.

    K-means can converge to a poor local optimum, so several seeds run concurrently and the lowest-cost model is used.
    """
    clients = materialize(build_behaviour_features(requests), "clients")
    feature_stats = clients.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return clients.withColumn("cluster", F.lit(0))
    scaled = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    features_df = clients.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = (
        KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        requests.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
