"""Shared helpers for the two logistic regression classifiers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def logistic_regression(regularization: float) -> LogisticRegression:
    return LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=regularization,
        maxIter=25,
        tol=1e-3,
    )


def add_pseudo_examples(examples: DataFrame, **defaults: Column) -> DataFrame:
    """Add one pseudo-example per class (Laplace smoothing), so training works on single-class or empty data."""
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
        *(value.alias(name) for name, value in defaults.items()),
    )
    return examples.unionByName(pseudo_examples, allowMissingColumns=True)


def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1].alias("probability")
