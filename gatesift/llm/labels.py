"""Human quality labels for documents, and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.operators.joins import broadcast_if_small

NUM_FOLDS = 5


def held_out() -> Column:
    """Check whether a row is in the 20% held out from all training. Depends only on ``doc_id``; false if it is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def with_quality_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with a ``quality`` of 0 or 1 in ``labels``, adding it as the boolean column ``good``.

    A document with multiple labels is good only if all of them are 1.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.bool_and("good").alias("good"))
    return docs.drop("good").join(
        broadcast_if_small(doc_labels, bound=valid_labels), "doc_id"
    )
