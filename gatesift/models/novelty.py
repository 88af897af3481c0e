"""Character bigram model of successfully served paths, for detecting anomalous paths that entropy misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.requests import is_success_response
from gatesift.functions.text import split_chars
from gatesift.operators.joins import lookup_join, adaptive_skew_join
from gatesift.workspace import materialize


def _extract_bigrams(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per character bigram (``pair``)."""
    return paths.withColumn(
        "pair", F.explode(F.regexp_extract_all("path", F.lit(r"(?s)(?=(..))."), 1))
    )


def _compute_bigram_surprisal(paths: DataFrame) -> DataFrame:
    """Compute the surprisal in ``bits`` of every observed bigram, from add-one smoothed counts over known paths."""
    chars = paths.filter("known").select(
        F.explode(F.array_distinct(split_chars("path"))).alias("letter")
    )
    vocab_size = chars.agg(F.count_distinct("letter") + 1).scalar()
    bigram_counts = (
        _extract_bigrams(paths).groupBy("pair").agg(F.count_if("known").alias("seen"))
    )
    bigram_counts = bigram_counts.withColumn("head", F.col("pair").substr(1, 1))
    prefix_counts = bigram_counts.groupBy("head").agg(F.sum("seen").alias("head_seen"))
    surprisal = F.log2((F.col("head_seen") + vocab_size) / (F.col("seen") + 1))
    return adaptive_skew_join(bigram_counts, prefix_counts, ["head"]).select(
        "pair", surprisal.alias("bits")
    )


def score_path_surprisal(requests: DataFrame) -> DataFrame:
    """Return each distinct ``path`` with a ``known`` flag (ever served) and mean bigram surprisal (``surprise``)."""
    paths = (
        requests.filter(F.length("clientRequestPath") >= 2)
        .groupBy(F.col("clientRequestPath").alias("path"))
        .agg((F.count_if(is_success_response()) > 0).alias("known"))
    )
    paths = materialize(paths, "paths")
    scored = lookup_join(
        _extract_bigrams(paths),
        materialize(_compute_bigram_surprisal(paths), "costs"),
        "pair",
        "inner",
    )
    return scored.groupBy("path", "known").agg(F.avg("bits").alias("surprise"))
