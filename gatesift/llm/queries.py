"""Named corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``).
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift import filesystem
from gatesift.llm import bpe, language, mixing, quality_classifier, quality_rules
from gatesift.llm.batches import flatten_list_array
from gatesift.llm.embedding_dedup import cluster_embeddings
from gatesift.llm.html_text import extract_text
from gatesift.llm.jaccard_join import cluster_by_jaccard
from gatesift.llm.labels import held_out
from gatesift.llm.license_templates import NAME_TEMPLATES, TEMPLATES
from gatesift.llm.licenses import scan_licenses

# Target 1.5x the corpus word count, with source weights cycling 5, 2, 1 and at most two epochs per source.
STANDARD_MIX = mixing.MixConfig(
    mixing.cyclic_weights(5, 2, 1), volume=1.5, max_epochs=2
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        filesystem.require_path(
            spark, f"{input_dir}/{name}.parquet", f"input table '{name}'"
        )
    )


def evaluate_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules, calibrated per language."""
    results = quality_rules.run_quality_checks(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, input_dir, "documents")
    model = quality_classifier.fit(
        docs, read_table(spark, input_dir, "labels").filter(~held_out())
    )
    return quality_classifier.classify_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def detect_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's language using dictionaries built without the 20% holdout set."""
    docs = read_table(spark, input_dir, "documents")
    predictions = language.identify_language(
        docs, language.build_dictionaries(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def summarise_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, and its assigned shards."""
    plan = mixing.plan_mix(read_table(spark, input_dir, "documents"), STANDARD_MIX)
    shards = F.sort_array(F.collect_list("shard")).alias("shards")
    return (
        plan.groupBy("document", "size", "copies", "source_size", "target")
        .agg(shards)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumns(
            {
                "taken": F.col("size") * F.size("shards"),
                "shards": F.concat_ws(",", "shards"),
            }
        )
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "document.source",
            "shards",
        )
    )


def _hash_round_trips(trips: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in trips:
        token_ids, offsets = flatten_list_array(batch.field("token_ids"))
        token_ids = token_ids.astype("<u4")
        id_digests = [
            hashlib.sha256(token_ids[start:stop]).hexdigest()
            for start, stop in pairwise(offsets)
        ]
        text_digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in batch.field("decoded").to_pylist()
        ]
        columns = {
            "n_tokens": np.diff(offsets),
            "ids_sha256": id_digests,
            "decoded_sha256": text_digests,
        }
        yield pa.record_batch(columns).to_struct_array()


def compute_token_digests(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    digest_udf = F.arrow_udf(
        _hash_round_trips, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    result = digest_udf(bpe.round_trip(bpe.load_tokenizer(tokenizer_path))).alias(
        "result"
    )
    return (
        read_table(spark, input_dir, "documents")
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def detect_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's licences. The ``base`` columns cover only name matches for the three most common."""
    scanned = scan_licenses(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    name_template_ids = [TEMPLATES.index(template) for template in NAME_TEMPLATES]
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(name_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _format_labels(F.col("base")).alias("base_labels"),
        _format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def similar_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's cluster and link count, using a cosine similarity threshold of 0.98 within each label."""
    return cluster_embeddings(read_table(spark, input_dir, "embeddings"))


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, input_dir, "documents")).drop("n_rows")
