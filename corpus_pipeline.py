"""Five-stage pipeline that turns raw documents into shuffled, tokenized training data.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
only ``DOCUMENT_COLUMNS``. Every stage processes full texts without truncation, and returns an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm import bpe, jaccard_join, language, mixing, quality_classifier
from gatesift.llm.batches import sanitize_text
from gatesift.llm.labels import held_out
from gatesift.llm.queries import STANDARD_MIX, read_table
from gatesift.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as empty, and duplicate rows get the same score. If there are no labels, all rows are kept.
    """
    model = quality_classifier.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return (
        quality_classifier.classify_quality(docs, model)
        .filter(F.col("predicted") == 1)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language. A null ``lang`` is allowed."""
    dictionaries = language.build_dictionaries(docs.filter(~held_out()))
    return (
        language.identify_language(docs, dictionaries)
        .filter(~F.col("rejected"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the smallest ID in each group.

    Rows with no ID or no words are kept.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice into shuffled shards, preserving its ID.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return mixing.mix(docs.select(*DOCUMENT_COLUMNS), STANDARD_MIX).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null). ``lossless`` flags whether decoding restores the text."""
    return docs.withColumn("trip", bpe.round_trip(bpe.load_tokenizer())).select(
        "doc_id",
        "lang",
        "source",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        "trip.token_ids",
        (F.col("trip.decoded") == sanitize_text()).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
