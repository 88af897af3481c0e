"""Predict which matched requests get blocked, using a classifier trained on past firewall decisions."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.requests import is_blocked
from gatesift.models.classifier import (
    logistic_regression,
    positive_probability,
    add_pseudo_examples,
)
from gatesift.workspace import materialize

# Use only fields known before the firewall decides. The action, its source and the response would leak the label.
_CATEGORICAL_COLUMNS = (
    "clientIPClass",
    "clientRequestHTTPMethodName",
    "verifiedBotCategory",
)
_TEXT_COLUMNS = ("clientRequestPath", "clientRequestQuery")

_HASH_BUCKETS = 1 << 14


def _build_term_transformer() -> SQLTransformer:
    """Build a transformer that tokenises each event into a bag of terms.

    The terms are the categorical values plus the words, punctuation and overall shape of the path and query.
    As a pipeline stage, the transformer is saved with the model, which prevents training-serving skew.
    """
    term_exprs = [
        f"array(concat_ws('=', '{name}', {name}))" for name in _CATEGORICAL_COLUMNS
    ]
    for name in _TEXT_COLUMNS:
        text = f"lower(coalesce({name}, ''))"
        term_exprs.append(
            f"transform(regexp_extract_all({text}, '[a-z]+|[^a-z0-9]+', 0), word -> '{name}:' || word)"
        )
        term_exprs.append(
            f"array('{name}~' || regexp_replace({text}, '[a-z0-9]+', 'w'))"
        )
    return SQLTransformer(
        statement=f"SELECT *, concat({', '.join(term_exprs)}) AS terms FROM __THIS__"
    )


def label_events(events: DataFrame) -> DataFrame:
    """Keep the events with a timestamp and a non-empty action, and add the ``blocked`` label."""
    return events.filter(
        F.col("datetime").isNotNull() & (F.col("action") != "")
    ).withColumn("blocked", is_blocked())


def train_block_model(train_df: DataFrame, model_path: str) -> None:
    """Fit and save a model on ``label_events`` output. Identical examples are aggregated into one weighted row."""
    examples = train_df.groupBy(
        *_CATEGORICAL_COLUMNS,
        *_TEXT_COLUMNS,
        F.col("blocked").cast("double").alias("label"),
    ).agg(F.count("*").cast("double").alias("weight"))
    stages = [
        _build_term_transformer(),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        logistic_regression(regularization=0.001).setStandardization(False),
    ]
    model = Pipeline(stages=stages).fit(
        materialize(add_pseudo_examples(examples), "examples")
    )
    model.write().overwrite().save(model_path)


def score_blocks(events: DataFrame, model_path: str) -> DataFrame:
    """Add the block ``probability`` predicted by a saved model. Null and unseen values are scored too."""
    return (
        PipelineModel.load(model_path)
        .transform(events)
        .select(*events.columns, positive_probability())
    )


def predict_blocks(events: DataFrame, split_at: datetime, model_path: str) -> DataFrame:
    """Train on the events before ``split_at``, and return predictions and actual labels for the rest."""
    labelled = label_events(events)
    is_train = F.col("datetime") < F.lit(split_at)
    train_block_model(labelled.filter(is_train), model_path)
    scored = score_blocks(labelled.filter(~is_train), model_path)
    return scored.select(
        "datetime", "clientIP", "rayName", "clientRequestPath", "blocked", "probability"
    )
