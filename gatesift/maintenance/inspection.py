"""Read-only checks on a raw file store: corrupt file detection and schema drift reporting."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gatesift.functions.documents import (
    get_object_fields,
    json_type,
    text_at,
    try_cast_variant,
    get_variant,
)
from gatesift.functions.times import parse_alert_time
from gatesift.schemas import REQUEST
from gatesift.sources.records import (
    LOGS,
    explode_records,
    log_files,
    log_name,
    parse_files,
)
from gatesift.workspace import materialize

_TYPED_FIELDS = {
    field.name: field.dataType for field in REQUEST if field.dataType != StringType()
}


def _has_unparseable_field(record: Column) -> Column:
    """Return whether any non-string field has a value that cannot be parsed as its type."""

    def parse_failed(name: str, parsed: Column) -> Column:
        return text_at(record, f"$.{name}").isNotNull() & parsed.isNull()

    alert_failure = parse_failed("time", parse_alert_time(text_at(record, "$.time")))
    log_failures = (
        parse_failed(
            name, try_cast_variant(get_variant(record, f"$.{name}"), data_type)
        )
        for name, data_type in _TYPED_FIELDS.items()
    )
    return F.when(log_name() == "incident", alert_failure).otherwise(
        reduce(or_, log_failures)
    )


def quarantine_corrupt_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Report each log file's ``status``, ``records`` and ``bad_records``, and copy corrupt files to quarantine.

    The table at ``quarantine_path`` is overwritten with the key, status and full body of every file that is not
    ``ok``. For files split into chunks by ``read_pieces``, only the corrupt chunks are copied.
    """
    is_corrupt = F.col("status") != "ok"
    validated = parse_files(log_files(files, *LOGS)).select(
        "object_key",
        "status",
        F.size(F.filter("records", _has_unparseable_field))
        .cast("long")
        .alias("bad_records"),
        F.size("records").cast("long").alias("records"),
        F.when(is_corrupt, F.col("body")).alias("body"),
    )
    validated = materialize(validated, "checked")
    validated.filter(is_corrupt).select("object_key", "status", "body").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    status = (
        F.when(~F.bool_or(is_corrupt), "ok")
        .when(F.sum("records") > 0, "partial")
        .otherwise("broken")
    )
    counts = (F.sum(name).alias(name) for name in ("records", "bad_records"))
    return validated.groupBy("object_key").agg(status.alias("status"), *counts)


def schema_drift(files: DataFrame) -> DataFrame:
    """Report record and file counts and first and last write times per log, top-level field and JSON type."""
    fields = explode_records(parse_files(log_files(files, *LOGS))).select(
        "object_key",
        "modified_at",
        F.explode(get_object_fields("record")).alias("field", "value"),
    )
    return fields.groupBy(
        log_name().alias("log"), "field", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct("object_key").alias("files"),
        F.min("modified_at").alias("first_written"),
        F.max("modified_at").alias("last_written"),
    )
