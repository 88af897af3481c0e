"""Raw inputs stored as Parquet tables in a single folder."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesift import filesystem
from gatesift.functions.text import LOSSLESS_JSON_OPTIONS
from gatesift.operators.cleaning import EXTRA_JSON
from gatesift.schemas import INPUT_TABLES


class Inputs(Protocol):
    """Provides raw inputs keyed by the names in ``schemas.INPUT_TABLES``. A dict of DataFrames also qualifies."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class InputTables:
    """Reads the tables at ``<folder>/<name>.parquet``, each a file or a folder, using their declared schemas.

    With ``keep_extra``, undeclared columns in the HTTP and firewall logs are preserved in ``extra_json``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_extra: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keep_extra = keep_extra

    def __getitem__(self, name: str) -> DataFrame:
        path = filesystem.require_path(
            self.spark, f"{self.folder}/{name}.parquet", f"input table '{name}'"
        )
        declared_schema = INPUT_TABLES[name]
        if not (self.keep_extra and name in ("http_requests", "firewall_events")):
            return self.spark.read.schema(declared_schema).parquet(path)
        extra_schema = (
            self.spark.read.parquet(path, mergeSchema=True)
            .drop(*declared_schema.names)
            .schema
        )
        log_df = self.spark.read.schema(
            StructType([*declared_schema, *extra_schema])
        ).parquet(path)
        extra_json = F.to_json(
            F.struct(*(log_df[f"`{field}`"] for field in extra_schema.names)),
            LOSSLESS_JSON_OPTIONS,
        )
        return log_df.select(
            *declared_schema.names, F.nullif(extra_json, F.lit("{}")).alias(EXTRA_JSON)
        )
