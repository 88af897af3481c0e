"""Output tables stored as plain folders of Parquet or JSON files, which any other tool can read.

Plain files are not transactional, so a table must have only one writer at a time. All data replacement relies on
Spark's overwrite modes.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import ClassVar
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gatesift import filesystem
from gatesift.functions.text import LOSSLESS_JSON_OPTIONS
from gatesift.operators.joins import get_shuffle_partitions
from gatesift.sources.journal import Journal
from gatesift.workspace import empty_frame, run_concurrently

# If this column is present, each partition is written with at most one file per distinct value.
FILE_NUMBER_COL = "_file_number"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's text writer always uses .txt. These options make the CSV writer emit raw lines with a custom extension.
_RAW_LINE_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip files are not splittable, so large partitions roll over into multiple files.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "250000",
}


def collect_partition_values(df: DataFrame, partition_col: str) -> list[str | None]:
    """Collect the distinct partition values. Cardinality is bounded by the date range or a fixed bucket count.

    Values are returned as strings because a mistyped year can fall outside Python's date range.
    """
    return [
        value
        for (value,) in df.select(F.col(partition_col).cast("string"))
        .distinct()
        .collect()
    ]


def in_partitions(column: Column | str, partitions: Collection[str | None]) -> Column:
    """Build a null-safe check that ``column`` is in ``partitions``, as returned by ``collect_partition_values``."""
    column = F.col(column) if isinstance(column, str) else column
    non_null_values = [partition for partition in partitions if partition is not None]
    return F.when(column.isNull(), None in partitions).otherwise(
        column.isin(non_null_values)
    )


@dataclass(frozen=True)
class FolderTable:
    """A file-based table with one folder per partition or, if unpartitioned, with files sorted by ``order_by``.

    If ``schema`` is set, reads return an empty DataFrame until the first write. Writes shuffle rows to produce few
    files per partition, unless ``gathered`` indicates that they are already clustered by partition.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    schema: StructType | None = None
    order_by: tuple[Column, ...] = ()
    gathered: bool = False

    _format: ClassVar[str]
    _write_options: ClassVar[dict[str, str]] = {}

    def read(self, only: Collection | None = None) -> DataFrame:
        """Read the table. ``only`` selects values of the first partition column without listing the other folders."""
        if only is None:
            folders = [self.path] if self.has_files() else []
        else:
            folders = self._folders(only)
        if self.schema is None:
            return self.spark.read.load(folders, self._format, basePath=self.path)
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.load(
            folders, self._format, self.schema, basePath=self.path
        ).select(*self.schema.names)

    def has_files(self) -> bool:
        return any(self._contents())

    def partition_names(self) -> list[str]:
        """Return the sorted values of the first partition column as they appear in the folder names."""
        return sorted(name.partition("=")[2] for name in self._contents())

    def is_complete(self) -> bool:
        """Return whether the last ``overwrite`` completed and no ``rewrite`` is partially applied."""
        interrupted = self._journal.unfinished() or any(
            filesystem.list_child_names(self.spark, self._spared)
        )
        return (
            filesystem.exists(self.spark, f"{self.path}/_SUCCESS") and not interrupted
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.recover()
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not be derived from those partitions."""
        self.recover()
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from them, without risking data loss.

        The new data is first staged in a journal next to the table. If the run is interrupted while partitions are
        being overwritten, ``recover`` completes the write from the journal.
        """
        if self._journal.unfinished():
            raise RuntimeError(
                f"{self.path} has an unfinished rewrite; recover it before reading it for another"
            )
        self._journal.apply(uuid.uuid4().hex, df, self._swap_in)

    @contextmanager
    def sparing(self, relative_paths: Iterable[str]) -> Iterator[None]:
        """Move the given files out of the table while the block overwrites their partitions, then restore them."""
        for name in relative_paths:
            filesystem.move(
                self.spark,
                f"{self.path}/{name}",
                f"{self._spared}/{quote(name, safe='')}",
            )
        yield
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before reading the table in order to modify it."""
        for change_id, staged_path in self._journal.unfinished().items():
            self._swap_in(self.spark.read.parquet(staged_path))
            self._journal.close(change_id)
        for name in list(filesystem.list_child_names(self.spark, self._spared)):
            filesystem.move(
                self.spark, f"{self._spared}/{name}", f"{self.path}/{unquote(name)}"
            )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path.rstrip('/')}_journal")

    @property
    def _spared(self) -> str:
        return f"{self.path.rstrip('/')}_journal/spared"

    def _write(
        self, df: DataFrame, mode: str, file_format: str | None = None, **options: str
    ) -> None:
        if FILE_NUMBER_COL in df.columns:
            df = df.repartition(
                get_shuffle_partitions(df), *self.partition_by, FILE_NUMBER_COL
            ).drop(FILE_NUMBER_COL)
            options |= {"maxRecordsPerFile": "0"}
        elif self.partition_by and not self.gathered:
            # Rebalance to avoid small files while still splitting partitions that are too large for one task.
            df = df.hint("rebalance", *self.partition_by)
        elif self.order_by:
            df = df.orderBy(*self.order_by)
        writer = df.write.options(**self._write_options | options)
        writer.save(
            self.path, file_format or self._format, mode, list(self.partition_by)
        )

    def _folders(self, values: Collection | None) -> list[str]:
        """Return the existing folders for ``values`` of the first partition column, or all folders if None."""
        selected = {
            f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
            for value in values or ()
        }
        return [
            f"{self.path}/{name}"
            for name in self._contents()
            if values is None or name in selected
        ]

    def _swap_in(self, staged_df: DataFrame) -> None:
        self._write(staged_df, "overwrite", partitionOverwriteMode="dynamic")

    def _contents(self) -> Iterator[str]:
        """Yield the table's top-level file or folder names. Raise ValueError if the partition layout does not match."""
        for name in filesystem.list_child_names(self.spark, self.path):
            if name[0] in "._":
                continue
            if self.partition_by and not name.startswith(f"{self.partition_by[0]}="):
                raise ValueError(
                    f"{self.path} is not partitioned by {self.partition_by[0]}: it holds {name}"
                )
            yield name


class ParquetTable(FolderTable):
    """A table of Parquet files."""

    _format = "parquet"

    def read_merged(self, partitions: Collection) -> DataFrame:
        """Read the given partitions with schema merging, including undeclared columns."""
        df = self.spark.read.options(mergeSchema=True, basePath=self.path).parquet(
            *self._folders(partitions)
        )
        return df.withColumns(
            {
                name: F.col(name).cast(self.schema[name].dataType)
                for name in self.partition_by
            }
        )

    @contextmanager
    def replacing(
        self, partitions: Collection | None, schema: StructType
    ) -> Iterator[None]:
        """Truncate any of ``partitions`` (all if None) that the block does not write, since Spark leaves them as is."""
        folders = self._folders(partitions)
        sentinels = {
            folder: max(filesystem.list_child_names(self.spark, folder), default="")
            for folder in folders
        }
        yield
        empty_df = empty_frame(self.spark, schema).drop(*self.partition_by)
        stale = (
            folder
            for folder in folders
            if filesystem.exists(self.spark, f"{folder}/{sentinels[folder]}")
        )
        run_concurrently(
            self.spark,
            (partial(empty_df.write.parquet, folder, "overwrite") for folder in stale),
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. New rows are staged first, so a failed write leaves the existing rows intact."""
        if not self.is_complete():
            super().overwrite(df)
        elif not self.partition_by:
            self.rewrite(df)
        else:
            with self.replacing(None, df.schema):
                self.replace_partitions(df)
        if not self.has_files():
            # Spark writes no partitions for an empty DataFrame, but readers need a file to infer the schema from.
            folder = "/".join(
                [
                    self.path,
                    *(f"{name}={_NULL_PARTITION}" for name in self.partition_by),
                ]
            )
            empty_frame(self.spark, df.drop(*self.partition_by).schema).write.parquet(
                folder
            )


class JsonTable(FolderTable):
    """A table of JSON Lines files, which are splittable at any size. Requires a ``schema``."""

    _format = "json"
    _write_options = LOSSLESS_JSON_OPTIONS

    def read_lines(self) -> DataFrame:
        """Read each record as raw text (``value``), including undeclared fields, along with its partition columns."""
        schema = StructType(
            [
                StructField("value", StringType()),
                *(self.schema[name] for name in self.partition_by),
            ]
        )
        if not self.has_files():
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema).text(self.path).filter(F.col("value") != "")
        )

    def rewrite_lines(self, lines: DataFrame, vacate: DataFrame) -> None:
        """Run ``rewrite`` on rows in the format returned by ``read_lines``.

        Spark does not overwrite partitions that receive no rows, so each partition in ``vacate`` gets a blank line,
        which truncates it to an empty file.
        """
        self.rewrite(
            lines.unionByName(
                vacate.select(F.lit("").alias("value"), *self.partition_by).distinct()
            )
        )

    def _swap_in(self, staged_df: DataFrame) -> None:
        self._write(
            staged_df,
            "overwrite",
            "csv",
            partitionOverwriteMode="dynamic",
            **_RAW_LINE_OPTIONS,
        )


class GzipJsonTable(JsonTable):
    """A ``JsonTable`` that writes ``.json.gz`` files. Uncompressed files in the table are read as well."""

    _write_options = LOSSLESS_JSON_OPTIONS | _GZIP_OPTIONS
