"""Incrementally maintained token totals by source, language and tokenizer version."""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesift import filesystem
from gatesift.llm.batches import sanitize_text, with_arrow_columns
from gatesift.llm.bpe import Tokenizer
from gatesift.operators.joins import fits_broadcast
from gatesift.workspace import empty_frame, materialize, scratch_scope

KEY_COLUMNS = ("doc_id", "tokenizer")
GROUP_COLUMNS = ("source", "lang", "tokenizer")

_COUNT_COLUMN_TYPES = {
    "doc_id": "long",
    "tokenizer": "string",
    "n_tokens": "long",
    "source": "string",
    "lang": "string",
}
_DELTAS_SCHEMA = "doc_id long, tokenizer string, n_tokens long, source string, lang string, sign long"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_COMMIT_MARKER_PATTERN = re.compile(r"(\d{10})-(.*)\.done")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``n_tokens`` (token count of the full ``text``, 0 if null) and ``tokenizer`` (its version)."""
    fields = {"n_tokens": pa.int64()}
    counted = with_arrow_columns(
        docs,
        sanitize_text(),
        lambda texts: [pc.list_value_length(tokenizer.encode(texts))],
        fields,
    )
    return counted.withColumn("tokenizer", F.lit(tokenizer.version))


class TokenLedger:
    """A changelog of document token counts, with a snapshot of the totals per batch, stored as Parquet in ``path``.

    Each batch writes its deltas, then the updated totals, and finally a commit marker. A batch is invisible until its
    marker exists and is never reapplied afterwards, so commits are atomic and idempotent, and safe to retry.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._folder = spark, path

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per ``source``, ``lang`` and ``tokenizer``, omitting empty groups."""
        return self._read("totals", _TOTALS_SCHEMA, self._batches()[-1:])

    def deltas(self) -> DataFrame:
        """Return all committed changes to document counts, with ``sign`` 1 for additions and -1 for retractions."""
        return self._read("deltas", _DELTAS_SCHEMA, self._batches())

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless ``batch_id`` is already committed, and return whether it was applied.

        ``upserts`` (``doc_id``, ``tokenizer``, ``n_tokens``, ``source``, ``lang``) inserts documents or updates their
        count, source or language for that tokenizer. ``deletes`` (``doc_id``, ``tokenizer``) removes them.

        Each batch is deduplicated by key: a delete takes precedence, otherwise the largest count is kept. Deletes of
        unknown documents and empty batches leave the data unchanged. A null count is treated as 0, and a null source
        or language forms its own group. Rows with a null key cannot be updated and are dropped. Other columns are ignored.
        """
        batches = self._batches()
        name = quote(str(batch_id), safe="")
        if any(batch.partition("-")[2] == name for batch in batches):
            return False
        batch = f"{len(batches):010d}-{name}"
        with scratch_scope(self._spark):
            changes = materialize(self._changes(upserts, deletes), "changes")
            self._write(
                "deltas", batch, self._signed(changes).sortWithinPartitions("doc_id")
            )
        increments = self._read("deltas", _DELTAS_SCHEMA, [batch]).select(
            *GROUP_COLUMNS, "sign", F.col("sign") * F.col("n_tokens")
        )
        sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
        self._write(
            "totals",
            batch,
            self.totals()
            .union(increments)
            .groupBy(*GROUP_COLUMNS)
            .agg(*sums)
            .filter("n_docs > 0"),
        )
        filesystem.touch(self._spark, f"{self._folder}/commits/{batch}.done")
        return True

    def _changes(
        self, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return one row per changed key, with either its new count or the ``deleted`` flag set."""
        changes = (
            self._read("deltas", _DELTAS_SCHEMA, [])
            .drop("sign")
            .withColumn("deleted", F.lit(False))
        )
        for df, columns, is_delete in (
            (upserts, _COUNT_COLUMN_TYPES, False),
            (deletes, KEY_COLUMNS, True),
        ):
            if df is not None:
                typed = df.select(
                    *(F.col(name).cast(_COUNT_COLUMN_TYPES[name]) for name in columns)
                )
                changes = changes.unionByName(
                    typed.withColumn("deleted", F.lit(is_delete)),
                    allowMissingColumns=True,
                )
        resolved_change = F.max(
            F.struct("deleted", "n_tokens", "source", "lang")
        ).alias("winner")
        return (
            changes.dropna(subset=KEY_COLUMNS)
            .fillna({"n_tokens": 0})
            .groupBy(*KEY_COLUMNS)
            .agg(resolved_change)
            .select(*KEY_COLUMNS, "winner.*")
        )

    def _signed(self, changes: DataFrame) -> DataFrame:
        """Compute signed deltas: the new counts minus all prior deltas for the same keys. Unchanged rows cancel out.

        Prior deltas are stored sorted by ``doc_id`` and filtered before any shuffle, so a small batch shuffles few rows.
        """
        min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        prior_deltas = self.deltas().filter(
            F.col("doc_id").between(F.lit(min_id), F.lit(max_id))
        )
        if fits_broadcast(ids := changes.select("doc_id")):
            prior_deltas = prior_deltas.join(F.broadcast(ids), "doc_id", "left_semi")
        prior_deltas = prior_deltas.join(changes, list(KEY_COLUMNS), "left_semi")
        additions = changes.filter(~F.col("deleted")).select(
            *_COUNT_COLUMN_TYPES, F.lit(1).alias("sign")
        )
        combined = additions.unionByName(
            prior_deltas.withColumn("sign", -F.col("sign"))
        )
        return (
            combined.groupBy(*_COUNT_COLUMN_TYPES)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )

    def _batches(self) -> list[str]:
        names = filesystem.list_child_names(self._spark, f"{self._folder}/commits")
        return sorted(
            name.removesuffix(".done")
            for name in names
            if _COMMIT_MARKER_PATTERN.fullmatch(name)
        )

    def _read(self, table: str, schema: str, batches: list[str]) -> DataFrame:
        if not batches:
            return empty_frame(self._spark, StructType.fromDDL(schema))
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{table}/{batch}" for batch in batches)
        )

    def _write(self, table: str, batch: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self._folder}/{table}/{batch}")
