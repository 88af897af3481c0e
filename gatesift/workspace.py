"""Scratch storage and helpers for persisting intermediate results so that they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesift import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to the local temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if _is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _run_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, shared_folder(spark))
    with _run_folders_lock:
        if key not in _run_folders:
            if not _is_local_mode(spark) and filesystem.qualify_path(
                spark, key[1]
            ).startswith("file:"):
                _log.warning(
                    "%s is a local path: every executor must have the same folder mounted there",
                    key[1],
                )
            _run_folders[key] = filesystem.make_temporary_folder(
                spark, parent=key[1], label="gatesift"
            )
        return _run_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, valid until the ``scratch_scope`` (if any) or the application ends."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so that they do not accumulate in long-running jobs."""
    with filesystem.working_folder(spark, _run_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a dedicated folder for an output, so overwriting it leaves the rest of ``output_dir`` untouched."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and, unlike a checkpoint, gives later steps column pruning and accurate size statistics.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits for expensive per-row work downstream."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results. Exceptions propagate to the caller."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
