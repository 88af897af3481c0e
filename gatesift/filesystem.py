"""File and directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a required job input does not exist."""


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _bucket_prefix(location: str) -> str:
    return f"fs.s3a.bucket.{urlsplit(location).netloc}."


def configure_storage(
    spark: SparkSession, location: str, settings: Mapping[str, str]
) -> None:
    """Set per-bucket options, such as ``endpoint``, for an ``s3a://`` location. Call before first using the bucket."""
    for name, value in settings.items():
        spark._jsc.hadoopConfiguration().set(_bucket_prefix(location) + name, value)


def get_storage_settings(
    spark: SparkSession, location: str, names: Iterable[str]
) -> dict[str, str]:
    """Return the requested S3 settings that are configured for a location. Per-bucket values override global ones."""
    if not location.startswith("s3"):
        return {}
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        name: hadoop_conf.get(_bucket_prefix(location) + name)
        or hadoop_conf.get(f"fs.s3a.{name}")
        for name in names
    }
    return {name: value for name, value in settings.items() if value}


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def require_path(spark: SparkSession, location: str, what: str) -> str:
    """Return ``location`` if it exists; otherwise raise ``MissingInputError`` naming the missing input."""
    if not exists(spark, location):
        raise MissingInputError(f"{what} not found at {location}")
    return location


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the files and directories directly under ``folder``, or nothing if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path):
        yield from (status.getPath().getName() for status in fs.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme, so it resolves identically on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories."""
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent directories. Raise ``OSError`` if ``target`` exists or the rename fails."""
    fs, path = _get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def read_metadata(spark: SparkSession, folder: str) -> dict:
    """Return the latest JSON metadata that ``write_metadata`` wrote to ``folder``, or ``{}`` if there is none."""
    versions = [
        name for name in list_child_names(spark, folder) if name.endswith(".json")
    ]
    if not versions:
        return {}
    fs, path = _get_fs_and_path(spark, f"{folder}/{max(versions)}")
    with closing(fs.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def write_metadata(spark: SparkSession, folder: str, note: dict) -> None:
    """Atomically write ``note`` as a new version of the JSON metadata in ``folder``."""
    version = len(list(list_child_names(spark, folder)))
    temp_location = f"{folder}/{uuid.uuid4().hex}.draft"
    fs, path = _get_fs_and_path(spark, temp_location)
    with closing(fs.create(path)) as stream:
        stream.write(json.dumps(note).encode())
    move(spark, temp_location, f"{folder}/{version:010d}.json")


def _make_unique_folder(spark: SparkSession, parent: str, label: str):
    fs, path = _get_fs_and_path(spark, f"{parent}/{label}.{uuid.uuid4().hex}")
    fs.mkdirs(path)
    return fs, path


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a directory ``<label>.<uuid>`` under ``parent`` that is deleted when the application exits."""
    fs, path = _make_unique_folder(spark, parent, label)
    fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a directory ``<label>.<uuid>`` under ``parent``, and delete it only if the ``with`` block succeeds."""
    fs, path = _make_unique_folder(spark, parent, label)
    yield path.toString()
    fs.delete(path, True)
