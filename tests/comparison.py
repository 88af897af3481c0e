"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from gatesift.queries.statements import prepend_shared_steps


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_all(
    spark: SparkSession, queries: dict[str, Callable], input_dir: str
) -> dict[str, Future]:
    """Run queries concurrently, as each mostly waits on small inputs. Each future resolves to an Arrow table."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda fn=query: fn(spark, input_dir).toArrow())
            for name, query in queries.items()
        }


def fetch(input_dir: str, sql: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return its rows. The first line may list shared steps to prepend."""
    return connect_duckdb(input_dir).sql(prepend_shared_steps(sql)).fetchall()
