"""Builders for small test inputs. All IP addresses, tokens and sites are synthetic."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.schemas import INPUT_TABLES

START = datetime(2025, 3, 20, tzinfo=UTC)
OWN_IP = "10.0.0.1"


def at(seconds: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (midnight UTC)."""
    return START + timedelta(seconds=seconds, **offset)


def request(
    ip: str | None = "192.0.2.1",
    time: datetime | None = START,
    path: str | None = "/",
    **fields,
) -> dict:
    defaults = {
        "zone": "a.example",
        "edgeResponseStatus": 200,
        "log_file": "http/2025-03-20/00.json",
    }
    return (
        defaults
        | {"clientIP": ip, "datetime": time, "clientRequestPath": path}
        | fields
    )


def event(
    ip: str | None = "192.0.2.1", time: datetime | None = START, **fields
) -> dict:
    return (
        request(ip, time)
        | {"action": "block", "log_file": f"firewall/{time or START:%Y-%m-%d/%H}.json"}
        | fields
    )


def alert(
    ip: str | None = "192.0.2.1",
    time: datetime | None = START,
    api_calls: list | None = None,
    **fields,
) -> dict:
    details = json.dumps(
        {"additional_info": {"aws_key_log_data": {"eventName": api_calls}}}
    )
    timestamp = time and f"{time:%Y-%m-%d %H:%M:%S} (UTC)"
    return {
        "src_ip": ip,
        "time": timestamp,
        "token": "tok-aws",
        "additional_data": details,
    } | fields


def response(
    response_id: int,
    slot_start: datetime,
    events: list,
    zone_id: str = "id-a",
    errors=None,
) -> dict:
    body = {
        "data": {"viewer": {"zones": [{"firewallEventsAdaptive": events}]}},
        "errors": errors,
    }
    return {
        "response_id": response_id,
        "zoneId": zone_id,
        "slot_start": slot_start,
        "body": as_json(body),
    }


def as_json(value, **options) -> str:
    return json.dumps(value, default=datetime.isoformat, **options)


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[name]))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(arrow_table(name, records), INPUT_TABLES[name])


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        dict(zip(schema.names, row if len(schema) > 1 else [row])) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_exclusions(
    spark: SparkSession, ip_list: str = OWN_IP, **options
) -> ExcludedAddresses:
    return ExcludedAddresses(make_df(spark, "ip_list string", [ip_list]), **options)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def write_tree(root: Path, files: dict[str, str]) -> str:
    for key, body in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body.encode())
    return str(root)


def snapshot(root: Path | str) -> dict[str, tuple[bytes, int]]:
    """Capture the content and modification time of every file under ``root`` to detect later changes."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def rows(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars for a single column."""
    values = [
        column.to_pylist() for column in df.select(*(columns or "*")).toArrow().columns
    ]
    return values[0] if len(values) == 1 else list(zip(*values))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-insensitive comparison."""
    return Counter(rows(df, *columns))


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
