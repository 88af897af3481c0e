"""Arrow and NumPy helpers for processing columns in bounded-size chunks and working with flattened arrays.

A list of lists is stored as flat ``values`` plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Processing a chunk uses tens of times its size in memory. A value over this limit gets its own chunk.
CHUNK_SIZE = 1024 * 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Fields = dict[str, pa.DataType]


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def iter_chunk_slices(values: pa.Array, max_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each with at most ``max_size`` bytes or elements.

    A value larger than ``max_size`` gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has configured it.

    The JVM and the Python worker each hold one batch off-heap, 64 MB by default.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 * CHUNK_SIZE))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with the batch size limited to a few chunks by default."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    input_col: Column, func: Callable[[pa.Array], Sequence], fields: Fields
) -> Column:
    """Apply ``func`` to chunks of ``input_col`` in an Arrow UDF and return a struct column of ``fields``.

    ``func`` must return one array per field, each the same length as the input chunk.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                arrays = [
                    pa.array(values, data_type)
                    for values, data_type in zip(
                        func(batch[chunk_slice]), fields.values()
                    )
                ]
                yield pa.StructArray.from_arrays(arrays, list(fields))

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, from_arrow_schema(pa.schema(fields)))(input_col)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    fields: Fields,
) -> DataFrame:
    """Add the fields returned by ``apply_arrow_udf`` as columns, replacing existing columns of the same name.

    Only ``input_col`` is sent from the JVM to Python.
    """
    result = apply_arrow_udf(input_col, func, fields)
    return df.withColumns({name: result[name] for name in fields})


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Return a boolean mask of the elements that differ from the previous element or start a list."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    if offsets is not None:
        is_run_start[offsets[offsets < len(values)]] = True
    return is_run_start


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string or binary array, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
