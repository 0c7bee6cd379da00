"""Helpers for running NumPy code over a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

BATCH_BYTES = 1024 * 1024

Columns = Mapping[str, object]


def bounded(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split into non-empty batches of at most ``max_bytes``. An oversized row is yielded alone."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from bounded([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif batch.num_rows:
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(bounded(batches)):
            yield from pa.table(columns, schema).to_batches()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each batch. It must return columns matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array, one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Serialize ``values`` to an Arrow binary array, split at ``row_offsets``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(row_offsets * row_bytes, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def binary_to_numpy(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> np.ndarray:
    """Decode a binary column into one flat NumPy array. Inverse of :func:`to_binary_array`."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
