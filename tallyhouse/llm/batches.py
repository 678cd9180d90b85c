"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyhouse.workspace import ship_library

# Spark sizes batches by row count. Intermediate arrays are many times larger than the input text,
# so batches are split further to about this size, which also keeps the arrays in the CPU cache.
BATCH_BYTES = 1 << 19
_FOLD_BATCH_ROWS = 256

Columns = dict[str, pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of ``df`` to any number of rows with the schema ``ddl``.

    ``func`` receives one Arrow array per column, in order, and returns a dict of output columns.
    """
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _split_batch(batch.columns, batch_bytes):
                yield pa.RecordBatch.from_pydict(func(*columns), schema)
            _release_memory()

    return df.mapInArrow(map_partition, ddl)


def map_batches_to_column(
    func: Callable[..., pa.Array | np.ndarray], ddl: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF with return type ``ddl``, passing one array per input."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(ddl))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*columns), arrow_type)
            for columns in _split_batch(arrays, BATCH_BYTES)
        ]
        _release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, ddl)(*inputs)


def fold_groups(
    df: DataFrame,
    keys: list[str],
    sort_cols: list[Column | str],
    fold_func: Callable[[Iterator[dict]], dict],
    ddl: str,
) -> DataFrame:
    """Reduce each group to one row containing its ``keys`` and the result of ``fold_func``.

    Rows are streamed in ``sort_cols`` order, so a group need not fit in memory.
    """
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    key_getters = [itemgetter(key) for key in keys]

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        groups = groupby(
            records, lambda record: [getter(record) for getter in key_getters]
        )
        results = (
            dict(zip(keys, key_values)) | fold_func(group)
            for key_values, group in groups
        )
        for chunk in batched(results, _FOLD_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *sort_cols)
        .mapInArrow(fold_partition, ddl)
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return run_indices, np.arange(len(run_indices)) - np.repeat(
        sizes_to_offsets(run_lengths)[:-1], run_lengths
    )


def split_ranges_by_size(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Group runs into index ranges, each smaller than ``target_size`` excluding its last run."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _split_batch(columns: list[pa.Array], batch_bytes: int) -> Iterator[list[pa.Array]]:
    for start, end in split_ranges_by_size(
        sizes_to_offsets(sum(map(_estimate_row_bytes, columns))), batch_bytes
    ):
        yield [column[start:end] for column in columns]


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each value in ``column``."""
    arrow_type = column.type
    base_bytes = np.full(len(column), 8)
    if arrow_type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return base_bytes + pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_struct(arrow_type):
        return sum(map(_estimate_row_bytes, column.flatten()), base_bytes)
    if pa.types.is_list(arrow_type):
        list_offsets = sizes_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        return base_bytes + np.diff(
            sizes_to_offsets(_estimate_row_bytes(column.flatten()))[list_offsets]
        )
    return base_bytes
