"""Utilities for running NumPy code over a task's Arrow batches in bounded memory."""

import gc
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence]


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_kernel_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    kernel_factory: Callable[[], Kernel],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed from `source` without a shuffle.

    Each task calls `kernel_factory` once. The kernel receives slices of whole values and returns one array per column.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for values in iter_slices(batch, slice_size):
                columns = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(kernel(values), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        del kernel
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    # Kernels are deterministic. `asNondeterministic` only stops the optimizer from re-evaluating the UDF for a filter.
    result_struct = arrow_udf(compute, output_schema).asNondeterministic()(source)
    temp_col = make_temp_column_name()
    return (
        df.withColumn(temp_col, result_struct)
        .withColumns({field: col(temp_col)[field] for field in output_schema.names})
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with small batches and release worker memory afterwards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def iter_slices(
    values: pa.Array, size: int = SLICE_BYTES, max_rows: int = 1024
) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about `size` bytes or elements. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    weights = np.maximum(lengths.fill_null(0).to_numpy(), max(1, size // max_rows))
    slice_starts = find_run_starts((np.cumsum(weights) - weights) // size)
    for start, end in zip(slice_starts, [*slice_starts[1:], len(values)]):
        yield values[start:end]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans batches, yielding each batch with its group offsets."""
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = find_run_starts(rows[key].to_numpy())
        if len(group_starts) > 1:
            yield rows.slice(0, group_starts[-1]), group_starts
        if len(group_starts):
            pending_group = rows.slice(group_starts[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=n_rows)), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(
    lists: pa.ListArray | pa.ChunkedArray, width: int
) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


class BoundedCache(dict):
    """Memoize a function of words or pairs, clearing the cache once it reaches about `capacity` bytes."""

    ENTRY_BYTES = 150

    def __init__(self, function: Callable, capacity: int = 96 << 20):
        super().__init__()
        self._function = function
        self._capacity = self._room = capacity

    def __missing__(self, key: Hashable):
        if self._room < 0:
            self.clear()
            self._room = self._capacity
        self._room -= self.ENTRY_BYTES + 4 * len(key)
        value = self[key] = self._function(key)
        return value


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless it is already set in the session.

    Text data fills Spark's default 64 MB batch, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks and would otherwise retain each step's peak allocation."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(column: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
