"""Helpers for grouped map functions that operate on Arrow tables."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sort_group(table: pa.Table, order_by: Sequence[str]) -> pa.Table:
    """Sort a group and cast tz-aware timestamps to UTC. Spark sends the session time zone but expects UTC back."""
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type) and field.type.tz
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).sort_by(
        [(column, "ascending") for column in order_by]
    )


def column_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    """Convert a numeric column to a float array, with NaN for nulls."""
    return table[column].to_numpy().astype(float, copy=False)


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array with one list per row. Inverse of `list_array_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
