"""Conversions between Arrow and NumPy. Missing values are null in Arrow and NaN in NumPy."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def arrow_to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert numeric Arrow columns to a float matrix of shape (columns, rows)."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def unpack_to_matrix(packed: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column built by `expressions.pack_columns` to a float matrix of shape (width, rows)."""
    return packed.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T.copy()


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert floats to an Arrow array, mapping NaN to null."""
    return pa.array(values, from_pandas=True)
