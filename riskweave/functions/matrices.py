"""Arrow list columns as NumPy matrices and back, for vectorised work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of doubles as the rows of a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def get_row_slices(n_rows: int, width: int, cells: int = 1 << 17) -> list[slice]:
    """Row ranges whose temporaries of ``width`` values per row stay small enough for the processor's cache."""
    step = max(1, cells // max(width, 1))
    return [slice(start, start + step) for start in range(0, n_rows, step)]
