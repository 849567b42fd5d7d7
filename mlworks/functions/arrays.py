"""Arrow batches of vectors, worked on a part at a time inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def row_slices(batches: Iterator[pa.RecordBatch], width: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that rows of ``width`` numbers come at most ``most`` numbers at a time, but at least one row."""
    step = max(most // max(width, 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def vector_rows(column: pa.Array) -> np.ndarray:
    """A matrix from a column of equally long vectors."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """A column that holds the rows of a matrix."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(matrix.ravel()))
