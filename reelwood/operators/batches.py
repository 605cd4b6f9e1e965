"""Helpers for the Arrow batches that tasks receive and return."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_consecutive(
    batch: pa.Table | pa.RecordBatch, column: str | None
) -> Iterator[tuple[Any, Any]]:
    """Yield (value, rows) for each run of equal values in ``column``, or a single group if ``column`` is None."""
    if not len(batch):
        return
    if column is None:
        yield None, batch
        return
    values = batch[column]
    encoded = pc.run_end_encode(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    ends = encoded.run_ends.to_pylist()
    for value, start, end in zip(encoded.values.to_pylist(), [0, *ends], ends):
        yield value, batch.slice(start, end - start)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning the parent row index and value of each element."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())
