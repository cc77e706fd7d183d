"""Reading embedding columns: which vectors take part, and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: no missing or non-finite
    component and at least one other than zero; false for NULL."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrices(batch: pa.RecordBatch, column: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as (row numbers, matrix) for each vector length."""
    values = batch.column(batch.schema.get_field_index(column))
    flat = np.asarray(values.flatten(), dtype=np.float64)
    ends = np.asarray(values.offsets) - values.offsets[0].as_py()
    sizes = np.diff(ends)
    found = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        found.append((rows, flat[ends[rows][:, None] + np.arange(size)]))
    return found


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    width = matrix.dtype.itemsize * matrix.shape[1]
    data = np.ascontiguousarray(matrix).tobytes()
    return pa.array([data[i * width:(i + 1) * width] for i in range(len(matrix))], pa.binary())
