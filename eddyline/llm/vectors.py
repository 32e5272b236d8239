"""Columns of vectors as matrices, for operators that compute on batches inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector_column: str) -> DataFrame:
    """The rows whose vector is not null and holds numbers only."""
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return rows.filter(F.coalesce(F.forall(F.col(vector_column).cast("array<double>"), number), F.lit(False)))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
