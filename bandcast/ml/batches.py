"""Conversion of numeric batches between Spark and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_vector(columns: Sequence[Column | str]) -> Column:
    """Combine the columns into one array of doubles, to be read by ``as_matrix``."""
    return F.array(*columns).cast("array<double>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length arrays to a matrix with ``width`` columns, with NaN for nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of ``as_matrix``."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
