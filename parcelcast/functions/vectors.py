"""Helpers for building feature vectors as array columns and converting them between Arrow and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into a single array of doubles."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` maps each value to its row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
