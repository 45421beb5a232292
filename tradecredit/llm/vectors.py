"""Validate vectors and convert them to and from NumPy.

A vector is valid if all its elements are finite and it has the table's modal length: the most common
length among finite vectors, with ties going to the longest. Empty vectors are never valid.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, posexplode, size, struct

from tradecredit.llm.arrays import lengths_to_offsets


def is_finite(entry: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(entry) < math.inf


def is_valid_vector(column: str) -> Column:
    """Check that a vector is non-empty and all its elements are finite."""
    return (size(column) > 0) & forall(column, is_finite)


def get_modal_length(length_counts: DataFrame) -> tuple[int, int]:
    """Return the most common ``length`` and its ``count``, or zeros for empty input."""
    mode = length_counts.agg(F.max(struct("count", "length"))).first()[0]
    return (mode["length"], mode["count"]) if mode else (0, 0)


def to_matrix(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as a float64 matrix, plus a validity mask over the input."""
    is_valid = (vectors.value_lengths().fill_null(0).to_numpy() == length) & (
        length > 0
    )
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(is_valid.sum(), length)
    all_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = all_finite
    return matrix[all_finite], is_valid


def to_vectors(matrix: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Convert ``to_matrix`` output back to a list array, with nulls for invalid vectors."""
    offsets = pa.array(lengths_to_offsets(is_valid * matrix.shape[1]), pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))


def sum_arrays(df: DataFrame, column: str) -> np.ndarray:
    """Sum equal-length arrays element-wise in Spark and collect only the result."""
    exploded_df = df.select(posexplode(column).alias("place", "entry"))
    totals_df = exploded_df.groupBy("place").agg(F.sum("entry").alias("total"))
    return totals_df.toArrow().sort_by("place")["total"].to_numpy()
