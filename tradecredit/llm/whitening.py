"""PCA whitening: project embeddings onto their top principal components and scale to unit variance.

Spark sums the vectors in one pass and their mean-centered outer products in a second, so a large
mean does not cost precision. Only the resulting covariance matrix is collected. Its spectrum is
split into intervals, and one task per interval finds the eigenpairs by contour integration (FEAST).
The input vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from tradecredit.llm.batches import Columns, map_slices, with_computed_columns
from tradecredit.llm.feast import compute_eigenpairs, find_leading_intervals
from tradecredit.llm.vectors import (
    to_matrix,
    to_vectors,
    is_valid_vector,
    sum_arrays,
    get_modal_length,
)
from tradecredit.runtime import Scratch


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors.

    ``sums`` holds the per-dimension sums, which are exact for integer inputs. ``axes`` holds the
    unit-length principal axes, in descending order of ``variances``.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.sums / self.n) @ self.axes.T / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame, n_components: int, max_dimensions: int = 4096
) -> Whitening:
    """Fit up to ``n_components`` principal components on ``embedding``; other columns are ignored.

    Vectors that are null, empty, not of the most common length, or contain a null or non-finite
    element are skipped. Duplicate rows each count. Zero-variance directions cannot be scaled, so
    rank-deficient input yields fewer components, and empty or constant input yields none.
    Components with equal variance get an arbitrary orthonormal basis of their eigenspace.

    Raises ``ValueError`` if the vectors exceed ``max_dimensions``, which bounds the size of the
    data that is collected and broadcast.
    """
    n, sums = _compute_count_and_sums(df, max_dimensions)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _compute_covariance(df.select("embedding"), sums / n)
    variances, axes = _compute_principal_components(
        df.sparkSession, covariance, n_components
    )
    return Whitening(n, sums, axes, variances, float(covariance.trace()))


def with_whitened(df: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, with one coordinate per component; null where ``embedding`` is invalid."""
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    def whiten(embeddings: pa.Array) -> Columns:
        matrix, valid_mask = to_matrix(embeddings, len(model_bc.value.sums))
        return {"whitened": to_vectors(model_bc.value.apply(matrix), valid_mask)}

    return with_computed_columns(df, "whitened array<double>", whiten, "embedding")


def identity_error(df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    This validates the fit on training vectors and measures drift on new ones. Returns 0 for a model
    with no components.
    """
    size = len(model.variances)
    if not size:
        return 0.0
    return float(
        abs(
            _compute_covariance(df.select("whitened"), np.zeros(size)) - np.eye(size)
        ).max()
    )


def _compute_count_and_sums(
    df: DataFrame, max_dimensions: int
) -> tuple[int, np.ndarray]:
    elements_df = (
        df.filter(is_valid_vector("embedding"))
        .select("embedding", F.size("embedding").alias("length"))
        .select("length", posexplode("embedding").alias("place", "entry"))
    )
    agg_exprs = (count("*").alias("count"), F.sum("entry").alias("total"))
    with Scratch(df.sparkSession) as scratch:
        totals_df = scratch.materialize(
            elements_df.groupBy("length", "place").agg(*agg_exprs)
        )
        length, n = get_modal_length(totals_df)
        if length > max_dimensions:
            raise ValueError(f"vectors have {length} dimensions: raise max_dimensions")
        sums = totals_df.filter(col("length") == length).toArrow().sort_by("place")
    return n, sums["total"].to_numpy()


def _compute_covariance(df: DataFrame, center: np.ndarray) -> np.ndarray:
    """Compute the covariance of a single-column DataFrame whose mean must be close to ``center``.

    Prepending a 1 to each centered vector lets one matrix product also yield the count and sums.
    """
    size = len(center) + 1

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        products = np.zeros((size, size))
        for batch in batches:
            augmented = np.insert(
                to_matrix(batch.column(0), len(center))[0] - center, 0, 1, axis=1
            )
            products += augmented.T @ augmented
        if products[0, 0]:
            yield {"products": [products.ravel()]}

    products = sum_arrays(
        map_slices(df, "products array<double>", sum_outer_products), "products"
    )
    if not len(products):
        return np.zeros((size - 1, size - 1))
    moments = products.reshape(size, size) / products[0]
    covariance = (moments + moments.T)[1:, 1:] / 2 - np.outer(
        moments[0, 1:], moments[0, 1:]
    )
    # Identical vectors leave only the rounding error of the mean, so treat that as zero covariance.
    return covariance * (covariance.trace() > 1e-9 * moments[1:, 1:].trace())


def _compute_principal_components(
    spark: SparkSession, covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues and their eigenvectors as rows, using one task per interval."""
    intervals = find_leading_intervals(covariance, n_components)
    if not intervals:
        return np.zeros(0), np.zeros((0, len(covariance)))
    covariance_bc = spark.sparkContext.broadcast(covariance)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for index in batch["numbers"].flatten().to_pylist():
                variances, axes = compute_eigenpairs(
                    covariance_bc.value, intervals[index]
                )
                yield {"variance": variances, "axis": list(axes)}

    tasks_df = spark.range(0, len(intervals), 1, len(intervals)).select(
        array("id").alias("numbers")
    )
    eigenpairs = map_slices(
        tasks_df, "variance double, axis array<double>", solve_intervals
    ).toArrow()
    covariance_bc.destroy()
    top_pairs = eigenpairs.sort_by([("variance", "descending")])[:n_components]
    return top_pairs["variance"].to_numpy(), np.stack(top_pairs["axis"].to_numpy())
