"""Eigenpairs of a covariance matrix by contour integration: FEAST (Polizzi, 2009).

The contour integral of the resolvent around an interval projects onto the eigenvectors in that
interval. A few quadrature nodes, each requiring one complex shifted solve, approximate the
projector, and Rayleigh-Ritz extracts the eigenpairs from the resulting subspace. Sylvester's law of
inertia gives each interval's eigenvalue count in advance, so none can be missed. Intervals can be
solved independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_QUADRATURE_NODES = 8
# At this many radii from an interval's centre, the filter response is below 1/600.
_FILTER_WIDTH_FACTOR = 1.5
_MAX_ITERATIONS = 40
# Relative to the matrix norm: the variance treated as rounding noise, and the narrowest interval
# that may be split. Eigenvectors on opposite sides of a finer split would not be orthogonal.
_NOISE_FLOOR = 1e-11
_RESOLUTION = 1e-6
_EPSILON = np.finfo(np.float64).eps


class Interval(NamedTuple):
    """A range containing ``count`` eigenvalues, with ``subspace`` in its filter's wider band."""

    low: float
    high: float
    count: int
    subspace: int


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above given shifts without computing them.

    The count equals the number of positive pivots in an LDL' factorization of the shifted matrix.
    Householder reflections tridiagonalize the matrix first, so each factorization is linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = matrix.astype(np.float64)
        self._diagonal = []
        self._couplings = [0.0]
        self._smallest_pivot = _EPSILON**2 * np.linalg.norm(matrix)
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(column_norm := np.linalg.norm(reflector))
            if column_norm > self._smallest_pivot:
                reflector[0] += np.copysign(column_norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    2 * reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T

    def above(self, shifts: np.ndarray) -> np.ndarray:
        pivots = np.ones(len(shifts))
        num_positive = np.zeros(len(shifts), np.int64)
        for diagonal, off_diagonal in zip(self._diagonal, self._couplings):
            pivots = diagonal - shifts - off_diagonal * (off_diagonal / pivots)
            pivots[abs(pivots) < self._smallest_pivot] = -self._smallest_pivot
            num_positive += pivots > 0
        return num_positive

    def gap_between(self, low: float, high: float) -> float:
        """Return a point near the middle of the range that is separated from all eigenvalues."""
        num_eigenvalues = -np.diff(self.above(np.array([low, high])))[0]
        grid = np.linspace(low, high, 4 * num_eigenvalues + 2)
        empty_cells = np.flatnonzero(np.diff(self.above(grid)) == 0)
        cell = empty_cells[abs(empty_cells - 2 * num_eigenvalues).argmin()]
        return float(grid[cell : cell + 2].mean())


def find_leading_intervals(
    matrix: np.ndarray, top_k: int, subspace: int = 16
) -> list[Interval]:
    """Return disjoint intervals, highest first, covering at least the ``top_k`` eigenvalues.

    Numerically zero eigenvalues are excluded. Each interval's subspace size is at most
    ``subspace``, unless it contains a cluster of eigenvalues too tight to split.
    """
    norm = float(np.linalg.norm(matrix))
    if not norm:
        return []
    inertia = InertiaCounter(matrix)

    def split_interval(low: float, high: float) -> Iterator[Interval]:
        margin = (_FILTER_WIDTH_FACTOR - 1) * (high - low) / 2
        counts = inertia.above(
            np.array([low - margin, low, high, high + margin])
        ).tolist()
        interval = Interval(low, high, counts[1] - counts[2], counts[0] - counts[3])
        if not interval.count or counts[2] >= top_k:
            return
        if interval.subspace <= subspace or high - low < _RESOLUTION * norm:
            yield interval
        else:
            middle = inertia.gap_between(low, high)
            yield from split_interval(middle, high)
            yield from split_interval(low, middle)

    return list(
        split_interval(
            inertia.gap_between(_NOISE_FLOOR * norm / 2, _NOISE_FLOOR * norm * 2),
            1.01 * norm,
        )
    )


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenvalues in descending order and their unit eigenvectors as rows.

    Results have full precision, and the largest-magnitude entry of each vector is positive. Raises
    ``ArithmeticError`` if the number of converged pairs differs from the inertia count.
    """
    tolerance = 16 * _EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), interval.subspace))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(_apply_spectral_projector(matrix, interval, vectors)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        converged = (
            np.linalg.norm(matrix @ vectors - vectors * values, axis=0) <= tolerance
        )
        found = np.flatnonzero(
            converged & (values > interval.low) & (values <= interval.high)
        )[::-1]
        if len(found) == interval.count:
            signs = np.sign(vectors[abs(vectors).argmax(axis=0)[found], found])
            return values[found], (vectors[:, found] * signs).T
    raise ArithmeticError(f"found {len(found)} eigenpairs in {interval}")


def _apply_spectral_projector(
    matrix: np.ndarray, interval: Interval, vectors: np.ndarray
) -> np.ndarray:
    """Approximate the projection by the trapezoid rule on a circle through the interval's ends.

    By conjugate symmetry, only the upper half of the circle needs to be evaluated.
    """
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    identity = np.eye(len(matrix))
    terms = (
        z * np.linalg.solve((centre + z) * identity - matrix, vectors)
        for z in node_offsets
    )
    return sum(terms).real / _QUADRATURE_NODES
