"""Track nearest centroids across k-means rounds with norm-of-sum bounds (Newling and Fleuret, 2016).

Each subvector stores an upper bound on the distance to its assigned centroid (codebook entry) and a
lower bound on the distance to all others, each with the round in which it was exact. All earlier
codebooks are kept, so a bound is relaxed by the centroids' net displacement since that round. This
never exceeds the sum of their per-round moves, and is much smaller for a centroid that oscillates.
Only subvectors whose bounds overlap are rescanned, and the result matches an exhaustive search.
"""

import numpy as np

BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "<f4"),
        ("upper_round", "u1"),
        ("lower", "<f4"),
        ("lower_round", "u1"),
    ]
)

# Absorbs rounding error in the stored bounds and forces an exact comparison on ties.
_BOUND_TOLERANCE = 1e-6


class CodebookHistory:
    """One subspace's codebooks for all rounds so far, indexed as ``[round, entry, component]``."""

    def __init__(self, codebooks: np.ndarray) -> None:
        self.entries = codebooks[-1]
        self.round = len(codebooks) - 1
        self.displacement = np.linalg.norm(codebooks - self.entries, axis=2)
        off_diagonal = ~np.eye(len(self.entries), dtype=bool)
        self.rival_displacement = (self.displacement[:, None, :] * off_diagonal).max(
            axis=2, initial=0
        )

    def errors(self, subvectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each subvector to its assigned centroid."""
        return np.square(subvectors - self.entries[assignments]).sum(axis=1)

    def scan(self, subvectors: np.ndarray) -> np.ndarray:
        """Return exact ``BOUNDS_DTYPE`` records by exhaustive search. Ties go to the lower index."""
        squared_distances = (
            np.square(self.entries).sum(axis=1) - 2 * subvectors @ self.entries.T
        )
        squared_distances += np.square(subvectors).sum(axis=1, keepdims=True)
        bounds = np.empty(len(subvectors), BOUNDS_DTYPE)
        distances = np.sqrt(squared_distances)
        bounds["entry"] = squared_distances.argmin(axis=1)
        nearest = np.arange(len(subvectors)), bounds["entry"]
        bounds["upper"], distances[nearest] = distances[nearest], np.inf
        bounds["lower"] = distances.min(axis=1)
        bounds["upper_round"] = bounds["lower_round"] = self.round
        return bounds

    def reassign(self, subvectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Update ``bounds`` in place for this round and return the indices that were rescanned."""
        candidates = np.flatnonzero(self._overlap(bounds))
        squared_distances = self.errors(
            subvectors[candidates], bounds["entry"][candidates]
        )
        bounds["upper"][candidates], bounds["upper_round"][candidates] = (
            np.sqrt(squared_distances),
            self.round,
        )
        candidates = candidates[self._overlap(bounds[candidates])]
        bounds[candidates] = self.scan(subvectors[candidates])
        return candidates

    def _overlap(self, bounds: np.ndarray) -> np.ndarray:
        assigned_shift = self.displacement[bounds["upper_round"], bounds["entry"]]
        max_other_shift = self.rival_displacement[
            bounds["lower_round"], bounds["entry"]
        ]
        return (bounds["upper"] + assigned_shift + max_other_shift) * (
            1 + _BOUND_TOLERANCE
        ) >= bounds["lower"]
