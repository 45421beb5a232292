"""SetSketch (Ertl, 2021): a compact, mergeable and locality-sensitive set sketch.

For each register, every set element draws an exponential variate seeded by its hash. The register
stores the minimum, quantized to an integer power of ``base``. The sketch of a union is therefore
the element-wise maximum, and the register collision rate approximates the Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from tradecredit.llm.arrays import splitmix64, owners

REGISTER_DTYPE = np.dtype("<u2")

_POINT_BATCH_SIZE = 16


@dataclass(frozen=True)
class SetSketch:
    """Sketch configuration with ``bands`` LSH bands of ``band_size`` registers each.

    With the defaults, sets with similarity 0.8 match in no band with probability 3e-6, and 16-bit
    registers support sets of up to 1e18 elements.
    """

    bands: int = 42
    band_size: int = 6
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        return self.bands * self.band_size

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes; an empty set yields all zeros.

        Each element generates ascending, exponentially spaced points, each assigned to a random
        register. Generation stops once a point cannot lower any of the set's minima, so a set
        costs about its cardinality plus ``size * ln(size)`` points rather than their product.
        """
        minima = np.full((len(offsets) - 1, self.size), np.inf)
        set_idx = owners(offsets)
        last_points = np.zeros(len(elements))
        n_drawn = 0
        while len(elements):
            steps = np.arange(n_drawn, n_drawn + min(n_drawn + 1, _POINT_BATCH_SIZE))
            draws = splitmix64(elements[None] ^ splitmix64(steps)[:, None])
            uniform = ((draws >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            points = last_points + np.cumsum(-np.log(uniform), axis=0)
            register_idx = (draws & np.uint64(0xFFFFFF)).view(
                np.int64
            ) * self.size >> 24
            np.minimum.at(
                minima.ravel(),
                (set_idx * self.size + register_idx).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
            elements = elements[active]
            set_idx = set_idx[active]
            last_points = points[-1][active]
            n_drawn += len(steps)
        levels = np.floor(
            1 - np.log(minima / (self.size * self.rate)) / np.log(self.base)
        )
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        n_higher: np.ndarray,
        n_lower: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate for two sketches, given the set sizes.

        Let u and v be each set's fraction of the summed sizes. A left register is higher than the
        right one with probability u - vJ, lower with probability v - uJ, and otherwise equal. For a
        base near 1, this trinomial likelihood is maximized at the smaller root of a quadratic.
        """
        u = left_sizes / (left_sizes + right_sizes)
        v = 1 - u
        u_term = u * u * (self.size - n_higher)
        v_term = v * v * (self.size - n_lower)
        root = np.sqrt((u_term - v_term) ** 2 + 4 * (u * v) ** 2 * n_higher * n_lower)
        return (u_term + v_term - root) / (2 * self.size * u * v)

    def lowest_estimate(self, similarity: float) -> float:
        """Return a lower bound on the estimate at this similarity (failure rate about 1e-6)."""
        return (
            similarity
            - 5.5 * np.sqrt(similarity * (1 - similarity) / self.size)
            - 1 / self.size
        )
