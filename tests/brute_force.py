"""Brute-force reference implementations used to verify the Spark statistics."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from numpy.typing import ArrayLike


def ks_and_auc(scores: ArrayLike, labels: ArrayLike) -> tuple[float, float]:
    scores, labels = np.asarray(scores), np.asarray(labels)
    bad = scores[labels == 1]
    good = scores[labels == 0]
    ks = max(
        abs((bad <= cutoff).mean() - (good <= cutoff).mean())
        for cutoff in np.unique(scores)
    )
    auc = np.mean([(good < score).mean() + (good == score).mean() / 2 for score in bad])
    return ks, auc


def is_within_rank_error(
    estimate: float, sorted_values: Sequence[float], quantile: float, error: float
) -> bool:
    """Return whether ``estimate`` matches ``quantile`` within a relative rank ``error``."""
    min_rank = max(math.floor((quantile - error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + error) * len(sorted_values)), len(sorted_values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def class_counts(
    values: ArrayLike, labels: ArrayLike, splits: ArrayLike
) -> tuple[np.ndarray, ...]:
    bins, labels = np.searchsorted(splits, values, side="left"), np.asarray(labels)
    return tuple(
        np.bincount(bins[labels == label], minlength=len(splits) + 1)
        for label in (0, 1)
    )


def information_value(goods: np.ndarray, bads: np.ndarray) -> float:
    good_share = goods / goods.sum()
    bad_share = bads / bads.sum()
    return ((good_share - bad_share) * np.log(good_share / bad_share)).sum()


def is_valid_binning(goods: np.ndarray, bads: np.ndarray) -> bool:
    bin_sizes = goods + bads
    if not (goods.all() and bads.all() and (20 * bin_sizes >= bin_sizes.sum()).all()):
        return False
    trend_signs = np.sign(np.diff(bads / bin_sizes))
    return np.count_nonzero(np.diff(trend_signs[trend_signs != 0])) <= 1


def max_information_value(values: ArrayLike, labels: ArrayLike, max_bins: int) -> float:
    """Return the maximum IV over valid binnings with splits at the 5th to 95th percentiles."""
    values, labels = np.asarray(values), np.asarray(labels)
    candidates = np.unique(np.round(np.percentile(values, range(5, 100, 5)) + 1e-9, 4))
    split_sets = (
        splits
        for count in range(1, max_bins)
        for splits in combinations(candidates, count)
    )
    bin_counts = (class_counts(values, labels, splits) for splits in split_sets)
    return max(
        (information_value(*bins) for bins in bin_counts if is_valid_binning(*bins)),
        default=0,
    )


def reference_isotonic_fit(
    scores: ArrayLike, labels: ArrayLike, at: ArrayLike
) -> np.ndarray:
    """Fit a non-decreasing isotonic regression by the max-min formula and evaluate it at ``at``."""
    thresholds, threshold_indices = np.unique(scores, return_inverse=True)
    cum_rows = np.append(0, np.bincount(threshold_indices).cumsum())
    cum_bads = np.append(0, np.bincount(threshold_indices, labels).cumsum())
    fitted = np.zeros(len(thresholds))
    for start in range(len(thresholds)):
        means = (cum_bads[start + 1 :] - cum_bads[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted[np.maximum(np.searchsorted(thresholds, at, side="right") - 1, 0)]
