"""Supervised binning: find the cut points that best separate bad rows from good ones.

The data is aggregated to class counts at a fixed number of candidate cuts. Dynamic programming then
adds one bin at a time, keeping only the best path to each state, so the result is optimal. The
search cost grows with the cube of the candidate count and with the bin count, not with data size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.numeric import compare_ratio
from tradecredit.functions.sql import (
    aggregate,
    all_of,
    array_of,
    case_when,
    with_columns,
    is_in,
)
from tradecredit.operators.binning import Bins, open_ended_edges
from tradecredit.operators.quantiles import (
    count_values,
    get_quantile_probabilities,
    compute_quantiles_from_counts,
)
from tradecredit.runtime import materialize

# Allowed bad-rate patterns across bins, as successive increasing (+) and decreasing (-) runs.
_TRENDS = {
    "ascending": ("", "+"),
    "descending": ("", "-"),
    "peak": ("", "+", "-", "+-"),
    "valley": ("", "+", "-", "-+"),
    "auto": ("", "+", "-", "+-", "-+"),
}


@dataclass(frozen=True)
class BinningConstraints:
    """Constraints on a valid binning and settings for its candidate cuts."""

    min_bins: int = 2
    max_bins: int = 5
    min_share: float = 0.05
    trend: str = "auto"
    candidate_bins: int = 20
    cut_decimals: int = 4

    def __post_init__(self) -> None:
        if self.trend not in _TRENDS:
            raise ValueError(
                f"unknown trend {self.trend!r}; choose from {', '.join(_TRENDS)}"
            )
        if not 1 <= self.min_bins <= self.max_bins <= self.candidate_bins:
            raise ValueError("expected 1 <= min_bins <= max_bins <= candidate_bins")


def optimal_bins(
    values: DataFrame, label_col: str, constraints: BinningConstraints
) -> Bins:
    """Find the valid binning with the highest information value for each melted numeric variable.

    Ties are broken by fewer bins, then lower cuts. A variable with no valid binning gets one bin.
    """
    paths = with_columns(
        _compute_candidate_cuts(values, label_col, constraints),
        stops="array(0)",
        iv="0D",
        bad_rate="double(NULL)",
        course="''",
    )
    for _ in range(constraints.max_bins):
        paths = _keep_best_per_state(_extend_paths(paths, constraints))
    has_min_bins = f"size(stops) > {constraints.min_bins}"
    complete_paths = paths.filter(
        f"array_max(stops) = {constraints.candidate_bins} AND ({has_min_bins} OR size(stops) = 2)"
    )
    cuts = "transform(slice(stops, 2, size(stops) - 2), stop -> cuts[stop - 1])"
    best_cuts = (
        f"min(struct(NOT {has_min_bins}, -iv, size(stops), {cuts} AS cuts)).cuts"
    )
    bin_edges = aggregate(
        complete_paths, ["variable"], edges=open_ended_edges(best_cuts)
    )
    return Bins(materialize(bin_edges), constraints.max_bins + 1)


def _compute_candidate_cuts(
    values: DataFrame, label_col: str, constraints: BinningConstraints
) -> DataFrame:
    """Return each variable's candidate ``cuts`` and cumulative row and bad counts at each boundary.

    Boundary 0 precedes all values, boundary i is the i-th cut, and the last follows all values.
    """
    non_null = values.filter(f"value IS NOT NULL AND {label_col} IS NOT NULL")
    counts = materialize(
        count_values(non_null, ["variable"], "value", bads=f"count_if({label_col} = 1)")
    )
    probabilities = get_quantile_probabilities(constraints.candidate_bins)[1:-1]
    cuts = compute_quantiles_from_counts(
        counts, ["variable"], probabilities
    ).selectExpr(
        "variable",
        f"transform(quantiles, q -> round(q, {constraints.cut_decimals})) AS cuts",
    )

    def build_cumulative_counts(count_col: str) -> str:
        sums_at_cuts = (
            f"sum(IF(value <= cuts[{i}], {count_col}, 0))"
            for i in range(len(probabilities))
        )
        return array_of(["0L", *sums_at_cuts, f"sum({count_col})"])

    return aggregate(
        # Safe to broadcast: cuts has one row per variable.
        counts.join(broadcast(cuts), "variable"),
        ["variable", "cuts"],
        rows_through=build_cumulative_counts("n"),
        bads_through=build_cumulative_counts("bads"),
        all_goods="sum(n - bads)",
        all_bads="sum(bads)",
    )


def _keep_best_per_state(paths: DataFrame) -> DataFrame:
    """Keep the highest-IV path per state, since paths in the same state have the same extensions.

    A state consists of the last boundary, bin count, trend so far and last bad rate.
    """
    state_keys = "variable, cuts, array_max(stops), size(stops), course, bad_rate"
    rank_expr = f"row_number() OVER (PARTITION BY {state_keys} ORDER BY iv DESC, stops)"
    return with_columns(paths, place=rank_expr).filter("place = 1").drop("place")


def _extend_paths(paths: DataFrame, constraints: BinningConstraints) -> DataFrame:
    """Extend each incomplete path with every valid next bin; complete paths pass through."""
    end = constraints.candidate_bins
    extended = with_columns(
        with_columns(paths, start="array_max(stops)"),
        stop=f"explode(sequence(least(start + 1, {end}), {end}))",
    )
    with_counts = with_columns(
        extended,
        n="rows_through[stop] - rows_through[start]",
        bads="bads_through[stop] - bads_through[start]",
    )
    bad_rate = "try_divide(bads, n)"
    good_share = "try_divide(n - bads, all_goods)"
    bad_share = "try_divide(bads, all_bads)"
    bin_iv = f"({good_share} - {bad_share}) * ln(try_divide({good_share}, {bad_share}))"
    direction = case_when(
        {f"{bad_rate} > bad_rate": "'+'", f"{bad_rate} < bad_rate": "'-'"}, "''"
    )
    candidates = with_columns(
        with_counts,
        stops="IF(stop = start, stops, array_append(stops, stop))",
        iv=f"iv + coalesce({bin_iv}, 0)",
        course=f"IF(endswith(course, {direction}), course, course || {direction})",
        bad_rate=bad_rate,
    )
    validity_checks = [
        "bads > 0 AND bads < n",
        compare_ratio("n", "all_goods + all_bads", ">=", constraints.min_share),
        is_in("course", _TRENDS[constraints.trend]),
    ]
    is_single_bin = f"start = 0 AND stop = {end}"
    return candidates.filter(
        f"start = {end} OR ({is_single_bin}) OR ({all_of(validity_checks)})"
    ).drop("stop")
