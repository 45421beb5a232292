"""Approximate metrics with documented error, for portfolios too large to compute exactly.

Sketches are fixed-size and mergeable, so each task shuffles a few kilobytes per group instead of
the group's distinct values.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.sql import aggregate, array_of, with_columns, union_all
from tradecredit.operators.binning import count_edges_below, melt
from tradecredit.operators.categories import TrailingWindows
from tradecredit.operators.discrimination import rank_outcomes, compute_ranking_metrics
from tradecredit.operators.feature_monitoring import melt_baseline_features
from tradecredit.operators.quantiles import get_quantile_probabilities
from tradecredit.policy import Policy
from tradecredit.runtime import materialize

# The relative rank error of a quantile sketch is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Number of intervals in the quantile grid used to estimate KS and AUC.
_GRID_STEPS = 250


def approx_severity_medians(history: DataFrame) -> DataFrame:
    """Estimate the median overdue percentage per vintage and bucket, within 0.05% rank error."""
    return aggregate(
        history.filter("bucket IS NOT NULL"),
        ["vintage", "bucket"],
        customers="count(*)",
        median_estimate=f"percentile_approx(overdue_pct, 0.5, {_RANK_ACCURACY})",
    )


def approx_baseline_quantiles(df: DataFrame, policy: Policy) -> DataFrame:
    """Estimate the inner bin edges of each monitored feature, within 0.05% rank error."""
    probabilities = array_of(
        f"{float(p)}D" for p in get_quantile_probabilities(policy.monitoring.bins)[1:-1]
    )
    feature_edges = aggregate(
        melt_baseline_features(df, policy).filter("value IS NOT NULL"),
        ["variable AS feature"],
        n_values="count(*)",
        edges=f"percentile_approx(value, {probabilities}, {_RANK_ACCURACY})",
    )
    exploded = feature_edges.selectExpr(
        "feature", "n_values", "posexplode(edges) AS (step, edge)"
    )
    percentile_expr = f"int(rint(100 * {probabilities}[step]))"
    return exploded.selectExpr(
        "feature", f"{percentile_expr} AS pct", "n_values", "edge"
    )


def approx_category_reach(
    orders: DataFrame, first_month: date, last_month: date, policy: Policy
) -> DataFrame:
    """Estimate distinct orders and customers per category over the ceiling and top-category windows.

    HLL sketches are built once per month and merged per window, so a repeated ID is counted once.
    """
    window_lengths = sorted(
        {policy.categories.ceiling_months, policy.categories.top_category_months}
    )
    windows = [
        TrailingWindows(length, first_month, last_month) for length in window_lengths
    ]
    monthly_sketches = aggregate(
        windows[-1].select(orders),
        ["category", "order_month"],
        n="count(*)",
        orders=f"hll_sketch_agg(order_id, {_DISTINCT_PRECISION})",
        customers=f"hll_sketch_agg(customer_id, {_DISTINCT_PRECISION})",
    )
    monthly_sketches = materialize(monthly_sketches)
    merge_exprs = {
        "order_rows": "sum(n)",
        "order_estimate": "hll_sketch_estimate(hll_union_agg(orders))",
        "customer_estimate": "hll_sketch_estimate(hll_union_agg(customers))",
    }
    return union_all(
        window.aggregate(monthly_sketches, ["category"], **merge_exprs).selectExpr(
            "month", f"{window.length} AS span_months", "category", *merge_exprs
        )
        for window in windows
    )


def approx_discrimination(df: DataFrame, policy: Policy) -> DataFrame:
    """Estimate KS and AUC for each monitored feature and period, to within 0.005.

    Values are binned on a quantile grid of the bad rows. Each grid point gets its own bin, so ties
    add no error. At most 1/200 of the bad rows fall between adjacent grid points, and only the
    ordering within those intervals is lost.
    """
    group_cols = ["period", "variable"]
    labelled = df.filter("label IS NOT NULL")
    feature_values = melt(labelled, policy.monitoring.features, ["period", "label"])
    feature_values = feature_values.filter("value IS NOT NULL")
    probabilities = array_of(
        f"{float(p)}D" for p in get_quantile_probabilities(_GRID_STEPS)
    )
    grids = aggregate(
        feature_values.filter("label = 1"),
        group_cols,
        grid=f"array_distinct(percentile_approx(value, {probabilities}, {_RANK_ACCURACY}))",
    )
    # Safe to broadcast: one grid of bounded length per monitored feature and calendar month.
    with_grid = feature_values.join(broadcast(grids), group_cols)
    with_edge_counts = count_edges_below(with_grid, "grid", "value", _GRID_STEPS + 1)
    binned = with_columns(
        with_edge_counts,
        grade="2 * edges_below + int(get(grid, edges_below) <=> value)",
    )
    metrics = compute_ranking_metrics(
        rank_outcomes(binned, group_cols, "grade", "label"), group_cols
    )
    return metrics.filter("goods > 0").selectExpr(
        "period",
        "variable AS feature",
        "goods",
        "bads",
        "auc AS auc_estimate",
        "ks AS ks_estimate",
    )
