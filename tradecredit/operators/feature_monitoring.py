"""Feature drift monitoring using bins fitted on the baseline period."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.numeric import percent, units
from tradecredit.functions.sql import aggregate, case_when, with_columns, literal, is_in
from tradecredit.operators.binning import (
    MISSING,
    Bins,
    assign_bins,
    melt_and_count,
    finite_or_null,
    melt,
    open_ended_edges,
    fit_quantile_bins,
)
from tradecredit.operators.drift import compare_to_baseline, count_outcomes, psi_term
from tradecredit.operators.panel import BASELINE_PERIOD
from tradecredit.operators.quantiles import get_quantile_probabilities
from tradecredit.policy import MEDIAN_COLUMNS, SHARE_COLUMNS, Policy
from tradecredit.runtime import materialize

# A group PSI at or below this is treated as zero, so its features' contributions are 0.
_DRIFT_TOLERANCE = "1e-9"


def melt_baseline_features(df: DataFrame, policy: Policy) -> DataFrame:
    """Unpivot the baseline period's monitored features to long format."""
    baseline_df = df.filter(f"period = {literal(BASELINE_PERIOD)}")
    return melt(baseline_df, policy.monitoring.features, [])


def fit_baseline_bins(df: DataFrame, policy: Policy) -> Bins:
    """Fit open-ended equal-frequency bins, or one bin per value for low-cardinality features.

    A near-constant feature may end up with a single bin, which cannot detect drift.
    """
    config = policy.monitoring
    values_df = melt_baseline_features(df, policy)
    bins = fit_quantile_bins(
        values_df, get_quantile_probabilities(config.bins), config.discrete_values
    )
    inner_edges = "slice(edges, 2, size(edges) - 2)"
    return replace(
        bins, table=with_columns(bins.table, edges=open_ended_edges(inner_edges))
    )


def describe_bins(bins: Bins) -> DataFrame:
    """Return one row per feature and fitted bin, with null for unbounded edges."""
    discrete_bins = f"""transform(few_values,
        v -> struct({_value_bin_label("v")} AS bin, v AS low, v AS high))"""
    interval_bins = f"""transform(sequence(1, size(edges) - 1),
        n -> struct({_interval_bin_label("n")} AS bin, edges[n - 1] AS low, edges[n] AS high))"""
    exploded_df = bins.table.selectExpr(
        "variable",
        "edges",
        f"inline(IF(edges IS NULL, {discrete_bins}, {interval_bins}))",
    )
    return exploded_df.selectExpr(
        "variable AS feature",
        "bin",
        "edges IS NULL AS discrete",
        f"{finite_or_null('low')} AS lower_edge",
        f"{finite_or_null('high')} AS upper_edge",
    )


def feature_counts(df: DataFrame, bins: Bins, policy: Policy) -> DataFrame:
    """Compute bin counts for every monitored feature and period in a single pass."""
    bins = replace(bins, table=materialize(bins.table.select("variable", "edges")))
    values_df = melt_and_count(
        df, policy.monitoring.features, bins, ["period", "month", "label"]
    )
    group_keys = ["variable", "period", "position", "lower_edge"]
    counts_df = count_outcomes(
        assign_bins(values_df, bins), group_keys, "label", times="n_rows"
    )
    bin_label = case_when(
        {
            f"position = {MISSING}": "'Missing'",
            "position IS NULL": _value_bin_label("lower_edge"),
        },
        _interval_bin_label("position"),
    )
    return with_columns(counts_df, bin=bin_label).drop("position", "lower_edge")


def feature_drift(counts_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute population share, shift from baseline and default lift per period, feature and bin.

    Each row also includes the feature's population stability index (PSI) and its share of the
    feature group's PSI.
    """
    config = policy.monitoring
    groups = config.feature_groups.items()
    group_expr = case_when(
        {is_in("variable", features): literal(name) for name, features in groups}
    )
    share, base_share = (
        percent(f"{s}.n_rows", f"{s}_total.n_rows") for s in ("own", "base")
    )
    # Divide integer products once, so rounding cannot trigger an alert for a lift exactly on a bound.
    lift = "try_divide(1D * own.bads * own_total.labelled, 1D * own.labelled * own_total.bads)"
    bin_metrics_df = with_columns(
        compare_to_baseline(counts_df),
        feature="variable",
        feature_group=group_expr,
        volume="own.n_rows",
        pct_pop=share,
        pct_pop_diff_pp=f"{share} - {base_share}",
        lift=lift,
        psi=psi_term(),
    )
    min_lift, max_lift = map(literal, config.lift_bounds)
    psi_feature = "double(sum(psi) OVER (PARTITION BY period, feature_group, feature))"
    psi_group = "double(sum(psi) OVER (PARTITION BY period, feature_group))"
    return with_columns(
        bin_metrics_df, psi_group=psi_group, psi_feature=psi_feature
    ).selectExpr(
        "period",
        "feature",
        "bin",
        "month",
        "feature_group",
        "volume",
        "pct_pop",
        "pct_pop_diff_pp",
        "lift",
        f"lift < {min_lift} OR lift > {max_lift} AS lift_alert",
        "psi_feature",
        f"IF(psi_group > {_DRIFT_TOLERANCE}, psi_feature / psi_group, 0) AS psi_within_group",
    )


def extract_feature_psi(drift_df: DataFrame) -> DataFrame:
    """Return the feature-level metrics of ``feature_drift``, one row per period and feature."""
    columns = (
        "period",
        "month",
        "feature",
        "feature_group",
        "psi_feature",
        "psi_within_group",
    )
    return drift_df.select(*columns).distinct()


def severity_sums(df: DataFrame) -> DataFrame:
    """Compute the sum (in hundredths) and non-null count of each bucket's medians per period."""
    sums = {f"{median}_sum": f"sum({units(median, 2)})" for median in MEDIAN_COLUMNS}
    counts = {f"{median}_rows": f"count({median})" for median in MEDIAN_COLUMNS}
    return aggregate(df, ["period"], **sums, **counts)


def with_coefficients(drift_df: DataFrame, severity_df: DataFrame) -> DataFrame:
    """Add each severity share's effective score weight, the mean of its bucket's medians."""
    means = {
        share: f"try_divide(sum({median}_sum), sum({median}_rows)) / 100"
        for share, median in zip(SHARE_COLUMNS, MEDIAN_COLUMNS, strict=True)
    }
    coefficients_df = melt(
        aggregate(severity_df, [], **means), SHARE_COLUMNS, []
    ).selectExpr("variable AS feature", "value AS coefficient")
    # Safe to broadcast: one row per severity bucket.
    return drift_df.join(broadcast(coefficients_df), "feature", "left")


def _value_bin_label(value: str) -> str:
    return f"format_string('%.6f', {value})"


def _interval_bin_label(position: str) -> str:
    return f"concat('B', {position})"
