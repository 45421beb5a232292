"""Sixteen single-value views that legacy dashboards read instead of the four wide tables."""

from pyspark.sql import DataFrame

from tradecredit.functions.sql import literal, union_all
from tradecredit.operators.band_monitoring import ALL_BANDS
from tradecredit.operators.feature_monitoring import extract_feature_psi
from tradecredit.operators.panel import NO_BAND

# Map each band metric to a filter for the bands its dashboard shows.
_NAMED_BANDS_FILTER = f"band NOT IN ({NO_BAND}, {ALL_BANDS})"
_BAND_VIEWS = {
    "pct_pop": f"band != {ALL_BANDS}",
    "pct_pop_diff_pp": f"band != {ALL_BANDS}",
    "bad_rate": _NAMED_BANDS_FILTER,
    "bad_rate_diff_pp": _NAMED_BANDS_FILTER,
    "pct_bad_share": _NAMED_BANDS_FILTER,
    "pct_bad_share_diff_pp": _NAMED_BANDS_FILTER,
    "psi_contribution": f"band != {NO_BAND}",
}
_BIN_VIEWS = ("pct_pop", "pct_pop_diff_pp", "volume", "lift", "lift_alert")
_FEATURE_VIEWS = ("psi_feature", "psi_within_group")


def build_legacy_views(
    period_metrics_df: DataFrame,
    band_metrics_df: DataFrame,
    feature_metrics_df: DataFrame,
    band_migrations_df: DataFrame,
) -> dict[str, DataFrame]:
    """Return the views keyed by name, each with one ``metric_value`` per ``period`` and ``item``."""
    performance_df = period_metrics_df.selectExpr(
        "period",
        "month",
        "stack(3, 'ks', ks, 'roc', auc, 'gini', gini) AS (metric, value)",
    )
    views = {"performance": _build_view(performance_df, "metric", "value")}
    for metric, band_filter in _BAND_VIEWS.items():
        views[f"band_{metric}"] = _build_view(
            band_metrics_df.filter(band_filter), "string(band)", metric
        )
    for metric in _BIN_VIEWS:
        views[f"bin_{metric}"] = _build_view(
            feature_metrics_df,
            "concat(feature, '=', bin)",
            metric,
            "feature_group",
            "coefficient",
        )
    feature_psi_df = extract_feature_psi(feature_metrics_df)
    for metric in _FEATURE_VIEWS:
        views[metric] = _build_view(feature_psi_df, "feature", metric, "feature_group")
    migration_label = "concat(previous_band, '>', current_band)"
    views["migrations"] = _build_view(band_migrations_df, migration_label, "customers")
    return views


def union_views(views: dict[str, DataFrame]) -> DataFrame:
    """Union the views on their common columns, adding a ``view_name`` column."""
    common_cols = (
        "period",
        "item",
        "metric_value",
        "reference_year",
        "reference_month",
    )
    return union_all(
        view.selectExpr(f"{literal(name)} AS view_name", *common_cols)
        for name, view in views.items()
    )


def _build_view(
    df: DataFrame, item_expr: str, value_expr: str, *extra_cols: str
) -> DataFrame:
    return df.selectExpr(
        "period",
        f"{item_expr} AS item",
        f"double({value_expr}) AS metric_value",
        "year(month) AS reference_year",
        "month(month) AS reference_month",
        *extra_cols,
    )
