"""Model monitoring reports built from the four monitoring tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tradecredit.functions.grades import stability_class
from tradecredit.functions.numeric import percent, units
from tradecredit.functions.sql import aggregate, with_columns, literal
from tradecredit.operators.band_monitoring import ALL_BANDS, BAND_NUMBERS
from tradecredit.operators.feature_monitoring import extract_feature_psi
from tradecredit.operators.panel import BASELINE_PERIOD

_AFTER_BASELINE = f"period != {literal(BASELINE_PERIOD)}"


def filter_latest_periods(df: DataFrame, count: int = 1) -> DataFrame:
    """Filter a monitoring table to its latest ``count`` periods, excluding the baseline."""
    periods = df.filter(_AFTER_BASELINE).select("period", "month").distinct()
    latest_periods = periods.orderBy(desc("month")).limit(count).select("period")
    return df.join(broadcast(latest_periods), "period", "left_semi")


def recent_performance(period_metrics: DataFrame, count: int = 24) -> DataFrame:
    """Return discrimination metrics, PSI and bad rate for the latest periods, newest first."""
    metrics = period_metrics.filter(_AFTER_BASELINE).selectExpr(
        "period",
        "month",
        "ks",
        "auc",
        "gini",
        "psi_baseline",
        "psi_baseline_class",
        "bad_rate",
    )
    return metrics.orderBy(desc("month")).limit(count)


def build_stability_history(period_metrics: DataFrame) -> DataFrame:
    """Return baseline and rolling PSI over time, with the bad rate and band distribution."""
    return period_metrics.selectExpr(
        "period",
        "month",
        "psi_baseline",
        "psi_baseline_class",
        "psi_rolling",
        "psi_rolling_class",
        "bad_rate",
        *(f"pct_{band}" for band in BAND_NUMBERS),
    ).orderBy("month")


def find_metric_gaps(period_metrics: DataFrame) -> DataFrame:
    """Flag the missing metrics in each period.

    Recent periods may not have labels yet, whereas missing billing suggests a bad load.
    """
    metric_columns = {
        "labels": "bad_rate",
        "ks": "ks",
        "auc": "auc",
        "billing": "billed_usd",
        "limits": "avg_limit",
        "rolling_psi": "psi_rolling",
    }
    null_checks = (
        f"{column} IS NULL AS lacks_{name}" for name, column in metric_columns.items()
    )
    return period_metrics.selectExpr(
        "period", "month", "customers", *null_checks
    ).orderBy("month")


def summarize_band_stability(band_metrics: DataFrame) -> DataFrame:
    """Pivot to one row per period with each band's share and shift, total PSI and bad rate."""
    pivot_spec = {}
    for name, band_number in BAND_NUMBERS.items():
        pivot_spec[f"pct_{name}"] = (band_number, "pct_pop")
        pivot_spec[f"{name}_diff_pp"] = (band_number, "pct_pop_diff_pp")
    pivot_spec["psi_total"] = (ALL_BANDS, "psi_contribution")
    pivot_spec["bad_rate"] = (ALL_BANDS, "bad_rate")
    pivot_spec["bad_rate_diff_pp"] = (ALL_BANDS, "bad_rate_diff_pp")
    pivot_exprs = {
        name: f"max(IF(band = {band}, {column}, NULL))"
        for name, (band, column) in pivot_spec.items()
    }
    return aggregate(band_metrics, ["period", "month"], **pivot_exprs)


def rank_features_by_drift(feature_metrics: DataFrame, periods: int = 6) -> DataFrame:
    """Rank features by descending PSI within each of the latest periods."""
    window_spec = "PARTITION BY period ORDER BY round(psi_feature, 4) DESC, feature"
    return filter_latest_periods(
        extract_feature_psi(feature_metrics), periods
    ).selectExpr(
        "period",
        "feature",
        "feature_group",
        "round(psi_feature, 4) AS psi",
        "psi_within_group",
        f"{stability_class('psi_feature')} AS psi_class",
        f"row_number() OVER ({window_spec}) AS drift_rank",
    )


def get_top_lift_alerts(feature_metrics: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` alerted bins with lift furthest from 1 in each post-baseline period."""
    over_period = "OVER (PARTITION BY period)"
    bins_with_counts = with_columns(
        feature_metrics.filter(f"{_AFTER_BASELINE} AND lift IS NOT NULL"),
        lift="round(lift, 6)",
        alerts=f"count_if(lift_alert) {over_period}",
        labelled_bins=f"count(*) {over_period}",
    )
    lift_deviation = f"abs({units('lift', 6)} - 1000000)"
    window_spec = f"PARTITION BY period ORDER BY {lift_deviation} DESC, feature, bin"
    ranked = bins_with_counts.filter("lift_alert").selectExpr(
        "period",
        f"row_number() OVER ({window_spec}) AS alert_rank",
        "feature",
        "bin",
        "lift",
        "volume",
        "alerts",
        f"{percent('alerts', 'labelled_bins')} AS pct_alerted",
    )
    return ranked.filter(f"alert_rank <= {count}")


def summarize_alerts(feature_metrics: DataFrame) -> DataFrame:
    """Count alerted, normal and unlabelled feature bins per period."""
    return aggregate(
        feature_metrics,
        ["period", "month"],
        alerted_bins="count_if(lift_alert)",
        normal_bins="count_if(NOT lift_alert)",
        unlabelled_bins="count_if(lift IS NULL)",
        pct_alerted=percent("count_if(lift_alert)", "count(lift)"),
    )
