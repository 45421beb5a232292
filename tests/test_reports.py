"""Tests for the panel, label and limit cap reports, against hand-calculated values."""

import math

import pytest

from tests.support import POLICY, day, index_by_key, table, values
from tradecredit.functions.sql import with_columns
from tradecredit.operators import (
    discrimination,
    feature_monitoring,
    impact,
    legacy,
    profiling,
    quality,
    reports,
)
from tradecredit.operators.panel import labelled_sample, filter_study_months
from tradecredit.plans.monitor import EmptyBaselineError, ModelMonitor
from tradecredit.policy import BANDS, LABELS, MEDIAN_COLUMNS
from tradecredit.runtime import run_concurrently, materialize

LOW, MEDIUM, HIGH = BANDS
JANUARY_FILTER = "period = '2024/01'"
FEATURE_GROUPS = {"severity": ("share_10", "overdue_pct"), "individual": ("score",)}
CUSTOM_POLICY = POLICY.with_rules(monitoring={"feature_groups": FEATURE_GROUPS})


def index(current: list[float], baseline: list[float]) -> float:
    """Compute the reference population stability index (PSI) between two distributions."""
    return sum(
        (c - b) * math.log((c + 1e-4) / (b + 1e-4))
        for c, b in zip(current, baseline, strict=True)
    )


BAND_PSI = index([0.25, 0, 0.5, 0.25], [0.5, 0.25, 0.25, 0])
SHARE_PSI = index([0.25, 0.75], [0.5, 0.5])
OVERDUE_PSI = index([0, 1], [0.75, 0.25])


@pytest.fixture(scope="module")
def panel(spark):
    schema = (
        "customer_id bigint, month date, integrated_score double, integrated_band string, "
        "bad_1m int, final_limit double, total_amount double, overdue_amount double, "
        "share_10 double, overdue_pct double, median_10 double"
    )
    rows = [
        (1, "2023-11-01", 0.00, LOW, 0, 100, 1000, 0, 0, 0, 10),
        (1, "2023-12-01", 0.02, LOW, 0, 100, 1000, 0, 0, 0, 16),
        (2, "2023-12-01", 0.10, MEDIUM, 0, 400, 500, 50, 50, 0, 16),
        (3, "2023-12-01", 0.48, HIGH, 1, None, 1500, 950, 50, 9, 16),
        (1, "2024-01-01", 0.01, LOW, 0, 50, 100, 0, 0, 9, None),
        (2, "2024-01-01", 0.50, HIGH, 1, 50, 100, 0, 50, 9, None),
        (3, "2024-01-01", 0.60, HIGH, 1, 50, 100, 0, 50, 9, None),
        (4, "2024-01-01", 0.55, "unrated", 0, 50, 100, 0, 50, 9, None),
        (5, "2024-01-01", None, LOW, 1, 9999, 9999, 9999, 0, 0, 99),
        (1, "2024-02-01", 0.01, LOW, None, None, None, None, 0, 0, None),
    ]
    null_medians = dict.fromkeys(MEDIAN_COLUMNS[1:], "double(NULL)")
    rows = with_columns(table(spark, schema, rows), **null_medians, score="1D")
    return materialize(
        with_columns(rows, final_limit_local="10 * final_limit").coalesce(1)
    )


@pytest.fixture(scope="module")
def metrics(spark, panel) -> dict:
    monitor = ModelMonitor(panel, CUSTOM_POLICY)
    names = ("period_metrics", "band_metrics", "feature_metrics", "band_migrations")
    tasks = (lambda name=name: materialize(getattr(monitor, name)) for name in names)
    return dict(zip(names, run_concurrently(spark, *tasks), strict=True))


def test_period_summary_counts_rows_and_ignores_nulls(metrics):
    columns = (
        *("customers", "n_low", "pct_medium", "avg_score", "median_score", "avg_limit"),
        *(
            "median_limit",
            "total_limit",
            "median_limit_local",
            "billed_usd",
            "overdue_pct",
        ),
    )
    actual = index_by_key(metrics["period_metrics"], "period", *columns)
    assert actual["Train"] == pytest.approx(
        (4, 2, 25, 0.15, 0.06, 200, 100, 600, 1000, 4000, 25)
    )
    assert actual["2024/02"] == (1, 1, 0, 0.01, 0.01, *[None] * 6)


def test_metric_gaps_and_stability_history(metrics):
    gaps_df = reports.find_metric_gaps(metrics["period_metrics"])
    assert index_by_key(gaps_df, "period", *gaps_df.columns[3:]) == {
        "Train": (*[False] * 5, True),
        "2024/01": (False,) * 6,
        "2024/02": (*[True] * 5, False),
    }
    history_df = reports.build_stability_history(metrics["period_metrics"])
    actual = index_by_key(
        history_df, "period", "psi_baseline", "psi_rolling", "bad_rate", "pct_high"
    )
    assert actual["2024/01"] == pytest.approx((BAND_PSI, BAND_PSI, 50, 50))
    psi_vs_train = index([1, 0, 0], [0.5, 0.25, 0.25])
    psi_vs_january = index([1, 0, 0], [0.25, 0.5, 0.25])
    assert actual["2024/02"] == pytest.approx((psi_vs_train, psi_vs_january, None, 0))


def test_band_stability_excludes_unrated_band(metrics):
    (row,) = values(
        reports.summarize_band_stability(metrics["band_metrics"]).filter(JANUARY_FILTER)
    )
    assert row[2:] == pytest.approx((25, -25, 0, -25, 50, 25, BAND_PSI, 50, 25))


def test_feature_contribution_to_group_psi(metrics):
    psi_df = feature_monitoring.extract_feature_psi(metrics["feature_metrics"]).filter(
        JANUARY_FILTER
    )
    group_psi = SHARE_PSI + OVERDUE_PSI
    assert index_by_key(psi_df, "feature", "psi_feature", "psi_within_group") == {
        "share_10": pytest.approx((SHARE_PSI, SHARE_PSI / group_psi)),
        "overdue_pct": pytest.approx((OVERDUE_PSI, OVERDUE_PSI / group_psi)),
        "score": (0, 0),
    }


def test_coefficient_is_averaged_over_scored_rows_not_months(metrics):
    actual = set(values(metrics["feature_metrics"], "feature", "coefficient"))
    assert actual == {("share_10", 14.5), ("overdue_pct", None), ("score", None)}


def test_drift_ranking_covers_only_latest_periods(metrics):
    ranking_df = reports.rank_features_by_drift(metrics["feature_metrics"])
    assert values(
        ranking_df.filter(JANUARY_FILTER), "drift_rank", "feature", "psi", "psi_class"
    ) == [
        (1, "overdue_pct", 7.7316, "significant"),
        (2, "share_10", 0.2746, "significant"),
        (3, "score", 0, "stable"),
    ]
    latest_df = reports.rank_features_by_drift(metrics["feature_metrics"], periods=1)
    assert values(latest_df, "period") == ["2024/02"] * 3


def test_alerts_are_counted_among_labelled_bins(metrics):
    summary_df = reports.summarize_alerts(metrics["feature_metrics"])
    assert index_by_key(summary_df, "period", *summary_df.columns[2:]) == {
        "Train": (3, 2, 0, 60),
        "2024/01": (1, 3, 1, 25),
        "2024/02": (0, 0, 5, None),
    }


def test_builds_all_legacy_views(metrics):
    views = legacy.build_legacy_views(*metrics.values())
    january_df = legacy.union_views(views).filter(
        "reference_year = 2024 AND reference_month = 1"
    )
    actual = {name: {} for name in views}
    for name, item, value in values(january_df, "view_name", "item", "metric_value"):
        actual[name][item] = value
    assert len(actual) == 16
    assert actual["performance"] == pytest.approx({"ks": 0.5, "roc": 0.75, "gini": 0.5})
    assert actual["band_pct_pop"] == {"-1": 25, "1": 25, "2": 0, "3": 50}
    assert actual["band_bad_rate"] == {"1": 0, "2": None, "3": 100}
    assert set(actual["band_psi_contribution"]) == {"1", "2", "3", "100"}
    assert actual["bin_lift_alert"]["share_10=0.000000"] == 1
    assert actual["bin_volume"]["share_10=50.000000"] == 3
    assert actual["psi_feature"]["share_10"] == pytest.approx(SHARE_PSI)
    assert actual["migrations"] == {"1>1": 1, "2>3": 1, "3>3": 1, "-1>-1": 1}


@pytest.mark.parametrize(
    "name", ["stability", "band_metrics", "feature_metrics", "period_metrics"]
)
def test_empty_baseline_raises_instead_of_falling_back(panel, name):
    early_cutoff_policy = CUSTOM_POLICY.with_rules(
        monitoring={"cutoff": day("2018-01-01")}
    )
    with pytest.raises(EmptyBaselineError, match="2018-01-01"):
        getattr(ModelMonitor(panel, early_cutoff_policy), name)


def test_sample_is_profiled_per_fold_and_overall(panel):
    profile_df = profiling.profile_sample(
        labelled_sample(panel, POLICY), "integrated_score", "bad_1m"
    )
    actual = index_by_key(profile_df, *profile_df.columns)
    stddev = math.sqrt((0.15**2 + 0.13**2 + 0.05**2 + 0.33**2) / 3)
    quartiles = (0, 0.015, 0.06, 0.195, 0.48)
    assert actual["In-Time"] == pytest.approx(
        (4, 3, 3, 1, 0, 25, 0.15, stddev, *quartiles)
    )
    assert actual["Out-of-Time"][:6] == (5, 5, 2, 3, 1, 60)
    assert actual["all"][:5] == (9, 5, 5, 4, 1)


def test_backtest_uses_only_matured_horizons(spark):
    rows = [("2026-02-01", 0.9, 1), ("2026-02-01", 0.1, 0), ("2026-02-01", None, 1)]
    rows += [("2026-04-01", 0.9, 0), ("2026-05-01", 0.5, 1), ("2021-12-01", 0.5, 1)]
    labelled_df = table(spark, "month date, score double, bad int", rows)
    study_df = filter_study_months(
        with_columns(labelled_df, **dict.fromkeys(LABELS, "bad")), POLICY
    )
    backtest_df = discrimination.backtest_horizons(study_df, ["score"], POLICY)
    assert index_by_key(backtest_df, "horizon", "samples", "bad_rate", "ks", "auc") == {
        1: pytest.approx((3, 100 / 3, 0.5, 0.75)),
        3: (2, 50, 1, 1),
    }


def test_monthly_bad_rate_and_label_coverage(spark):
    schema = (
        "month date, bad_1m int, bad_6m int, billed_1m double, overdue_1m double, "
        "overdue_ratio_1m double"
    )
    labels_df = table(
        spark,
        schema,
        [
            ("2021-12-01", 1, 1, 10, 10, 1),
            ("2022-01-01", 1, 1, 2, 1, 0.5),
            ("2022-01-01", 0, 1, 700, 0, 0),
            ("2022-01-01", 0, 0, 98, 0, 0.1),
            ("2022-01-01", None, 0, 0, 0, None),
            ("2022-02-01", None, None, 0, 0, None),
        ],
    )
    rates_df = profiling.compute_monthly_bad_rate(labels_df, day("2022-01-01"))
    assert values(rates_df) == [(day("2022-01-01"), 3, 1, 33.33, 0.13)]
    _, january, february = values(quality.compute_label_coverage(labels_df))
    assert january[1:] == pytest.approx((4, 1, 2, 1, 2, 2, 0, 0.2, 800))
    assert february[1:] == (1, 0, 0, 1, 0, 0, 1, None, 0)


@pytest.fixture(scope="module")
def capped(spark):
    schema = "customer_id bigint, group_id bigint, band string, credit_limit double, final_limit double"
    rows = [
        (1, 1, LOW, 1000, 400),
        (2, 1, LOW, 900, 400),
        (3, 3, LOW, 300, 100),
        (4, 3, LOW, 300, 300),
        (5, 5, HIGH, None, 50),
        (6, 6, MEDIUM, None, None),
    ]
    return with_columns(table(spark, schema, rows), month="DATE '2025-01-01'")


def test_summarizes_caps_by_band(capped):
    summary_df = impact.summarize_caps_by_band(capped)
    assert index_by_key(summary_df, *summary_df.columns[1:]) == {
        LOW: pytest.approx((4, 3, 75, 2500, 1200, 1300, 1300 / 3)),
        HIGH: (1, 0, 0, None, 50, None, None),
    }


def test_summarizes_caps_by_category(spark, capped):
    customer_categories = [
        (1, "RICE"),
        (2, "RICE"),
        (4, "RICE"),
        (5, "RICE"),
        (6, "OIL"),
        (3, None),
    ]
    categories_df = table(
        spark, "customer_id bigint, top_category string", customer_categories
    )
    ceilings = [("RICE", 4), ("OIL", 5), (None, 6)]
    ceilings_df = table(spark, "category string, ceiling_usd double", ceilings)
    categories_df, ceilings_df = (
        with_columns(df, month="DATE '2025-01-01'")
        for df in (categories_df, ceilings_df)
    )
    summary_df = impact.summarize_caps_by_category(capped, categories_df, ceilings_df)
    assert index_by_key(summary_df, *summary_df.columns[1:]) == {
        "RICE": (4, 4, 2, 50, 1100),
        "OIL": (5, 0, 0, None, 0),
        None: (6, 0, 0, None, 0),
    }


def test_group_is_counted_once_and_uncapped_if_any_member_is_uncapped(capped):
    (row,) = values(impact.summarize_caps_by_group(capped))
    assert row[1:] == pytest.approx((4, 2, 1, 25, 1300, 700, 600, 600 / 13))
