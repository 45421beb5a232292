import re

import pytest

from tests.support import POLICY, index_by_key, get_executed_plan, table, values
from tradecredit.operators import band_monitoring, feature_monitoring, reports
from tradecredit.plans.monitor import ModelMonitor
from tradecredit.policy import BANDS
from tradecredit.runtime import materialize

LOW, MEDIUM, HIGH = BANDS
PANEL_SCHEMA = "customer_id bigint, month date, integrated_score double, integrated_band string, bad_1m int"


def make_band_monitor(spark, rows) -> ModelMonitor:
    return ModelMonitor(table(spark, PANEL_SCHEMA, rows), POLICY)


def make_feature_monitor(spark, baseline, current=()) -> ModelMonitor:
    """Build a monitor for the single feature ``x`` from two periods of (value, label) pairs."""
    rows = [(0, "2023-01-01", 0.1, LOW, label, x) for x, label in baseline]
    rows += [(0, "2024-01-01", 0.1, LOW, label, x) for x, label in current]
    policy = POLICY.with_rules(monitoring={"feature_groups": {"only": ("x",)}})
    return ModelMonitor(table(spark, f"{PANEL_SCHEMA}, x double", rows), policy)


def test_psi_smooths_empty_band(spark):
    bands_by_month = {
        "2023-05-01": [LOW] * 5 + [MEDIUM] * 3 + [HIGH] * 2,
        "2024-01-01": [LOW] * 6 + [MEDIUM] * 4,
        "2024-04-01": [LOW] * 3 + [MEDIUM] * 2,
    }
    rows = [
        (n, month, 0.1, band, None)
        for month in bands_by_month
        for n, band in enumerate(bands_by_month[month])
    ]
    stability = make_band_monitor(spark, rows).stability
    expected_psi = pytest.approx(1.567269, abs=1e-6)
    assert index_by_key(
        stability, "period", "psi_baseline", "psi_rolling", "psi_rolling_class"
    ) == {
        "Train": (0, None, None),
        "2024/01": (expected_psi, expected_psi, "significant"),
        "2024/04": (expected_psi, 0, "stable"),
    }


def test_band_migrations_compare_with_latest_non_empty_month(spark):
    band_history = [
        (1, "2023-01-01", HIGH),
        (2, "2023-01-01", HIGH),
        (1, "2023-11-01", LOW),
        (3, "2023-11-01", "unrated"),
        (4, "2023-11-01", LOW),
        (1, "2024-02-01", LOW),
        (2, "2024-02-01", LOW),
        (3, "2024-02-01", LOW),
    ]
    unscored = (1, "2024-01-01", None, HIGH, None)
    scored = [(customer, month, 0.1, band, 0) for customer, month, band in band_history]
    monitor = make_band_monitor(spark, [unscored, *scored])
    migrations = values(
        monitor.band_migrations, "period", "previous_band", "current_band", "customers"
    )
    assert migrations == [("2024/02", -1, 1, 2), ("2024/02", 1, 1, 1)]
    assert index_by_key(
        monitor.stability, "period", "pct_improved", "pct_maintained", "pct_worsened"
    ) == {
        "Train": (None, None, None),
        "2024/02": (0, 50, 50),
    }


def test_pooled_baseline_counts_customer_once_per_baseline_month(spark):
    bands = {
        "2023-01-01": HIGH,
        "2023-02-01": HIGH,
        "2024-01-01": LOW,
        "2024-02-01": LOW,
    }
    rows = [(1, month, 0.1, band, 0) for month, band in bands.items()]
    panel = table(spark, PANEL_SCHEMA, [*rows, (2, "2024-01-01", 0.1, LOW, 0)])
    monitor = ModelMonitor(
        panel, POLICY.with_rules(monitoring={"pooled_baseline": True})
    )
    assert values(
        monitor.band_migrations, "period", "previous_band", "customers", "pct_pop"
    ) == [
        ("2024/01", -1, 1, 50),
        ("2024/01", 3, 2, 100),
        ("2024/02", 1, 1, 100),
    ]


@pytest.fixture(scope="module")
def three_periods(spark) -> ModelMonitor:
    """A baseline with both classes, a month with only good labels, and an unlabelled month."""
    baseline = [
        (0.9, HIGH, 1),
        (0.5, HIGH, 1),
        (0, LOW, 1),
        (0.5, HIGH, 0),
        (0.1, MEDIUM, 0),
    ]
    baseline += [(0, LOW, 0)] * 3
    rows = [(n, "2023-01-01", *outcome) for n, outcome in enumerate(baseline)]
    rows += [(1, "2024-01-01", 0.1, "unrated", 0), (1, "2024-02-01", 0.1, LOW, None)]
    return make_band_monitor(spark, rows)


def test_discrimination_metrics_require_both_classes(three_periods):
    columns = ("labelled", "bad_rate", "lift_high", "ks", "auc", "gini")
    assert index_by_key(three_periods.discrimination, "period", *columns) == {
        "Train": pytest.approx((8, 37.5, 16 / 9, 7 / 15, 11 / 15, 7 / 15)),
        "2024/01": (1, 0, None, None, None, None),
        "2024/02": (0, None, None, None, None, None),
    }


def test_band_metrics_include_period_and_baseline_bands(three_periods):
    january = three_periods.band_metrics.filter("period = '2024/01'")
    columns = ("pct_pop", "pct_pop_diff_pp", "bad_rate", "pct_bad_share")
    assert index_by_key(january, "band_name", *columns) == {
        "Missing": (100, 100, 0, None),
        LOW: (0, -50, None, None),
        MEDIUM: (0, -12.5, None, None),
        HIGH: (0, -37.5, None, None),
        "TOTAL": (100, 0, 0, 100),
    }
    assert set(
        values(reports.filter_latest_periods(three_periods.band_metrics), "period")
    ) == {"2024/02"}


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1, 1, 2, 3, 4, 5, 6, None], [(f"{n}.000000", n, n) for n in range(1, 7)]),
        (
            range(7),
            [("B1", None, 1.2), ("B2", 1.2, 2.4), ("B3", 2.4, 3.6), ("B4", 3.6, 4.8)],
        ),
        ([0] * 90 + [1, 2, 3, 4, 5, 6, 7], [("B1", None, None)]),
    ],
    ids=["six values", "seven values", "mostly zero"],
)
def test_baseline_bins(spark, numbers, expected):
    bins = make_feature_monitor(spark, [(x, 0) for x in numbers]).baseline_bins
    actual = values(
        feature_monitoring.describe_bins(bins), "bin", "lower_edge", "upper_edge"
    )
    assert actual == expected + ([("B5", 4.8, None)] if len(numbers) == 7 else [])


def test_lift_alerts_only_strictly_outside_bounds(spark):
    class_counts = {1: (1, 7), 2: (2, 2), 3: (0, 3), None: (1, 0)}
    current = [
        (x, y)
        for x, (bads, goods) in class_counts.items()
        for y in [1] * bads + [0] * goods
    ]
    drift = make_feature_monitor(
        spark, [(1, 0), (9, 0)], [*current, (4, None)]
    ).feature_drift
    assert index_by_key(
        drift.filter("period != 'Train'"), "bin", "volume", "lift", "lift_alert"
    ) == {
        "1.000000": (8, 0.5, False),
        "2.000000": (4, 2, False),
        "3.000000": (3, 0, True),
        "4.000000": (1, None, None),
        "9.000000": (0, None, None),
        "Missing": (1, 4, True),
    }
    top_alerts = reports.get_top_lift_alerts(drift, count=1)
    assert values(top_alerts, "bin", "alerts", "pct_alerted") == [("Missing", 2, 50)]


def test_band_transitions_filter_baseline_to_its_last_month(spark):
    band_history = [
        (1, "2023-02-01", HIGH),
        (2, "2023-02-01", HIGH),
        (1, "2023-10-01", MEDIUM),
    ]
    band_history += [(1, "2024-02-01", LOW), (2, "2024-02-01", LOW)]
    panel = table(
        spark,
        PANEL_SCHEMA,
        [(customer, month, 0.1, band, 0) for customer, month, band in band_history],
    )
    transitions = band_monitoring.count_band_transitions(
        ModelMonitor(materialize(panel), POLICY).rows
    )
    assert re.search(
        r"Filter .*month#\d+ >= 2023-10-01", get_executed_plan(transitions)
    )
    assert values(transitions, "previous_band", "current_band", "customers") == [
        (2, 1, 1),
        (None, 1, 1),
    ]
