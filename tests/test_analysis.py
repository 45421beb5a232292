"""Tests for binning, weight of evidence, ROC curves, sketches and models on synthetic samples."""

from dataclasses import asdict

import numpy as np
import pytest

from tests import brute_force
from tests.support import POLICY, day, index_by_key, table, values
from tradecredit.functions.sql import with_columns
from tradecredit.jobs import studies, training
from tradecredit.models.calibration import Calibration
from tradecredit.models.scorecard import Scorecard
from tradecredit.operators import binning, sketches
from tradecredit.operators.optimal_binning import BinningConstraints
from tradecredit.plans.bivariate import BivariateStudy
from tradecredit.policy import SHARE_COLUMNS


def make_sample(spark, pairs, dtype="double"):
    """Create a single-month DataFrame from ``(x, label)`` pairs."""
    rows = [("2023-01-01", x, label) for x, label in pairs]
    return table(spark, f"month date, x {dtype}, bad_1m int", rows)


def test_weight_of_evidence_smooths_bin_without_bads(spark):
    counts = {"a": (40, 0), "É": (30, 5), None: (10, 15)}
    pairs = [
        (x, y) for x, (goods, bads) in counts.items() for y in [0] * goods + [1] * bads
    ]
    study = BivariateStudy(make_sample(spark, pairs, "string"), ["x"])
    assert values(
        study.evidence, "bin_no", "bin_label", "round(woe, 4)", "good_bad_ratio"
    ) == [
        (1, "a", 8.5172, 40),
        (2, "É", 0.4055, 6),
        (3, "Missing", -1.7918, 10 / 15),
    ]
    ranking = values(study.ranking, "round(iv, 6)", "strength", "round(slope, 4)")
    assert ranking == [(5.429129, "very strong", -5.1545)]


def test_weight_of_evidence_is_zero_for_single_class(spark):
    study = BivariateStudy(
        make_sample(spark, [(1, 0), (2, 0)]), ["x"], method="categorical"
    )
    assert values(study.evidence, "good_share", "woe", "iv_total") == [(0, 0, 0)] * 2
    assert values(study.ranking, "slope", "intercept", "r_squared") == [(0, 0, 0)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"method": "auto", "n_bins": 2}, [(1, 0, 5, 6), (2, 5, 100, 5)]),
        (
            {"method": "quantile", "quantiles": [0.1, 0.25]},
            [(0, None, None, 9), (1, 1, 2.5, 2)],
        ),
        ({"method": "width", "n_bins": 4}, [(1, 0, 25, 10), (4, 75, 100, 1)]),
        (
            {"method": "explicit", "edges": {"x": [0, 3]}},
            [(0, None, None, 8), (1, 0, 3, 3)],
        ),
    ],
    ids=lambda param: param["method"] if isinstance(param, dict) else "",
)
def test_bins_include_upper_edge(spark, options, expected):
    sample_df = make_sample(
        spark, [(x, 0) for x in [*range(10), 100, None, float("nan")]]
    )
    bins_df = BivariateStudy(sample_df, ["x"], label=None, **options).bins
    actual = values(bins_df, "position", "lower_edge", "upper_edge", "n_rows")
    assert actual == [(-1, None, None, 2), *expected]


@pytest.mark.parametrize(
    "options",
    [
        {"method": "magic"},
        {"method": "optimal", "label": None},
        {"method": "explicit"},
        {"time": "x"},
    ],
)
def test_study_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        BivariateStudy(make_sample(spark, []), ["x"], **options)


def test_bin_history_fills_empty_bins_and_psi_excludes_nulls(spark):
    values_by_month = {"2023-01-01": "aaaaabbbcc", "2023-03-01": [*"aaaaaabbbb", None]}
    rows = [
        (month, x, 1)
        for month, month_values in values_by_month.items()
        for x in month_values
    ]
    sample_df = table(spark, "seen date, x string, bad_1m int", rows)
    study = BivariateStudy(sample_df, ["x"], time="seen")
    reports = studies.bivariate_report(study)
    assert values(reports["psi_history"], "round(psi, 6)") == [0, 1.566421]
    third_bin_df = reports["bin_history"].filter("bin_no = 3")
    assert values(third_bin_df, "month(month)", "n_rows", "bad_rate") == [
        (1, 2, 100),
        (3, 0, None),
    ]


def test_bin_history_groups_timestamps_by_month(spark):
    rows = [(f"2023-01-1{n}T12:00:0{n}", "a", 0) for n in range(5)]
    sample_df = table(spark, "seen timestamp, x string, bad_1m int", rows)
    history_df = BivariateStudy(sample_df, ["x"], time="seen").bin_history
    assert values(history_df, "month", "n_rows") == [(day("2023-01-01"), 5)]


@pytest.fixture(scope="module")
def wavy():
    """Zero-inflated, long-tailed feature values and labels with a non-monotonic bad rate."""
    rng = np.random.default_rng(5)
    feature_values = np.where(
        rng.random(3000) < 1 / 3, 0, rng.lognormal(0, 2, 3000)
    ).round(3)
    bad_probability = 0.35 - 0.3 * np.sin(2 * np.log1p(feature_values))
    return (
        feature_values.tolist(),
        (rng.random(3000) < bad_probability).astype(int).tolist(),
    )


def test_optimal_bins_match_brute_force_and_apply_to_unseen_rows(spark, wavy):
    sample_df = make_sample(spark, [*zip(*wavy, strict=True), (5, None)])
    fitted_bins = BivariateStudy(sample_df, ["x"], method="optimal").fitted
    (edges,) = values(fitted_bins.table, "edges")
    counts = brute_force.class_counts(*wavy, edges[1:-1])
    assert brute_force.is_valid_binning(*counts)
    max_iv = brute_force.max_information_value(*wavy, max_bins=5)
    assert brute_force.information_value(*counts) == pytest.approx(max_iv)
    unseen_df = binning.melt(
        make_sample(spark, [(-1e9, 0), (1e9, 0), (None, 0)]), ["x"], []
    )
    assert values(binning.assign_bins(unseen_df, fitted_bins), "position") == [
        -1,
        1,
        len(edges) - 1,
    ]


def test_optimal_binning_scales_to_many_candidates_and_bins(spark):
    # The bad rate rises in eight steps, with the step boundaries among the 50 candidate edges.
    step_sizes = [120, 240, 160, 400, 280, 200, 360, 240]
    steps = np.repeat(range(8), step_sizes)
    pairs = [(n, int(n % 20 < 2 * step + 2)) for n, step in enumerate(steps.tolist())]
    constraints = BinningConstraints(max_bins=8, candidate_bins=50)
    study = BivariateStudy(
        make_sample(spark, pairs), ["x"], method="optimal", constraints=constraints
    )
    (edges,) = values(study.fitted.table, "edges")
    assert np.ceil(edges[1:-1]).tolist() == np.cumsum(step_sizes)[:-1].tolist()


def test_optimal_bins_follow_monotonic_trend_or_fall_back_to_single_bin(spark, wavy):
    sample_df = with_columns(make_sample(spark, zip(*wavy, strict=True)), constant="1")
    constraints = BinningConstraints(trend="ascending")
    bins_df = BivariateStudy(
        sample_df, ["x", "constant"], method="optimal", constraints=constraints
    ).bins
    actual = values(bins_df, "variable", "bin_no", "bad_rate")
    bad_rates = [rate for variable, _, rate in actual if variable == "x"]
    assert len(bad_rates) == len(actual) - 1 > 1
    assert bad_rates == sorted(bad_rates)


def test_tied_scores_share_one_roc_point(spark):
    pairs = [
        (0.9, 1),
        (0.5, 1),
        (0, 1),
        (0.5, 0),
        (0.1, 0),
        (0, 0),
        (0, 0),
        (0, 0),
        (None, 1),
    ]
    sample_df = make_sample(spark, pairs)
    inverted_oot_df = with_columns(sample_df, month="add_months(month, 12)", x="-x")
    reports = studies.validate_model(
        sample_df.union(inverted_oot_df), "x", "bad_1m", day("2024-01-01")
    )
    assert index_by_key(reports["performance"], "fold", "ks", "ks_score", "auc") == {
        "In-Time": pytest.approx((7 / 15, 0.5, 11 / 15)),
        "Out-of-Time": pytest.approx((0, -0.9, 4 / 15)),
    }
    roc_df = reports["curves"].filter("fold = 'In-Time'")
    assert values(roc_df, "threshold", "true_positive_rate", "false_positive_rate") == [
        (0, 1, 1),
        (0.1, 2 / 3, 0.4),
        (0.5, 2 / 3, 0.2),
        (0.9, 1 / 3, 0),
    ]


def test_approx_ks_and_auc_are_accurate_with_ties_and_long_tails(spark, wavy):
    policy = POLICY.with_rules(monitoring={"feature_groups": {"only": ("x",)}})
    pairs = [*zip(*wavy, strict=True), (None, 1), (1, None)]
    train_df = with_columns(make_sample(spark, pairs), period="'Train'", label="bad_1m")
    goods_only_df = with_columns(train_df.filter("label = 0"), period="'2024/01'")
    estimates_df = sketches.approx_discrimination(train_df.union(goods_only_df), policy)
    expected = brute_force.ks_and_auc(*wavy)
    assert values(estimates_df, "ks_estimate", "auc_estimate") == [
        pytest.approx(expected, abs=0.005)
    ]


def test_calibration_matches_isotonic_step_function(spark, wavy):
    model = Calibration.fit(make_sample(spark, zip(*wavy, strict=True)), "x", "bad_1m")
    test_scores = sorted({-5, 1e9, *wavy[0], *(x + 0.0004 for x in wavy[0])})
    df = make_sample(spark, [(x, 0) for x in [*test_scores, None]])
    actual = values(model.apply(df), "probability")
    assert actual == [
        *map(pytest.approx, brute_force.reference_isotonic_fit(*wavy, test_scores)),
        None,
    ]


def test_calibration_without_training_rows_returns_null_probability(spark):
    unlabelled_df = make_sample(spark, [(0.5, None)])
    model = Calibration.fit(unlabelled_df, "x", "bad_1m")
    assert values(model.apply(unlabelled_df), "probability") == [None]


@pytest.fixture(scope="module")
def panel(spark):
    """Two-year panel where a high overdue percentage predicts default, with one extreme outlier."""
    return spark.range(600).selectExpr(
        "id AS customer_id",
        "IF(id < 300, DATE '2023-06-01', DATE '2024-06-01') AS month",
        "IF(id = 7, 5e8, double(id % 50)) AS overdue_pct",
        "id % 50 / 50 AS adjusted_score",
        *(f"0D AS {share}" for share in SHARE_COLUMNS),
        "12L AS months_billed",
        "id % 3 AS months_defaulted",
        "IF(id = 9, NULL, -5D + id % 7) AS exposure",
        "1D AS payment_term",
        "int(id % 50 + id % 11 > 38) AS bad_1m",
    )


def test_challenger_trains_on_in_time_fold_only_and_is_persisted(panel, warehouse):
    reports = training.train_challenger(panel, warehouse, POLICY)
    out_of_time_df = reports["comparison"].filter("fold = 'Out-of-Time'")
    assert index_by_key(out_of_time_df, "score_name", "auc")["probability"] > 0.95
    original_model = training.load_challenger(warehouse)

    flipped_df = with_columns(
        panel, bad_1m="IF(year(month) = 2024, 1 - bad_1m, bad_1m)"
    )
    training.train_challenger(flipped_df, warehouse, POLICY)
    assert training.load_challenger(warehouse).weights == pytest.approx(
        original_model.weights, abs=1e-6
    )


def test_scorecard_fit_on_single_class_returns_empty_model(panel):
    model = Scorecard.fit(panel.filter("bad_1m = 0"), "bad_1m")
    assert asdict(model) == {"intercept": None, "weights": {}}
    assert set(values(model.apply(panel), "probability")) == {None}
