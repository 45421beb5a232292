"""Queries for score analysis, variable analysis and model training on the labelled months."""

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs import studies, training
from tradecredit.jobs.reporting import Reports
from tradecredit.operators import discrimination, profiling
from tradecredit.operators.panel import labelled_sample, filter_study_months
from tradecredit.plans.bivariate import (
    BivariateStudy,
    compare_band_cuts,
    compare_binning_schemes,
)
from tradecredit.plans.book import CreditBook
from tradecredit.policy import SEVERITY_BUCKETS, SHARE_COLUMNS, Policy
from tradecredit.queries import DEFAULT_POLICY
from tradecredit.runtime import run_concurrently, materialize
from tradecredit.sources.warehouse import Warehouse

_SCORE_COLUMN = "adjusted_score"
_PAYMENT_HISTORY_COLUMNS = ("overdue_pct", "months_billed", "months_defaulted")
_LIMIT_INPUTS = ("exposure", "payment_term")
# Alternatives to the current band thresholds: a wider medium band and a stricter low band.
_BAND_SCENARIOS = {"wide": (0.02, 0.3993), "strict": (0.01, 0.30)}


def sample_profile(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the labelled sample's size, class balance and score distribution, also by fold."""
    sample_df = _materialize_sample(
        spark, folder, policy, "customer_id", "fold", _SCORE_COLUMN
    )
    return profiling.profile_sample(sample_df, _SCORE_COLUMN, policy.monitoring.label)


def variable_bins(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Bin each variable by value or by equal frequency, depending on its type and cardinality."""
    return _build_bivariate_report(spark, folder, policy)["bins"].drop("bin_label")


def bivariate_report_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return contingency tables with the weight of evidence and information value of each bin."""
    return _build_bivariate_report(spark, folder, policy)["contingency"]


def iv_ranking(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank variables by information value and report their WoE monotonicity across bins."""
    return _build_bivariate_report(spark, folder, policy)["iv_ranking"]


def variable_psi_history(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each variable's monthly PSI relative to the earliest month of the sample."""
    return _build_bivariate_report(spark, folder, policy)["psi_history"]


def bin_history(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each bin's population and bad rate by month."""
    return _build_bivariate_report(spark, folder, policy)["bin_history"]


def fixed_edge_bins(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return bad rates for equal-width bins and for the ``overdue_pct`` severity buckets."""
    variables = (_SCORE_COLUMN, "overdue_pct", *_LIMIT_INPUTS)
    label_col = policy.monitoring.label
    sample_df = _materialize_sample(spark, folder, policy, *variables)
    bin_edges = {"overdue_pct": (0, *SEVERITY_BUCKETS, 100)}
    return compare_binning_schemes(
        [
            BivariateStudy(sample_df, variables, label_col, method="width"),
            BivariateStudy(
                sample_df,
                list(bin_edges),
                label_col,
                method="explicit",
                edges=bin_edges,
            ),
        ]
    )


def optimal_bins(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the bins that best separate defaults from non-defaults for each numeric variable."""
    variables = (_SCORE_COLUMN, *_PAYMENT_HISTORY_COLUMNS, *_LIMIT_INPUTS)
    sample_df = _materialize_sample(spark, folder, policy, *variables)
    study = BivariateStudy(
        sample_df, variables, policy.monitoring.label, method="optimal"
    )
    return study.evidence.selectExpr(
        "variable",
        "bin_no",
        "lower_edge",
        "upper_edge",
        "goods",
        "bads",
        "woe",
        "iv_total",
    )


def optimal_band_cuts(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the optimal split of the score into at most three bands with the current bands."""
    sample_df = _materialize_sample(spark, folder, policy, _SCORE_COLUMN, "band")
    return compare_band_cuts(sample_df, _SCORE_COLUMN, "band", policy.monitoring.label)


def model_validation_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the score's in-time and out-of-time discrimination metrics."""
    return _build_validation_report(spark, folder, policy)["performance"]


def ks_roc_curve(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the score's full in-time and out-of-time KS and ROC curves."""
    return _build_validation_report(spark, folder, policy)["curves"]


def horizon_backtest(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the export and integrated scores against every completed label horizon."""
    scores_df = filter_study_months(
        CreditBook.open(spark, folder, policy).integrated_scores, policy
    )
    return discrimination.backtest_horizons(
        scores_df, [_SCORE_COLUMN, "integrated_score"], policy
    )


def band_scenarios(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return customer bands under two alternative threshold pairs, with labels and features."""
    scores_df = filter_study_months(
        CreditBook.open(spark, folder, policy).scores, policy
    )
    return profiling.with_band_scenarios(
        scores_df, _SCORE_COLUMN, _BAND_SCENARIOS
    ).selectExpr(
        "customer_id",
        "month",
        "adjusted_score",
        "band",
        "band_wide",
        "band_strict",
        "bad_1m",
        *_PAYMENT_HISTORY_COLUMNS,
        *SHARE_COLUMNS,
    )


def challenger_scorecard(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Train a challenger model on in-time data and predict default probabilities for all rows."""
    columns = (
        "customer_id",
        _SCORE_COLUMN,
        *_PAYMENT_HISTORY_COLUMNS,
        *SHARE_COLUMNS,
        *_LIMIT_INPUTS,
    )
    sample_df = _materialize_sample(spark, folder, policy, *columns)
    return training.train_challenger(sample_df, Warehouse.temporary(spark), policy)[
        "probabilities"
    ]


def score_calibration(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Calibrate scores to default probabilities with a monotonic mapping fitted on in-time data."""
    scores_df = CreditBook.open(spark, folder, policy).scores
    input_df = materialize(
        scores_df.select("customer_id", "month", _SCORE_COLUMN, policy.monitoring.label)
    )
    return training.calibrate_score(input_df, Warehouse.temporary(spark), policy)[
        "probabilities"
    ]


def _materialize_sample(
    spark: SparkSession, folder: str, policy: Policy, *columns: str
) -> DataFrame:
    """Materialize the labelled sample for repeated reads, pruning columns that are not needed."""
    book = CreditBook.open(spark, folder, policy)
    if "country" in columns:
        scores_df, identities_df = run_concurrently(
            spark, lambda: book.scores, lambda: book.identities
        )
        panel_df = scores_df.join(identities_df, "customer_id", "left")
    else:
        panel_df = book.scores
    sample_df = labelled_sample(panel_df, policy)
    return materialize(sample_df.selectExpr("month", policy.monitoring.label, *columns))


def _build_bivariate_report(
    spark: SparkSession, folder: str, policy: Policy
) -> Reports:
    variables = studies.DEFAULT_VARIABLES
    sample_df = _materialize_sample(spark, folder, policy, *variables)
    return studies.bivariate_report(
        BivariateStudy(sample_df, variables, policy.monitoring.label)
    )


def _build_validation_report(
    spark: SparkSession, folder: str, policy: Policy
) -> Reports:
    sample_df = labelled_sample(CreditBook.open(spark, folder, policy).scores, policy)
    return studies.validate_model(
        sample_df, _SCORE_COLUMN, policy.monitoring.label, policy.monitoring.cutoff
    )
