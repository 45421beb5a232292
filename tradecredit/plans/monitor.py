"""Model monitoring tables computed from a panel."""

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import literal
from tradecredit.operators import band_monitoring, feature_monitoring
from tradecredit.operators.binning import Bins
from tradecredit.operators.panel import BASELINE_PERIOD, prepare_monitoring_rows
from tradecredit.plans.stage import stage
from tradecredit.policy import Policy
from tradecredit.runtime import run_concurrently, materialize


class EmptyBaselineError(ValueError):
    """Raised when there is no scored month before the cutoff to use as a baseline."""


class MonitoringTables:
    """Base class that lazily builds monitoring tables from a subclass's small aggregates."""

    spark: SparkSession
    policy: Policy
    band_counts: DataFrame
    transitions: DataFrame
    summary: DataFrame
    ranking: DataFrame
    feature_counts: DataFrame
    severity_sums: DataFrame

    @stage
    def discrimination(self) -> DataFrame:
        return band_monitoring.compute_period_discrimination(
            self.band_counts, self.ranking
        )

    @stage
    def stability(self) -> DataFrame:
        counts_df, transitions_df = run_concurrently(
            self.spark, lambda: self.band_counts, lambda: self.transitions
        )
        return band_monitoring.compute_score_stability(
            self._with_baseline(counts_df), transitions_df
        )

    @stage
    def period_metrics(self) -> DataFrame:
        summary_df, discrimination_df, stability_df = run_concurrently(
            self.spark,
            lambda: self.summary,
            lambda: self.discrimination,
            lambda: self.stability,
        )
        return summary_df.join(discrimination_df, "period").join(stability_df, "period")

    @stage
    def band_metrics(self) -> DataFrame:
        return band_monitoring.band_metrics(self._with_baseline(self.band_counts))

    @stage
    def band_migrations(self) -> DataFrame:
        return band_monitoring.band_migrations(self.transitions)

    @stage
    def feature_drift(self) -> DataFrame:
        return feature_monitoring.feature_drift(self.feature_counts, self.policy)

    @stage
    def feature_metrics(self) -> DataFrame:
        return feature_monitoring.with_coefficients(
            self.feature_drift, self.severity_sums
        )

    def _with_baseline(self, df: DataFrame) -> DataFrame:
        baseline_df = df.filter(f"period = {literal(BASELINE_PERIOD)}")
        if baseline_df.isEmpty() and not df.isEmpty():
            cutoff = self.policy.monitoring.cutoff
            raise EmptyBaselineError(f"the panel has no scored month before {cutoff}")
        return df


class ModelMonitor(MonitoringTables):
    """Monitoring tables aggregated directly from the rows of a panel.

    The panel is scanned once per aggregate, so it should be a stored or materialized table. It
    only needs the columns used by the requested tables. Tables that compare against the baseline
    raise ``EmptyBaselineError`` if the panel has scored rows but none before the cutoff.
    """

    def __init__(self, panel: DataFrame, policy: Policy) -> None:
        self.spark = panel.sparkSession
        self.rows = prepare_monitoring_rows(panel, policy)
        self.policy = policy

    @stage
    def band_counts(self) -> DataFrame:
        return materialize(band_monitoring.band_counts(self.rows))

    @stage
    def transitions(self) -> DataFrame:
        transitions_df = materialize(band_monitoring.count_band_transitions(self.rows))
        if self.policy.monitoring.pooled_baseline:
            return materialize(
                band_monitoring.pool_baseline_transitions(transitions_df, self.rows)
            )
        return transitions_df

    @stage
    def summary(self) -> DataFrame:
        return band_monitoring.summarize_portfolio(self.rows, self.policy)

    @stage
    def ranking(self) -> DataFrame:
        return band_monitoring.compute_period_ranking(self.rows, self.policy)

    @stage
    def baseline_bins(self) -> Bins:
        return feature_monitoring.fit_baseline_bins(self.rows, self.policy)

    @stage
    def feature_counts(self) -> DataFrame:
        df = self._with_baseline(self.rows)
        return materialize(
            feature_monitoring.feature_counts(df, self.baseline_bins, self.policy)
        )

    @stage
    def severity_sums(self) -> DataFrame:
        return feature_monitoring.severity_sums(self.rows)
