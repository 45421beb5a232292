"""Queries for the monitoring panel, its four metric tables, and the reports built on them."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import aggregate, literal
from tradecredit.jobs.chains import store_final_decisions
from tradecredit.jobs.close import run_close
from tradecredit.jobs.labels import store_labels
from tradecredit.jobs.monitoring import (
    export_legacy_metrics,
    merge_panel,
    rebuild_monitoring,
    store_monitoring,
    store_panel,
)
from tradecredit.jobs.publishing import publish_tables
from tradecredit.operators import feature_monitoring, legacy, reports, sketches
from tradecredit.operators.panel import prepare_monitoring_rows
from tradecredit.plans.book import CreditBook
from tradecredit.plans.monitor import ModelMonitor
from tradecredit.policy import MEDIAN_COLUMNS, Policy
from tradecredit.queries import DEFAULT_POLICY, EARLIER_RUN
from tradecredit.runtime import run_concurrently, materialize, create_scratch_folder
from tradecredit.sources.tables import PANEL, PERIOD_METRICS
from tradecredit.sources.warehouse import Warehouse, merge_action

_AMOUNT_COLUMNS = ("final_limit", "final_limit_local", "total_amount", "overdue_amount")


def monitoring_panel_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the pipeline through the panel job and return the stored panel."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_final_decisions(book, warehouse, store_labels)
    store_panel(warehouse, policy)
    return warehouse[PANEL].read().drop("customer_name")


def panel_selective_refresh(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
) -> DataFrame:
    """Upsert the current panel into an earlier one, updating outcomes and limits, not features."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    earlier_book = book.as_known_on(earlier_run)
    _, current_df = run_concurrently(
        spark,
        lambda: merge_panel(earlier_book.panel, warehouse, earlier_book.policy),
        lambda: book.panel,
    )
    merge_panel(current_df, warehouse, policy)
    merged_df = warehouse[PANEL].read(audited=True)
    return merged_df.selectExpr(
        "customer_id",
        "month",
        f"{merge_action(policy.as_of)} AS merge_action",
        "total_amount",
        "exposure_local",
        "adjusted_score",
        "band",
        "integrated_score",
        "integrated_band",
        "credit_limit",
        "credit_limit_local",
        "final_limit",
        "final_limit_local",
        "bad_1m",
        "bad_12m",
        "billed_12m",
        "overdue_12m",
    )


def model_monitoring_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write the four monitoring tables and return the period metrics table."""
    return _build_monitoring_warehouse(spark, folder, policy)[PERIOD_METRICS].read()


def monitoring_incremental_load(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
) -> DataFrame:
    """Monitor an earlier run's panel, upsert the current one, and recompute only what changed.

    Returns the stored period metrics, with flags indicating whether the second run had to compute
    each period's portfolio summary and discrimination metrics.
    """
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    earlier_book = book.as_known_on(earlier_run)

    def merge_and_monitor(run_book: CreditBook) -> DataFrame:
        merge_panel(run_book.panel, warehouse, run_book.policy)
        return store_monitoring(warehouse, run_book.policy)["recounts"]

    run_concurrently(spark, lambda: merge_and_monitor(earlier_book), lambda: book.panel)
    flag_exprs = {
        f"{agg_name}_counted": f"bool_or(tally = {literal(agg_name)} AND action != 'kept')"
        for agg_name in ("summary", "ranking")
    }
    recompute_flags_df = aggregate(merge_and_monitor(book), ["period"], **flag_exprs)
    return warehouse[PERIOD_METRICS].read().join(recompute_flags_df, "period")


def legacy_metric_export(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Export the sixteen single-value tables for legacy dashboards and return their union."""
    warehouse = _build_monitoring_warehouse(spark, folder, policy)
    return legacy.union_views(
        export_legacy_metrics(warehouse, f"{warehouse.folder}/legacy")
    )


def monthly_close_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the full monthly close on an empty warehouse and return the table health report."""
    return run_close(spark, folder, create_scratch_folder(spark), policy)["health"]


def catalog_publish_job(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    namespace: str = "tradecredit_trial",
    output_folder: str | None = None,
) -> DataFrame:
    """Run the monthly close, publish the tables to ``namespace``, and return the data dictionary.

    The catalog entries must outlive the session, so the tables are persisted in ``output_folder``
    or, by default, in a new folder under ``spark.sql.warehouse.dir``.
    """
    default_folder = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/tradecredit-{uuid.uuid4().hex}"
    )
    warehouse = Warehouse(spark, output_folder or default_folder)
    run_close(spark, folder, warehouse.folder, policy)
    return publish_tables(warehouse, namespace)["dictionary"]


def portfolio_summary(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize band distribution, scores, final limits, billing and overdue amounts per period."""
    return ModelMonitor(
        _build_decision_panel(spark, folder, policy, *_AMOUNT_COLUMNS), policy
    ).summary


def period_discrimination(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the score's discrimination metrics per period: bad rates, lift, KS, AUC and Gini."""
    return _build_monitor(spark, folder, policy).discrimination


def score_stability(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure drift in the band distribution and customer migration between bands."""
    return _build_monitor(spark, folder, policy).stability


def band_metrics(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each band's population, bad rate and share of defaults against the baseline."""
    scores_df = CreditBook.open(spark, folder, policy).integrated_scores
    return ModelMonitor(scores_df, policy).band_metrics


def band_migrations(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return month-over-month customer migrations between bands."""
    return _build_monitor(spark, folder, policy).band_migrations


def baseline_bins(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the bins used to measure feature drift, fitted on the baseline period."""
    monitor = ModelMonitor(
        CreditBook.open(spark, folder, policy).integrated_scores, policy
    )
    return feature_monitoring.describe_bins(monitor.baseline_bins)


def feature_distribution(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each feature bin's population, population shift, lift and alert per period."""
    return _build_feature_monitor(spark, folder, policy).feature_drift.selectExpr(
        "period",
        "feature",
        "bin",
        "volume",
        "pct_pop",
        "pct_pop_diff_pp",
        "lift",
        "lift_alert",
    )


def feature_psi(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each feature's PSI against the baseline and its contribution to its group's drift."""
    drift_df = _build_feature_monitor(spark, folder, policy).feature_drift
    return feature_monitoring.extract_feature_psi(drift_df).drop("month")


def feature_metrics(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the full feature metrics table, with each severity share's score coefficient."""
    return _build_feature_monitor(
        spark, folder, policy, *MEDIAN_COLUMNS
    ).feature_metrics.selectExpr(
        "period",
        "feature",
        "bin",
        "month",
        "feature_group",
        "coefficient",
        "volume",
        "pct_pop",
        "pct_pop_diff_pp",
        "lift",
        "lift_alert",
        "psi_feature",
        "psi_within_group",
    )


def approx_baseline_quantiles(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approximate baseline bin edges for each monitored feature."""
    panel_df = prepare_monitoring_rows(
        CreditBook.open(spark, folder, policy).integrated_scores, policy
    )
    return sketches.approx_baseline_quantiles(panel_df, policy)


def approx_discrimination(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approximate KS and AUC per monitored feature and period."""
    return sketches.approx_discrimination(
        _build_feature_monitor(spark, folder, policy).rows, policy
    )


def feature_drift_ranking(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank features by drift in each of the latest six periods."""
    return reports.rank_features_by_drift(
        _build_feature_monitor(spark, folder, policy).feature_drift
    )


def top_lift_alerts(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the 20 feature bins per period whose default risk deviates most from the average."""
    return reports.get_top_lift_alerts(
        _build_feature_monitor(spark, folder, policy).feature_drift
    )


def alert_summary(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count alerted, normal and unlabelled feature bins per period."""
    return reports.summarize_alerts(
        _build_feature_monitor(spark, folder, policy).feature_drift
    )


def band_stability(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per period with each band's share and drift, total PSI and bad rate."""
    return reports.summarize_band_stability(band_metrics(spark, folder, policy))


def latest_bands(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the band metrics for the latest period."""
    return reports.filter_latest_periods(band_metrics(spark, folder, policy))


def latest_migrations(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the migration matrix for the latest period."""
    return reports.filter_latest_periods(band_migrations(spark, folder, policy))


def recent_performance(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return discrimination, drift and bad rate for the latest 24 periods."""
    return reports.recent_performance(_compute_period_metrics(spark, folder, policy))


def stability_history(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return both stability indexes, the bad rate and the band distribution per period."""
    return reports.build_stability_history(
        _compute_period_metrics(spark, folder, policy)
    )


def metric_gaps(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which periods lack labels, discrimination metrics, billing, limits or rolling PSI."""
    return reports.find_metric_gaps(_compute_period_metrics(spark, folder, policy))


def _materialize_panel(panel_df: DataFrame, policy: Policy, *columns: str) -> DataFrame:
    """Materialize the columns that monitoring reads repeatedly; the rest are never computed."""
    return materialize(panel_df.selectExpr(*_get_required_columns(policy, *columns)))


def _get_required_columns(policy: Policy, *columns: str) -> list[str]:
    config = policy.monitoring
    base_columns = ("customer_id", "month", config.score, config.band, config.label)
    return list(dict.fromkeys([*base_columns, *columns]))


def _build_decision_panel(
    spark: SparkSession, folder: str, policy: Policy, *columns: str
) -> DataFrame:
    """Apply ``_materialize_panel`` to the final decisions, materializing only required labels."""
    book = CreditBook.open(
        spark, folder, policy, outcomes=_get_required_columns(policy, *columns)
    )
    return _materialize_panel(book.final_decisions, policy, *columns)


def _build_monitor(
    spark: SparkSession, folder: str, policy: Policy, *columns: str
) -> ModelMonitor:
    scores_df = CreditBook.open(spark, folder, policy).integrated_scores
    return ModelMonitor(_materialize_panel(scores_df, policy, *columns), policy)


def _build_feature_monitor(
    spark: SparkSession, folder: str, policy: Policy, *columns: str
) -> ModelMonitor:
    return _build_monitor(spark, folder, policy, *policy.monitoring.features, *columns)


def _compute_period_metrics(
    spark: SparkSession, folder: str, policy: Policy
) -> DataFrame:
    return ModelMonitor(
        _build_decision_panel(spark, folder, policy, *_AMOUNT_COLUMNS), policy
    ).period_metrics


def _build_monitoring_warehouse(
    spark: SparkSession, folder: str, policy: Policy
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    columns = (*_AMOUNT_COLUMNS, *policy.monitoring.features, *MEDIAN_COLUMNS)
    rebuild_monitoring(
        _build_decision_panel(spark, folder, policy, *columns), warehouse, policy
    )
    return warehouse
