"""Maintain the monitoring panel and the four monitoring tables, and export their legacy views."""

from functools import partial

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_start
from tradecredit.functions.sql import with_columns, literal, is_in
from tradecredit.jobs.reporting import Reports, check_upstream, health
from tradecredit.operators import reports
from tradecredit.operators.changes import find_changed_months
from tradecredit.operators.labels import LABEL_COLUMNS
from tradecredit.operators.lanes import MonthPartitioner
from tradecredit.operators.legacy import build_legacy_views
from tradecredit.operators.panel import (
    MUTABLE_DECISION_COLUMNS,
    build_immutable_panel,
    build_mutable_panel,
)
from tradecredit.plans.monitor import EmptyBaselineError, ModelMonitor, MonitoringTables
from tradecredit.plans.recount import recount
from tradecredit.policy import Policy
from tradecredit.runtime import run_concurrently
from tradecredit.sources import tables
from tradecredit.sources.warehouse import Warehouse

# The metric_key value that dashboards use to identify each monitoring table's rows.
_LEGACY_METRIC_KEYS = {
    "period_metrics": "monitoring_metrics",
    "band_metrics": "monitoring_band",
    "feature_metrics": "monitoring_features",
    "band_migrations": "monitoring_band_migrations",
}


def store_panel(warehouse: Warehouse, policy: Policy) -> Reports:
    """Merge the stored decisions, features, benchmark and labels into the panel.

    Features are read, and immutable columns written, only for months with new rows. Mutable columns
    are written only for months in which a decision or a label differs from the panel's.
    """
    sources = (
        tables.DECISIONS,
        tables.FEATURES,
        tables.PORTFOLIO,
        tables.DEFAULT_LABELS,
    )
    upstream = check_upstream("panel", warehouse, *sources)
    decisions_df, features_df, benchmark_df, labels_df = (
        warehouse[spec].read() for spec in sources
    )
    panel = warehouse[tables.PANEL]
    keys = tables.PANEL.keys
    panel.create()
    insert_months = update_months = decision_months = warehouse[
        tables.DECISIONS
    ].months()
    if panel.months():
        new_key_months, revised_months, relabeled_months = run_concurrently(
            warehouse.spark,
            lambda: find_changed_months(decisions_df, panel.frozen.read(), keys),
            lambda: find_changed_months(
                decisions_df, panel.moving.read(), (*keys, *MUTABLE_DECISION_COLUMNS)
            ),
            lambda: find_changed_months(
                labels_df, panel.moving.read(), (*keys, *LABEL_COLUMNS)
            ),
        )
        insert_months = [month for month in decision_months if month in new_key_months]
        update_months = [
            month
            for month in decision_months
            if month in revised_months | relabeled_months
        ]
    features_df = features_df.filter(
        is_in("vintage", (month_start(month, -1) for month in insert_months))
    )
    insert_partitioner = update_partitioner = MonthPartitioner(
        decisions_df.filter(is_in("month", insert_months))
    )
    if update_months != insert_months:
        update_partitioner = MonthPartitioner(
            decisions_df.filter(is_in("month", update_months))
        )
    immutable_df = build_immutable_panel(
        decisions_df, features_df, benchmark_df, insert_partitioner
    )
    mutable_df = build_mutable_panel(decisions_df, labels_df, update_partitioner)
    panel.merge_halves(
        immutable_df, insert_months, mutable_df, update_months, policy.as_of
    )
    return Reports(upstream=upstream, health=health(warehouse, tables.PANEL))


def merge_panel(df: DataFrame, warehouse: Warehouse, policy: Policy) -> None:
    """Upsert rows into the panel. Existing rows get new outcomes and limits but keep their features."""
    panel = warehouse[tables.PANEL]
    panel.create()
    panel.merge(df, policy.as_of)


def store_monitoring(
    warehouse: Warehouse, policy: Policy, full_refresh: bool = False
) -> Reports:
    """Refresh the four monitoring tables from the stored panel; the result matches a full rebuild.

    Only data that changed since the last run is reaggregated, unless ``full_refresh`` is set. The
    ``recounts`` report lists what was recomputed.
    """
    upstream = check_upstream("monitoring", warehouse, tables.PANEL)
    monitor = recount(warehouse[tables.PANEL], warehouse.tallies, policy, full_refresh)
    return Reports(upstream=upstream, recounts=monitor.recounts) | _store_tables(
        monitor, warehouse
    )


def rebuild_monitoring(
    panel_df: DataFrame, warehouse: Warehouse, policy: Policy
) -> Reports:
    """Rebuild each monitoring table from ``panel_df``; an empty result leaves it unchanged."""
    monitor = ModelMonitor(panel_df, policy)
    cutoff = policy.monitoring.cutoff
    if monitor.rows.filter(f"month < {literal(cutoff)}").isEmpty():
        raise EmptyBaselineError(f"the panel has no scored month before {cutoff}")
    return _store_tables(monitor, warehouse)


def _store_tables(monitor: MonitoringTables, warehouse: Warehouse) -> Reports:
    writes = (
        partial(_replace, monitor, warehouse, spec) for spec in tables.MONITORING_TABLES
    )
    run_concurrently(warehouse.spark, *writes)
    read_periods, read_bands, read_features, read_migrations = (
        warehouse[spec].read for spec in tables.MONITORING_TABLES
    )
    return Reports(
        health=health(warehouse, *tables.MONITORING_TABLES),
        recent_performance=lambda: reports.recent_performance(read_periods()),
        stability_history=lambda: reports.build_stability_history(read_periods()),
        metric_gaps=lambda: reports.find_metric_gaps(read_periods()),
        latest_bands=lambda: reports.filter_latest_periods(read_bands()),
        band_stability=lambda: reports.summarize_band_stability(read_bands()),
        latest_migrations=lambda: reports.filter_latest_periods(read_migrations()),
        drift_ranking=lambda: reports.rank_features_by_drift(read_features()),
        latest_alerts=lambda: reports.get_top_lift_alerts(
            reports.filter_latest_periods(read_features())
        ),
        alert_summary=lambda: reports.summarize_alerts(read_features()),
    )


def export_legacy_metrics(warehouse: Warehouse, folder: str) -> dict[str, DataFrame]:
    """Write each single-value view as a plain Parquet table under the new ``folder``.

    Dashboards are switched to an export once it is complete, so exports are never overwritten.
    """
    spark = warehouse.spark
    views = build_legacy_views(
        *(warehouse[spec].read() for spec in tables.MONITORING_TABLES)
    )

    def export_view(name: str) -> DataFrame:
        views[name].write.parquet(f"{folder}/{name}")
        return spark.read.schema(views[name].schema).parquet(f"{folder}/{name}")

    exported_dfs = run_concurrently(
        spark, *(partial(export_view, name) for name in views)
    )
    return dict(zip(views, exported_dfs, strict=True))


def _replace(
    monitor: MonitoringTables, warehouse: Warehouse, spec: tables.TableSpec
) -> None:
    """Overwrite the table for ``spec`` with the monitor's DataFrame of the same name."""
    policy, table = monitor.policy, warehouse[spec]
    tagged_df = with_columns(
        getattr(monitor, spec.name),
        market=literal(policy.monitoring.market),
        metric_key=literal(_LEGACY_METRIC_KEYS[spec.name]),
    )
    table.create()
    table.replace(tagged_df, policy.as_of)
