"""Tests for incremental monitoring: which aggregates are recomputed, and parity with a rebuild."""

import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import POLICY, day, values
from tradecredit import Policy, Warehouse
from tradecredit.cli import Commands, build_parser
from tradecredit.functions.sql import with_columns, literal
from tradecredit.jobs.monitoring import (
    merge_panel,
    rebuild_monitoring,
    store_monitoring,
)
from tradecredit.operators.panel import get_monitored_columns
from tradecredit.plans.monitor import EmptyBaselineError
from tradecredit.policy import BANDS, MEDIAN_COLUMNS
from tradecredit.runtime import run_concurrently, materialize
from tradecredit.sources.tables import MONITORING_TABLES, PANEL
from tradecredit.sources.tallies import CountsStore

# The first three months form the baseline. March 2024 has no rows.
MONTHS = ["2023/10", "2023/11", "2023/12", "2024/01", "2024/02", "2024/04", "2024/05"]
MONTHLY_AGGREGATES = ("bands", "features", "ranking", "severity", "summary")


def make_panel(spark, *months: str) -> DataFrame:
    """Build a synthetic panel of about 30 customers per month, with some null scores and labels."""

    def hash_bucket(salt: str, num_buckets: int) -> str:
        return f"pmod(hash(customer_id, month, {literal(salt)}), {num_buckets})"

    month_starts = ", ".join(
        literal(day(f"{month}/01".replace("/", "-"))) for month in months
    )
    keys_df = spark.range(0, 36, 1, 1).selectExpr(
        "id customer_id", f"explode(array({month_starts})) month"
    )
    exprs = {
        name: hash_bucket(name, 50)
        for name in get_monitored_columns(POLICY)
        if name not in PANEL.keys
    }
    exprs |= {
        median: f"nullif({hash_bucket(median, 900)}, 0) / 100"
        for median in MEDIAN_COLUMNS
    }
    exprs |= {
        "integrated_score": f"nullif({hash_bucket('rank', 12)}, 0) / 12",
        "integrated_band": f"array({', '.join(map(literal, BANDS))}, NULL)[{hash_bucket('band', 4)}]",
        "bad_1m": f"nullif({hash_bucket('label', 3)}, 2)",
        "payment_term": hash_bucket("term", 4),
    }
    non_key_types = {
        name: dtype for name, dtype in PANEL.columns.items() if name not in PANEL.keys
    }
    cast_exprs = {
        name: f"CAST({exprs.get(name, 'NULL')} AS {dtype})"
        for name, dtype in non_key_types.items()
    }
    return with_columns(keys_df.filter(f"{hash_bucket('absent', 6)} > 0"), **cast_exprs)


def read_monitoring_tables(warehouse: Warehouse) -> list[list]:
    return [values(warehouse[spec].read()) for spec in MONITORING_TABLES]


def rebuild_monitoring_tables(panel: DataFrame, policy: Policy = POLICY) -> list[list]:
    warehouse = Warehouse.temporary(panel.sparkSession)
    rebuild_monitoring(materialize(panel), warehouse, policy)
    return read_monitoring_tables(warehouse)


def get_recomputed_aggregates(reports) -> dict[tuple[str, str], tuple[str, ...]]:
    """Return the aggregates a run added, recomputed or dropped, keyed by (period, action)."""
    recomputed = defaultdict(tuple)
    for aggregate_name, period, action in values(
        reports["recounts"].filter("action != 'kept'")
    ):
        recomputed[period, action] += (aggregate_name,)
    return recomputed


def rerun_and_verify_monitoring(warehouse: Warehouse, policy: Policy = POLICY) -> dict:
    """Run the job, assert all four tables match a rebuild, and return the recomputed aggregates."""
    reports, expected = run_concurrently(
        warehouse.spark,
        lambda: store_monitoring(warehouse, policy),
        lambda: rebuild_monitoring_tables(warehouse[PANEL].read(), policy),
    )
    assert read_monitoring_tables(warehouse) == expected
    return get_recomputed_aggregates(reports)


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("monitored")))
    merge_panel(make_panel(spark, *MONTHS), warehouse, POLICY)
    assert {action for _, action in rerun_and_verify_monitoring(warehouse)} == {"added"}
    return warehouse


@pytest.fixture
def monitored(first_run, warehouse) -> Warehouse:
    shutil.copytree(first_run.folder, warehouse.folder)
    return warehouse


def test_recomputes_only_aggregates_that_depend_on_changed_columns(spark, monitored):
    updated_df = with_columns(
        make_panel(spark, *MONTHS),
        bad_1m="IF(month = '2023-11-01', 1, bad_1m)",
        final_limit="IF(month = '2024-05-01', NULL, final_limit)",
        integrated_band=f"IF(month = '2024-02-01', {literal(BANDS[0])}, integrated_band)",
    )
    merge_panel(updated_df, monitored, POLICY)
    assert rerun_and_verify_monitoring(monitored) == {
        ("2023/11", "recounted"): ("bands", "features"),
        ("Train", "recounted"): ("ranking",),
        ("2024/02", "recounted"): ("bands", "summary", "transitions"),
        ("2024/04", "recounted"): ("transitions",),
        ("2024/05", "recounted"): ("summary",),
    }


def test_new_month_is_aggregated_without_reading_older_partitions(spark, monitored):
    merge_panel(make_panel(spark, "2024/06"), monitored, POLICY)
    expected = rebuild_monitoring_tables(monitored[PANEL].read())
    # Corrupt the files of all but the last two months so that reading any of them fails.
    files = Path(monitored.folder).glob("panel_*/load-*/month=*/*.parquet")
    historical_files = [file for file in files if file.parent.name < "month=2024-05"]
    for file in historical_files:
        file.write_bytes(b"spoiled")
    assert len(historical_files) == 12
    recomputed = get_recomputed_aggregates(store_monitoring(monitored, POLICY))
    assert recomputed == {("2024/06", "added"): (*MONTHLY_AGGREGATES, "transitions")}
    assert read_monitoring_tables(monitored) == expected


def test_recomputes_transitions_when_previous_month_is_added_or_dropped(
    spark, monitored
):
    score_expr = "IF(month = '2024-01-01', NULL, integrated_score)"
    updated_df = with_columns(
        make_panel(spark, "2024/01", "2024/03"), integrated_score=score_expr
    )
    merge_panel(updated_df, monitored, POLICY)
    assert rerun_and_verify_monitoring(monitored) == {
        ("2024/01", "dropped"): (*MONTHLY_AGGREGATES, "transitions"),
        ("2024/02", "recounted"): ("transitions",),
        ("2024/03", "added"): (*MONTHLY_AGGREGATES, "transitions"),
        ("2024/04", "recounted"): ("transitions",),
    }


@pytest.mark.parametrize(
    ("exposure", "months"),
    [("IF(exposure > 45, 999, exposure)", ["2023/10"]), ("exposure + 999", MONTHS)],
    ids=["edges stay", "edges move"],
)
def test_rebins_other_months_only_if_bin_edges_change(
    spark, monitored, exposure, months
):
    restated_df = with_columns(make_panel(spark, "2023/10"), exposure=exposure)
    monitored[PANEL].frozen.upsert(restated_df, POLICY.as_of)
    expected = {(month, "recounted"): ("features",) for month in months}
    assert rerun_and_verify_monitoring(monitored) == expected | {
        ("Train", "recounted"): ("bins",)
    }


def test_rule_change_forces_full_refresh_and_pooled_baseline_tracks_all_its_months(
    spark, monitored
):
    pooled_policy = POLICY.with_rules(monitoring={"pooled_baseline": True, "bins": 3})
    assert {
        action
        for _, action in get_recomputed_aggregates(
            store_monitoring(monitored, pooled_policy)
        )
    } == {"added"}
    updated_df = with_columns(
        make_panel(spark, "2023/10", "2024/05"), integrated_band=literal(BANDS[2])
    )
    merge_panel(updated_df, monitored, pooled_policy)
    recomputed = rerun_and_verify_monitoring(monitored, pooled_policy)
    transition_periods = {
        period
        for (period, _), aggregates in recomputed.items()
        if "transitions" in aggregates
    }
    assert transition_periods == {"2024/01", "2024/05"}


def test_failed_publish_keeps_previous_aggregates_and_noop_run_writes_none(
    spark, monitored, monkeypatch
):
    def failing_publish(*_):
        raise OSError("stopped")

    merge_panel(
        with_columns(make_panel(spark, "2024/05"), bad_1m="int(NULL)"),
        monitored,
        POLICY,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CountsStore, "publish", failing_publish)
        store_monitoring(monitored, POLICY)
    assert (monitored.tallies.latest()[0], len(monitored.tallies.unused_loads())) == (
        1,
        3,
    )
    assert rerun_and_verify_monitoring(monitored) == {
        ("2024/05", "recounted"): ("bands", "features", "ranking")
    }
    assert get_recomputed_aggregates(store_monitoring(monitored, POLICY)) == {}
    assert (monitored.tallies.latest()[0], len(monitored.tallies.unused_loads())) == (
        2,
        6,
    )


def test_empty_baseline_stores_nothing_and_baseline_only_panel_succeeds(
    spark, warehouse
):
    with pytest.raises(EmptyBaselineError):
        store_monitoring(warehouse, POLICY)
    assert warehouse.tallies.latest()[0] == 0
    merge_panel(make_panel(spark, "2023/12"), warehouse, POLICY)
    assert set(rerun_and_verify_monitoring(warehouse)) == {
        ("2023/12", "added"),
        ("Train", "added"),
    }


def test_cli_afresh_flag_forces_full_refresh(spark, monitored, first_run):
    argv = [
        "monitoring",
        "--output",
        monitored.folder,
        "--as-of",
        str(POLICY.as_of),
        "--afresh",
    ]
    reports = Commands(spark, build_parser().parse_args(argv)).monitoring()
    assert set(values(reports["recounts"], "action")) == {"added"}
    assert read_monitoring_tables(monitored) == read_monitoring_tables(first_run)
