"""Tests that monthly tables are joined, grouped and written with minimal shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import POLICY, make_billing_history, make_book, table, values
from tradecredit import Warehouse
from tradecredit.jobs.chains import store_final_decisions
from tradecredit.jobs.customer_files import store_customer_files
from tradecredit.jobs.labels import store_labels
from tradecredit.jobs.monitoring import store_panel
from tradecredit.jobs.overrides import store_limits_in_force
from tradecredit.operators import lanes
from tradecredit.operators.lanes import MonthPartitioner, join_by_customer_month

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_main_plan(df) -> str:
    """Return the physical plan's operators, root first, excluding subqueries."""

    def list_operators(node) -> list[str]:
        children = (node.children().apply(i) for i in range(node.children().size()))
        return [
            node.simpleString(99),
            *(operator for child in children for operator in list_operators(child)),
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return "\n".join(
        list_operators(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> dict[str, list[str]]:
    """Capture each table's write plans for an initial run with auto-broadcast joins disabled."""
    billing_history = make_billing_history(
        [(1, "2026-02", 100, 0), (2, "2026-03", 80, 40)]
    )
    book = make_book(spark, **billing_history, limit_overrides=[{"override_id": 1}])
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("lanes")))
    plans = {}
    original_write = DataFrameWriter.parquet
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.setdefault(path.split("/")[-2], []).append(get_main_plan(writer._df))
        original_write(writer, path)

    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
            store_final_decisions(book, warehouse, store_labels)
            store_panel(warehouse, POLICY)
            store_customer_files(warehouse, POLICY)
            store_limits_in_force(book, warehouse)
    finally:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)
    return plans


def is_shuffled_after(operator: str, plan: str) -> bool:
    """Return whether the plan shuffles between the last-executed ``operator`` and the write."""
    return bool(re.search(r"\bExchange ", plan[: plan.index(operator)]))


def test_partitions_are_balanced_and_bounded_with_skewed_months(spark, monkeypatch):
    monkeypatch.setattr(lanes, "_MOST_ROWS", 1000)
    month_expr = (
        "add_months(DATE '2025-01-01', int(IF(id < 9000, 0, id % 5 + 1))) AS month"
    )
    df = spark.range(10_000).selectExpr("id AS customer_id", month_expr)
    partitioned_df = MonthPartitioner(df).deal(df, "customer_id")
    partition_months_df = partitioned_df.selectExpr(
        "spark_partition_id() AS task", "month"
    )
    partition_sizes = values(partition_months_df.groupBy("task").count(), "count")
    assert (len(partition_sizes), sum(partition_sizes)) == (10, 10_000)
    assert 850 < partition_sizes[0] <= partition_sizes[-1] < 1150
    assert partition_months_df.distinct().count() == 9 + 5


@pytest.mark.parametrize("counted", ["true", "month = '2025-01-01'", "false"])
def test_copartitioned_join_matches_plain_join(spark, configure, counted):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    keys = [
        (customer_id, month)
        for customer_id in (None, -1, 1, 1, 2)
        for month in (None, "2025-01-01", "2025-02-01")
    ]
    left_df = table(spark, "customer_id bigint, month date", keys)
    right_df = table(
        spark, "customer_id int, month date, x int", [(*key, 7) for key in keys[:-1]]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lanes, "_MOST_ROWS", 2)
        joined_df = join_by_customer_month(
            left_df, right_df, MonthPartitioner(left_df.filter(counted))
        )
    assert values(joined_df, "customer_id", "month", "x") == values(
        join_by_customer_month(left_df, right_df)
    )


@pytest.mark.parametrize("half", ["panel_frozen", "panel_moving"])
def test_panel_write_has_no_shuffle_after_join(written, half):
    (plan,) = written[half]
    assert not is_shuffled_after("SortMergeJoin", plan)
    assert len(re.findall(r"\bExchange ", plan)) == 2


def test_customer_files_write_has_no_shuffle_after_join(written):
    (plan,) = written["customer_files"]
    assert not is_shuffled_after("SortMergeJoin", plan)
    assert not re.search(r"Exchange hashpartitioning\([^)]*shelf", plan)


def test_limits_in_force_write_has_no_shuffle_after_overrides_join(written):
    (plan,) = written["limits_in_force"]
    assert not is_shuffled_after("SortMergeJoin", plan)


def test_decisions_write_has_no_shuffle_after_group_window(written):
    export_plan, final_plan = written["decisions"]
    for plan in (export_plan, final_plan):
        assert not is_shuffled_after("Window", plan)
        assert not re.search(r"Exchange hashpartitioning\([^)]*_lane_of_", plan)


def test_features_are_not_shuffled_for_group_and_name_lookups(written):
    (plan,) = written["features"]
    assert "Exchange hashpartitioning(customer_id" not in plan
