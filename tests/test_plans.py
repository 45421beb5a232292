"""Tests for shuffles in the main query plans when the tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import POLICY, make_book, get_executed_plan, get_shuffle_keys
from tradecredit import CreditBook
from tradecredit.jobs.features import store_features
from tradecredit.jobs.labels import store_labels
from tradecredit.operators import categories
from tradecredit.operators.merges import merge_refresh

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def book(spark, data_folder) -> CreditBook:
    return CreditBook.open(spark, str(data_folder / "sf0.001"), POLICY)


def test_decisions_shuffle_once_by_customer_and_once_by_group(book, configure):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    shuffle_keys = get_shuffle_keys(book.final_decisions)
    assert shuffle_keys.count("group_id, month") == 1
    # One shuffle for the decisions, and one each for the ceilings and the feed joined to them.
    assert shuffle_keys.count("customer_id") == 3
    assert not re.search(
        r"Join \[customer_id#\d+L, month", get_executed_plan(book.final_decisions)
    )


def test_customers_are_not_shuffled_by_low_cardinality_category(book, configure):
    configure(BROADCAST_THRESHOLD_KEY, "100k")
    ceilings = categories.compute_group_ceilings(
        book.top_categories, book.category_limits, []
    )
    assert not [keys for keys in get_shuffle_keys(ceilings) if "top_category" in keys]


@pytest.mark.parametrize(
    "summarize", [categories.category_limits, categories.span_volume]
)
def test_orders_are_aggregated_before_exploding_by_month(book, summarize):
    plan = get_executed_plan(summarize(book.sold, *book.category_months, POLICY))
    assert "Expand" not in plan
    parts_above_scans = re.split(r"FileScan parquet \[order_id#", plan)[:-1]
    assert parts_above_scans
    assert all(
        part.rindex("Aggregate") > part.rfind("Generate") for part in parts_above_scans
    )


def test_book_sets_huge_method_limit_unless_already_configured(spark, configure):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    configure(conf_key, 20000)
    make_book(spark)
    assert spark.conf.get(conf_key) == "20000"
    spark.conf.unset(conf_key)
    make_book(spark)
    assert spark.conf.get(conf_key) == "8000"


def test_merge_refresh_uses_single_join(spark):
    df = spark.range(9).selectExpr("id", "id AS frozen", "id AS moving")
    assert (
        get_executed_plan(merge_refresh(df, df, ["id"], ["moving"])).count("Join") == 1
    )


def test_run_joins_installments_to_orders_once(book, warehouse, monkeypatch):
    plans = []

    def with_plan_capture(write):
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(get_executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    store_features(book, warehouse)
    store_labels(book, warehouse)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    assert sum("financial_position" in columns for columns in scans) == 1
    # Orders are scanned once for the join and once for the next run's change-detection markers.
    assert sum("confirmed_date" in columns for columns in scans) == 2
    assert (
        sum("financial_position" in plan and "confirmed_date" in plan for plan in plans)
        == 1
    )
