"""Tests for a second, incremental monthly run on a synthetic extract with late-arriving rows."""

import pytest

from tests.support import (
    POLICY,
    append_raw_file,
    make_billing_history,
    day,
    index_by_key,
    quote,
    values,
)
from tradecredit import CreditBook, Warehouse
from tradecredit.jobs import (
    categories,
    decisions,
    features,
    labels,
    monitoring,
    studies,
)
from tradecredit.jobs.chains import store_final_decisions
from tradecredit.operators import ledger
from tradecredit.queries import EARLIER_RUN
from tradecredit.sources import tables
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS
from tradecredit.sources.warehouse import merge_action

MONTH_EXPR = "date_format(month, 'yyyy-MM')"
CUSTOM_POLICY = POLICY.with_rules(
    categories={"first_month": day("2024-03-01"), "default_rate": 10}
)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> CreditBook:
    initial_orders = [
        (1, "2024-04", 1000, 0),
        (2, "2024-04", 500, 0),
        (1, "2024-05", 100, 0),
    ]
    initial_orders += [(1, "2024-06", 100, 0), (3, "2025-10", 70, 0)]
    late_orders = [
        (1, "2024-05", 900, 900),
        (1, "2024-06", 900, 900),
        (3, "2025-01", 50, 0),
    ]
    raw_rows = make_billing_history(initial_orders + late_orders)
    for row in (*raw_rows["sales_orders"], *raw_rows["installments"]):
        if row["order_id"] >= 1000 + len(initial_orders):
            row["loaded_at"] = "2026-01-01"
    # This order predates every lookback window, but its last payment still sets a payment term.
    raw_rows["sales_orders"].append(
        {"order_id": 1, "customer_id": 3, "opened_date": "2023-01-01"}
    )
    for due_date, paid_date in (
        ("2023-06-30", "2023-06-30"),
        ("2023-02-01", "2025-06-01"),
    ):
        installment = {
            "billing_date": "2023-01-01",
            "due_date": due_date,
            "paid_date": paid_date,
        }
        raw_rows["installments"].append(installment)
    may, june = ({"reference_month": f"2024-{month}-01"} for month in ("05", "06"))
    raw_rows |= {
        "fx_quotes": [quote("CLP", "900", "2020-01-01", "2030-01-01")],
        "party_links": [{"child_id": 2, "parent_id": 1}],
        "cross_market": [{**may, "domestic_id": 95, "credit_limit": 100}],
    }
    folder = tmp_path_factory.mktemp("late")
    granted = {"credit_limit": 9000, "domestic_limit": 10, "integrated_score": 0.9}
    earlier_feed = [
        {**may, **granted},
        {**june, **granted},
        {**june, **granted, "customer_id": 2},
    ]
    append_raw_file(spark, folder / "then", "cross_market", earlier_feed)
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(spark, folder, name, raw_rows.get(name, []))
    return CreditBook.open(spark, str(folder), CUSTOM_POLICY)


@pytest.fixture(scope="module")
def runs(spark, book, tmp_path_factory):
    """Return the warehouse after both runs, the first run's tables, and the second's reports."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("twice")))
    earlier_book = book.as_known_on(EARLIER_RUN, "then/cross_market")
    store_final_decisions(earlier_book, warehouse, labels.store_labels)
    monitoring.store_panel(warehouse, earlier_book.policy)
    first_run_dfs = {spec.name: warehouse[spec].read() for spec in tables.ALL_TABLES}
    features.store_features(book, warehouse)
    outcomes_df = categories.catch_up_categories(book, warehouse)["outcomes"]
    labels.store_labels(book, warehouse)
    last_load_df = decisions.store_decisions(book, warehouse)["last_load"]
    decisions.finalize_limits(book, warehouse)
    return (
        warehouse,
        first_run_dfs,
        {"outcomes": outcomes_df, "last_load": last_load_df},
    )


def test_updated_or_deleted_feed_rows_leave_no_stale_values(runs):
    warehouse, first_run_dfs, _ = runs
    columns = (MONTH_EXPR, "customer_id", "credit_limit", "domestic_id", "market_scope")
    predicate = "month < '2024-07-01' AND group_id = 1"
    assert set(values(first_run_dfs["decisions"].filter(predicate), "final_limit")) == {
        9000
    }
    decisions_df = warehouse[tables.DECISIONS].read().filter(predicate)
    assert values(decisions_df, *columns) == [
        ("2024-05", 1, 100, 95, "SHARED"),
        ("2024-05", 2, 1650, None, None),
        ("2024-06", 1, 1155, 95, "SHARED"),
        ("2024-06", 2, 1155, None, None),
    ]
    assert values(decisions_df, "final_limit") == [100, 1155, 1155, 1650]
    # Two months of clean payment history scale the 0.30 fallback score by 0.3333, one by 0.6667.
    assert values(decisions_df.filter("month(month) = 6"), "integrated_score") == [
        0.09999,
        0.20001,
    ]


def test_writes_only_pending_category_months_despite_empty_months_and_late_orders(runs):
    warehouse, first_run_dfs, reports = runs
    assert values(reports["outcomes"], MONTH_EXPR) == [
        "2025-12",
        *(f"2026-0{n}" for n in range(1, 6)),
    ]
    assert day("2025-02-01") not in values(first_run_dfs["category_limits"], "month")
    for spec in (tables.CATEGORY_LIMITS, tables.TOP_CATEGORIES):
        earlier_months_df = warehouse[spec].read().filter("month < '2025-12-01'")
        assert values(earlier_months_df) == values(first_run_dfs[spec.name])


def test_late_outcomes_update_exactly_the_last_24_vintages(runs):
    labels_df = (
        runs[0][tables.DEFAULT_LABELS].read(audited=True).filter("customer_id = 1")
    )
    actual = index_by_key(labels_df, MONTH_EXPR, "run_date", "bad_1m", "billed_1m")
    assert actual["2024-05"] == (EARLIER_RUN, 0, 100)
    assert actual["2024-06"] == (POLICY.as_of, 1, 1000)


def test_last_load_report_distinguishes_latest_from_previous_load(runs):
    columns = (
        "n_rows",
        "last_load_rows",
        "null_tax_ids",
        "with_final_limit",
        "with_domestic_id",
    )
    actual = index_by_key(
        runs[2]["last_load"],
        MONTH_EXPR,
        *columns,
        "decisions_updated",
        "labels_updated",
    )
    assert actual["2024-05"] == (2, 0, 0, 2, 2, EARLIER_RUN, EARLIER_RUN)
    assert actual["2025-11"] == (1, 0, 0, 1, 0, EARLIER_RUN, POLICY.as_of)
    assert actual["2025-12"] == (1, 1, 1, 0, 0, POLICY.as_of, POLICY.as_of)


def test_panel_merge_keeps_refreshes_and_inserts_rows(book, runs):
    warehouse = runs[0]
    monitoring.merge_panel(
        book.panel.filter("customer_id != 2"), warehouse, CUSTOM_POLICY
    )
    columns = (merge_action(POLICY.as_of), "total_amount", "credit_limit", "billed_12m")
    panel_df = warehouse[tables.PANEL].read(audited=True)
    actual = index_by_key(panel_df, f"concat(customer_id, ' ', {MONTH_EXPR})", *columns)
    assert actual["2 2024-06"] == ("kept", 500, 9000, 0)
    assert actual["1 2024-06"] == ("refreshed", 1100, 1650, 1000)
    assert actual["3 2025-12"][:2] == ("inserted", 120)


def test_incremental_run_joins_only_late_orders(runs):
    first_load, second_load = runs[0].ledger.latest().loads
    assert first_load.entries.light.count() == 12
    assert values(second_load.entries.light, "order_id") == sorted(
        [1005, 1006, 1007] * 2
    )


def test_incremental_run_aggregates_only_active_invoices(book, runs):
    since = day("2024-06-01")
    active_df = ledger.filter_invoices_active_since(
        runs[0].ledger.latest().entries, since
    )
    assert values(active_df, "order_id") == sorted([1, 1003, 1004, 1006, 1007] * 2)
    features_df = (
        runs[0][tables.FEATURES]
        .read()
        .filter("customer_id = 3 AND vintage = '2026-04-01'")
    )
    # Based on the old order's 180-day term and two invoices that were due immediately.
    assert values(features_df, "payment_term") == [2]


def test_explains_limit_change(runs):
    changes_df = studies.explain_limits(runs[0], CUSTOM_POLICY, 1, [day("2024-06-15")])[
        "changes"
    ]
    (actual,) = values(changes_df, *changes_df.columns[3:])
    assert actual == (100, 1155, 1055, -495, 0, 0, 1550, 0, "feed")
