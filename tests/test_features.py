"""Tests for aging, severity, exposure, payment terms, scores and labels with hand-computed cases."""

from datetime import timedelta

import pytest

from tests.support import (
    POLICY,
    make_billing_history,
    make_book,
    day,
    index_by_key,
    table,
    values,
)
from tradecredit.operators import aging, labels, severity
from tradecredit.policy import FRACTION_COLUMNS, MEDIAN_COLUMNS, SHARE_COLUMNS

MARCH_FILTER = "vintage = '2025-03-01'"
PORTFOLIO = [
    (1, "2025-01", 1000, 150),
    (1, "2025-02", 1000, 0),
    (1, "2025-03", 1000, 250),
    (2, "2025-03", 400, 100),
    (3, "2025-02", 500, 400),
    (3, "2025-03", 500, 0),
    (4, "2025-03", 200, 120),
    *((5, f"2025-0{month}", 300, 0) for month in (1, 2, 3)),
]


def test_scores_blend_customer_history_with_portfolio_benchmark(spark):
    book = make_book(spark, **make_billing_history(PORTFOLIO))
    benchmark = values(
        book.benchmark.filter(MARCH_FILTER),
        *MEDIAN_COLUMNS,
        *FRACTION_COLUMNS,
        "portfolio_score",
    )
    assert benchmark == [(13.33, 25, 40, 60, 19.998, 39.998, 0, 40, 0.3667)]
    columns = (*SHARE_COLUMNS, "score", "history_weight", "adjusted_score", "band")
    assert index_by_key(
        book.scores.filter("month = '2025-04-01'"), "customer_id", *columns
    ) == {
        1: (33.33, 33.33, 0, 0, 0.127754, 1, 0.127754, "2-MEDIUM"),
        2: (0, 100, 0, 0, 0.25, 0.3333, 0.327804, "3-HIGH"),
        3: (0, 0, 0, 50, 0.30, 0.6667, 0.322231, "3-HIGH"),
        4: (0, 0, 0, 100, 0.60, 0.3333, 0.444459, "3-HIGH"),
        5: (0, 0, 0, 0, 0, 1, 0, "1-LOW"),
    }


def test_portfolio_score_uses_fallback_when_bucket_is_empty(spark):
    monthly_billing = [row for row in PORTFOLIO if row[0] != 3] + [
        (6, "2020-01", 100, 0)
    ]
    book = make_book(spark, **make_billing_history(monthly_billing))
    assert values(
        book.benchmark.filter(MARCH_FILTER), "median_30", "portfolio_score"
    ) == [(None, 0.30)]
    no_benchmark_df = book.scores.filter("vintage = '2020-01-01'")
    assert values(no_benchmark_df, "portfolio_score", "adjusted_score") == [
        (None, 0.20001)
    ]


def test_handles_extreme_amounts(spark):
    near_zero_total = (1, "2025-03", 0.01, 3e8)
    huge_total = (2, "2025-03", 9e15, 2e15)
    book = make_book(spark, **make_billing_history([near_zero_total, huge_total]))
    decisions_df = book.final_decisions.filter(MARCH_FILTER)
    assert index_by_key(
        decisions_df, "customer_id", "overdue_pct", "adjusted_score", "credit_limit"
    ) == {
        1: pytest.approx((3e12, 3e10 * 0.3333, 3e8 * 0.9)),
        2: pytest.approx((22.22, 0.274069, 9e15 * 1.1)),
    }


def test_invoice_aging_is_computed_as_of_each_month_end(spark):
    installments = [
        {"amount": 1, "due_date": "2025-01-20", "paid_date": "2025-01-17"},
        {"amount": 10, "due_date": "2025-01-24", "paid_date": "2025-02-01"},
        {"amount": 100, "due_date": "2025-02-10", "paid_date": "2025-02-17"},
        {"amount": 1000, "due_date": "2025-03-23", "paid_date": None},
        {"amount": 10000, "due_date": None, "paid_date": None},
    ]
    book = make_book(spark, sales_orders=[{}], installments=installments)
    aging_df = aging.compute_invoice_aging(book.ranked_ledger, POLICY)
    actual = values(
        aging_df,
        "vintage",
        "total_amount",
        "overdue_amount",
        "first_delay",
        "other_delay",
    )
    assert actual[:3] == [
        (day("2025-01-01"), 11111, 0, -3, 7),
        (day("2025-02-01"), 11111, 10, -3, 8),
        (day("2025-03-01"), 11111, 1010, -3, 8),
    ]
    assert (len(actual), actual[-1][0]) == (12, day("2025-12-01"))


@pytest.fixture(scope="module")
def history(spark):
    """History rows keyed by (customer ID, vintage month), with one customer per edge case."""
    tables = make_billing_history(
        [
            (1, "2025-01", 100, 0),
            (1, "2025-02", 1000, 100),
            (1, "2025-04", 1000, 100.01),
            (2, "2025-03", 1000, 99.96),
            (3, "2025-02", -50, 0),
            (3, "2025-03", 0.01, 500),
            (4, "2023-02", 900, 0),
            (4, "2023-03", 100, 0),
            *((customer_id, "2025-01", 200, 0) for customer_id in (4, 5)),
            *((customer_id, "2025-02", 300, 0) for customer_id in (4, 5)),
        ]
    )
    orders = tables["sales_orders"]
    installments = tables["installments"]
    for customer_id in (4, 5):
        for approved_date, amount in (("2024-06-01", 50), ("2025-03-31", 150)):
            unbilled_order = {
                "order_id": None,
                "invoice_date": None,
                "approved_date": approved_date,
            }
            orders.append(
                {**unbilled_order, "customer_id": customer_id, "amount": amount}
            )
    installments[-1]["destination_country"] = "ZELMARA"
    installments[-2]["destination_country"] = "ASKELUND"

    terms = [
        (6, 30, "2025-01"),
        (7, 45, "2025-01"),
        (8, 149, "2023-02"),
        (9, 150, "2025-01"),
    ]
    terms += [(7, 100, "2025-02"), (8, 40, "2023-01")]
    for order_id, (customer_id, term_days, paid_month) in enumerate(terms):
        orders.append({"order_id": order_id, "customer_id": customer_id})
        due_date = day(f"{paid_month}-28")
        dates = {
            "billing_date": due_date - timedelta(term_days),
            "due_date": due_date,
            "paid_date": due_date,
        }
        installments.append({"order_id": order_id, **dates})
    rows = make_book(spark, **tables).history.collect()
    return {(row.customer_id, f"{row.vintage:%Y-%m}"): row for row in rows}


def test_history_window_covers_twelve_months(history):
    assert [month for customer_id, month in sorted(history) if customer_id == 2][
        ::11
    ] == [
        "2025-03",
        "2026-02",
    ]
    assert (history[2, "2025-03"].transacted, history[2, "2025-04"].transacted) == (
        1,
        0,
    )
    assert (2, "2026-03") not in history


def test_exactly_ten_percent_overdue_counts_as_defaulted_month_but_good_label(history):
    assert history[1, "2025-02"].months_defaulted == 1
    january = history[1, "2025-01"]
    assert (january.bad_1m, january.overdue_ratio_1m) == (0, 0.1)
    assert (january.bad_3m, january.overdue_ratio_3m, january.billed_3m) == (
        1,
        0.1,
        2000,
    )


def test_label_is_null_without_billing_in_horizon(history):
    february = history[1, "2025-02"]
    assert (february.bad_1m, february.billed_1m, february.overdue_ratio_1m) == (
        None,
        0,
        None,
    )


def test_bucketing_uses_rounded_pct_for_months_and_unrounded_for_customers(history):
    row = history[2, "2025-03"]
    assert (row.overdue_pct, row.share_10, row.bucket) == (10, 100, None)


def test_excludes_months_with_non_positive_total(history):
    row = history[3, "2025-03"]
    assert (row.months_billed, row.total_amount, row.overdue_pct) == (
        1,
        0.01,
        5_000_000,
    )
    assert (3, "2025-02") not in history


def test_exposure_sums_mean_billing_and_mean_unbilled_over_25_months(history):
    row = history[4, "2025-03"]
    assert (row.mean_billing, row.mean_unbilled, row.exposure) == (200, 100, 300)


def test_exposure_excludes_unbilled_orders_for_billing_only_country(history):
    row = history[5, "2025-03"]
    assert (row.billing_only, row.mean_unbilled, row.exposure) == (True, 100, 250)


def test_payment_terms_use_invoices_paid_2_to_25_months_ago(history):
    rows = [history[customer_id, "2025-03"] for customer_id in (6, 7, 8, 9, 2)]
    assert [row.mean_days for row in rows] == [30, 45, 149, 150, None]
    assert [row.payment_term for row in rows] == [1, 1.5, 4.9667, 1, 1]


def test_incremental_history_matches_filtered_full_history(spark):
    monthly_billing = [
        (1, f"{year}-{month:02}", year, month)
        for year in (2022, 2024)
        for month in (2, 9)
    ]
    book = make_book(spark, **make_billing_history(monthly_billing))
    incremental_df = severity.build_customer_history(
        book.activity, POLICY, since=day("2024-09-01")
    )
    assert (
        values(incremental_df)
        == values(book.history.filter("vintage >= '2024-09-01'"))
        != []
    )


def test_pending_vintages_end_before_run_month(spark):
    ledger_df = table(spark, "order_month date", [("2026-03-01",), (None,)])
    assert values(aging.pending_vintages(ledger_df, None, POLICY)) == [
        (day("2026-03-01"), day("2026-03-31"), day("2025-04-01")),
        (day("2026-04-01"), day("2026-04-30"), day("2025-05-01")),
    ]
    assert values(aging.pending_vintages(ledger_df, day("2026-05-01"), POLICY)) == []


def test_immature_labels_are_masked_with_null(spark):
    schema = "month date, bad_1m int, bad_3m int, bad_6m int, bad_9m int, bad_12m int"
    masked_df = labels.mask_immature_labels(
        table(spark, schema, [("2026-02-01", 1, 0, 1, 1, 1)]), POLICY
    )
    assert values(masked_df.drop("month")) == [(1, 0, None, None, None)]
