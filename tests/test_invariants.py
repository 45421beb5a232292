"""Tests for credit book invariants, including determinism and point-in-time correctness."""

import pytest

from tests.support import POLICY, values
from tradecredit import CreditBook
from tradecredit.functions.sql import with_columns
from tradecredit.sources.tables import PANEL


@pytest.fixture(scope="module")
def book(spark, data_folder) -> CreditBook:
    return CreditBook.open(spark, str(data_folder / "sf0.001"), POLICY)


@pytest.fixture(scope="module")
def panel(book) -> list[dict]:
    rows = values(book.panel, *PANEL.columns)
    return [dict(zip(PANEL.columns, row, strict=True)) for row in rows]


def test_results_are_independent_of_row_order_and_partitioning(book, panel, configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    extract = book.extract
    for name in (
        "sales_orders",
        "installments",
        "sales_channels",
        "fx_quotes",
        "cross_market",
    ):
        extract = extract.with_table(name, extract[name].repartition(5))
    repartitioned_rows = values(CreditBook(extract, POLICY).panel, *PANEL.columns)
    assert repartitioned_rows == [tuple(row.values()) for row in panel]


def test_score_ignores_payments_after_cutoff(book, panel):
    delayed_date_expr = "IF(paid_date > '2023-12-31' AND paid_date > due_date, paid_date + 90, paid_date)"
    installments_df = with_columns(
        book.extract["installments"], paid_date=delayed_date_expr
    )
    delayed_book = CreditBook(
        book.extract.with_table("installments", installments_df), POLICY
    )
    scores = values(delayed_book.scores, "customer_id", "vintage", "adjusted_score")
    changed_vintages = [
        vintage
        for (_, vintage, score), row in zip(scores, panel, strict=True)
        if score != row["adjusted_score"]
    ]
    assert min(changed_vintages).year == 2024


def test_cap_never_increases_limit_and_billed_amounts_are_monotonic_in_horizon(panel):
    for row in panel:
        if row["credit_limit"] is not None:
            assert row["final_limit"] <= row["credit_limit"]
        assert (
            row["billed_1m"]
            <= row["billed_3m"]
            <= row["billed_6m"]
            <= row["billed_12m"]
        )
        assert row["overdue_12m"] <= row["billed_12m"]
