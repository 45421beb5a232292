"""Tests for group limits, the domestic market overlay, group ceilings and their quality checks."""

import pytest

from tests.support import (
    POLICY,
    make_billing_history,
    make_book,
    quote,
    make_raw_table,
    table,
    values,
)
from tradecredit.functions.sql import with_columns
from tradecredit.operators import audit, impact, limits, markets, quality
from tradecredit.operators.limit_changes import explain_changes
from tradecredit.runtime import materialize

FEBRUARY, MARCH = "2025-02-01", "2025-03-01"


@pytest.fixture(scope="module")
def members(spark):
    schema = (
        "customer_id bigint, group_id bigint, month date, exposure double, exposure_local double, "
        "payment_term double, adjusted_score double, band string"
    )
    rows = [
        (1, 1, FEBRUARY, 300, 3000, 2, 0.01, "1-LOW"),
        (2, 1, FEBRUARY, 100, 1000, 1.5, 0.35, "3-HIGH"),
        (3, 1, FEBRUARY, 0, 0, 1, 0.1, "2-MEDIUM"),
        (4, 4, FEBRUARY, 0.0005, 0, 1, 0.30, "2-MEDIUM"),
        (1, 1, MARCH, 300, 3000, 2, 0.02, "1-LOW"),
    ]
    return table(spark, schema, rows)


@pytest.fixture(scope="module")
def decisions(members):
    return materialize(limits.export_decisions(members, POLICY))


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        {"domestic_id": 90, "credit_limit": 1, "domestic_limit": 1},
        {
            "domestic_id": 91,
            "credit_limit": 820.00005,
            "credit_limit_local": 9,
            "domestic_limit": 100,
        },
        {
            "customer_id": 2,
            "credit_limit": 900,
            "credit_limit_local": 5,
            "domestic_limit": 1,
        },
        {"customer_id": 4, "integrated_score": 1.25, "domestic_limit": float("nan")},
        {"customer_id": 8},
    ]
    return make_raw_table(spark, "cross_market", rows * 2)


@pytest.fixture(scope="module")
def overlaid(decisions, feed):
    return materialize(markets.overlay_markets(decisions, feed))


@pytest.fixture(scope="module")
def capped(spark, overlaid):
    ceilings = table(
        spark,
        "customer_id bigint, month date, group_ceiling double",
        [(1, FEBRUARY, 500), (2, FEBRUARY, 500), (4, FEBRUARY, 7)],
    )
    quotes = make_book(spark, fx_quotes=[quote("CLP", "0,012", FEBRUARY, MARCH)]).quotes
    with_ceiling = limits.with_group_ceiling(overlaid, ceilings)
    return materialize(limits.apply_ceilings(with_ceiling, quotes, POLICY))


def test_group_limit_applies_to_every_member(members, decisions):
    group_limits = limits.compute_group_limits(members, POLICY)
    assert values(
        group_limits, "members", "multiplier", "credit_limit", "credit_limit_local"
    ) == [
        (1, 1.1, 0.0006, 0),
        (1, 1.2, 720, 7200),
        (3, 0.9, 720, 7200),
    ]
    assert values(decisions.filter("group_id = 1"), "credit_limit") == [720] * 4


def test_overlay_overwrites_even_with_nulls_and_propagates_to_group_members(overlaid):
    columns = (
        "credit_limit",
        "credit_limit_local",
        "domestic_id",
        "market_scope",
        "inherited",
    )
    assert values(
        overlaid, "month(month)", "customer_id", "integrated_score", *columns
    ) == [
        (2, 1, None, 820.0001, 9, 91, "SHARED", False),
        (2, 2, None, 900, 5, 90, "SHARED", False),
        (2, 3, 0.1, 900, 9, None, None, True),
        (2, 4, 1.25, None, None, 90, "SHARED", False),
        (3, 1, 0.02, 720, 7200, 91, "SHARED", False),
    ]


def test_overlay_is_idempotent(overlaid, feed):
    overlaid_twice = markets.overlay_markets(overlaid, feed)
    assert values(overlaid_twice, *overlaid.columns) == values(overlaid)


def test_final_limit_is_least_non_null_of_limit_and_ceiling(capped):
    assert values(
        capped, "month(month)", "customer_id", "final_limit", "final_limit_local"
    ) == [
        (2, 1, 500, 6),
        (2, 2, 500, 5),
        (2, 3, 900, 9),
        (2, 4, 7, 0.084),
        (3, 1, 720, 7200),
    ]


def test_cap_impact_counts_only_rows_with_both_limits(spark, capped):
    summary = impact.summarize_caps(capped)
    assert values(summary, "customers", "capped", "uncapped", "reduction_usd") == [
        (1, 0, 1, 0),
        (4, 2, 1, 720.0001),
    ]
    top_categories = table(
        spark,
        "customer_id bigint, month date, top_category string",
        [(1, FEBRUARY, None)],
    )
    category_limits = table(
        spark, "month date, category string, ceiling_usd double", []
    )
    ranked = impact.rank_reductions(
        impact.compute_reductions(capped, top_categories, category_limits)
    )
    actual = values(ranked, "reduction_rank", "customer_id", "reduction_usd")
    assert actual == [(1, 2, 400), (2, 1, 320)]
    uncategorized = impact.compute_uncategorized_exposure(capped, top_categories)
    assert values(uncategorized, "customers", "total_limit") == [(1, 720), (3, 1800)]


def test_domestic_score_is_used_only_above_share_threshold(spark, decisions):
    # These tax IDs are synthetic.
    tax_ids = table(
        spark, "customer_id bigint, tax_id string", [(1, "15K"), (2, "15K"), (3, "")]
    )
    base_row = {"domestic_score": 0.9, "domestic_limit": 1680}
    rows = [
        {**base_row, "tax_id": "1.5-k"},
        {
            **base_row,
            "tax_id": "15K",
            "domestic_id": 99,
            "domestic_score": float("nan"),
        },
        {**base_row, "tax_id": "15K", "reference_month": MARCH, "domestic_limit": 1681},
        {**base_row, "tax_id": "unknown", "customer_id": 3},
    ]
    combined = markets.combine_markets(
        decisions, tax_ids, make_raw_table(spark, "cross_market", rows), POLICY
    )
    assert values(
        combined, "customer_id", "combined_limit", "combined_score", "combined_band"
    ) == [
        (1, 2400, 0.01, "1-LOW"),
        (1, 2401, 0.9, "3-HIGH"),
        (2, 2400, 0.35, "3-HIGH"),
    ]


def test_audit_classifies_every_stored_limit(members, overlaid):
    features = with_columns(members, vintage="add_months(month, -1)")
    findings = audit.audit_limits(overlaid, features, POLICY)
    assert values(findings, "month(month)", "customer_id", "difference", "finding") == [
        (2, 1, 0.0001, "match"),
        (2, 2, 179, "feed"),
        (2, 3, 180, "inherited"),
        (2, 4, None, "no_limit"),
        (3, 1, 0, "match"),
    ]


def test_reconciliation_reports_residual_for_tampered_exposure(spark):
    tables = make_billing_history([(1, "2026-03", 100, 0), (1, "2026-04", 200, 0)])
    unbilled_order = {
        "order_id": None,
        "invoice_date": None,
        "approved_date": "2026-04-02",
    }
    tables["sales_orders"].append({**unbilled_order, "amount": -0.5})
    book = make_book(spark, **tables)
    tampered = with_columns(
        book.history, exposure="IF(month(vintage) = 3, 90, exposure)"
    )
    reconciled = audit.reconcile_exposure(tampered, book.ledger, book.unbilled, POLICY)
    assert values(
        reconciled, "month(vintage)", "unbilled_detail", "billing_gap", "residual"
    ) == [
        (3, [], -10, 10),
        (4, ["2026-04=-0.50"], -0.5, 0),
    ]


def test_integration_checks_count_inconsistencies(capped, feed):
    corrupted = with_columns(
        capped, market_scope="IF(customer_id = 2, NULL, market_scope)"
    )
    (february,) = (
        quality.check_integration(corrupted, feed).filter("month(month) = 2").collect()
    )
    assert (
        february.overlaid_rows,
        february.overlaid_groups,
        february.inherited_rows,
    ) == (2, 1, 1)
    assert february.scope_mismatches == 1
    assert (february.null_scores, february.scores_out_of_range) == (2, 1)
    assert (february.feed_rows, february.unmatched_feed_rows) == (10, 2)


def test_decision_checks_detect_duplicate_keys_and_missing_features(members, decisions):
    with_duplicates = with_columns(
        decisions.union(decisions.filter("customer_id = 2")), tax_id="string(NULL)"
    )
    features = with_columns(
        members.filter("month(month) = 2"), vintage="add_months(month, -1)"
    )
    checks = quality.check_decisions(with_duplicates, features)
    assert values(
        checks, "n_rows", "duplicate_keys", "feature_rows", "zero_exposures"
    ) == [
        (1, 0, 0, 0),
        (5, 1, 4, 1),
    ]
    health = quality.check_table_health(
        with_duplicates, "decisions", ["customer_id", "month"], "month"
    )
    assert values(health, "n_rows", "months", "customers", "duplicate_keys") == [
        (6, 2, 4, 1)
    ]


def test_limit_change_is_attributed_to_each_factor(spark):
    schema = (
        "month date, exposure double, payment_term double, adjusted_score double, "
        "credit_limit double, final_limit double"
    )
    rows = [
        ("2025-01-01", 100, 1, 0.0, 120, 120),
        ("2025-02-01", 200, 2, 0.5, 400, 160),
        ("2025-03-01", 200, 2, 0.5, None, None),
        ("2025-05-01", 900, 1, 0.0, 1080, 1080),
    ]
    constant_columns = {"customer_id": "1L", "group_id": "1L", "exposure_local": "0D"}
    stored = with_columns(table(spark, schema, rows), **constant_columns)
    changes = explain_changes(
        stored, with_columns(stored, vintage="add_months(month, -1)"), POLICY
    )
    assert values(changes, "month(month)", *changes.columns[5:]) == [
        (2, 40, 120, 240, -120, 40, -240, "term"),
        (3, None, 0, 0, 0, None, None, "none"),
    ]
