"""Read-only analysis and audit jobs that build reports from the stored tables."""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_start
from tradecredit.functions.sql import all_of, literal, is_in, union_all
from tradecredit.jobs.reporting import Reports
from tradecredit.operators import (
    audit,
    discrimination,
    evidence,
    impact,
    quality,
    rolls,
)
from tradecredit.operators.ledger import filter_valid_entries
from tradecredit.operators.limit_changes import explain_changes
from tradecredit.plans.bivariate import BivariateStudy
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.runtime import materialize
from tradecredit.sources.extract import Extract
from tradecredit.sources.schemas import EXPECTED_KEYS
from tradecredit.sources.tables import DECISIONS, FEATURES
from tradecredit.sources.warehouse import Warehouse

# Variables included in a bivariate report by default.
DEFAULT_VARIABLES = (
    "band",
    "country",
    "adjusted_score",
    "overdue_pct",
    "months_billed",
    "months_defaulted",
    "history_weight",
    "exposure",
    "payment_term",
    "transacted",
)


def check_extract(extract: Extract) -> Reports:
    """Count the rows, missing keys and duplicate keys of every raw table that grows over time."""
    return Reports(
        key_health=lambda: union_all(
            quality.key_health(extract[table], table, keys)
            for table, keys in EXPECTED_KEYS.items()
        )
    )


def bivariate_report(study: BivariateStudy) -> Reports:
    """Report each variable's association with default and its stability, using shared bins."""
    return Reports(
        bins=lambda: study.bins.selectExpr(
            *evidence.BIN_DEFINITION_COLUMNS, "bin_label"
        ),
        contingency=lambda: study.evidence.selectExpr(*evidence.CONTINGENCY_COLUMNS),
        iv_ranking=lambda: study.ranking,
        bin_history=lambda: study.bin_history,
        psi_history=lambda: study.psi_history,
    )


def validate_model(sample: DataFrame, score: str, label: str, cutoff: date) -> Reports:
    """Report discrimination metrics and curves for the score, before ``cutoff`` and from it on."""
    ranked_df = discrimination.rank_folds(sample, score, label, cutoff)
    return Reports(
        performance=lambda: discrimination.evaluate_folds(ranked_df),
        curves=lambda: discrimination.compute_ranking_curves(ranked_df, ["fold"]),
    )


def cap_impact(
    decisions: DataFrame,
    top_categories: DataFrame,
    limits: DataFrame,
    month: date | None = None,
) -> Reports:
    """Report customers capped and credit removed by the category cap, for one ``month`` or all."""
    if month:
        decisions, top_categories, limits = (
            df.filter(f"month = {literal(month_start(month))}")
            for df in (decisions, top_categories, limits)
        )
    return Reports(
        overview=lambda: impact.summarize_caps(decisions),
        by_group=lambda: impact.summarize_caps_by_group(decisions),
        by_category=lambda: impact.summarize_caps_by_category(
            decisions, top_categories, limits
        ),
        by_band=lambda: impact.summarize_caps_by_band(decisions),
        capped_customers=lambda: impact.rank_reductions(
            impact.compute_reductions(decisions, top_categories, limits)
        ),
        uncategorized=lambda: impact.compute_uncategorized_exposure(
            decisions, top_categories
        ),
    )


def roll_rate_report(warehouse: Warehouse, policy: Policy) -> Reports:
    """Report roll rates of open ledger amounts between delinquency states, by month and band."""
    transitions = rolls.compute_state_transitions(
        filter_valid_entries(warehouse.ledger.latest().entries), policy
    )
    return Reports(
        roll_rates=lambda: rolls.roll_rates(transitions, warehouse[DECISIONS].read())
    )


def explain_limits(
    warehouse: Warehouse,
    policy: Policy,
    customer_id: int | None = None,
    months: Sequence[date] = (),
) -> Reports:
    """Explain changes in the stored final limits, optionally filtered by customer and months."""
    decisions, features = _read_customer_groups(warehouse, customer_id)
    filters = [
        "true" if customer_id is None else f"customer_id = {literal(customer_id)}"
    ]
    if months:
        compared_months = sorted(
            {month_start(month, offset) for month in months for offset in (-1, 0)}
        )
        decisions = decisions.filter(is_in("month", compared_months))
        features = features.filter(
            is_in("vintage", (month_start(month, -1) for month in compared_months))
        )
        filters.append(is_in("month", map(month_start, months)))
    return Reports(
        changes=lambda: explain_changes(decisions, features, policy).filter(
            all_of(filters)
        )
    )


def audit_limits(
    book: CreditBook,
    warehouse: Warehouse,
    customer_id: int | None = None,
    months: Sequence[date] = (),
) -> Reports:
    """Recompute the stored limits, optionally filtered by customer and decision ``months``.

    The monthly audit trail covers the vintages used for those months, or the latest two by default.
    """
    policy = book.policy
    vintages = sorted(month_start(month, -1) for month in months)
    customer_filter = (
        "true" if customer_id is None else f"customer_id = {literal(customer_id)}"
    )
    vintage_filter = is_in("vintage", vintages) if months else "true"
    month_filter = is_in("month", map(month_start, months)) if months else "true"
    trail_vintages = vintages or [
        month_start(policy.last_vintage, -1),
        policy.last_vintage,
    ]

    decisions, features = _read_customer_groups(warehouse, customer_id)
    decisions, features = decisions.filter(month_filter), features.filter(
        vintage_filter
    )
    audited_features = features.filter(
        all_of([customer_filter, is_in("vintage", trail_vintages)])
    )
    unbilled_df = book.unbilled.filter(customer_filter)

    @cache
    def get_customer_book() -> CreditBook:
        if customer_id is None:
            return book
        order_ids = (
            book.extract["sales_orders"].filter(customer_filter).select("order_id")
        )
        return book.of_orders(materialize(order_ids.distinct()))

    def get_ledger() -> DataFrame:
        return get_customer_book().ledger.filter(customer_filter)

    def get_installments() -> DataFrame:
        ranked_df = get_customer_book().ranked_ledger.filter(customer_filter)
        billed_df = materialize(
            audit.filter_billed_in_window(ranked_df, trail_vintages[-1], policy)
        )
        return audit.exposure_installments(
            billed_df, audited_features, trail_vintages[-1]
        )

    return Reports(
        limits=lambda: audit.audit_limits(decisions, features, policy).filter(
            customer_filter
        ),
        exposure_trail=lambda: audit.exposure_trail(
            get_ledger(), audited_features, policy
        ),
        exposure_installments=get_installments,
        unbilled_orders=lambda: unbilled_df.drop("usd_cents"),
        exposure_reconciliation=lambda: audit.reconcile_exposure(
            features.filter(customer_filter), get_ledger(), unbilled_df, policy
        ),
    )


def _read_customer_groups(
    warehouse: Warehouse, customer_id: int | None
) -> tuple[DataFrame, DataFrame]:
    """Read decisions and features for every group the customer has been in, or all if None.

    A limit depends on the customer's whole group and nothing else. A customer has one group per
    month, so few IDs are collected, and predicate pushdown lets Parquet skip the other groups.
    """
    decisions = warehouse[DECISIONS].read()
    features = warehouse[FEATURES].read()
    if customer_id is None:
        return decisions, features
    group_ids = (
        decisions.filter(f"customer_id = {literal(customer_id)}")
        .select("group_id")
        .distinct()
    )
    group_filter = is_in("group_id", (row.group_id for row in group_ids.collect()))
    return decisions.filter(group_filter), features.filter(group_filter)
