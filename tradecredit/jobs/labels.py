"""Store labels that record whether each scored customer later defaulted."""

from datetime import date

from tradecredit.functions.months import month_start
from tradecredit.functions.sql import literal
from tradecredit.jobs import ledger
from tradecredit.jobs.reporting import Reports, check_upstream, health
from tradecredit.operators.labels import default_labels
from tradecredit.operators.quality import compute_label_coverage
from tradecredit.plans.book import CreditBook
from tradecredit.plans.ledger_pass import LedgerPass
from tradecredit.policy import Policy
from tradecredit.sources.tables import DEFAULT_LABELS, FEATURES
from tradecredit.sources.warehouse import Warehouse

INPUTS = ledger.INPUTS


def first_vintage_to_label(warehouse: Warehouse, policy: Policy) -> date:
    """Return the first vintage to process, covering both recent and unlabeled vintages.

    Recent labels are recomputed because late payments can still change them.
    """
    labeled_months = warehouse[DEFAULT_LABELS].months()
    if not labeled_months:
        return date.min
    relabel_start = month_start(policy.as_of, -policy.labels.relabel_months)
    return min(relabel_start, month_start(labeled_months[-1], -1))


def store_labels(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Label the stored vintages from ``first_vintage_to_label`` on; older labels do not change."""
    labels = warehouse[DEFAULT_LABELS]
    upstream = check_upstream("labels", warehouse, FEATURES)
    labels.create()
    since = first_vintage_to_label(warehouse, book.policy)
    months = [
        month_start(vintage, 1)
        for vintage in warehouse[FEATURES].months()
        if vintage >= since
    ]
    if months:
        features_df = warehouse[FEATURES].read().filter(f"vintage >= {literal(since)}")
        scored_df = features_df.select(
            "customer_id", "vintage", "customer_name", "country"
        )
        activity_df = LedgerPass.of(book, warehouse.ledger).activity_since(months[0])
        labels.upsert(
            default_labels(scored_df, activity_df, book.policy),
            book.policy.as_of,
            months,
        )
    return Reports(
        upstream=upstream,
        health=health(warehouse, DEFAULT_LABELS),
        coverage=lambda: compute_label_coverage(labels.read()),
    )
