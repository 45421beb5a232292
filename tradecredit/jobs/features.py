"""Store each customer's point-in-time features and the portfolio benchmark."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_range, month_start
from tradecredit.jobs.reporting import Reports, health
from tradecredit.operators import aging, ledger, quality, scoring, severity
from tradecredit.plans.book import CreditBook
from tradecredit.plans.ledger_pass import LedgerPass
from tradecredit.runtime import run_concurrently, materialize
from tradecredit.sources.tables import FEATURES, PORTFOLIO
from tradecredit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUTS = (
    "sales_orders",
    "installments",
    "order_due_dates",
    "payment_methods",
    "fx_quotes",
    "party_links",
    "sales_channels",
)


def first_pending_vintage(warehouse: Warehouse) -> date | None:
    """Return the month after the latest stored vintage, or None if the table is empty."""
    stored_vintages = warehouse[FEATURES].months()
    return month_start(stored_vintages[-1], 1) if stored_vintages else None


def store_features(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Append the vintages that have ended since the last run. Stored vintages are not updated."""
    features = warehouse[FEATURES]
    features.create()
    warehouse[PORTFOLIO].create()
    since = first_pending_vintage(warehouse)
    if since and since > book.policy.last_vintage:
        log.info("features: no vintage is pending")
    else:
        _store_vintages(book, warehouse, since)

    def get_pending_vintages() -> DataFrame:
        entries_df = ledger.filter_valid_entries(warehouse.ledger.latest().entries)
        return aging.pending_vintages(entries_df, since, book.policy)

    return Reports(
        pending_vintages=get_pending_vintages,
        health=health(warehouse, FEATURES, PORTFOLIO),
        zero_exposures=lambda: quality.zero_exposures(features.read()).orderBy(
            "vintage"
        ),
    )


def _store_vintages(book: CreditBook, warehouse: Warehouse, since: date | None) -> None:
    policy = book.policy
    ledger_pass = LedgerPass.of(book, warehouse.ledger)
    vintages = month_range(since, policy.last_vintage) if since else None
    first_month = (
        severity.get_lookback_start_month(since, policy) if since else date.min
    )
    activity_df, identities_df = run_concurrently(
        book.spark,
        lambda: ledger_pass.activity_since(first_month),
        lambda: ledger_pass.identities,
    )
    history_df = severity.build_customer_history(activity_df, policy, since).select(
        *severity.FEATURE_COLUMNS
    )
    # Join groups and names while the history is still partitioned by customer, to avoid reshuffling it.
    limit_inputs_df = scoring.with_limit_inputs(
        history_df, book.owners, book.quotes, policy
    )
    enriched_df = materialize(
        limit_inputs_df.join(identities_df, "customer_id", "left")
    )
    warehouse[PORTFOLIO].upsert(
        severity.portfolio_benchmark(enriched_df, policy), policy.as_of, vintages
    )
    benchmarked_df = scoring.with_benchmark(enriched_df, warehouse[PORTFOLIO].read())
    # The features table is the job's high-water mark, so it is written last.
    warehouse[FEATURES].insert(
        scoring.with_customer_score(benchmarked_df, policy), policy.as_of, vintages
    )
