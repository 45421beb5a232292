"""Data quality checks on the extract and stored tables, and limit and exposure reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.months import month_start
from tradecredit.jobs import studies
from tradecredit.jobs.chains import replay_then_catch_up, store_final_decisions
from tradecredit.jobs.decisions import last_load, store_decisions
from tradecredit.jobs.features import store_features
from tradecredit.jobs.labels import store_labels
from tradecredit.operators import audit, quality, severity
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY, EARLIER_FEED, EARLIER_RUN
from tradecredit.runtime import run_concurrently, materialize
from tradecredit.sources.extract import Extract
from tradecredit.sources.warehouse import Warehouse


def input_key_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, missing keys and duplicate keys in each raw table that grows over time."""
    return studies.check_extract(Extract(spark, folder))["key_health"]


def zero_exposures(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count scored customers with zero exposure, per vintage and overall."""
    return quality.zero_exposures(CreditBook.open(spark, folder, policy).history)


def decision_checks(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check stored decisions against stored features: row counts, gaps and band mix per month."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_features(book, warehouse)
    return store_decisions(book, warehouse)["checks"]


def last_load_checks(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
    earlier_feed: str = EARLIER_FEED,
) -> DataFrame:
    """Replay an earlier run, then check the current load of decisions before overlay and cap."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    earlier_book = book.as_known_on(earlier_run, earlier_feed)
    current_jobs = [store_features, store_decisions, store_labels]
    replay_then_catch_up(
        [store_final_decisions, store_labels],
        book,
        warehouse,
        earlier_book,
        current_jobs,
    )
    return last_load(warehouse)()


def feed_reach(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report how many decisions and customers the domestic market feed will affect, and when."""
    book = CreditBook.open(spark, folder, policy)
    return quality.feed_reach(book.labels, book.extract["cross_market"])


def integration_checks(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check each month's overlay and cap for coverage and consistency with the feed."""
    book = CreditBook.open(spark, folder, policy)
    return quality.check_integration(book.final_decisions, book.extract["cross_market"])


def limit_audit_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute every stored limit from the stored features and explain any differences."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_final_decisions(book, warehouse)
    return studies.audit_limits(book, warehouse)["limits"]


def exposure_trail(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the billing audit trail for each customer's exposure in the two latest vintages."""
    book = CreditBook.open(spark, folder, policy)
    history_df = severity.build_customer_history(
        book.activity, policy, month_start(policy.last_vintage, -1)
    )
    return audit.exposure_trail(book.ledger, history_df, policy)


def exposure_installments(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the installments that make up each customer's latest exposure."""
    book = CreditBook.open(spark, folder, policy)
    vintage = policy.last_vintage
    billed_df, history_df = run_concurrently(
        spark,
        lambda: materialize(
            audit.filter_billed_in_window(book.ranked_ledger, vintage, policy)
        ),
        lambda: severity.build_customer_history(book.activity, policy, vintage),
    )
    return audit.exposure_installments(billed_df, history_df, vintage)


def exposure_reconciliation(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each exposure with an independent calculation from billing and unbilled orders."""
    book = CreditBook.open(spark, folder, policy)
    return audit.reconcile_exposure(book.history, book.ledger, book.unbilled, policy)
