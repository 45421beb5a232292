"""Queries for aging, severity, exposure, payment terms, risk scores and the features job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs.chains import replay_then_catch_up
from tradecredit.jobs.features import store_features
from tradecredit.operators import aging, orders, scoring, severity, sketches
from tradecredit.plans.book import CreditBook
from tradecredit.policy import SHARE_COLUMNS, Policy
from tradecredit.queries import DEFAULT_POLICY, EARLIER_RUN
from tradecredit.sources.tables import FEATURES, PORTFOLIO
from tradecredit.sources.warehouse import Warehouse


def pending_vintages(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the vintages an initial run would process, with cutoff and first included month."""
    return aging.pending_vintages(
        CreditBook.open(spark, folder, policy).ledger, None, policy
    )


def invoice_aging(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return month-end aging snapshots for the first year of each invoice."""
    return aging.compute_invoice_aging(
        CreditBook.open(spark, folder, policy).ranked_ledger, policy
    )


def monthly_aging(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return month-end aging snapshots for the first year of each customer's order months."""
    return aging.compute_monthly_aging(
        _build_activity_with_delays(spark, folder, policy), policy
    )


def severity_profile(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's delinquency frequency and severity in the year up to each vintage."""
    activity_df = _build_activity_with_delays(spark, folder, policy)
    return severity.build_customer_history(activity_df, policy).selectExpr(
        "customer_id",
        "vintage",
        "invoices",
        "total_amount",
        "overdue_amount",
        "overdue_pct",
        "worst_delay",
        "any_overdue",
        "months_billed",
        "months_defaulted",
        *SHARE_COLUMNS,
        "transacted",
    )


def portfolio_benchmark(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each vintage's benchmark severity per bucket and fallback score for new customers."""
    return severity.portfolio_benchmark(
        CreditBook.open(spark, folder, policy).history, policy
    )


def approx_severity_medians(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approximate severity medians, for portfolios too large to compute them exactly."""
    book = CreditBook.open(spark, folder, policy)
    activity_df = aging.aggregate_monthly_activity(book.ledger, book.unbilled, policy)
    return sketches.approx_severity_medians(
        severity.build_customer_history(activity_df, policy)
    )


def risk_scores(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's score and band for the month after each vintage."""
    return CreditBook.open(spark, folder, policy).scores.selectExpr(
        "customer_id",
        "month",
        "vintage",
        "score",
        "history_weight",
        "adjusted_score",
        "band",
    )


def unbilled_orders(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approved, uninvoiced orders in USD, with the vintages they contribute to."""
    return CreditBook.open(spark, folder, policy).unbilled.drop("usd_cents")


def unbilled_by_month(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approved, uninvoiced amounts per customer and approval month."""
    book = CreditBook.open(spark, folder, policy)
    return orders.aggregate_unbilled_by_month(book.unbilled).drop("unbilled_cents")


def reference_exposure(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return typical monthly exposure per customer from two years of billing and unbilled orders."""
    return CreditBook.open(spark, folder, policy).history.selectExpr(
        "customer_id",
        "vintage",
        "mean_billing",
        "mean_unbilled",
        "billing_only",
        "exposure",
    )


def payment_terms(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's typical agreed payment term, based on recently paid invoices."""
    return CreditBook.open(spark, folder, policy).history.selectExpr(
        "customer_id",
        "vintage",
        "term_invoices AS invoices",
        "mean_days",
        "payment_term",
    )


def customer_features_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the features job on an empty warehouse and return the stored features."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_features(book, warehouse)
    return warehouse[FEATURES].read()


def features_incremental_load(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
) -> DataFrame:
    """Replay an earlier run, then load incrementally; late data does not alter stored features."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    replay_then_catch_up(
        [store_features], book, warehouse, book.as_known_on(earlier_run)
    )
    features_df = warehouse[FEATURES].read(audited=True)
    return scoring.with_benchmark(features_df, warehouse[PORTFOLIO].read()).selectExpr(
        "customer_id",
        "vintage",
        "run_date",
        "total_amount",
        "overdue_amount",
        "months_billed",
        "score",
        "exposure",
        "exposure_local",
        "payment_term",
        "group_id",
        "portfolio_score",
    )


def _build_activity_with_delays(
    spark: SparkSession, folder: str, policy: Policy
) -> DataFrame:
    book = CreditBook.open(spark, folder, policy)
    return aging.aggregate_monthly_activity(
        book.ledger, book.unbilled, policy, with_delays=True
    )
