"""Queries for realized overdue amounts and the default labels derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs.chains import replay_then_catch_up
from tradecredit.jobs.features import store_features
from tradecredit.jobs.labels import store_labels
from tradecredit.operators import labels, profiling, quality, rolls
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY, EARLIER_RUN
from tradecredit.sources.tables import DEFAULT_LABELS
from tradecredit.sources.warehouse import Warehouse


def realized_overdue(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return billed and realized overdue amounts per customer and order month."""
    totals_df = labels.realized_overdue(
        CreditBook.open(spark, folder, policy).ledger, policy
    )
    return totals_df.selectExpr(
        "customer_id", "order_month", "invoices", "billed", "overdue"
    )


def receivables_roll_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return amounts newly billed, paid or rolled into later arrears, per month and risk band."""
    book = CreditBook.open(spark, folder, policy)
    return rolls.roll_rates(
        rolls.compute_state_transitions(book.ledger, policy), book.scores
    )


def default_labels_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the features and labels jobs on an empty warehouse and return the stored labels."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_features(book, warehouse)
    store_labels(book, warehouse)
    return warehouse[DEFAULT_LABELS].read().drop("customer_name", "country")


def labels_lookback_refresh(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
) -> DataFrame:
    """Replay an earlier run, then update only the recent labels with late-arriving outcomes."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    earlier_book = book.as_known_on(earlier_run)
    replay_then_catch_up([store_features, store_labels], book, warehouse, earlier_book)
    labels_df = warehouse[DEFAULT_LABELS].read(audited=True)
    return labels_df.selectExpr(
        "customer_id", "month", "run_date", *labels.LABEL_COLUMNS
    )


def label_coverage(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count bad, good and unlabelled customers per month at the one- and six-month horizons."""
    return quality.compute_label_coverage(CreditBook.open(spark, folder, policy).labels)


def monthly_bad_rate(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the monthly default rate by customer count and by amount."""
    book = CreditBook.open(spark, folder, policy)
    return profiling.compute_monthly_bad_rate(
        book.labels, policy.monitoring.sample_since
    )
