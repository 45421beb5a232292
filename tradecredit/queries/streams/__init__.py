"""Streaming queries, each returning its table after the entire extract has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY
from tradecredit.runtime import materialize
from tradecredit.sources.warehouse import Warehouse
from tradecredit.streaming import views


def stream_latest_orders(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain the latest record for each order as new, corrected and late rows arrive."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    return views.live_orders(book, warehouse).catch_up()


def stream_invoice_matching(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain each invoice's customer and amounts as both orders and receivables arrive."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    return views.live_invoices(book, warehouse).catch_up()


def stream_realized_overdue(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain billed and overdue totals per customer and order month as receivables arrive."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    return views.live_receivables(book, warehouse).catch_up()


def stream_category_ceilings(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain each category's sliding-window volume and ceiling as orders arrive."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    return views.live_ceilings(book, warehouse).catch_up()


def stream_limit_usage(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Track incoming orders against each group's final monthly limit and flag breaches."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    decisions_df = book.final_decisions.select(
        "customer_id", "month", "group_id", "final_limit"
    )
    return views.build_limit_usage_view(
        book, warehouse, materialize(decisions_df)
    ).catch_up()
