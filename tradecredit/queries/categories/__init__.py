"""Queries for product categories, category ceilings, and the jobs that persist them."""

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs.categories import (
    backfill_categories,
    check_spans,
    store_categories,
)
from tradecredit.operators import categories, sketches
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY
from tradecredit.sources.tables import CATEGORY_LIMITS
from tradecredit.sources.warehouse import Warehouse


def categorized_orders(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return invoiced orders with their category, converted to USD at the invoice-date rate."""
    return CreditBook.open(spark, folder, policy).sold.selectExpr(
        "order_id",
        "customer_id",
        "opened_date",
        "invoice_date",
        "order_type",
        "category",
        "currency",
        "amount",
        "amount_usd",
        "fx_missing",
    )


def unmapped_order_types(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the row count and value of each order type with no category in the policy."""
    return categories.find_unmapped_types(
        CreditBook.open(spark, folder, policy).sold, policy
    )


def top_categories(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's most purchased category in the two years before each month."""
    return CreditBook.open(spark, folder, policy).top_categories


def group_ceilings(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's own ceiling and the maximum ceiling in its group."""
    book = CreditBook.open(spark, folder, policy)
    return categories.compute_group_ceilings(
        book.top_categories, book.category_limits, book.heavy_groups
    )


def category_window_volume(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize each month's ceiling window: days, sales, and rows with no category or FX rate."""
    book = CreditBook.open(spark, folder, policy)
    return categories.span_volume(book.sold, *book.category_months, policy)


def approx_category_reach(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approximate distinct order and customer counts per category and trailing window."""
    book = CreditBook.open(spark, folder, policy)
    return sketches.approx_category_reach(book.sold, *book.category_months, policy)


def category_limits_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the monthly category job on an empty warehouse and return the stored ceilings."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_categories(book, warehouse)
    return warehouse[CATEGORY_LIMITS].read()


def category_backfill_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backfill every month that has ceilings under the policy, and return the stored ceilings."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    backfill_categories(book, warehouse, *book.category_months)
    return warehouse[CATEGORY_LIMITS].read()


def category_span_checks(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backfill, then validate both windows of each month against the orders and stored rows."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    backfill_categories(book, warehouse, *book.category_months)
    return check_spans(book, warehouse, *book.category_months)
