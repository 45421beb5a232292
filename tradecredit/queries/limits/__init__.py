"""Queries for credit limits, from export decision to final cap, and for the cap's impact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs.chains import store_final_decisions
from tradecredit.jobs.customer_files import store_customer_files
from tradecredit.jobs.decisions import store_decisions
from tradecredit.jobs.features import store_features
from tradecredit.jobs.overrides import store_limits_in_force
from tradecredit.jobs.reporting import Reports
from tradecredit.jobs.studies import cap_impact, explain_limits
from tradecredit.operators import impact, limits, markets
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY, EARLIER_FEED, EARLIER_RUN
from tradecredit.sources.tables import DECISIONS, LIMITS_IN_FORCE
from tradecredit.sources.warehouse import Warehouse

_EXPORT_COLUMNS = ("group_id", "adjusted_score", "band")
_OVERLAY_COLUMNS = (
    *("integrated_score", "integrated_band", "credit_limit", "credit_limit_local"),
    *(
        "domestic_score",
        "domestic_limit",
        "domestic_limit_local",
        "domestic_id",
        "market_scope",
    ),
)
_FINAL_LIMIT_COLUMNS = ("final_limit", "final_limit_local")


def group_limits(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each group's monthly limit from exposure, longest payment term and worst score."""
    return limits.compute_group_limits(
        CreditBook.open(spark, folder, policy).members, policy
    )


def combine_markets(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a combined score and limit for customers whose tax ID is scored in both markets."""
    book = CreditBook.open(spark, folder, policy)
    feed_df = book.extract["cross_market"]
    return markets.combine_markets(book.export_decisions, book.tax_ids, feed_df, policy)


def market_overlay(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the decisions with the domestic market overlay applied."""
    overlaid_df = CreditBook.open(spark, folder, policy).overlaid_decisions
    return overlaid_df.select(
        "customer_id", "month", "group_id", *_OVERLAY_COLUMNS, "inherited"
    )


def credit_decisions_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the features and decisions jobs and return the stored export decisions."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_features(book, warehouse)
    store_decisions(book, warehouse)
    return warehouse[DECISIONS].read().drop(*DECISIONS.incidental)


def final_limits_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the pipeline through the overlay and cap steps and return the stored decisions."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_final_decisions(book, warehouse)
    return (
        warehouse[DECISIONS]
        .read()
        .select(
            "customer_id",
            "month",
            *_EXPORT_COLUMNS,
            *_OVERLAY_COLUMNS,
            *_FINAL_LIMIT_COLUMNS
        )
    )


def decisions_incremental_load(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
    earlier_feed: str = EARLIER_FEED,
) -> DataFrame:
    """Load decisions on two dates, preserving export values and replacing the earlier overlay."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    earlier_book = book.as_known_on(earlier_run, earlier_feed)
    join_keys = ["customer_id", "month"]
    store_final_decisions(earlier_book, warehouse)
    first_run_df = (
        warehouse[DECISIONS]
        .read()
        .selectExpr(
            *join_keys,
            "final_limit AS first_final_limit",
            "domestic_id AS first_domestic_id"
        )
    )
    store_final_decisions(book, warehouse)
    decisions_df = (
        warehouse[DECISIONS]
        .read(audited=True)
        .selectExpr(
            *join_keys,
            "first_run_date AS run_date",
            *_EXPORT_COLUMNS,
            "export_limit",
            *_OVERLAY_COLUMNS,
            *_FINAL_LIMIT_COLUMNS
        )
    )
    return decisions_df.join(first_run_df, join_keys, "left")


def limit_change_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Attribute changes in stored final limits to exposure, payment term, risk, feed or ceiling."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_final_decisions(book, warehouse)
    return explain_limits(warehouse, policy)["changes"]


def limit_override_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each decision's effective limit after manual overrides, with approver and reason."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_final_decisions(book, warehouse)
    store_limits_in_force(book, warehouse)
    return warehouse[LIMITS_IN_FORCE].read()


def customer_file_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all stored credit files: monthly metrics and the group members that set the limit."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    store_final_decisions(book, warehouse)
    store_customer_files(warehouse, policy)
    return warehouse.customer_files.read()


def group_cap_impact(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the monthly limit reduction due to the ceiling, counting each group's limit once."""
    return _build_cap_impact_reports(spark, folder, policy)["by_group"]


def cap_impact_job(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the capped customer count and total limit reduction per month."""
    return _build_cap_impact_reports(spark, folder, policy)["overview"]


def cap_by_category(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the capped customer count and limit reduction per category."""
    return _build_cap_impact_reports(spark, folder, policy)["by_category"]


def cap_by_band(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the limit reduction due to the ceiling, broken down by risk band."""
    return _build_cap_impact_reports(spark, folder, policy)["by_band"]


def capped_customers(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all capped customers, ranked by limit reduction within each month."""
    return _build_cap_impact_reports(spark, folder, policy)["capped_customers"]


def uncategorized_exposure(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the exposure not subject to any ceiling because the customer has no top category."""
    book = CreditBook.open(spark, folder, policy)
    return impact.compute_uncategorized_exposure(
        book.overlaid_decisions, book.top_categories
    )


def _build_cap_impact_reports(
    spark: SparkSession, folder: str, policy: Policy
) -> Reports:
    book = CreditBook.open(spark, folder, policy)
    return cap_impact(book.final_decisions, book.ceilings, book.category_limits)
