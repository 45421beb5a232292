"""Compute credit decisions from stored features, then apply the market overlay and ceilings."""

from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_start
from tradecredit.functions.sql import literal, is_in
from tradecredit.jobs.reporting import Report, Reports, check_upstream, health
from tradecredit.operators import categories, impact, limits, markets, quality, scoring
from tradecredit.operators.lanes import MonthPartitioner
from tradecredit.operators.skew import heavy_keys
from tradecredit.plans.book import CreditBook
from tradecredit.runtime import run_concurrently
from tradecredit.sources.tables import (
    CATEGORY_LIMITS,
    DECISIONS,
    DEFAULT_LABELS,
    FEATURES,
    PORTFOLIO,
    TOP_CATEGORIES,
)
from tradecredit.sources.warehouse import Warehouse

DECISION_INPUTS = ("parties",)
FINAL_LIMIT_INPUTS = ("cross_market", "fx_quotes")


def store_decisions(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Score the stored vintages that have no decisions yet, and assign each group's limit."""
    decisions = warehouse[DECISIONS]
    upstream = check_upstream("decisions", warehouse, FEATURES, PORTFOLIO)
    decisions.create()
    # Each vintage yields the next month's decisions, so the latest decision month is also the
    # first pending vintage.
    first_pending = max(decisions.months(), default=date.min)
    pending_vintages = [
        vintage for vintage in warehouse[FEATURES].months() if vintage >= first_pending
    ]
    if pending_vintages:
        _store_decisions(book, warehouse, pending_vintages)
    return Reports(
        upstream=upstream,
        health=health(warehouse, DECISIONS),
        checks=lambda: quality.check_decisions(
            decisions.read(), warehouse[FEATURES].read()
        ),
        last_load=last_load(warehouse),
    )


def last_load(warehouse: Warehouse) -> Report:
    """Report the latest decisions load and each month's update time, from a snapshot taken now."""
    read_decisions, read_labels = (
        warehouse[spec].snapshot() for spec in (DECISIONS, DEFAULT_LABELS)
    )
    return lambda: quality.check_last_load(read_decisions(), read_labels())


def finalize_limits(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Apply the domestic market overlay and the ceilings in a single atomic write."""
    decisions = warehouse[DECISIONS]
    feed_df = book.extract["cross_market"]
    upstream = check_upstream(
        "final limits", warehouse, DECISIONS, CATEGORY_LIMITS, TOP_CATEGORIES
    )
    decisions_df, top_categories_df, category_limits_df = (
        warehouse[spec].read() for spec in (DECISIONS, TOP_CATEGORIES, CATEGORY_LIMITS)
    )
    skewed_groups, partitioner, ceilings_df = run_concurrently(
        book.spark,
        lambda: heavy_keys(decisions_df, "group_id"),
        lambda: MonthPartitioner(decisions_df),
        lambda: categories.compute_group_ceilings(
            top_categories_df,
            category_limits_df,
            heavy_keys(top_categories_df, "group_id"),
        ),
    )

    def apply_overlay_and_ceilings(df: DataFrame) -> DataFrame:
        with_ceiling_df = limits.with_group_ceiling(df, ceilings_df)
        overlaid_df = markets.overlay_markets(
            with_ceiling_df, feed_df, skewed_groups, partitioner
        )
        return limits.apply_ceilings(overlaid_df, book.quotes, book.policy)

    decisions.revise(apply_overlay_and_ceilings, book.policy.as_of)

    def get_largest_reductions() -> DataFrame:
        latest_df = decisions.read().filter(
            f"month = {literal(max(decisions.months(), default=None))}"
        )
        return impact.largest_reductions(
            impact.compute_reductions(latest_df, top_categories_df, category_limits_df)
        )

    return Reports(
        upstream=upstream,
        feed_reach=lambda: quality.feed_reach(decisions_df, feed_df),
        checks=lambda: quality.check_integration(decisions.read(), feed_df),
        largest_reductions=get_largest_reductions,
    )


def _store_decisions(
    book: CreditBook, warehouse: Warehouse, vintages: list[date]
) -> None:
    policy = book.policy
    pending_df = warehouse[FEATURES].read().filter(is_in("vintage", vintages))
    skewed_groups, partitioner = run_concurrently(
        book.spark,
        lambda: heavy_keys(pending_df, "group_id"),
        lambda: MonthPartitioner(limits.select_limit_inputs(pending_df)),
    )
    with_tax_ids_df = pending_df.join(book.tax_ids, "customer_id", "left")
    benchmarked_df = scoring.with_benchmark(
        with_tax_ids_df, warehouse[PORTFOLIO].read()
    )
    scored_df = scoring.with_adjusted_score(benchmarked_df, policy)
    decisions_df = limits.export_decisions(
        partitioner.deal_groups(scored_df, skewed_groups), policy, skewed_groups
    )
    warehouse[DECISIONS].insert(
        decisions_df, policy.as_of, [month_start(vintage, 1) for vintage in vintages]
    )
