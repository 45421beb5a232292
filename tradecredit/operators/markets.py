"""Cross-market scores and limits for customers who also buy in the domestic market."""

from pyspark.sql import DataFrame

from tradecredit.functions.grades import by_band
from tradecredit.functions.sql import aggregate, with_columns, max_row_per_key, literal
from tradecredit.functions.text import normalize_tax_id
from tradecredit.operators.lanes import MonthPartitioner
from tradecredit.operators.limits import GROUP_MONTH_KEY
from tradecredit.operators.merges import merge_update
from tradecredit.operators.skew import HeavyKeys, skew_left_join, with_group_totals
from tradecredit.policy import Policy

SHARED_SCOPE = "SHARED"

# A decision counts as overlaid once it has a domestic limit.
IS_OVERLAID = "domestic_limit IS NOT NULL"

_CUSTOMER_MONTH_KEY = ("customer_id", "month")
_FEED_EXPRS = {
    "domestic_id": "domestic_id",
    "integrated_score": "nanvl(integrated_score, NULL)",
    "integrated_band": "integrated_band",
    "credit_limit": "round(nanvl(credit_limit, NULL), 4)",
    "credit_limit_local": "round(nanvl(credit_limit_local, NULL), 4)",
    "domestic_score": "nanvl(domestic_score, NULL)",
    "domestic_limit": "nanvl(domestic_limit, NULL)",
    "domestic_limit_local": "nanvl(domestic_limit_local, NULL)",
}
# Fallback values when the feed has no matching row; columns not listed here default to null.
_EXPORT_EXPRS = {
    "domestic_id": "_account",
    "integrated_score": "adjusted_score",
    "integrated_band": "band",
    "credit_limit": "export_limit",
    "credit_limit_local": "export_limit_local",
}


def deduplicate_feed(cross_market: DataFrame) -> DataFrame:
    """Keep the feed row with the highest ``domestic_id`` for each customer and month."""
    normalized = with_columns(cross_market, month="reference_month", **_FEED_EXPRS)
    return max_row_per_key(normalized, _CUSTOMER_MONTH_KEY, list(_FEED_EXPRS))


def with_integrated_score(scored: DataFrame, feed: DataFrame) -> DataFrame:
    """Add only the integrated score and band, for callers that do not need limits."""
    with_defaults = with_columns(
        scored, integrated_score="adjusted_score", integrated_band="band"
    )
    return merge_update(
        with_defaults,
        feed,
        _CUSTOMER_MONTH_KEY,
        ["integrated_score", "integrated_band"],
    )


def overlay_markets(
    decisions: DataFrame,
    cross_market: DataFrame,
    heavy_groups: HeavyKeys = None,
    partitioner: MonthPartitioner | None = None,
) -> DataFrame:
    """Overwrite decisions with feed values, then propagate domestic ids and combined limits.

    The overlay is recomputed from the export score and limits, which it never modifies. It fully
    replaces any earlier overlay, even if those feed rows have since been updated or deleted. Pass
    ``partitioner`` to co-locate each group's rows when the result is about to be written.
    """
    joined = with_feed(decisions, cross_market)
    return apply_feed(
        partitioner.deal_groups(joined, heavy_groups) if partitioner else joined,
        heavy_groups,
    )


def with_feed(df: DataFrame, cross_market: DataFrame) -> DataFrame:
    """Add the ``apply_feed`` inputs: the month's feed row and the customer's highest domestic id.

    Feed rows are collected into one map per customer, bounded by the number of months, so rows
    already partitioned by customer are not shuffled.
    """
    feed_struct = f"struct({', '.join(_FEED_EXPRS)})"
    feed = aggregate(
        deduplicate_feed(cross_market).filter("month IS NOT NULL"),
        ["customer_id"],
        _account="max(domestic_id)",
        _feed=f"map_from_entries(collect_list(struct(month, {feed_struct})))",
    )
    return with_columns(df.join(feed, "customer_id", "left"), _feed="_feed[month]")


def apply_feed(decisions: DataFrame, heavy_groups: HeavyKeys = None) -> DataFrame:
    """Apply the overlay. Customers in the feed are marked shared even in months with no feed row."""
    overlay_exprs = {
        name: f"IF(_feed IS NULL, {_EXPORT_EXPRS.get(name, 'NULL')}, _feed.{name})"
        for name in _FEED_EXPRS
    }
    scope_expr = f"IF(_account IS NULL, NULL, {literal(SHARED_SCOPE)})"
    overlaid = with_columns(decisions, **overlay_exprs, market_scope=scope_expr).drop(
        "_feed", "_account"
    )
    return inherit_group_limit(overlaid, heavy_groups)


def inherit_group_limit(
    decisions: DataFrame, heavy_groups: HeavyKeys = None
) -> DataFrame:
    """Assign the group's highest combined limit to export-only members and flag ``inherited``."""
    overlay_aggs = {
        "_any": f"bool_or({IS_OVERLAID})",
        "_limit": f"max(IF({IS_OVERLAID}, credit_limit, NULL))",
        "_limit_local": f"max(IF({IS_OVERLAID}, credit_limit_local, NULL))",
    }
    grouped = with_group_totals(
        decisions, GROUP_MONTH_KEY, heavy_groups, **overlay_aggs
    )
    return with_columns(
        with_columns(grouped, inherited=f"_any AND NOT ({IS_OVERLAID})"),
        credit_limit="IF(inherited, _limit, credit_limit)",
        credit_limit_local="IF(inherited, _limit_local, credit_limit_local)",
    ).drop(*overlay_aggs)


def combine_markets(
    decisions: DataFrame, tax_ids: DataFrame, cross_market: DataFrame, policy: Policy
) -> DataFrame:
    """Compute a combined score and limit for tax ids scored in both markets in the same month.

    The limits are summed. The domestic score is used if the domestic share of that sum exceeds
    ``domestic_lead_share``.
    """
    scored = with_columns(cross_market, tax_id=normalize_tax_id("tax_id")).filter(
        "tax_id != '' AND nanvl(domestic_score, NULL) IS NOT NULL"
        " AND nanvl(domestic_limit, NULL) IS NOT NULL"
    )
    domestic = max_row_per_key(
        scored,
        ["tax_id", "reference_month"],
        ["domestic_id", "customer_id", "domestic_score", "domestic_limit"],
    )
    # Many customers may share a tax id, so join to one array per tax id, bounded by the month count.
    month_struct = (
        "struct(reference_month AS month, domestic_id, domestic_score, domestic_limit)"
    )
    months_by_tax_id = aggregate(
        domestic, ["tax_id"], months=f"collect_list({month_struct})"
    )
    matched = skew_left_join(tax_ids, months_by_tax_id, ["tax_id"])
    shared = matched.selectExpr("customer_id", "tax_id", "inline(months)")

    export = decisions.select(*_CUSTOMER_MONTH_KEY, "adjusted_score", "credit_limit")
    combined = with_columns(
        export.join(shared, list(_CUSTOMER_MONTH_KEY)),
        combined_limit="credit_limit + domestic_limit",
        domestic_share="try_divide(domestic_limit, credit_limit + domestic_limit)",
    )
    use_domestic = f"domestic_share > {literal(policy.limits.domestic_lead_share)}"
    combined = with_columns(
        combined, combined_score=f"IF({use_domestic}, domestic_score, adjusted_score)"
    )
    return combined.selectExpr(
        *_CUSTOMER_MONTH_KEY,
        "tax_id",
        "domestic_id",
        "domestic_share",
        "combined_score",
        f"{by_band('combined_score', policy.score.band_cuts)} AS combined_band",
        "combined_limit",
    )
