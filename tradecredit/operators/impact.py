"""Impact of the category ceiling on credit limits.

Each member's row holds the full group limit, so these totals count it once per member. Only
``summarize_caps_by_group`` counts it once per group.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tradecredit.functions.numeric import (
    to_decimal,
    exact_mean,
    exact_sum,
    percent,
    rounded,
)
from tradecredit.functions.sql import aggregate, with_columns
from tradecredit.operators.categories import with_own_ceiling
from tradecredit.operators.markets import IS_OVERLAID
from tradecredit.operators.skew import with_running_totals
from tradecredit.runtime import materialize

IS_CAPPED = "final_limit < credit_limit"

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]
_REDUCTION = f"({to_decimal('credit_limit', 4)} - {to_decimal('final_limit', 4)})"
_CAPPED_COUNT = f"count_if({IS_CAPPED})"
_TOTAL_REDUCTION = f"double(sum(IF({IS_CAPPED}, {_REDUCTION}, 0)))"
_TOTAL_LIMIT_DECREASE = f"double(sum({to_decimal('credit_limit', 4)}) - sum({to_decimal('final_limit', 4)}))"


def summarize_caps(decisions_df: DataFrame) -> DataFrame:
    """Summarize capped customer counts and limits before and after capping, per month."""
    uncapped_count = "count_if(final_limit = credit_limit)"
    return aggregate(
        decisions_df,
        ["month"],
        customers="count(*)",
        n_groups="count(DISTINCT group_id)",
        capped=_CAPPED_COUNT,
        uncapped=uncapped_count,
        no_final_limit="count_if(final_limit IS NULL)",
        pct_capped=percent(_CAPPED_COUNT, "count(*)"),
        pct_uncapped=percent(uncapped_count, "count(*)"),
        reduction_usd=_TOTAL_REDUCTION,
        total_before=exact_sum("credit_limit", 4),
        total_after=exact_sum("final_limit", 4),
        pct_reduction=percent(_TOTAL_LIMIT_DECREASE, exact_sum("credit_limit", 4)),
        avg_before=exact_mean("credit_limit", 4),
        avg_after=exact_mean("final_limit", 4),
    )


def summarize_caps_by_group(decisions_df: DataFrame) -> DataFrame:
    """Summarize capped groups and limit reductions per month, counting each group's limit once.

    Member limits can differ and the group can draw on the highest, so a single uncapped member can
    leave the whole group uncapped. Rows with a null credit limit do not count toward group limits.
    """
    group_limits_df = aggregate(
        decisions_df,
        ["month", "group_id"],
        credit_limit="max(credit_limit)",
        final_limit="max(IF(credit_limit IS NULL, NULL, final_limit))",
    )
    return aggregate(
        group_limits_df,
        ["month"],
        n_groups="count(*)",
        groups_without_limit="count_if(credit_limit IS NULL)",
        capped_groups=_CAPPED_COUNT,
        pct_capped=percent(_CAPPED_COUNT, "count(*)"),
        total_before=exact_sum("credit_limit", 4),
        total_after=exact_sum("final_limit", 4),
        reduction_usd=_TOTAL_REDUCTION,
        pct_reduction=percent(_TOTAL_REDUCTION, exact_sum("credit_limit", 4)),
    )


def summarize_caps_by_band(decisions_df: DataFrame) -> DataFrame:
    """Summarize caps per month and export band, to compare their impact across risk levels."""
    return aggregate(
        decisions_df.filter("final_limit IS NOT NULL"),
        ["month", "band"],
        customers="count(*)",
        capped=_CAPPED_COUNT,
        pct_capped=percent(_CAPPED_COUNT, "count(*)"),
        total_before=exact_sum("credit_limit", 4),
        total_after=exact_sum("final_limit", 4),
        reduction_usd=_TOTAL_LIMIT_DECREASE,
        avg_reduction=f"try_divide({_TOTAL_REDUCTION}, {_CAPPED_COUNT})",
    )


def summarize_caps_by_category(
    decisions_df: DataFrame, top_categories_df: DataFrame, ceilings_df: DataFrame
) -> DataFrame:
    """Summarize capped customer counts and limit reductions per month and top category."""
    categorized_df = decisions_df.filter("final_limit IS NOT NULL").join(
        top_categories_df.select(*_CUSTOMER_MONTH_KEY, "top_category"),
        _CUSTOMER_MONTH_KEY,
    )
    summary_df = aggregate(
        categorized_df,
        ["month", "top_category AS category"],
        scored_customers="count(*)",
        capped=_CAPPED_COUNT,
        reduction_usd=_TOTAL_REDUCTION,
    )
    return ceilings_df.join(summary_df, ["month", "category"], "left").selectExpr(
        "month",
        "category",
        "ceiling_usd",
        "coalesce(scored_customers, 0) AS scored_customers",
        "coalesce(capped, 0) AS capped",
        f"{percent('capped', 'scored_customers')} AS pct_capped",
        "coalesce(reduction_usd, 0) AS reduction_usd",
    )


def compute_reductions(
    decisions_df: DataFrame, top_categories_df: DataFrame, ceilings_df: DataFrame
) -> DataFrame:
    """Return capped decisions with their limit reduction and the customer's top-category ceiling."""
    customer_ceilings_df = with_own_ceiling(
        top_categories_df.select(*_CUSTOMER_MONTH_KEY, "top_category"), ceilings_df
    )
    capped_df = decisions_df.filter(IS_CAPPED).join(
        customer_ceilings_df, _CUSTOMER_MONTH_KEY, "left"
    )
    return capped_df.selectExpr(
        "month",
        "customer_id",
        "band",
        "top_category",
        "own_ceiling",
        "credit_limit",
        "final_limit",
        f"{rounded(_REDUCTION, 2)} AS reduction_usd",
        f"{percent(_REDUCTION, 'credit_limit')} AS pct_reduction",
        f"IF({IS_OVERLAID}, 'shared', 'export_only') AS market_type",
    )


def rank_reductions(reductions_df: DataFrame) -> DataFrame:
    """Add ``reduction_rank`` to the ``compute_reductions`` output, largest first in each month."""
    sort_keys = ["-reduction_usd", "customer_id"]
    ranked_df = with_running_totals(
        materialize(reductions_df), ["month"], sort_keys, rank="1"
    )
    non_key_cols = (
        name for name in reductions_df.columns if name not in _CUSTOMER_MONTH_KEY
    )
    rank_expr = "int(running_rank) AS reduction_rank"
    return ranked_df.selectExpr("month", "customer_id", rank_expr, *non_key_cols)


def largest_reductions(reductions_df: DataFrame, count: int = 50) -> DataFrame:
    return reductions_df.orderBy(desc("reduction_usd"), "customer_id", "month").limit(
        count
    )


def compute_uncategorized_exposure(
    decisions_df: DataFrame, top_categories_df: DataFrame
) -> DataFrame:
    """Summarize the monthly limits of customers with no top category, and therefore no ceiling."""
    categorized_df = top_categories_df.selectExpr(
        *_CUSTOMER_MONTH_KEY, "true AS categorized"
    )
    joined_df = with_columns(
        decisions_df.join(categorized_df, _CUSTOMER_MONTH_KEY, "left"),
        free_limit="IF(categorized, NULL, credit_limit)",
    )
    return aggregate(
        joined_df,
        ["month"],
        customers="count_if(categorized IS NULL)",
        total_limit=exact_sum("free_limit", 4),
        avg_limit=exact_mean("free_limit", 4),
    )
