"""Manual overrides of final limits, set by an individual or committee for a range of months."""

from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_of
from tradecredit.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    max_row_per_key,
    literal,
)
from tradecredit.operators.fx import with_local_amount
from tradecredit.operators.lanes import MonthPartitioner, join_by_customer_month
from tradecredit.policy import Policy

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]

# Rejection reasons and their conditions; the first match is reported.
_REJECTION_RULES = {
    "no_customer": "customer_id IS NULL",
    "no_first_month": "first_month IS NULL",
    "no_limit": "limit_usd IS NULL",
    "negative_limit": "limit_usd < 0",
    "no_approver": "coalesce(trim(approver), '') = ''",
    "no_month_covered": f"{month_of('last_month')} < {month_of('first_month')}",
}


def validate_overrides(limit_overrides: DataFrame) -> DataFrame:
    """Deduplicate overrides and add a rejection ``cause``, which is null for accepted rows."""
    causes = {condition: literal(name) for name, condition in _REJECTION_RULES.items()}
    return with_columns(limit_overrides.distinct(), cause=case_when(causes))


def get_latest_overrides(
    accepted: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return the most recently approved override per customer and month in the inclusive range.

    Ties are broken by highest id. Overrides with the same date range are deduplicated before being
    exploded into months, so the calendar bounds a customer's row count however many overrides it
    has. The long text columns are joined back only for the selected overrides.
    """
    date_ranges = with_columns(
        accepted,
        since=f"greatest({month_of('first_month')}, {literal(start_month)})",
        until=f"least({month_of('last_month')}, {literal(end_month)})",
    ).filter("since <= until")
    order_cols = ["approved_at", "override_id"]
    candidates = max_row_per_key(
        date_ranges, ["customer_id", "since", "until"], order_cols
    )
    monthly = with_columns(
        candidates, month="explode(sequence(since, until, INTERVAL 1 MONTH))"
    )
    latest = max_row_per_key(monthly, _CUSTOMER_MONTH_KEY, order_cols).drop(
        "approved_at"
    )
    details = accepted.select("override_id", "limit_usd", "approver", "reason")
    return latest.join(details, "override_id")


def apply_overrides(
    decisions: DataFrame,
    latest_overrides: DataFrame,
    quotes: DataFrame,
    policy: Policy,
    partitioner: MonthPartitioner | None = None,
) -> DataFrame:
    """Return each decision's effective limit alongside its original ``model_limit``.

    An override ignores ceilings and applies only to its customer, not to the rest of the group.
    """
    model_limits = decisions.selectExpr(
        *_CUSTOMER_MONTH_KEY, "final_limit AS model_limit", "final_limit_local"
    )
    joined = join_by_customer_month(model_limits, latest_overrides, partitioner)
    converted = with_local_amount(
        joined, "_local", "double(limit_usd)", (2, 4), quotes, policy
    )
    effective_limits = with_columns(
        converted,
        final_limit="IF(override_id IS NULL, model_limit, double(limit_usd))",
        final_limit_local="IF(override_id IS NULL, final_limit_local, _local)",
    )
    return with_columns(
        effective_limits, changed="NOT final_limit <=> model_limit"
    ).drop("_local", "limit_usd")


def summarize_override_effects(
    accepted: DataFrame, effective_limits: DataFrame
) -> DataFrame:
    """Count the decisions that each accepted override applied to and how many it changed."""
    decision_counts = aggregate(
        effective_limits.filter("override_id IS NOT NULL"),
        ["override_id"],
        won="count(*)",
        changed="count_if(changed)",
    )
    return accepted.join(decision_counts, "override_id", "left").selectExpr(
        *(
            "override_id",
            "customer_id",
            "first_month",
            "last_month",
            "limit_usd",
            "approver",
        ),
        "coalesce(won, 0) AS decisions_won",
        "coalesce(changed, 0) AS decisions_changed",
    )
