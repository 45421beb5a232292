"""Default labels, based on the outcomes of orders placed after a customer was scored."""

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_index, rolling_month_total
from tradecredit.functions.numeric import compare_ratio, cents_to_dollars, ratio
from tradecredit.functions.sql import aggregate, with_columns, literal, union_all
from tradecredit.operators.skew import repartition_for_compute
from tradecredit.policy import (
    AMOUNT_HORIZONS,
    LABEL_AMOUNT_COLUMNS,
    LABEL_HORIZONS,
    LABELS,
    Policy,
)

LABEL_COLUMNS = LABELS + LABEL_AMOUNT_COLUMNS


def is_overdue_outcome(policy: Policy) -> str:
    """Return a SQL predicate for ledger rows paid, or still unpaid, after the grace period."""
    days_late = f"datediff(coalesce(paid_date, {literal(policy.as_of)}), baseline_date)"
    return f"({days_late} > {policy.ledger.grace_days})"


def realized_overdue(ledger_df: DataFrame, policy: Policy) -> DataFrame:
    """Sum billed and overdue amounts per customer and order month, excluding credits."""
    return aggregate(
        ledger_df.filter("order_month IS NOT NULL AND amount > 0"),
        ["customer_id", "order_month"],
        invoices="count(DISTINCT order_id)",
        billed=cents_to_dollars("sum(usd_cents)"),
        overdue=cents_to_dollars(
            f"sum(IF({is_overdue_outcome(policy)}, usd_cents, 0))"
        ),
    )


def with_labels(timeline: DataFrame, policy: Policy) -> DataFrame:
    """Add the label and amounts for each horizon, using orders from the months after the vintage.

    A label is 1 if the overdue share of the billed amount exceeds the policy's default ratio, and
    null if nothing was billed.
    """
    window_sums, labels, amounts = {}, {}, {}
    for horizon in LABEL_HORIZONS:
        billed_col = f"_billed_{horizon}"
        overdue_col = f"_late_{horizon}"
        window_sums[billed_col] = rolling_month_total("sum(billed_cents)", 1, horizon)
        window_sums[overdue_col] = rolling_month_total("sum(late_cents)", 1, horizon)
        is_default = compare_ratio(
            overdue_col, billed_col, ">", policy.labels.default_ratio
        )
        labels[f"bad_{horizon}m"] = f"IF({billed_col} = 0, NULL, int({is_default}))"
        if horizon in AMOUNT_HORIZONS:
            amounts[f"billed_{horizon}m"] = cents_to_dollars(billed_col)
            amounts[f"overdue_{horizon}m"] = cents_to_dollars(overdue_col)
            amounts[f"overdue_ratio_{horizon}m"] = ratio(overdue_col, billed_col, 4)
    return with_columns(
        with_columns(timeline, **window_sums), **labels, **amounts
    ).drop(*window_sums)


def default_labels(
    scored_df: DataFrame, activity_df: DataFrame, policy: Policy
) -> DataFrame:
    """Add labels for each ``customer_id`` and ``vintage``, plus the ``month`` they apply to."""
    vintages_df = with_columns(scored_df, month_no=month_index("vintage"))
    outcomes_df = activity_df.filter("billed_cents IS NOT NULL").selectExpr(
        "customer_id",
        f"{month_index('month')} AS month_no",
        "billed_cents",
        "late_cents",
    )
    timeline = repartition_for_compute(
        union_all([vintages_df, outcomes_df]), "customer_id"
    )
    labelled_df = with_labels(timeline, policy).filter("vintage IS NOT NULL")
    return labelled_df.selectExpr(
        *scored_df.columns, "add_months(vintage, 1) AS month", *LABEL_COLUMNS
    )


def mask_immature_labels(labelled_df: DataFrame, policy: Policy) -> DataFrame:
    """Set labels to null if their horizon has not elapsed by the run month."""
    masked_labels = {
        label: f"IF(add_months(month, {horizon}) <= {literal(policy.month)}, {label}, NULL)"
        for label, horizon in zip(LABELS, LABEL_HORIZONS, strict=True)
    }
    return with_columns(labelled_df, **masked_labels)
