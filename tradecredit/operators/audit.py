"""Reconcile stored limits and exposures against recomputed values, and list the supporting records.

Exposure is recomputed from the ledger independently of the feature pipeline, so that a bug in that
pipeline is not reproduced by the audit.
"""

from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_index, month_start
from tradecredit.functions.numeric import (
    cents_to_dollars,
    to_decimal,
    ratio,
    sum_of_means,
)
from tradecredit.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    literal,
    union_all,
)
from tradecredit.operators.limits import (
    GROUP_MONTH_KEY,
    select_limit_inputs,
    with_group_limit,
)
from tradecredit.operators.markets import IS_OVERLAID
from tradecredit.operators.orders import aggregate_unbilled_by_month
from tradecredit.operators.skew import heavy_keys, skew_left_join, with_group_totals
from tradecredit.policy import Policy

_MATCH_TOLERANCE = 0.01


def audit_limits(
    decisions: DataFrame, features: DataFrame, policy: Policy
) -> DataFrame:
    """Compare each stored limit with its group's export limit plus its own domestic limit.

    ``finding`` explains a difference: the limit was ``inherited`` from another member, or it came
    from the domestic ``feed``. Pass complete groups, since every member contributes to the limit.
    """
    skewed_groups = heavy_keys(decisions, "group_id")
    stored_df = decisions.selectExpr(
        "customer_id",
        *GROUP_MONTH_KEY,
        "adjusted_score",
        "domestic_limit",
        "credit_limit AS stored_limit",
    )
    members = stored_df.join(
        select_limit_inputs(features), ["customer_id", "month"], "left"
    )
    recomputed_df = with_group_totals(
        with_group_limit(members, policy, skewed_groups),
        GROUP_MONTH_KEY,
        skewed_groups,
        group_overlaid=f"bool_or({IS_OVERLAID})",
    )
    expected_df = with_columns(
        recomputed_df, expected_limit="credit_limit + coalesce(domestic_limit, 0)"
    )
    finding = case_when(
        {
            "stored_limit IS NULL": "'no_limit'",
            f"abs(difference) <= {literal(_MATCH_TOLERANCE)}": "'match'",
            f"group_overlaid AND NOT ({IS_OVERLAID})": "'inherited'",
        },
        "'feed'",
    )
    return with_columns(
        expected_df, difference="round(stored_limit - expected_limit, 4)"
    ).selectExpr(
        "customer_id",
        "month",
        "group_id",
        "multiplier",
        "credit_limit AS export_limit",
        "domestic_limit",
        "expected_limit",
        "stored_limit",
        "difference",
        f"{finding} AS finding",
    )


def exposure_trail(
    ledger: DataFrame, audited_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return monthly billing and its running mean for each audited ``customer_id`` and ``vintage``."""
    billing = aggregate(
        ledger.filter("usd_cents > 0"),
        ["customer_id", "order_month"],
        invoices="count(DISTINCT order_id)",
        cents="sum(usd_cents)",
    )
    month_offsets = f"sequence(-{policy.limits.exposure_months_back}, 0)"
    months = audited_df.selectExpr(
        "customer_id", "vintage", f"explode({month_offsets}) AS shift"
    )
    months = with_columns(months, order_month="add_months(vintage, shift)")
    running_window = "OVER (PARTITION BY customer_id, vintage ORDER BY order_month)"
    return months.join(billing, ["customer_id", "order_month"]).selectExpr(
        "customer_id",
        "vintage",
        "order_month",
        "invoices",
        f"{cents_to_dollars('cents')} AS billed",
        f"sum(cents) {running_window} / (100 * count(*) {running_window}) AS running_mean",
    )


def filter_billed_in_window(
    ranked_ledger: DataFrame, vintage: date, policy: Policy
) -> DataFrame:
    """Return the ledger rows with a positive amount in the exposure window of ``vintage``."""
    start = literal(month_start(vintage, -policy.limits.exposure_months_back))
    end = literal(month_start(vintage, 1))
    in_window = f"opened_date >= {start} AND opened_date < {end}"
    billed_df = ranked_ledger.filter(f"usd_cents > 0 AND {in_window}")
    return billed_df.selectExpr(
        "order_id",
        "pay_rank",
        "customer_id",
        "order_month",
        "opened_date",
        "billing_date",
        "due_date",
        "paid_date",
        "currency",
        "amount",
        "amount_usd",
    )


def exposure_installments(
    billed_df: DataFrame, audited_df: DataFrame, vintage: date
) -> DataFrame:
    """Restrict the output of ``filter_billed_in_window`` to customers audited at ``vintage``."""
    customers = audited_df.filter(f"vintage = {literal(vintage)}").selectExpr(
        "customer_id", "true AS is_audited"
    )
    return (
        skew_left_join(billed_df, customers, ["customer_id"])
        .filter("is_audited")
        .select(billed_df.columns)
    )


def reconcile_exposure(
    features: DataFrame, ledger: DataFrame, unbilled: DataFrame, policy: Policy
) -> DataFrame:
    """Reconcile each stored exposure against billing and unbilled orders.

    ``residual`` is 0 when they match; ``billing_gap`` is the amount not explained by billing alone.
    """
    stored_df = features.selectExpr(
        "customer_id",
        "vintage",
        "exposure AS stored_exposure",
        f"{month_index('vintage')} AS now",
    )

    def filter_months(condition: str, months_back: int) -> str:
        in_window = f"m.month_no <= now AND m.month_no >= now - {months_back}"
        return f"coalesce(filter(months, m -> {in_window} AND {condition}), array())"

    exposure_lookback = policy.limits.exposure_months_back
    score_lookback = policy.score.window_months - 1
    destination = f"array_max({filter_months('m.net > 0', score_lookback)}.destination)"
    windowed_df = with_columns(
        stored_df.join(
            _collect_monthly_series(ledger, unbilled), "customer_id", "left"
        ),
        billing=filter_months("m.billing IS NOT NULL", exposure_lookback),
        unbilled=filter_months("m.unbilled IS NOT NULL", exposure_lookback),
        billing_only=f"{destination} <=> {literal(policy.limits.billing_only_country)}",
    )
    totals_df = with_columns(
        windowed_df,
        billed_cents="aggregate(billing.billing, 0L, (total, cents) -> total + cents)",
        unbilled_cents="aggregate(unbilled.unbilled, 0L, (total, cents) -> total + cents)",
        n_billed="greatest(size(billing), 1)",
        n_unbilled="greatest(size(unbilled), 1)",
    )
    billed_exposure = ratio("billed_cents", "100 * n_billed", 4)
    total_exposure = sum_of_means(
        ("billed_cents", "n_billed"), ("unbilled_cents", "n_unbilled"), 4
    )
    recomputed = f"IF(billing_only, {billed_exposure}, {total_exposure})"
    return totals_df.selectExpr(
        "customer_id",
        "vintage",
        "bigint(size(billing)) AS billing_months",
        "bigint(size(unbilled)) AS unbilled_months",
        f"{cents_to_dollars('billed_cents')} AS billing_total",
        "billed_cents / (100 * n_billed) AS mean_billing",
        "unbilled_cents / (100 * n_unbilled) AS mean_unbilled",
        "unbilled.detail AS unbilled_detail",
        "stored_exposure",
        f"double({to_decimal('stored_exposure', 4)} - {to_decimal(billed_exposure, 4)}) AS billing_gap",
        f"double({to_decimal(recomputed, 4)} - {to_decimal('stored_exposure', 4)}) AS residual",
    )


def _collect_monthly_series(ledger: DataFrame, unbilled: DataFrame) -> DataFrame:
    """Collect a ``months`` array per customer: at most one billed and one unbilled entry per month."""
    billing = aggregate(
        ledger.filter("order_month IS NOT NULL"),
        ["customer_id", f"{month_index('order_month')} AS month_no"],
        net="sum(usd_cents)",
        billing="sum(usd_cents) FILTER (WHERE usd_cents > 0)",
        destination="max(destination_country)",
    )
    amount = f"string({to_decimal('unbilled_cents')} * 0.01)"
    approvals = aggregate_unbilled_by_month(unbilled).selectExpr(
        "customer_id",
        f"{month_index('approval_month')} AS month_no",
        "unbilled_cents AS unbilled",
        f"concat(date_format(approval_month, 'yyyy-MM'), '=', {amount}) AS detail",
    )
    month_struct = "struct(month_no, net, billing, destination, unbilled, detail)"
    return aggregate(
        union_all([billing, approvals]),
        ["customer_id"],
        months=f"sort_array(collect_list({month_struct}))",
    )
