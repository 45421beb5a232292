"""Delinquency frequency and severity at the customer and portfolio level."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_index, month_start, month_from_index
from tradecredit.functions.numeric import (
    compare_ratio,
    cents_to_dollars,
    to_decimal,
    ratio,
    rounded,
    units,
)
from tradecredit.functions.sql import aggregate, case_when, with_columns, literal
from tradecredit.operators.aging import max_scored_age
from tradecredit.operators.exposure import with_exposure, with_payment_term
from tradecredit.operators.labels import with_labels
from tradecredit.operators.quantiles import count_values, compute_quantiles_from_counts
from tradecredit.operators.skew import repartition_for_compute
from tradecredit.policy import (
    FRACTION_COLUMNS,
    MEDIAN_COLUMNS,
    SEVERITY_BUCKETS,
    SHARE_COLUMNS,
    Policy,
)

# Output columns of ``build_customer_history`` used for scores, limits and stored features.
FEATURE_COLUMNS = (
    *(
        "customer_id",
        "vintage",
        "total_amount",
        "overdue_amount",
        "overdue_pct",
        "bucket",
    ),
    *("any_overdue", "months_billed", "months_defaulted", *SHARE_COLUMNS, "transacted"),
    *("exposure", "payment_term"),
)

_WEIGHTS = tuple(f"weight_{bucket}" for bucket in SEVERITY_BUCKETS)

# Measures kept only on their original month, as input to exposure, payment term and label windows.
_MONTHLY_SERIES = (
    "billed_cents",
    "late_cents",
    "unbilled_cents",
    "paid_invoices",
    "term_days",
)


def get_lookback_start_month(vintage: date, policy: Policy) -> date:
    """Return the earliest month of activity that affects a vintage's features."""
    limit_policy = policy.limits
    lookback_months = max(
        policy.score.window_months - 1,
        limit_policy.exposure_months_back,
        *limit_policy.term_months_back,
    )
    return month_start(vintage, -lookback_months)


def build_customer_history(
    activity: DataFrame, policy: Policy, since: date | None = None
) -> DataFrame:
    """Build one row per customer and vintage with billing in its window, starting at ``since``.

    Each row holds the severity profile, exposure and payment term as of the vintage, plus the
    forward-looking labels. Requires no joins and a single shuffle, by customer, of the output of
    ``aggregate_monthly_activity``.
    """
    first_month_no = month_index(literal(since or date.min))
    last_month_no = month_index(literal(policy.last_vintage))
    if since:
        activity = activity.filter(
            f"month >= {literal(get_lookback_start_month(since, policy))}"
        )
    timeline = _explode_to_vintages(
        repartition_for_compute(activity, "customer_id"), policy, first_month_no
    )
    for add_columns in (with_exposure, with_payment_term, with_labels):
        timeline = add_columns(timeline, policy)
    profile = with_columns(
        timeline.filter(
            f"months_billed > 0 AND month_no >= {first_month_no} AND month_no <= {last_month_no}"
        ),
        vintage=month_from_index("month_no"),
        total_amount=cents_to_dollars("total_cents"),
        overdue_amount=cents_to_dollars("overdue_cents"),
        overdue_pct=ratio("overdue_cents", "total_cents", 2, times=100),
        # The full window is bucketed by its unrounded percentage; single months use the rounded one.
        bucket=_build_highest_bucket_expr(
            lambda bucket: compare_ratio(
                "overdue_cents", "total_cents", ">=", bucket / 100
            )
        ),
        **{
            share: ratio(share, "months_billed", 2, times=100)
            for share in SHARE_COLUMNS
        },
    )
    return profile.drop(
        *_MONTHLY_SERIES, "month_no", "destination_mark", "total_cents", "overdue_cents"
    )


def severity_buckets(history: DataFrame) -> DataFrame:
    """Compute the exact ``median`` overdue percentage and month totals per vintage and bucket.

    The ``weight`` columns sum billed months times each share, in basis points. Customers below the
    lowest bucket also contribute to them, under a null bucket.
    """
    group_cols = ["vintage", "bucket"]
    month_exprs = {
        "months_defaulted": "sum(months_defaulted)",
        **{
            weight: f"sum(months_billed * bigint({units(share, 2)}))"
            for weight, share in zip(_WEIGHTS, SHARE_COLUMNS, strict=True)
        },
    }
    counts = count_values(
        history, group_cols, "IF(bucket IS NULL, 0, overdue_pct)", **month_exprs
    )
    medians = compute_quantiles_from_counts(
        counts, group_cols, [0.5], **{name: f"sum({name})" for name in month_exprs}
    )
    return medians.selectExpr(
        *group_cols,
        f"{rounded(to_decimal('quantiles[0]', 3), 2)} AS median",
        *month_exprs,
    )


def portfolio_benchmark(history: DataFrame, policy: Policy) -> DataFrame:
    """Compute each vintage's portfolio score, bucket medians and shares of defaulted months.

    The portfolio score is the expected severity of a defaulted month. It serves as a prior for new
    customers with little history, and defaults to the policy's fallback score if any bucket is
    empty.
    """
    vintage_stats = aggregate(
        severity_buckets(history),
        ["vintage"],
        **{
            f"median_{k}": f"max(IF(bucket = {k}, median, NULL))"
            for k in SEVERITY_BUCKETS
        },
        **{weight: f"sum({weight})" for weight in _WEIGHTS},
        defaulted="100 * sum(months_defaulted)",
        buckets="count(bucket)",
    )
    severity_expr = " + ".join(
        f"{weight} * {to_decimal(median, 2)}"
        for weight, median in zip(_WEIGHTS, MEDIAN_COLUMNS, strict=True)
    )
    score_expr = rounded(
        f"try_divide({to_decimal(f'({severity_expr}) / 10000', 6)}, defaulted)", 4
    )
    return vintage_stats.filter("buckets > 0").selectExpr(
        "vintage",
        *MEDIAN_COLUMNS,
        *(
            f"{ratio(weight, 'defaulted', 4)} AS {fraction}"
            for weight, fraction in zip(_WEIGHTS, FRACTION_COLUMNS, strict=True)
        ),
        f"coalesce({score_expr}, {literal(policy.score.fallback_score)}) AS portfolio_score",
    )


def _build_highest_bucket_expr(build_condition: Callable[[int], str]) -> str:
    return case_when(
        {build_condition(bucket): str(bucket) for bucket in reversed(SEVERITY_BUCKETS)}
    )


def _explode_to_vintages(
    activity: DataFrame, policy: Policy, first_month_no: str
) -> DataFrame:
    """Explode each month with a positive total into the vintages whose window contains it.

    Every month also keeps its own row, which carries the monthly series columns. At this stage the
    share columns hold month counts rather than percentages.
    """
    max_age_expr = (
        f"IF(net_cents > 0, greatest({max_scored_age('month', policy)}, 0), 0)"
    )
    indexed = with_columns(activity, month_no=month_index("month"))
    exploded = with_columns(
        with_columns(indexed, age=f"explode(sequence(0, {max_age_expr}))"),
        month_no="month_no + age",
        overdue_cents="coalesce(overdue_by_age[age], 0)",
    ).filter(f"age = 0 OR month_no >= {first_month_no}")
    overdue_pct_expr = ratio("overdue_cents", "net_cents", 2, times=100)
    exploded = with_columns(
        exploded,
        percent=f"IF(net_cents > 0 AND overdue_cents > 0, {overdue_pct_expr}, 0)",
    )
    exploded = with_columns(
        exploded,
        month_bucket=_build_highest_bucket_expr(lambda bucket: f"percent >= {bucket}"),
    )

    billed_filter = "FILTER (WHERE net_cents > 0)"
    agg_exprs = {
        "invoices": f"sum(invoices) {billed_filter}",
        "total_cents": f"sum(net_cents) {billed_filter}",
        "overdue_cents": f"sum(overdue_cents) {billed_filter}",
        "any_overdue": f"max(IF(late_invoices_by_age[age] > 0, 1, 0)) {billed_filter}",
        "destination_mark": f"max(destination_mark) {billed_filter}",
        "months_billed": f"count(*) {billed_filter}",
        "months_defaulted": "count(month_bucket)",
        **{f"share_{k}": f"count_if(month_bucket = {k})" for k in SEVERITY_BUCKETS},
        "transacted": f"max(int(age = 0)) {billed_filter}",
        **{name: f"max({name}) FILTER (WHERE age = 0)" for name in _MONTHLY_SERIES},
    }
    if "delays" in activity.columns:
        agg_exprs["worst_delay"] = f"max(coalesce(delays[age], 0)) {billed_filter}"
    return aggregate(exploded, ["customer_id", "month_no"], **agg_exprs)
