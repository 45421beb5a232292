"""Average monthly exposure and payment term per customer."""

from pyspark.sql import DataFrame

from tradecredit.functions.months import rolling_month_total
from tradecredit.functions.numeric import ratio, sum_of_means
from tradecredit.functions.sql import case_when, with_columns, literal
from tradecredit.policy import Policy

_DAYS_PER_MONTH = 30


def destination_mark(policy: Policy) -> str:
    """Return an expression comparing the destination to the billing-only country as -1, 0 or 1.

    The rule checks whether a customer's maximum destination is that country, which holds exactly
    when the maximum of this expression is 0. Unlike a string, an integer allows a hash aggregate.
    """
    country = literal(policy.limits.billing_only_country)
    return case_when(
        {
            f"destination_country > {country}": "1",
            f"destination_country = {country}": "0",
        },
        "-1",
    )


def with_exposure(timeline: DataFrame, policy: Policy) -> DataFrame:
    """Add ``exposure``: mean monthly billing plus mean monthly unbilled orders.

    Each mean covers only the months in which its series has rows. For customers shipping to the
    billing-only country, unbilled orders are excluded.
    """
    window_bounds = (-policy.limits.exposure_months_back, 0)
    total_exprs = {
        "_billed": rolling_month_total("sum(billed_cents)", *window_bounds),
        "_billed_months": f"greatest({rolling_month_total('count(billed_cents)', *window_bounds)}, 1)",
        "_unbilled": rolling_month_total("sum(unbilled_cents)", *window_bounds),
        "_unbilled_months": f"greatest({rolling_month_total('count(unbilled_cents)', *window_bounds)}, 1)",
    }
    with_totals = with_columns(
        timeline, **total_exprs, billing_only="destination_mark = 0"
    )
    unbilled = "IF(billing_only, 0, _unbilled)"
    return with_columns(
        with_totals,
        mean_billing="_billed / (100 * _billed_months)",
        mean_unbilled="_unbilled / (100 * _unbilled_months)",
        exposure=sum_of_means(
            ("_billed", "_billed_months"), (unbilled, "_unbilled_months"), 4
        ),
    ).drop(*total_exprs)


def with_payment_term(timeline: DataFrame, policy: Policy) -> DataFrame:
    """Add ``payment_term``: the mean agreed term of recently paid invoices, in months.

    Defaults to one month when the mean is unknown or outside the plausible range.
    """
    min_months_back, max_months_back = policy.limits.term_months_back
    min_days, max_days = policy.limits.plausible_term_days
    window_bounds = (-max_months_back, -min_months_back)
    with_totals = with_columns(
        timeline,
        term_invoices=rolling_month_total("sum(paid_invoices)", *window_bounds),
        _days=rolling_month_total("sum(term_days)", *window_bounds),
    )
    is_plausible = (
        f"_days > {min_days} * term_invoices AND _days < {max_days} * term_invoices"
    )
    term_months = ratio("_days", f"{_DAYS_PER_MONTH} * term_invoices", 4)
    return with_columns(
        with_totals,
        mean_days="try_divide(_days, term_invoices)",
        payment_term=f"IF({is_plausible}, {term_months}, 1D)",
    ).drop("_days")
