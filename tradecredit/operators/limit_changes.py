"""Attribution of month-over-month changes in a customer's final limit."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tradecredit.functions.numeric import (
    to_decimal,
    combine_amount_parts,
    rounded,
    rounded_product,
    whole_units,
)
from tradecredit.functions.sql import case_when, with_columns, literal
from tradecredit.operators.limits import select_limit_inputs, with_limit_factors
from tradecredit.operators.skew import heavy_keys
from tradecredit.policy import Policy

CAUSES = ("exposure", "term", "risk", "feed", "ceiling")

# The limit's factors, followed by the limit after each calculation stage.
_LIMIT_COLUMNS = (
    *("group_units", "group_rest", "group_term", "multiplier"),
    *("credit_limit", "overlaid_limit", "final_limit"),
)

# MetricExpr builds SQL over one month's struct. PeriodSelector picks its current value, previous
# value or delta.
MetricExpr = Callable[[str], str]
PeriodSelector = Callable[[MetricExpr], str]


def explain_changes(
    decisions: DataFrame, features: DataFrame, policy: Policy
) -> DataFrame:
    """Decompose each final limit's change from the previous calendar month into five effects.

    The export limit is exposure * term * multiplier, and changes are attributed to those factors in
    that order. The feed and the ceiling account for the remainder, so the effects sum to
    ``limit_change``. ``main_driver`` names the largest absolute effect. The input must contain
    complete groups, since every member contributes to the limit.
    """
    stored_limits_df = decisions.selectExpr(
        *("customer_id", "month", "group_id", "adjusted_score", "final_limit"),
        "credit_limit AS overlaid_limit",
    )
    members_df = stored_limits_df.join(
        select_limit_inputs(features), ["customer_id", "month"], "left"
    )
    factors_df = with_limit_factors(
        members_df, policy, heavy_keys(decisions, "group_id")
    )
    snapshots_df = with_columns(
        factors_df, now=f"struct(month, {', '.join(_LIMIT_COLUMNS)})"
    )
    lagged_df = with_columns(
        snapshots_df, before="lag(now) OVER (PARTITION BY customer_id ORDER BY month)"
    )
    effects = {
        "exposure": _limit_product(_delta, _previous_value, _previous_value),
        "term": _limit_product(_current_value, _delta, _previous_value),
        "risk": _limit_product(_current_value, _current_value, _delta),
        "feed": _gap_delta("overlaid_limit", "credit_limit"),
        "ceiling": _gap_delta("final_limit", "overlaid_limit"),
    }
    attribution_df = lagged_df.filter(
        "before.month = add_months(month, -1)"
    ).selectExpr(
        "customer_id",
        "month",
        "group_id",
        "before.final_limit AS previous_limit",
        "now.final_limit",
        f"{_gap_delta('final_limit')} AS limit_change",
        *(f"{effects[cause]} AS {cause}_effect" for cause in CAUSES),
    )
    magnitudes = {cause: f"abs({cause}_effect)" for cause in CAUSES}
    max_magnitude = f"greatest({', '.join(magnitudes.values())})"
    driver_cases = {
        f"{magnitude} = {max_magnitude}": literal(cause)
        for cause, magnitude in magnitudes.items()
    }
    return with_columns(
        attribution_df,
        main_driver=case_when({f"{max_magnitude} = 0": "'none'", **driver_cases}),
    )


def _current_value(figure: MetricExpr) -> str:
    return figure("now")


def _previous_value(figure: MetricExpr) -> str:
    return figure("before")


def _delta(figure: MetricExpr) -> str:
    return f"(({_current_value(figure)}) - ({_previous_value(figure)}))"


def _limit_product(
    exposure: PeriodSelector, term: PeriodSelector, multiplier: PeriodSelector
) -> str:
    """Return SQL multiplying the selected factors as scaled integers, falling back to decimals."""
    exposure_units = exposure(
        lambda period: f"IF({period}.group_rest IS NULL, {period}.group_units, NULL)"
    )
    integer_factors = (
        term(lambda period: whole_units(f"{period}.group_term", 4, digits=6)),
        multiplier(lambda period: whole_units(f"{period}.multiplier", 4, digits=5)),
    )
    # Use low-precision decimal types so the product loses no digits.
    decimal_exposure = exposure(
        lambda period: to_decimal(
            combine_amount_parts(f"{period}.group_units", f"{period}.group_rest", 4), 4
        )
    )
    decimal_factors = (
        to_decimal(decimal_exposure, 4),
        term(lambda period: f"CAST({period}.group_term AS DECIMAL(6, 4))"),
        multiplier(lambda period: f"CAST({period}.multiplier AS DECIMAL(5, 4))"),
    )
    integer_product = rounded_product(
        exposure_units, " * ".join(integer_factors), places=12, keep=4
    )
    return f"coalesce({integer_product}, {rounded(' * '.join(decimal_factors), 4)})"


def _gap_delta(*limits: str) -> str:
    """Return SQL for the month-over-month change in the first of ``limits`` minus any others."""
    integer_delta = _delta(
        lambda period: " - ".join(whole_units(f"{period}.{name}", 4) for name in limits)
    )
    decimal_delta = _delta(
        lambda period: " - ".join(to_decimal(f"{period}.{name}", 4) for name in limits)
    )
    return f"coalesce({integer_delta} / 1e4, {rounded(decimal_delta, 4)})"
