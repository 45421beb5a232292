"""Roll rates: transitions of open receivables between arrears states from month end to month end.

An installment's lifecycle is fully determined by the months in which it is billed, enters each
arrears state and is paid. A customer's installments with the same lifecycle are pre-aggregated, so
only those totals are exploded into monthly rows.
"""

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_index, month_from_index
from tradecredit.functions.numeric import cents_to_dollars
from tradecredit.functions.sql import aggregate, case_when, with_columns, literal
from tradecredit.policy import Policy

_TRANSITION_COLUMNS = ("from_state", "to_state")
_SUM_EXPRS = {"n_installments": "sum(n_installments)", "cents": "sum(cents)"}


def get_arrears_states(policy: Policy) -> dict[int, str]:
    """Map the first day of each arrears state, counted from the baseline date, to its name."""
    end_days = policy.ledger.arrears_days
    start_days = [days + 1 for days in (policy.ledger.grace_days, *end_days)]
    suffixes = [*(f"-{end}" for end in end_days), "+"]
    return {
        start: f"{start}{suffix}"
        for start, suffix in zip(start_days, suffixes, strict=True)
    }


def compute_state_transitions(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate charges by customer, completed month and state transition.

    An installment is included from its billing month through its payment month.
    """
    last_month_no = month_index(literal(policy.last_vintage))
    states = get_arrears_states(policy)
    charges = with_columns(
        ledger.filter("usd_cents > 0"), billed=month_index("billing_date")
    )
    paid_month_expr = (
        f"greatest(least({month_index('paid_date')}, {last_month_no} + 1), billed)"
    )
    billed_charges = with_columns(
        charges.filter(f"billed <= {last_month_no}"), paid=paid_month_expr
    )
    entry_month_exprs = {}
    for days in states:
        entry_month = month_index(f"date_add(baseline_date, {days})")
        entry_month_exprs[f"late_{days}"] = (
            f"IF({entry_month} < paid, greatest({entry_month}, billed), NULL)"
        )
    lifecycles = aggregate(
        with_columns(billed_charges, **entry_month_exprs),
        ["customer_id", "billed", "paid", *entry_month_exprs],
        n_installments="count(*)",
        cents="sum(usd_cents)",
    )

    def build_month_end_state_expr(month: str) -> str:
        arrears_cases = {
            f"{month} >= late_{days}": literal(states[days])
            for days in reversed(states)
        }
        inactive_cases = {
            f"{month} < billed": "'unbilled'",
            f"{month} >= paid": "'paid'",
        }
        return case_when(inactive_cases | arrears_cases, "'current'")

    exploded = with_columns(
        lifecycles, month_no=f"explode(sequence(billed, least(paid, {last_month_no})))"
    )
    transitions = with_columns(
        exploded,
        month=month_from_index("month_no"),
        from_state=build_month_end_state_expr("month_no - 1"),
        to_state=build_month_end_state_expr("month_no"),
    )
    return aggregate(
        transitions, ["customer_id", "month", *_TRANSITION_COLUMNS], **_SUM_EXPRS
    )


def roll_rates(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute roll rates per month and risk band from the output of ``compute_state_transitions``.

    A roll rate is a transition's share of the total amount in its ``from_state``.
    """
    join_keys = ["customer_id", "month"]
    transitions_with_band = transitions.join(
        scores.select(*join_keys, "band"), join_keys, "left"
    )
    totals = aggregate(
        transitions_with_band,
        ["month", "coalesce(band, 'unscored') AS band", *_TRANSITION_COLUMNS],
        **_SUM_EXPRS,
    )
    return totals.selectExpr(
        *("month", "band", *_TRANSITION_COLUMNS, "n_installments"),
        f"{cents_to_dollars('cents')} AS amount_usd",
        "cents / sum(cents) OVER (PARTITION BY month, band, from_state) AS roll_rate",
    )
