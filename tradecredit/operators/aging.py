"""Invoice aging: the status of each invoice at every month end after it was ordered.

An invoice's *age* at a vintage is the number of months since its order month. To avoid duplicating
the ledger for every vintage, a single pass aggregates it into arrays indexed by age. Those arrays
are summed per customer and month, and only that much smaller table is exploded by vintage.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_index, month_of
from tradecredit.functions.numeric import cents_to_dollars
from tradecredit.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    union_all,
)
from tradecredit.operators.exposure import destination_mark
from tradecredit.operators.labels import is_overdue_outcome
from tradecredit.policy import Policy

_INVOICE_KEY = ["order_id", "customer_id", "order_month"]


def max_scored_age(month: str, policy: Policy) -> str:
    """Return SQL for the maximum age scored so far for ``month``; negative if it has not ended."""
    months_elapsed = (
        f"{month_index(literal(policy.last_vintage))} - {month_index(month)}"
    )
    return f"least({months_elapsed}, {policy.score.window_months - 1})"


def pending_vintages(
    ledger: DataFrame, since: date | None, policy: Policy
) -> DataFrame:
    """Return the completed vintages and their observation windows.

    The range starts at ``since``, or at the first order month if ``since`` is None.
    """
    end = literal(policy.last_vintage)
    start_df = aggregate(ledger, [], first="min(order_month)")
    if since:
        start_df = ledger.sparkSession.range(1).selectExpr(f"{literal(since)} AS first")
    vintages = start_df.selectExpr(
        f"explode(IF(first <= {end}, sequence(first, {end}, INTERVAL 1 MONTH), NULL)) AS vintage"
    )
    return with_columns(
        vintages,
        cut_off="last_day(vintage)",
        first_counted_month=f"add_months(vintage, {1 - policy.score.window_months})",
    )


def compute_invoice_aging(ranked_ledger: DataFrame, policy: Policy) -> DataFrame:
    """Compute the total, overdue amount and delays per invoice and vintage in its first year.

    ``first_delay`` is the delay of the first installment paid; ``other_delay`` is the maximum delay
    of the remaining installments.
    """
    observed_df = ranked_ledger.filter(f"order_month <= {literal(policy.last_vintage)}")
    invoices = aggregate(
        _with_delays(_with_overdue_from(observed_df, policy), policy),
        _INVOICE_KEY,
        **_aging_aggregates(policy),
        delay_by_age=_array_by_age(lambda age: f"max(delays[{age}])", policy),
        first_by_age=_array_by_age(
            lambda age: f"max(IF(pay_rank = 1, delays[{age}], NULL))", policy
        ),
        other_by_age=_array_by_age(
            lambda age: f"max(IF(pay_rank > 1, delays[{age}], NULL))", policy
        ),
    )
    aged_df = with_columns(
        invoices, age=f"explode(sequence(0, {max_scored_age('order_month', policy)}))"
    )
    return aged_df.selectExpr(
        "order_id",
        "add_months(order_month, age) AS vintage",
        "customer_id",
        "order_month",
        f"{cents_to_dollars('net_cents')} AS total_amount",
        f"{cents_to_dollars('coalesce(overdue_by_age[age], 0)')} AS overdue_amount",
        "delay_by_age[age] AS worst_delay",
        "first_by_age[age] AS first_delay",
        "other_by_age[age] AS other_delay",
    )


def aggregate_monthly_activity(
    ledger: DataFrame, unbilled: DataFrame, policy: Policy, with_delays: bool = False
) -> DataFrame:
    """Aggregate the ledger metrics needed by features and labels per customer and ``month``.

    Invoice amounts are attributed to the order month, payment terms to the month of the last
    payment, and unbilled orders to the approval month. A sum is null if the month has no matching
    rows. Maximum delays in days are not used in scoring, so they require ``with_delays``.
    """
    delay_aggs = {}
    if with_delays:
        ledger = _with_delays(ledger, policy)
        delay_aggs["delays"] = _array_by_age(lambda age: f"max(delays[{age}])", policy)
    approvals = unbilled.selectExpr(
        "customer_id",
        "approval_month AS month",
        "coalesce(usd_cents, 0) AS unbilled_cents",
    )
    events = union_all([_build_invoice_events(ledger, policy, delay_aggs), approvals])

    def array_if_overdue(expr_for_age: Callable[[int], str]) -> str:
        return f"IF(count(overdue_by_age) > 0, {_array_by_age(expr_for_age, policy)}, NULL)"

    return aggregate(
        events.filter("month IS NOT NULL"),
        ["customer_id", "month"],
        invoices="count(net_cents)",
        net_cents="sum(net_cents)",
        overdue_by_age=array_if_overdue(lambda age: f"sum(overdue_by_age[{age}])"),
        late_invoices_by_age=array_if_overdue(
            lambda age: f"count_if(overdue_by_age[{age}] > 0)"
        ),
        **delay_aggs,
        destination_mark="max(destination_mark)",
        billed_cents="sum(billed_cents)",
        late_cents="sum(late_cents)",
        paid_invoices="count(term_days)",
        term_days="sum(term_days)",
        unbilled_cents="sum(unbilled_cents)",
    )


def compute_monthly_aging(activity: DataFrame, policy: Policy) -> DataFrame:
    """Compute invoice aging per customer, order month and vintage.

    ``activity`` must come from ``aggregate_monthly_activity`` with ``with_delays=True``.
    """
    orders_df = activity.filter(
        f"invoices > 0 AND month <= {literal(policy.last_vintage)}"
    )
    return with_columns(
        orders_df, age=f"explode(sequence(0, {max_scored_age('month', policy)}))"
    ).selectExpr(
        "customer_id",
        "month AS order_month",
        "add_months(month, age) AS vintage",
        "invoices",
        "coalesce(late_invoices_by_age[age], 0) AS late_invoices",
        f"{cents_to_dollars('net_cents')} AS total_amount",
        f"{cents_to_dollars('coalesce(overdue_by_age[age], 0)')} AS overdue_amount",
        "coalesce(delays[age], 0) AS worst_delay",
        "IF(late_invoices_by_age[age] > 0, 1, 0) AS any_overdue",
    )


def _build_invoice_events(
    ledger: DataFrame, policy: Policy, extra_aggs: dict[str, str]
) -> DataFrame:
    """Emit two rows per invoice: amounts in the order month, payment term in the last payment month."""
    amount_aggs = {
        **_aging_aggregates(policy),
        **extra_aggs,
        "billed_cents": "sum(usd_cents) FILTER (WHERE usd_cents > 0)",
        "late_cents": f"sum(greatest(usd_cents, 0)) FILTER (WHERE {is_overdue_outcome(policy)})",
        "destination_mark": f"max({destination_mark(policy)})",
    }
    has_terms = "usd_cents > 0 AND billing_date IS NOT NULL AND due_date IS NOT NULL"
    invoices = aggregate(
        _with_overdue_from(ledger, policy),
        _INVOICE_KEY,
        **amount_aggs,
        term_days=f"max(datediff(due_date, billing_date)) FILTER (WHERE {has_terms})",
        last_payment=f"max(paid_date) FILTER (WHERE {has_terms})",
    )
    stack_expr = f"""stack(2,
        order_month, struct({", ".join(amount_aggs)}), NULL,
        {month_of("last_payment")}, NULL, term_days) AS (month, ordered, term_days)"""
    stacked_df = invoices.selectExpr("customer_id", stack_expr)
    return stacked_df.selectExpr("customer_id", "month", "ordered.*", "term_days")


def _array_by_age(expr_for_age: Callable[[int], str], policy: Policy) -> str:
    return array_of(expr_for_age(age) for age in range(policy.score.window_months))


def _aging_aggregates(policy: Policy) -> dict[str, str]:
    overdue = _array_by_age(
        lambda age: f"sum(IF(overdue_from <= {age}, usd_cents, 0))", policy
    )
    return {
        "net_cents": "sum(usd_cents)",
        # Most invoices are never overdue, so store null instead of an array of zeros.
        "overdue_by_age": f"IF(count(overdue_from) > 0, {overdue}, NULL)",
    }


def _with_overdue_from(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Add ``overdue_from``, the first age at which an installment is past its grace period, or null.

    Payment stops days late from accruing but does not reset them, so an overdue installment stays
    overdue at all later ages.
    """
    first_late_day = f"date_add(baseline_date, {policy.ledger.grace_days + 1})"
    overdue_age = f"{month_index(first_late_day)} - {month_index('order_month')}"
    return with_columns(
        ledger, overdue_from=f"IF(paid_date < {first_late_day}, NULL, {overdue_age})"
    )


def _with_delays(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Add ``delays``, an installment's days late at each age: 0 until due, negative if paid early."""

    def days_late(age: int) -> str:
        cut_off = f"date_sub(add_months(order_month, {age + 1}), 1)"
        delay = f"datediff(least(paid_date, {cut_off}), baseline_date)"
        return f"IF(baseline_date > {cut_off}, 0, {delay})"

    return with_columns(ledger, delays=_array_by_age(days_late, policy))
