"""The receivables ledger of installments that carry credit risk, converted to USD."""

from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_of
from tradecredit.functions.numeric import cents_to_dollars
from tradecredit.functions.sql import (
    aggregate,
    all_of,
    case_when,
    with_columns,
    literal,
    is_in,
)
from tradecredit.functions.text import is_third_party
from tradecredit.operators.fx import convert_at_daily_rate
from tradecredit.operators.skew import HeavyKeys, skew_left_join, with_running_totals
from tradecredit.policy import Policy
from tradecredit.runtime import materialize
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS

KEPT = "kept"

LEDGER_KEY = ("order_id", "pay_rank")
LEDGER_VALUE_COLUMNS = (
    *("installment_id", "customer_id", "customer_name", "opened_date", "risk_type"),
    *("billing_date", "due_date", "paid_date", "baseline_date"),
    *("destination_country", "currency", "amount", "amount_usd"),
)


def receivables(installments_df: DataFrame, policy: Policy) -> DataFrame:
    """Filter to open and settled receivables, excluding advances and write-offs."""
    return installments_df.filter(get_validation_rules(policy)["position"])


def rank_payments(
    installments_df: DataFrame, heavy_orders: HeavyKeys = None
) -> DataFrame:
    """Add ``pay_rank``, numbering each order's installments by payment date with unpaid ones last."""
    sort_cols = ["paid_date", "installment_id"]
    tiebreaker_cols = [
        name
        for name in RAW_TABLE_SCHEMAS["installments"]
        if name not in ("order_id", *sort_cols)
    ]
    nulls_last_keys = [
        key for name in sort_cols + tiebreaker_cols for key in (f"isnull({name})", name)
    ]
    with_order_id_df = installments_df.filter("order_id IS NOT NULL")
    ranked_df = with_running_totals(
        with_order_id_df, ["order_id"], nulls_last_keys, heavy_orders, rank="1"
    )
    return with_columns(ranked_df, pay_rank="int(running_rank)").drop(
        "running_rank", "total_rank"
    )


def build_usd_ledger(
    installments_df: DataFrame,
    orders_df: DataFrame,
    rates_df: DataFrame,
    policy: Policy,
    heavy_orders: HeavyKeys = None,
) -> DataFrame:
    """Return valid installments with their order's customer, converted at the billing date's rate.

    ``baseline_date`` is the date from which days late are counted. Rows are not deduplicated.
    """
    joined_df = _join_orders(installments_df, orders_df, heavy_orders)
    valid_df = joined_df.filter(all_of(get_validation_rules(policy).values())).drop(
        "order_is_dated"
    )
    return convert_at_daily_rate(valid_df, rates_df, "billing_date", policy)


def screen_installments(
    installments_df: DataFrame,
    orders_df: DataFrame,
    policy: Policy,
    heavy_orders: HeavyKeys = None,
) -> DataFrame:
    """Join installments to orders and set ``outcome`` to the first failed rule, or ``KEPT``."""
    rules = get_validation_rules(policy).items()
    outcome = case_when(
        {f"({rule}) IS NOT TRUE": literal(name) for name, rule in rules}, literal(KEPT)
    )
    return with_columns(
        _join_orders(installments_df, orders_df, heavy_orders), outcome=outcome
    )


def filter_valid_entries(entries_df: DataFrame) -> DataFrame:
    """Filter screened, converted installments to the valid entries and add ``amount_usd``."""
    return with_columns(
        entries_df.filter(f"outcome = {literal(KEPT)}"),
        amount_usd=cents_to_dollars("usd_cents"),
    )


def compare_ledgers(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two ledgers, returning every row with its latest values and its ``change_type``."""
    old_df, new_df = (
        df.selectExpr(
            *LEDGER_KEY, f"struct({', '.join(LEDGER_VALUE_COLUMNS)}) AS {alias}"
        )
        for alias, df in (("old", before_df), ("new", after_df))
    )
    change_types = {
        "old IS NULL": "'inserted'",
        "new IS NULL": "'deleted'",
        "old = new": "'unchanged'",
    }
    return with_columns(
        old_df.join(new_df, list(LEDGER_KEY), "full"), latest="coalesce(new, old)"
    ).selectExpr(
        *LEDGER_KEY,
        f"{case_when(change_types, literal('updated'))} AS change_type",
        "latest.*",
        "old.customer_id AS previous_customer_id",
        "old.amount_usd AS previous_amount_usd",
    )


def filter_invoices_active_since(
    installments_df: DataFrame, start_month: date, heavy_orders: HeavyKeys = None
) -> DataFrame:
    """Return all installments of orders opened, or with a payment, in or after ``start_month``.

    No other invoices contribute to those months. Few older orders still receive payments, and
    materializing them first gives Spark the size statistics to avoid shuffling older installments.
    """
    is_recent = f"coalesce(order_month >= {literal(start_month)}, false)"
    older_df = installments_df.filter(f"NOT {is_recent}")
    active_orders_df = aggregate(
        older_df.filter(f"paid_date >= {literal(start_month)}"),
        ["order_id"],
        _paid="count(*)",
    )
    older_active_df = skew_left_join(
        older_df, materialize(active_orders_df), ["order_id"], heavy_orders
    ).filter("_paid > 0")
    return installments_df.filter(is_recent).unionByName(older_active_df.drop("_paid"))


def ledger_exclusions(
    installments_df: DataFrame, orders_df: DataFrame, policy: Policy
) -> DataFrame:
    """Count the installments kept, and those rejected by each validation rule, per debtor."""
    return aggregate(
        screen_installments(installments_df, orders_df, policy),
        ["debtor_id", "outcome"],
        n_rows="count(*)",
        invoices="count(DISTINCT order_id)",
    )


def get_validation_rules(policy: Policy) -> dict[str, str]:
    """Return the SQL predicates a ledger row must satisfy, keyed by rejection reason."""
    config = policy.ledger
    return {
        "position": is_in("financial_position", config.positions),
        "no_order": "order_is_dated IS NOT NULL",
        "no_customer": "customer_id IS NOT NULL AND customer_name IS NOT NULL",
        "intercompany": is_third_party("customer_name", config.intercompany_prefixes),
        "undated_order": "order_is_dated",
        "no_amount": "amount IS NOT NULL",
        "paid_early": f"coalesce(datediff(baseline_date, paid_date), 0) < {config.prepayment_days}",
    }


def baseline_date(is_delivery_risk: str) -> str:
    """Return SQL for the aging start date: the arrival date for delivery risk, else the due date."""
    arrival_or_due = "coalesce(arrival_date, due_date)"
    due_or_arrival = "coalesce(due_date, arrival_date)"
    return f"IF({is_delivery_risk}, {arrival_or_due}, {due_or_arrival})"


def _join_orders(
    installments_df: DataFrame, orders_df: DataFrame, heavy_orders: HeavyKeys
) -> DataFrame:
    order_details_df = orders_df.selectExpr(
        "order_id",
        "customer_id",
        "customer_name",
        "opened_date",
        "risk_type",
        "coalesce(due_date, arrival_date) IS NOT NULL AS order_is_dated",
    )
    joined_df = skew_left_join(
        installments_df, order_details_df, ["order_id"], heavy_orders
    )
    baseline_expr = baseline_date("risk_type = 'PERFORMANCE'")
    return with_columns(
        joined_df, baseline_date=baseline_expr, order_month=month_of("opened_date")
    )
