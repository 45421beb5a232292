"""Deduplicate raw sales orders and identify the orders that have not been invoiced yet."""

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
from tradecredit.policy import Policy
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS

# Prefer the latest shipment, then the latest correction. The remaining columns break ties, so
# deduplication is deterministic regardless of read order.
_RECENCY_COLUMNS = ("invoice_date", "loaded_at")
DEDUP_ORDER_COLUMNS = (
    *_RECENCY_COLUMNS,
    *(
        name
        for name in RAW_TABLE_SCHEMAS["sales_orders"]
        if name not in ("order_id", *_RECENCY_COLUMNS)
    ),
)


def filter_confirmed_orders(sales_orders: DataFrame, policy: Policy) -> DataFrame:
    """Keep raw rows that have an order id and were confirmed on or after the ledger start date."""
    start_date = literal(policy.ledger.orders_since)
    return sales_orders.filter(
        f"order_id IS NOT NULL AND confirmed_date >= {start_date}"
    )


def deduplicate_orders(sales_orders: DataFrame, policy: Policy) -> DataFrame:
    """Return each confirmed order's latest row and ``versions`` count, in batch or streaming."""
    confirmed = filter_confirmed_orders(sales_orders, policy)
    orders = aggregate(
        confirmed,
        ["order_id"],
        best=f"max(struct({', '.join(DEDUP_ORDER_COLUMNS)}))",
        versions="count(*)",
    )
    return orders.selectExpr("order_id", "best.*", "versions")


def classify_payment_risk(payment_methods: DataFrame, policy: Policy) -> DataFrame:
    """Classify payment methods as non-payment (CREDIT) or non-delivery (PERFORMANCE) risk."""
    risk_type = case_when(
        {
            is_in("upper(risk_text)", policy.ledger.credit_risk_texts): "'CREDIT'",
            is_in(
                "upper(risk_text)", policy.ledger.performance_risk_texts
            ): "'PERFORMANCE'",
        }
    )
    return payment_methods.selectExpr("payment_method_id", f"{risk_type} AS risk_type")


def get_latest_orders(
    sales_orders: DataFrame,
    due_dates: DataFrame,
    payment_methods: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return the latest row of each order, with its latest agreed due date and ``risk_type``."""
    latest_due_dates = aggregate(due_dates, ["order_id"], due_date="max(due_date)")
    orders = (
        deduplicate_orders(sales_orders, policy)
        .join(latest_due_dates, "order_id", "left")
        .join(
            classify_payment_risk(payment_methods, policy), "payment_method_id", "left"
        )
    )
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "customer_name",
        "order_type",
        "payment_method_id",
        "currency",
        "amount",
        "opened_date",
        "invoice_date",
        "arrival_date",
        "due_date",
        "IF(customer_name = payer_name, 1, 0) AS same_name",
        "risk_type",
    )


def get_unbilled_orders(
    sales_orders: DataFrame, rates: DataFrame, policy: Policy
) -> DataFrame:
    """Return raw rows of approved, uninvoiced and unpaid orders, in USD at the approval-date rate.

    ``last_vintage`` is the latest vintage whose exposure includes the row, or null if none does yet.
    """
    unbilled_conditions = [
        "customer_id IS NOT NULL AND approved_date IS NOT NULL",
        "invoice_date IS NULL AND last_payment_date IS NULL",
        "order_status IS NOT NULL",
        f"NOT {is_in('order_status', policy.ledger.dormant_statuses)}",
        is_third_party("customer_name", policy.ledger.intercompany_prefixes),
    ]
    orders = with_columns(
        sales_orders.filter(all_of(unbilled_conditions)),
        approval_month=month_of("approved_date"),
    )
    max_vintage = literal(policy.last_vintage)
    window_end = f"add_months(approval_month, {policy.limits.exposure_months_back})"
    orders = with_columns(
        orders,
        last_vintage=f"IF(approval_month <= {max_vintage}, least({window_end}, {max_vintage}), NULL)",
    )
    return convert_at_daily_rate(orders, rates, "approved_date", policy).selectExpr(
        "order_id",
        "customer_id",
        "approved_date",
        "approval_month",
        "last_vintage",
        "order_status",
        "currency",
        "amount",
        "amount_usd",
        "usd_cents",
    )


def aggregate_unbilled_by_month(unbilled: DataFrame) -> DataFrame:
    """Aggregate unbilled orders by customer and approval month, treating null amounts as 0."""
    monthly = aggregate(
        unbilled,
        ["customer_id", "approval_month"],
        order_rows="count(*)",
        unbilled_cents="sum(coalesce(usd_cents, 0))",
    )
    return with_columns(monthly, unbilled_usd=cents_to_dollars("unbilled_cents"))
