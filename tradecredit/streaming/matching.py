"""Match streaming installments to orders, regardless of which arrives first.

An order affects its installments' amounts only through the aging basis: whether days overdue count
from the due date or from the ship's arrival. Installments are therefore aggregated under both bases
as they arrive, alongside the order's latest record. This state has a fixed size per order, never
expires while waiting for a late order, and lets order corrections apply to earlier installments.
"""

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_of
from tradecredit.functions.sql import aggregate, all_of, with_columns, union_all
from tradecredit.operators.fx import convert_at_daily_rate
from tradecredit.operators.labels import is_overdue_outcome
from tradecredit.operators.ledger import get_validation_rules, baseline_date
from tradecredit.operators.orders import (
    DEDUP_ORDER_COLUMNS,
    filter_confirmed_orders,
    classify_payment_risk,
)
from tradecredit.policy import Policy

MEASURES = ("n_installments", "n_overdue", "billed_cents", "overdue_cents")

# Maps each aging basis to a SQL boolean: whether it is the basis used for delivery risk.
_AGING_BASES = {"from_due": "false", "from_arrival": "true"}

# Min/max customer and month across an order's versions; fixed size however many versions there are.
CUSTOMER_MONTH_BOUNDS = {
    "least_customer": "min(version.customer_id)",
    "greatest_customer": "max(version.customer_id)",
    "first_month": month_of("min(version.opened_date)"),
    "last_month": month_of("max(version.opened_date)"),
}
_CUSTOMER_MONTH_UNCHANGED = (
    "(least_customer = greatest_customer AND first_month = last_month)"
)


def build_measure_exprs(policy: Policy) -> dict[str, str]:
    """Build the SQL expression for a valid installment's contribution to each of the ``MEASURES``."""
    is_overdue = is_overdue_outcome(policy)
    exprs = ("1", f"int({is_overdue})", "usd_cents", f"IF({is_overdue}, usd_cents, 0)")
    return dict(zip(MEASURES, exprs, strict=True))


def aggregate_invoice_states(
    sales_orders: DataFrame,
    installments: DataFrame,
    rates: DataFrame,
    policy: Policy,
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate each order's ``current`` record, ``received`` installment count and measure totals.

    ``extra_aggs`` adds further aggregate expressions, such as ``CUSTOMER_MONTH_BOUNDS``.
    """
    rules = get_validation_rules(policy)
    is_charge = all_of([rules["position"], rules["paid_early"], "amount > 0"])
    installments_df = installments.filter("order_id IS NOT NULL")
    installments_df = convert_at_daily_rate(
        installments_df, rates, "billing_date", policy
    )
    sum_exprs = {}
    for basis, is_delivery in _AGING_BASES.items():
        basis_exprs = {
            f"{measure}_{basis}": f"IF({is_charge}, {expr}, 0)"
            for measure, expr in build_measure_exprs(policy).items()
        }
        installments_df = with_columns(
            with_columns(installments_df, baseline_date=baseline_date(is_delivery)),
            **basis_exprs,
        )
        sum_exprs |= {name: f"sum({name})" for name in basis_exprs}
    order_versions_df = filter_confirmed_orders(sales_orders, policy).selectExpr(
        "order_id", f"struct({', '.join(DEDUP_ORDER_COLUMNS)}) AS version"
    )
    return aggregate(
        union_all([order_versions_df, installments_df.select("order_id", *sum_exprs)]),
        ["order_id"],
        current="max(version)",
        received="count_if(version IS NULL)",
        **sum_exprs,
        **extra_aggs,
    )


def get_unchanged_invoice_keys(states_df: DataFrame) -> DataFrame:
    """Return the customer and order month of each invoice for which neither has ever changed."""
    unchanged_df = states_df.filter(f"received > 0 AND {_CUSTOMER_MONTH_UNCHANGED}")
    key_exprs = ("least_customer AS customer_id", "first_month AS order_month")
    return unchanged_df.selectExpr("order_id", *key_exprs)


def get_candidate_months(states_df: DataFrame) -> DataFrame:
    """For invoices whose customer or month was corrected, list every month they may have counted in."""
    changed_df = states_df.filter(f"received > 0 AND NOT {_CUSTOMER_MONTH_UNCHANGED}")
    months_expr = "explode(sequence(first_month, last_month, INTERVAL 1 MONTH))"
    return changed_df.selectExpr("order_id", f"{months_expr} AS order_month")


def compute_invoice_measures(
    states_df: DataFrame,
    due_dates_df: DataFrame,
    payment_methods_df: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Compute each invoice's ``MEASURES`` from its latest order, or zeros if that order is invalid.

    Only orders without an arrival date need an agreed due date, so only those are looked up.
    """
    invoices_df = states_df.filter("received > 0").selectExpr("*", "current.*")
    missing_arrival_df = invoices_df.filter(
        "current IS NOT NULL AND arrival_date IS NULL"
    ).select("order_id")
    agreed_dates_df = due_dates_df.join(missing_arrival_df, "order_id", "semi")
    joined_df = invoices_df.join(
        classify_payment_risk(payment_methods_df, policy), "payment_method_id", "left"
    )
    joined_df = joined_df.join(
        aggregate(agreed_dates_df, ["order_id"], due="max(due_date)"),
        "order_id",
        "left",
    )
    enriched_df = with_columns(
        joined_df,
        order_is_dated="coalesce(due, arrival_date) IS NOT NULL",
        order_month=month_of("opened_date"),
    )
    rules = get_validation_rules(policy)
    order_rules = [
        rules[name] for name in ("no_customer", "intercompany", "undated_order")
    ]
    is_valid_order = all_of([*order_rules, "order_month IS NOT NULL"])

    def select_measure(measure: str) -> str:
        basis_expr = (
            f"IF(risk_type = 'PERFORMANCE', {measure}_from_arrival, {measure}_from_due)"
        )
        return f"IF({is_valid_order}, coalesce({basis_expr}, 0), 0) AS {measure}"

    base_columns = (
        "order_id",
        "received",
        "current IS NOT NULL AS matched",
        "customer_id",
    )
    return enriched_df.selectExpr(
        *base_columns, "order_month", *map(select_measure, MEASURES)
    )
