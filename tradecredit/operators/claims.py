"""Credit notes from customer complaints and their allocation to installments."""

from pyspark.sql import DataFrame

from tradecredit.functions.numeric import exact_sum, rounded
from tradecredit.functions.sql import (
    aggregate,
    all_of,
    with_columns,
    max_row_per_key,
    literal,
    is_in,
)
from tradecredit.functions.text import parse_comma_decimal, parse_decimal
from tradecredit.operators.skew import skew_left_join
from tradecredit.policy import Policy

_AMOUNT_TYPE = "DECIMAL(38, 14)"


def compute_net_claims(claims: DataFrame, policy: Policy) -> DataFrame:
    """Compute the credit granted, amount recovered and net loss per customer and order.

    Credit notes are deduplicated by id, even when listed under several orders.
    """
    rules = policy.claims
    eligibility_conditions = [
        is_in("claim_class", rules.classes),
        f"note_status != {literal(rules.cancelled_status)}",
        f"process_status != {literal(rules.cancelled_status)}",
        f"reason != {literal(rules.excused_reason)}",
    ]
    credit_notes = max_row_per_key(
        claims.filter(all_of(eligibility_conditions)),
        ["credit_note_id"],
        ["order_id", "customer_id", "credit_amount", "recovered_amount"],
    )
    amounts = with_columns(
        credit_notes,
        credit=parse_decimal("credit_amount", _AMOUNT_TYPE),
        recovered=parse_comma_decimal("recovered_amount", ".", _AMOUNT_TYPE),
    )
    return aggregate(
        amounts,
        ["customer_id", "order_id"],
        notes="count(*)",
        credit_total="double(sum(credit))",
        recovered_total="double(sum(recovered))",
        net_loss=rounded("sum(credit) - sum(recovered)", 2),
    )


def allocate_claims(
    receivables: DataFrame, claims: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add the order's customer and an equal share of the order's net ``claims`` to each receivable."""
    claim_totals = aggregate(
        claims,
        ["order_id"],
        credit=exact_sum("credit_total", 14),
        loss=exact_sum("net_loss", 2),
    )
    installment_counts = aggregate(
        receivables.filter("order_id IS NOT NULL"),
        ["order_id"],
        installment_count="count(*)",
    )
    shares = (
        installment_counts.join(
            orders.select("order_id", "customer_id"), "order_id", "left"
        )
        .join(claim_totals, "order_id", "left")
        .selectExpr(
            "order_id",
            "customer_id",
            "installment_count",
            "credit / installment_count AS credit_share",
            "loss / installment_count AS loss_share",
        )
    )
    joined = skew_left_join(receivables, shares, ["order_id"])
    return with_columns(joined, installment_count="coalesce(installment_count, 0)")
