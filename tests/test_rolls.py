from tests.support import day, table, values
from tradecredit import Policy
from tradecredit.operators.rolls import (
    get_arrears_states,
    compute_state_transitions,
    roll_rates,
)

POLICY = Policy(day("2025-06-10"))
LEDGER_SCHEMA = "customer_id int, usd_cents bigint, billing_date date, baseline_date date, paid_date date"


def test_arrears_state_names_follow_policy_thresholds():
    assert list(get_arrears_states(POLICY).values()) == [
        "8-30",
        "31-60",
        "61-90",
        "91+",
    ]
    lenient_policy = POLICY.with_rules(ledger={"grace_days": 10, "arrears_days": [45]})
    assert get_arrears_states(lenient_policy) == {11: "11-45", 46: "46+"}


def test_state_transitions_cover_each_installment_from_billing_to_payment(spark):
    expected_states = {
        ("2025-01-31", "2025-01-24", None): ["current", "31-60", "61-90", "91+", "91+"],
        ("2025-01-01", "2025-01-23", "2025-02-28"): ["8-30", "paid"],
        ("2025-01-01", "2025-01-29", "2025-04-01"): [
            "current",
            "8-30",
            "61-90",
            "paid",
        ],
        ("2025-04-30", None, "2025-06-01"): ["current", "current"],
        ("2025-05-01", "2024-01-01", None): ["91+"],
        ("2025-03-01", "2025-04-01", "2025-01-01"): ["paid"],
    }
    rows = [
        (customer_id, 100, *dates) for customer_id, dates in enumerate(expected_states)
    ]
    rows += [
        (9, 100, billing_date, None, None) for billing_date in (None, "2025-06-01")
    ]
    rows += [(9, cents, "2025-01-01", None, None) for cents in (0, -100)]
    transitions_df = compute_state_transitions(
        table(spark, LEDGER_SCHEMA, rows), POLICY
    )
    assert values(
        transitions_df, "customer_id", "month(month)", "from_state", "to_state"
    ) == [
        (customer_id, int(dates[0][5:7]) + month_offset, *transition)
        for customer_id, (dates, states) in enumerate(expected_states.items())
        for month_offset, transition in enumerate(zip(["unbilled", *states], states))
    ]


def test_roll_rates_are_shares_of_balance_per_band_and_from_state(spark):
    paid = (1, 1250, "2025-04-01", None, "2025-05-02")
    unpaid = (1, 7500, "2025-04-01", None, None)
    scores_df = table(
        spark, "customer_id int, month date, band string", [(1, "2025-05-01", "1-LOW")]
    )
    rates_df = roll_rates(
        compute_state_transitions(
            table(spark, LEDGER_SCHEMA, [paid, paid, unpaid]), POLICY
        ),
        scores_df,
    )
    assert values(rates_df, "month(month)", *rates_df.columns[1:]) == [
        (4, "unscored", "unbilled", "current", 3, 100, 1),
        (5, "1-LOW", "current", "current", 1, 75, 0.75),
        (5, "1-LOW", "current", "paid", 2, 25, 0.25),
    ]
