from tests.support import POLICY, make_book, day, index_by_key, values
from tradecredit.operators import claims, ledger


def test_orders_are_deduplicated_to_latest_shipment(spark):
    orders = [
        {"customer_id": 1, "invoice_date": None, "loaded_at": "2026-01-01"},
        {"customer_id": 2, "invoice_date": "2025-02-01"},
        {"customer_id": 3, "invoice_date": "2025-02-01", "payer_name": "BUYER"},
        {
            "customer_id": 4,
            "invoice_date": "2025-09-01",
            "confirmed_date": "2019-06-30",
        },
        {"order_id": None},
        {"order_id": 2, "customer_name": None},
    ]
    due_dates = [
        {"order_id": 1, "due_date": due} for due in ("2025-03-01", "2025-04-01", None)
    ]
    book = make_book(spark, sales_orders=orders * 2, order_due_dates=due_dates)
    assert values(book.orders, "order_id", "customer_id", "due_date", "same_name") == [
        (1, 3, day("2025-04-01"), 1),
        (2, 1, None, 0),
    ]


def test_baseline_date_depends_on_payment_risk_type(spark):
    risk_texts = ["high risk", "Cash No Risk", "CASH NO RISK "]
    dates = [
        ("2025-02-01", "2025-03-01"),
        (None, "2025-03-01"),
        ("2025-02-01", None),
        (None, None),
    ]
    book = make_book(
        spark,
        payment_methods=[
            {"payment_method_id": n, "risk_text": text}
            for n, text in enumerate(risk_texts)
        ],
        sales_orders=[{"order_id": n, "payment_method_id": n} for n in range(3)],
        installments=[
            {
                "order_id": n,
                "installment_id": i,
                "due_date": due,
                "arrival_date": arrival,
            }
            for n in range(3)
            for i, (due, arrival) in enumerate(dates)
        ],
    )
    actual = values(
        book.ledger, "order_id", "installment_id", "risk_type", "month(baseline_date)"
    )
    assert [row[2] for row in actual[::4]] == ["CREDIT", "PERFORMANCE", None]
    assert [row[3] for row in actual] == [2, 3, 2, None, 3, 3, 2, None, 2, 3, 2, None]


def test_each_installment_is_kept_or_has_one_exclusion_reason(spark):
    orders = [
        {"order_id": 1},
        {"order_id": 2, "customer_name": None},
        {"order_id": 3, "customer_name": "INTRA MILLS"},
        {"order_id": 4, "arrival_date": None},
        {"order_id": 5, "customer_name": " intra is not a prefix here"},
    ]
    cases = [
        ("position", {"financial_position": "receivable", "order_id": None}),
        ("no_order", {"order_id": None}),
        ("no_order", {"order_id": 9}),
        ("no_customer", {"order_id": 2}),
        ("intercompany", {"order_id": 3}),
        ("undated_order", {"order_id": 4, "amount": None}),
        ("no_amount", {"amount": None}),
        ("paid_early", {"due_date": "2025-06-30", "paid_date": "2025-01-01"}),
        ("kept", {"due_date": "2025-06-29", "paid_date": "2025-01-01"}),
        ("kept", {"order_id": 5, "paid_date": None}),
    ]
    installments = [{**row, "debtor_id": n} for n, (_, row) in enumerate(cases)]
    book = make_book(spark, sales_orders=orders, installments=installments)
    outcomes_df = ledger.ledger_exclusions(
        book.extract["installments"], book.orders, POLICY
    )
    assert index_by_key(outcomes_df, "debtor_id", "outcome") == dict(
        enumerate(outcome for outcome, _ in cases)
    )
    assert values(book.ledger, "debtor_id") == [8, 9]


def test_payments_are_ranked_before_filtering(spark):
    installments = [
        {"installment_id": 1, "paid_date": None},
        {"installment_id": 2, "paid_date": "2025-01-18", "amount": None},
        {"installment_id": None, "paid_date": "2025-01-19"},
        {"installment_id": 4, "paid_date": "2025-01-19"},
        {"installment_id": 4, "paid_date": "2025-01-19"},
    ]
    ranked_df = make_book(
        spark, sales_orders=[{}], installments=installments
    ).ranked_ledger
    assert values(ranked_df, "pay_rank", "installment_id") == [
        (2, 4),
        (3, 4),
        (4, None),
        (5, 1),
    ]


def test_unbilled_orders_contribute_to_two_years_of_vintages(spark):
    unbilled_order = {
        "invoice_date": None,
        "order_status": "APPROVED",
        "approved_date": "2023-03-15",
    }
    orders = [
        {**unbilled_order, "order_id": 1},
        {
            **unbilled_order,
            "order_id": 2,
            "approved_date": "2026-01-31",
            "amount": None,
        },
        {**unbilled_order, "order_id": None, "approved_date": "2026-05-01"},
        {**unbilled_order, "order_status": "WAITING"},
        {**unbilled_order, "order_status": None},
        {**unbilled_order, "last_payment_date": "2023-04-01"},
        {**unbilled_order, "customer_name": "AFFILIATE"},
    ]
    unbilled_df = make_book(spark, sales_orders=orders).unbilled
    assert values(unbilled_df, "order_id", "last_vintage", "amount_usd") == [
        (1, day("2025-03-01"), 100),
        (2, day("2026-04-01"), None),
        (None, None, 100),
    ]


def test_credit_notes_are_deduplicated_and_allocated_across_installments(spark):
    credit_notes = [
        {
            "credit_note_id": 1,
            "credit_amount": "2000.005",
            "recovered_amount": "1.234,56",
        },
        {"credit_note_id": 1, "order_id": 0, "credit_amount": "9"},
        {
            "credit_note_id": 2,
            "customer_id": 2,
            "credit_amount": " 50 ",
            "recovered_amount": "n/a",
        },
        {"credit_note_id": 3, "credit_amount": "7", "note_status": None},
        {"credit_note_id": 4, "credit_amount": "7", "reason": "RULE CHANGE"},
    ]
    installments = [{}, {}, {"order_id": None}, {"financial_position": "ADVANCE"}]
    book = make_book(
        spark, claims=credit_notes * 2, sales_orders=[{}], installments=installments
    )
    net_claims_df = claims.compute_net_claims(book.extract["claims"], POLICY)
    assert values(net_claims_df) == [
        (1, 1, 1, 2000.005, 1234.56, 765.45),
        (2, 1, 1, 50, None, None),
    ]
    allocated_df = claims.allocate_claims(book.receivables, net_claims_df, book.orders)
    assert values(
        allocated_df, "customer_id", "installment_count", "credit_share", "loss_share"
    ) == [
        (1, 2, 1025.0025, 382.725),
        (1, 2, 1025.0025, 382.725),
        (None, 0, None, None),
    ]
