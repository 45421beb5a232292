SELECT *, date_trunc('month', opened_date)::DATE AS order_month,
    round(amount_usd * 100)::HUGEINT AS cents
FROM installment_ledger
