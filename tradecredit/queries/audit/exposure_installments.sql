SELECT order_id, pay_rank, customer_id, order_month, opened_date, billing_date, due_date, paid_date,
    currency, amount, amount_usd
FROM ledger_cents
JOIN severity_profile USING (customer_id)
WHERE cents > 0 AND date_diff('month', vintage, $as_of) = 1
    AND order_month BETWEEN vintage - INTERVAL 24 MONTH AND vintage
