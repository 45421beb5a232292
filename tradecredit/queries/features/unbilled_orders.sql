SELECT order_id, customer_id, approved_date,
    date_trunc('month', approved_date)::DATE AS approval_month,
    CASE WHEN approval_month < date_trunc('month', $as_of) THEN least(
        approval_month + INTERVAL 24 MONTH, date_trunc('month', $as_of) - INTERVAL 1 MONTH)
    END::DATE AS last_vintage,
    order_status, o.currency, o.amount, coalesce(v.usd, o.amount)::DOUBLE AS amount_usd
FROM sales_orders o
LEFT JOIN usd_values v
    ON v.basis = 'daily' AND v.currency = o.currency AND v.day = o.approved_date
    AND v.amount = o.amount
WHERE customer_id IS NOT NULL AND approved_date IS NOT NULL AND invoice_date IS NULL
    AND last_payment_date IS NULL AND order_status NOT IN ('CANCELLED', 'WAITING')
    AND left(customer_name, 5) NOT IN ('INTRA', 'AFFIL')
